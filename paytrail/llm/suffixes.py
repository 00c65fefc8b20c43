"""Repeated strings by two-stage suffix sorting.

Only suffixes that are smaller than their successor are sorted directly, eight bytes at a time. A suffix
that is larger than its successor follows from it: scanning the buckets of first bytes in order, the
order of such suffixes is that of their successors, which are already in place. Neighbours in the sorted
order then show every repeat as a long common prefix.
"""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number that sorts as they do."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    value = padded[: len(text)].copy()
    for i in range(1, 8):
        value = value << np.uint64(8) | padded[i : i + len(text)]
    return value


def _rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one isn't."""
    if not len(text):
        return np.zeros(0, dtype=bool)
    change = np.append(text[1:] != text[:-1], True)
    at = np.flatnonzero(change)
    run_end = at[np.searchsorted(at, np.arange(len(text)))]
    after = np.append(text, 0)[run_end + 1]
    return (after > text) & (run_end + 1 < len(text))


def _sort_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``places`` ordered by the ``depth`` bytes that follow each."""
    if not len(places):
        return places
    last = len(words) - 1
    order = places[np.argsort(words[places], kind="stable")]
    tied = np.arange(len(order))
    key = words[order]
    group = np.zeros(len(order), np.int64)
    for step in range(8, depth, 8):
        same = (key[1:] == key[:-1]) & (group[1:] == group[:-1])
        member = np.concatenate((same, [False])) | np.concatenate(([False], same))
        first = np.concatenate(([True], ~same))
        group, tied = np.cumsum(first)[member], tied[member]
        if not len(tied):
            break
        part = order[tied]
        key = words[np.minimum(part + step, last)]
        moved = np.lexsort((key, group))
        order[tied], key = part[moved], key[moved]  # groups keep their places
    return order


def _induce(order: np.ndarray, text: np.ndarray, wanted: np.ndarray, rises: np.ndarray) -> np.ndarray:
    """Add the wanted suffixes that are larger than their successor to the sorted others."""
    rank = np.full(len(text) + 1, -1, np.int64)
    falling = np.flatnonzero(wanted & ~rises)
    falling = falling[np.argsort(text[falling], kind="stable")]
    bounds = np.searchsorted(text[falling], np.arange(257))
    rising_bounds = np.searchsorted(text[order], np.arange(257))
    result, placed = [], 1
    rank[len(text)] = 0
    for byte in range(256):
        bucket = falling[bounds[byte] : bounds[byte + 1]]
        while len(bucket):  # one pass more for each repetition of the byte
            ready = rank[bucket + 1] >= 0
            now = bucket[ready]
            now = now[np.argsort(rank[now + 1], kind="stable")]
            rank[now] = np.arange(placed, placed + len(now))
            placed += len(now)
            result.append(now)
            bucket = bucket[~ready]
        now = order[rising_bounds[byte] : rising_bounds[byte + 1]]
        rank[now] = np.arange(placed, placed + len(now))
        placed += len(now)
        result.append(now)
    return np.concatenate(result)


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at the flagged ``starts`` in the order of their first ``depth`` bytes.

    Successors that the induction needs are sorted too, so the result may hold more than was asked for.
    """
    rises = _rises(text)
    wanted = starts.copy()
    falling = np.flatnonzero(starts & ~rises)
    while len(falling):  # follow each falling suffix to the next rising one
        falling = falling[falling + 1 < len(text)] + 1
        falling = falling[~wanted[falling]]
        wanted[falling] = True
        falling = falling[~rises[falling]]
    order = _sort_directly(np.flatnonzero(wanted & rises), _eight_bytes(text), depth)
    return _induce(order, text, wanted, rises)


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Flags of the ``starts`` whose ``length`` bytes also start at another one of them."""
    order = sorted_suffixes(text, starts, length)
    order = order[starts[order]]
    words, same = _eight_bytes(text), np.arange(max(0, len(order) - 1))
    for step in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        same = same[words[order[same] + step] == words[order[same + 1] + step]]
    found = np.zeros(len(text), dtype=bool)
    found[order[same]] = found[order[same + 1]] = True
    return found
