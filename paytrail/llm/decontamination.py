"""Benchmark decontamination: documents that contain a benchmark item, word for word or slightly edited.

The CGK embedding turns edit distance into Hamming distance: a walk reads a text word by word, and a
random bit of the word it stands on decides whether it moves on or reads the word again. Walks over two
similar texts fall back into step after an edit. Each repetition uses other random bits and keeps a few
fixed steps of the walk as a key; texts with a common key are compared by exact edit distance over a
window as long as the item. Shorter items have shorter keys and more of them, as an edit leaves little of them
unchanged. A fifth of an item's words may be edited, so items under five words are found word for word only.

The benchmark is the small side: its keys are broadcast in blocks of ``ITEMS_PER_PASS`` items, with one
pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.arrays import SpanHashes, mix, shingle_hashes, text_blocks, word_spans

#: A window matches if at most this share of the item's words must be edited.
MAX_EDITS = 0.2
#: An edit is more than the allowed share of a shorter item.
MIN_ITEM_WORDS = 5
ITEMS_PER_PASS = 10_000


class Walks(NamedTuple):
    """How items from ``min_words`` words on are looked for."""

    min_words: int
    steps: int
    kept: int
    repetitions: int
    #: Walks start at every so many words of a document, and at every word of an item.
    stride: int

    def kept_steps(self) -> list[set[int]]:
        """The steps that each repetition keeps, spread by a fixed random choice."""
        random = np.random.default_rng(20)
        return [set(random.choice(self.steps, self.kept, replace=False).tolist()) for _ in range(self.repetitions)]


WALKS = (Walks(5, 3, 2, 6, 1), Walks(8, 5, 3, 6, 1), Walks(12, 12, 7, 4, 2))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def walk_keys(words: np.ndarray, starts: np.ndarray, walks: Walks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each repetition, the key of the walk from each start and the last word that it used."""
    padded = np.concatenate((words, np.zeros(walks.steps + 1, np.uint64)))
    for repetition, kept in enumerate(walks.kept_steps()):
        bits = mix(padded + mix(np.full(1, repetition + 1, np.uint64)))
        at, keys = starts.copy(), np.full(len(starts), repetition + 1, np.uint64)
        for step in range(max(kept) + 1):
            read = bits[at]
            if step in kept:
                keys = keys * _STEP + read
                last = at.copy()
            at += (read >> np.uint64(step + 20) & np.uint64(1)).astype(np.int64)
        yield mix(keys), last


def edit_window(item: np.ndarray, words: np.ndarray, start: int, first: int, end: int) -> tuple[int, int, int]:
    """(edits, from, to): the stretch of words[first:end] around ``start`` that is nearest to the item."""
    size = len(item)
    if start >= first and start + size <= end and np.array_equal(words[start : start + size], item):
        return 0, start, start + size
    spare = int(size * MAX_EDITS) + 1
    first, end = max(first, start - spare), min(end, start + size + spare)
    text = words[first:end]
    steps = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(text) + 1, np.int64), steps
    for i in range(size):
        # The origin rides along in the low digits, so that the minimum also finds where a stretch begins.
        packed = (cost << 32) - origin
        best = packed + (1 << 32)
        np.minimum(best[1:], packed[:-1] + ((text != item[i]).astype(np.int64) << 32), out=best[1:])
        best = np.minimum.accumulate(best - (steps << 32)) + (steps << 32)
        cost, origin = -(-best >> 32), -best & 0xFFFFFFFF
    at = int(np.argmin(cost))
    return int(cost[at]), first + int(origin[at]), first + at


class _Keys:
    """The keys of the items that are looked for by the same walks, with the word each key's walk starts at."""

    def __init__(self, walks: Walks, items: list[tuple[int, np.ndarray]]) -> None:
        self.walks, keys, places = walks, [], []
        for item, words in items:
            for found, last in walk_keys(words, np.arange(len(words)), walks):
                inside = np.flatnonzero(last < len(words))
                keys.append(found[inside])
                places.append(item << 32 | inside)
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], places[order]
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[keys >> np.uint64(42)] = True

    def met(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """item << 32 | first word + length of ``words``, for all walks that have a key of an item."""
        starts = np.arange(0, len(words), self.walks.stride)
        for keys, _ in walk_keys(words, starts, self.walks):
            maybe = np.flatnonzero(self.filter[keys >> np.uint64(42)])
            low, high = (np.searchsorted(self.keys, keys[maybe], side) for side in ("left", "right"))
            counts = high - low
            entries = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            places = self.places[entries]
            first = np.repeat(starts[maybe], counts) - (places & 0xFFFFFFFF)
            yield np.unique((places >> 32 << 32) + first + len(words))


class _Index:
    """A block of benchmark items with their keys."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.ids, self.words = [], []
        by_walks: dict[Walks, list[tuple[int, np.ndarray]]] = {}
        short: dict[int, list[tuple[int, int]]] = {}
        for item_id, text in items:
            data = _LOWER[np.frombuffer(text.encode(), np.uint8)]
            starts, ends, _ = word_spans(data, np.array([0, len(data)]))
            words = SpanHashes(data).of(starts, ends)
            if not len(words):
                continue
            if len(words) < MIN_ITEM_WORDS:
                short.setdefault(len(words), []).append((int(shingle_hashes(words, len(words))[0]), len(self.ids)))
            else:
                walks = [walks for walks in WALKS if len(words) >= walks.min_words][-1]
                by_walks.setdefault(walks, []).append((len(self.ids), words))
            self.ids.append(item_id)
            self.words.append(words)
        self.keys = [_Keys(*found) for found in by_walks.items()]
        self.short = [(size, np.array([key for key, _ in found], np.uint64), [item for _, item in found])
                      for size, found in ((size, sorted(found)) for size, found in short.items())]

    def exact(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, from, to): the first place of each short item in each row."""
        for size, keys, items in self.short:
            hashes = shingle_hashes(words, size)
            low, high = (np.searchsorted(keys, hashes, side) for side in ("left", "right"))
            place = np.flatnonzero(high > low)
            row = np.searchsorted(firsts, place, "right") - 1
            inside = place + size <= firsts[row + 1]
            place, row = place[inside], row[inside]
            _, once = np.unique(row * len(keys) + low[place], return_index=True)
            for at, where in zip(place[once].tolist(), row[once].tolist()):
                for item in items[low[at] : high[at]]:
                    yield where, item, at, at + size

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Distinct (item, first word) pairs with a common key; the first word may lie before the text."""
        found = np.unique(np.concatenate([np.zeros(0, np.int64), *(met for keys in self.keys for met in keys.met(words))]))
        items, first = found >> 32, (found & 0xFFFFFFFF) - len(words)
        bounds = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:]):
            item = int(items[start])
            for at in self._plausible(self.words[item], words, first[start:end]):
                yield item, int(at)

    @staticmethod
    def _plausible(item: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Starts around which enough of the item's words occur at all."""
        spare = int(len(item) * MAX_EDITS) + 1
        known, around = np.unique(item), np.arange(-spare, len(item) + spare)
        enough = []
        for part in np.array_split(first, 1 + len(first) * len(around) // 1_000_000):
            at = part[:, None] + around
            window = words[np.clip(at, 0, len(words) - 1)]
            place = np.minimum(np.searchsorted(known, window), len(known) - 1)
            enough.append(((known[place] == window) & (at >= 0) & (at < len(words))).sum(axis=1) >= len(item) - spare + 1)
        return first[np.concatenate(enough)]


def _search(documents: DataFrame, items: list[tuple[object, str]], item_type: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(shared.value)
        for rows, data, offsets in text_blocks(batches, "text"):
            data = _LOWER[data]
            starts, ends, firsts = word_spans(data, offsets)
            words = SpanHashes(data).of(starts, ends)
            best: dict[tuple[int, int], tuple[int, int, int]] = {
                (row, item): (0, at, end) for row, item, at, end in index.exact(words, firsts)
            }
            for item, start in index.candidates(words):
                wanted = index.words[item]
                middle = min(max(start + len(wanted) // 2, 0), len(words) - 1)
                row = int(np.searchsorted(firsts, middle, "right")) - 1
                if best.get((row, item), (1,))[0] == 0:
                    continue
                found = edit_window(wanted, words, start, firsts[row], firsts[row + 1])
                if found[0] <= MAX_EDITS * len(wanted) and found < best.get((row, item), (len(wanted),)):
                    best[row, item] = found
            hits = [(row, index.ids[item], at - firsts[row], end - at, edits) for (row, item), (edits, at, end) in best.items()]
            row, item, at, size, edits = zip(*hits) if hits else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, kind)]
                + [pa.array(map(int, x), pa.int64()) for x in (at, size, edits)],
                ["doc_id", "item_id", "first_word", "n_words", "n_edits"],
            )

    kind = pa.string() if item_type == "string" else pa.int64()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, item_id {item_type}, first_word long, n_words long, n_edits long"
    return documents.select("doc_id", "text").mapInArrow(search, columns)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_edits): the nearest passage of each item in each document.

    Words are compared without ASCII case. Null or empty item texts match nothing, null documents hold
    nothing, and items with equal texts are all reported.
    """
    numeric = benchmark.schema["item_id"].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint")
    item_type = "long" if numeric else "string"
    items = benchmark.where("text is not null").select(F.col("item_id").cast(item_type).alias("item_id"), "text").distinct()
    passes = max(1, -(-items.count() // items_per_pass))
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        hits = _search(documents, [tuple(row) for row in part.collect()], item_type)
        found = hits if found is None else found.unionAll(hits)
    return found


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Documents with a null id stay."""
    return documents.join(benchmark_passages(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
