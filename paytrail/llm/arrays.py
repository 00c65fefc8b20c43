"""Text columns as flat numpy arrays, so that Arrow tasks work on bytes without per-row Python.

A block holds the texts of some rows end to end; ``offsets[i]:offsets[i + 1]`` is row i's text.
Blocks stay small whatever the batch size, which bounds a task's memory by its longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows whose texts fill about ``block_bytes``; null counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
            end = min(end, len(texts))
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) and each row's first word index."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~WHITE_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (cut[:-1] | ~before))
    ends = np.flatnonzero(inside & (cut[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHashes:
    """64-bit hashes of any byte spans of a block, each in constant time from prefix sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(self._powers) <= len(data):
            size = 1 << len(data).bit_length()
            for name, base in (("_powers", _STEP), ("_inverses", _STEP_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(SpanHashes, name, np.cumprod(steps, dtype=np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverses[:count])


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` neighbouring words, in order, from each word on."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(_STEP) + words[i : i + count]
    return mix(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = max(0, len(values) - width + 1)
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max))).reshape(-1, width)
    up = np.minimum.accumulate(padded, axis=1).ravel()
    down = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:count], up[width - 1 : width - 1 + count])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; empty rows give zero."""
    sums = np.concatenate((np.zeros(1, np.result_type(values, np.int64)), np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def key_blocks(batches: Iterable[pa.RecordBatch], key: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at least ``block_bytes`` from a stream sorted by ``key``, cut only where the key changes."""
    waiting, size, last = [], 0, None
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            keys = part.column(part.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
            if size >= block_bytes and keys[-1] != last:
                end = int(np.searchsorted(keys, last, "right"))
                yield pa.concat_batches([*waiting, part.slice(0, end)])
                part, waiting, size = part.slice(end), [], 0
            waiting.append(part)
            size, last = size + part.nbytes, keys[-1]
    if waiting:
        yield pa.concat_batches(waiting)
