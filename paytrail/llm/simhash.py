"""Near-duplicate documents by SimHash, found through error-correcting codes.

A fingerprint's 64 bits are cut into three segments. If two fingerprints differ in at most four bits,
some two segments differ in at most two bits each. The binary Golay code then gives them a common key:
two 23-bit words at distance two or less both lie within four bits of some codeword, and no word has
more than six codewords that near. Fingerprints are grouped by pairs of codewords, compared within
their group, and linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.arrays import text_blocks
from paytrail.llm.components import checkpointed, connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4  # the segments and keys below are made for this distance
HASH_SEED = 42
#: Groups of more fingerprints than this are linked through common neighbours instead of pairs.
MAX_COMPARED = 1 << 14

_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
_GOLAY = 0b110001110101  # generator polynomial of the (23, 12) code
_BLOCK = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The SimHash of a UTF-8 text; only A-Z are lower-cased, and only ASCII white space parts words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(first, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every document; bits are the fingerprint as a signed long. Null texts count as empty."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            text = data.tobytes()
            found = [fingerprint(text[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, bits long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GOLAY << (bit - 11), 0)
    return words


@cache
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns of up to four bits that have it, and their number (at most six)."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = _syndromes(errors)
    order = np.argsort(syndromes, kind="stable")
    counts = np.bincount(syndromes, minlength=2048)
    patterns = np.zeros((2048, counts.max()), np.int64)
    place = np.arange(len(errors)) - np.repeat(np.cumsum(counts) - counts, counts)
    patterns[syndromes[order], place] = errors[order]
    return patterns, counts


def codeword_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``bits``, key): a key for every pair of near codewords in every pair of segments."""
    patterns, counts = _error_patterns()
    near = []
    for first, length in _SEGMENTS:
        words = (bits >> np.uint64(first) & np.uint64((1 << length) - 1)).astype(np.int64)
        syndromes = _syndromes(words)
        near.append(((words[:, None] ^ patterns[syndromes]) >> 11, np.arange(patterns.shape[1]) < counts[syndromes][:, None]))
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(_SEGMENTS)), 2)):
        (left, has_left), (right, has_right) = near[i], near[j]
        row, a, b = np.nonzero(has_left[:, :, None] & has_right[:, None, :])
        rows.append(row)
        keys.append(pair << 24 | left[row, a] << 12 | right[row, b])
    return np.concatenate(rows), np.concatenate(keys)


def _emit_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column("bits").to_numpy(zero_copy_only=False)
        for at in range(0, len(bits), 4096):
            part = bits[at : at + 4096]
            rows, keys = codeword_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(part[rows])], ["key", "bits"])


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link for each node but the smallest."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for ends in (root[left], root[right], left, right):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _link_groups(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints with equal keys; keys are sorted."""
    left, right, waiting = [bits[:0]], [bits[:0]], 0
    _, sizes = np.unique(keys, return_counts=True)
    left_over = np.repeat(sizes, sizes) - np.arange(len(keys)) + np.repeat(np.cumsum(sizes) - sizes, sizes) - 1
    at = np.flatnonzero(left_over > 0)
    for shift in range(1, int(sizes.max(initial=1))):
        at = at[left_over[at] >= shift]
        a, b = bits[at], bits[at + shift]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_DISTANCE
        left.append(a[near])
        right.append(b[near])
        waiting += int(near.sum())
        if waiting > 1 << 19:
            a, b = _forest(np.concatenate(left), np.concatenate(right))
            left, right, waiting = [a], [b], 0
    return _forest(np.concatenate(left), np.concatenate(right))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the groups of a stream sorted by key; members of oversized groups come out with a null partner."""

    def out(left, right):
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["high", "low"])

    keys, bits, crowded = np.zeros(0, np.int32), np.zeros(0, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.concatenate((keys, batch.column("key").to_numpy(zero_copy_only=False)))
        bits = np.concatenate((bits, batch.column("bits").to_numpy(zero_copy_only=False)))
        if keys[0] == crowded or keys[0] == keys[-1] and len(keys) > MAX_COMPARED:
            crowded = keys[0]
            end = int(np.searchsorted(keys, crowded, "right"))
            yield out(bits[:end], [None] * end)
            keys, bits = keys[end:], bits[end:]
        end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if end >= 1 << 16:
            yield out(*_link_groups(keys[:end], bits[:end]))
            keys, bits = keys[end:], bits[end:]
    if len(keys) and keys[0] == crowded:
        end = int(np.searchsorted(keys, crowded, "right"))
        yield out(bits[:end], [None] * end)
        keys, bits = keys[end:], bits[end:]
    yield out(*_link_groups(keys, bits))


def _through_neighbours(crowded: DataFrame) -> DataFrame:
    """Links of fingerprints in oversized groups: two are near if some word lies within two bits of both."""
    masks = [sum(1 << b for b in bits) for n in range(3) for bits in combinations(range(64), n)]
    masks = F.array(*(F.lit(m - (m >> 63 << 64)) for m in masks))
    between = crowded.select("bits", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("bits")))).alias("word"))
    least = between.groupBy("word").agg(F.min("bits").alias("low"))
    return between.join(least, "word").where("bits > low").select(F.col("bits").alias("high"), "low").distinct()


def near_fingerprint_links(distinct_bits: DataFrame) -> DataFrame:
    """(high, low) links whose components are those of all pairs at ``MAX_DISTANCE`` bits or fewer."""
    keys = distinct_bits.mapInArrow(_emit_keys, "key int, bits long")
    found = checkpointed(
        keys.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "high long, low long").distinct()
    )
    crowded = found.where("low is null").select(F.col("high").alias("bits"))
    links = found.where("low is not null")
    return links if crowded.isEmpty() else links.unionAll(_through_neighbours(crowded))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits, component_id): the fingerprint and the smallest id among the documents linked to this one.

    Documents link when their fingerprints differ in at most ``MAX_DISTANCE`` bits. Documents without
    words have fingerprint zero and link like any other. Rows that share an id are kept as they are.
    """
    marked = checkpointed(fingerprints(documents, shingle_words))
    least = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("least")))
    components = connected_components(near_fingerprint_links(least.select("bits")))
    grouped = least.join(components, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(smallest, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without those in a group with a smaller id. Documents with a null id stay."""
    others = near_duplicate_groups(documents, shingle_words).where("doc_id > component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti")
