"""Removal of every byte that lies in a long string which occurs more than once in the corpus.

Sorting all suffixes of a corpus in one place is out of the question, so strings are first brought
together that could be equal. Every string of ``length`` bytes is keyed by the smallest hash among the
shorter strings inside it; equal strings have equal keys. Neighbouring strings mostly share their key and
travel as one segment, described by a few numbers. Copies of a whole segment are merged before they are
shuffled. Text is fetched only for keys under which different segments meet, and their suffixes are
sorted in two stages (see ``suffixes``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.arrays import SpanHashes, key_blocks, row_sums, runs_of, sliding_minimum, text_blocks
from paytrail.llm.components import checkpointed
from paytrail.llm.suffixes import repeated_starts

REPEAT_BYTES = 200
#: Keys come from strings of this part of the length. Shorter ones give fewer segments, but more chance meetings.
KEY_PARTS = 3
#: Segments under one key that are sorted together; strings of more crowded keys are grouped one by one.
MAX_SORTED = 5_000
_SORT_BYTES = 1 << 19


def _periodic(grams: np.ndarray, keys: np.ndarray, width: int, first: np.ndarray) -> np.ndarray:
    """Flags segments in which the key's own string may occur twice, so that they can repeat within themselves."""
    highest = np.iinfo(np.uint64).max
    padded = np.concatenate((np.full(width - 1, highest), highest - keys, np.full(width - 1, highest)))
    anchors = np.flatnonzero(grams == highest - sliding_minimum(padded, width))
    near = np.flatnonzero((np.diff(anchors) <= width) & (grams[anchors[1:]] == grams[anchors[:-1]]))
    change = np.zeros(len(first) + 1, np.int64)
    np.add.at(change, np.maximum(np.searchsorted(first, anchors[near + 1] - width, "right") - 1, 0), 1)
    np.add.at(change, np.searchsorted(first, anchors[near] + 1, "right"), -1)
    return np.cumsum(change[:-1]) > 0


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, key, content, first, count, periodic) of runs of string starts with one key, within a row each."""
    inner = length // KEY_PARTS
    hashes, width = SpanHashes(data), length - inner + 1
    grams = hashes.windows(inner)
    keys = sliding_minimum(grams, width)
    rows = np.flatnonzero(np.diff(offsets) >= length)
    if not len(rows):
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none.view(np.uint64), none, none, none.astype(bool)
    cut = np.concatenate(([True], keys[1:] != keys[:-1]))
    cut[offsets[rows]] = True
    ends = offsets[rows + 1] - length + 1
    cut[ends[ends < len(keys)]] = True
    first = np.flatnonzero(cut)
    after = np.append(first[1:], len(keys))
    row = np.searchsorted(offsets, first, "right") - 1
    periodic = _periodic(grams, keys, width, first)
    whole = first + length <= offsets[row + 1]
    first, after, row = first[whole], after[whole], row[whole]
    return row, keys[first], hashes.of(first, after + length - 1), first - offsets[row], after - first, periodic[whole]


def _segment_table(documents: DataFrame, length: int) -> DataFrame:
    names = ["row", "key", "content", "first", "count", "periodic"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            row, key, content, *rest = segments(data, offsets, length)
            ids = rows.column("row").take(pa.array(row))
            numbers = [key.view(np.int64), content.view(np.int64), *rest]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, numbers)], names)

    types = "row long, key long, content long, first long, count long, periodic boolean"
    return documents.select("row", "text").mapInArrow(cut, types)


def _with_text(documents: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The ``chosen`` segments with their bytes."""
    wanted = chosen.groupBy("row").agg(F.collect_list(F.struct("key", "first", "count", "single", "crowded")).alias("all"))
    each = documents.select("row", F.col("text").cast("binary").alias("whole")).join(wanted, "row")
    each = each.select("row", "whole", F.explode("all").alias("one")).select("row", "whole", "one.*")
    text = F.substring("whole", F.col("first").cast("int") + 1, F.col("count").cast("int") + length - 1)
    return each.withColumn("text", text).drop("whole")


def _found_by_sorting(length: int):
    """Repeated stretches of the segments that occur once, from a stream of segments sorted by key."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_blocks(batches, "key", _SORT_BYTES):
            for rows, data, offsets in text_blocks([block], "text", 1 << 40):
                inside = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
                starts = inside < np.repeat(rows.column("count").to_numpy(), np.diff(offsets))
                single = rows.column("single").to_numpy(zero_copy_only=False)
                begin, end = runs_of(repeated_starts(data, starts, length) & np.repeat(single, np.diff(offsets)))
                owner = np.searchsorted(offsets, begin, "right") - 1
                shift = rows.column("first").to_numpy()[owner] - offsets[owner]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row").take(pa.array(owner)), pa.array(begin + shift), pa.array(end + shift + length - 1)],
                    ["row", "begin", "end"],
                )

    return search


def _found_one_by_one(crowded: DataFrame, length: int) -> DataFrame:
    """The same for keys with too many segments for one task: each string is grouped by its own hash."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            counts = rows.column("count").to_numpy()
            owner = np.repeat(np.arange(len(counts)), counts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            strings = SpanHashes(data).of(offsets[owner] + inside, offsets[owner] + inside + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(strings.view(np.int64)), pa.array(rows.column("first").to_numpy()[owner] + inside)]
                + [rows.column(name).take(pa.array(owner)) for name in ("row", "single")],
                ["string", "begin", "row", "single"],
            )

    strings = crowded.select("row", "first", "count", "single", "text").mapInArrow(
        split, "string long, begin long, row long, single boolean"
    )
    again = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1")
    return strings.where("single").join(again, "string").select("row", "begin", (F.col("begin") + length).alias("end"))


def repeated_stretches(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """(row, begin, end) byte ranges covered by repeated strings; ranges may overlap.

    ``documents`` holds ``row``, a number for each document, and ``text``.
    """
    cut = _segment_table(documents, length)
    kinds = cut.groupBy("content").agg(
        F.count("*").alias("times"), *(F.first(name).alias(name) for name in ("key", "row", "first", "count", "periodic"))
    )
    copied = cut.join(kinds.where("times > 1").select("content"), "content").select(
        "row", F.col("first").alias("begin"), (F.col("first") + F.col("count") + length - 1).alias("end")
    )
    single = F.col("times") == 1
    meeting = kinds.groupBy("key").agg(
        F.count("*").alias("kinds"), F.max(single).alias("any_single"), F.max(single & F.col("periodic")).alias("inner")
    )
    meeting = meeting.where("any_single and (kinds > 1 or inner)").select("key", (F.col("kinds") > MAX_SORTED).alias("crowded"))
    chosen = checkpointed(_with_text(documents, kinds.withColumn("single", single).join(meeting, "key"), length))
    alone = chosen.where("not crowded").repartition("key").sortWithinPartitions("key")
    found = alone.mapInArrow(_found_by_sorting(length), "row long, begin long, end long")
    return copied.unionAll(found).unionAll(_found_one_by_one(chosen.where("crowded"), length))


def remove_repeated_bytes(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """All columns of ``documents`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere else too, in this document
    or another; overlapping strings count. Texts are taken as UTF-8 bytes, null as empty. Columns named
    like a result column are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    documents = documents.drop(*added).withColumn("_row", F.xxhash64("doc_id", "text"))
    stretches = repeated_stretches(documents.select(F.col("_row").alias("row"), "text"), length)
    stretches = stretches.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("begin", "end")).alias("_stretches"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            column = rows.column("_stretches")
            per_row = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
            spans = column.flatten()
            base = np.repeat(offsets[:-1], per_row)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, spans.field("begin").to_numpy() + base, 1)
            np.add.at(change, spans.field("end").to_numpy() + base, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            starts = offsets[:-1][np.diff(offsets) > 0]
            opens[starts] = gone[starts]
            left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            kept = pa.Array.from_buffers(
                pa.binary(), rows.num_rows, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])]
            )
            numbers = (np.diff(offsets), row_sums(gone, offsets), row_sums(opens, offsets))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], kept, *map(pa.array, numbers)], [*rows.schema.names[:-1], *added]
            )

    columns = documents.drop("_row").columns
    joined = documents.join(stretches, "_row", "left").select(*columns, "_stretches")
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "_stretches")
    return joined.mapInArrow(cut, f"{names}, kept binary, n_bytes long, n_removed long, n_spans long")
