"""The count trigger on a stream: per-key history state that never expires.

Keys are dealt over ``BUCKETS`` groups, and a group's keys are worked on together, as a call for every single key
costs more than its entries. State still belongs to a key: its history, in pieces, see :class:`GrowingLists`.
What a micro-batch reads and writes depends on the keys that it brings and not on the others of their groups.
Within a micro-batch a key's new rows are taken in arrival order; each firing is noted, and the history up to the
last one is emitted once. Spark then cuts one profile per firing from it, so the quadratic output is built
JVM-side. No watermark and no timeout: nothing is late and nothing is dropped, so state grows with the number of
keys and their history lengths. It needs the RocksDB state store, see :func:`start_with_lists`.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from paytrail.schemas import DEFAULT_EVERY_N

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEY = ["accountNumber", "IFSC_Code", "profileType"]
ARRIVAL = ["arrival_us", "topic_partition", "topic_offset"]

#: So many groups of keys. Each costs some milliseconds in a micro-batch that brings entries for it.
BUCKETS = 2048
#: Stands for a missing time, as whole numbers with nulls would lose digits in pandas.
NO_TIME = -(1 << 63)
#: So many keys' histories leave a group at a time.
KEYS_AT_ONCE = 256

# Per key and micro-batch: the firings of this batch and the history up to the last one.
_OUTPUT = ("accountNumber string, IFSC_Code string, profileType string, "
           "fire_n array<int>, fire_partition array<int>, fire_offset array<long>, fire_arrival_us array<long>, "
           "amounts array<double>, txn_ids array<string>, ts_us array<long>")


class GrowingLists:
    """Lists of equal length for each key of a group, kept in map state and only ever added to.

    They are stored in pieces, each packed as one value, since Spark converts lists in state item by item. A new piece takes in those before it that are not longer, so a key has few pieces,
    and an entry is written again only when its piece has at least doubled.
    """

    def __init__(self, handle: StatefulProcessorHandle, key: str, lists: str) -> None:
        self._width = len(lists.split(", "))
        self._sizes = handle.getMapState("sizes", key, "sizes array<int>")
        self._pieces = handle.getMapState("pieces", f"{key}, start long", "lists binary")

    def any(self) -> bool:
        """Whether the group has any state; if not, all of its keys are new."""
        return self._sizes.exists()

    def sizes(self, key: tuple) -> list[int]:
        """The sizes of a key's pieces, oldest first."""
        found = self._sizes.getValue(key)
        return list(found[0]) if found else []

    def read(self, key: tuple, sizes: list[int], first: int = 0) -> list[list]:
        """A key's lists from its piece number ``first`` on."""
        lists = [[] for _ in range(self._width)]
        for n in range(first, len(sizes)):
            for whole, piece in zip(lists, pickle.loads(self._pieces.getValue((*key, sum(sizes[:n])))[0])):
                whole.extend(piece)
        return lists

    @staticmethod
    def kept(sizes: list[int], new: int) -> int:
        """How many pieces stay as they are when ``new`` items are added."""
        n = len(sizes)
        while n and sizes[n - 1] <= new:
            n -= 1
            new += sizes[n]
        return n

    def store(self, key: tuple, sizes: list[int], new: int, lists: list[list]) -> None:
        """Add the last ``new`` items of ``lists``, which go back to the pieces that are not :meth:`kept` at least."""
        n = self.kept(sizes, new)
        size = sum(sizes[n:]) + new
        piece = pickle.dumps([column[len(column) - size:] for column in lists], pickle.HIGHEST_PROTOCOL)
        self._pieces.updateValue((*key, sum(sizes[:n])), (piece,))
        for gone in range(n + 1, len(sizes)):
            self._pieces.removeKey((*key, sum(sizes[:gone])))
        self._sizes.updateValue(key, ([*sizes[:n], size],))


def in_arrival_order(frames: Iterator[pd.DataFrame], names: list[str]) -> Iterator[tuple]:
    """The rows of a group as plain values, missing ones as None."""
    batch = pd.concat(list(frames), ignore_index=True)
    order = np.lexsort([batch[name].to_numpy() for name in reversed(ARRIVAL)])
    columns = []
    for name in names:
        column = batch[name].to_numpy()[order]
        if column.dtype == object:
            column[pd.isna(column)] = None
        columns.append(column.tolist())
    return zip(*columns)


class CountTrigger(StatefulProcessor):
    """Appends a micro-batch's entries to the histories of a group of keys and reports their firings."""

    def __init__(self, every_n: int) -> None:
        self._every_n = every_n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._histories = GrowingLists(
            handle, "accountNumber string, IFSC_Code string, profileType string",
            "amounts array<double>, txn_ids array<string>, ts_us array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new, every_n, found = {}, self._every_n, []
        for *owner, amount, txn_id, ts, arrival, partition, offset in in_arrival_order(
                rows, [*KEY, "settlementAmount", "txnId", "ts_us", *ARRIVAL]):
            new.setdefault(tuple(owner), []).append((amount, txn_id, None if ts == NO_TIME else ts, partition, offset, arrival))
        known, names = self._histories.any(), [field.split()[0] for field in _OUTPUT.split(", ")]
        for owner, entries in new.items():
            sizes = self._histories.sizes(owner) if known else []
            seen = sum(sizes)
            fired = range((seen // every_n + 1) * every_n, seen + len(entries) + 1, every_n)
            lists = self._histories.read(owner, sizes, 0 if fired else self._histories.kept(sizes, len(entries)))
            *added, partitions, offsets, arrivals = map(list, zip(*entries))
            for column, values in zip(lists, added):
                column.extend(values)
            self._histories.store(owner, sizes, len(entries), lists)
            if fired:
                at = slice(fired[0] - seen - 1, None, every_n)
                found.append((*owner, list(fired), partitions[at], offsets[at], arrivals[at], *(column[:fired[-1]] for column in lists)))
            if len(found) == KEYS_AT_ONCE:
                yield pd.DataFrame(found, columns=names)
                found = []
        if found:
            yield pd.DataFrame(found, columns=names)

    def close(self) -> None:
        pass


def start_with_lists(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state has several parts, which only the RocksDB state store can hold. Other queries keep their store."""
    conf = writer._spark.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def fired_histories(entries: DataFrame, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """The keys that fired in each micro-batch of a stream of entries carrying their topic position.

    ``entries`` has the key fields, the entry fields, ``append_ts``, ``topic_partition`` and
    ``topic_offset``. Output: key fields, ``firings`` in order, each with its ``history_length`` and the firing
    record's position (``fire_partition``, ``fire_offset``, ``fire_append_ts``), and ``history`` up to the last one.
    """
    # Ship the state function's code with the query, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    prepared = entries.select(
        *KEY, "settlementAmount", "txnId",
        F.coalesce(F.unix_micros("txnInitTimestamp"), F.lit(NO_TIME)).alias("ts_us"),
        F.unix_micros("append_ts").alias("arrival_us"), "topic_partition", "topic_offset",
        F.pmod(F.hash(*KEY), F.lit(BUCKETS)).alias("bucket"))
    fired = prepared.groupBy("bucket").transformWithStateInPandas(CountTrigger(every_n), _OUTPUT, "Append", "None")
    history = F.arrays_zip(F.col("amounts").alias("a"), F.col("txn_ids").alias("t"), F.col("ts_us").alias("u"))
    firings = F.arrays_zip(F.col("fire_n").alias("n"), F.col("fire_partition").alias("p"), F.col("fire_offset").alias("o"),
                           F.col("fire_arrival_us").alias("u"))
    return fired.select(
        *KEY,
        F.transform(firings, lambda f: F.struct(
            F.timestamp_micros(f["u"]).alias("fire_append_ts"), f["p"].alias("fire_partition"), f["o"].alias("fire_offset"),
            f["n"].alias("history_length"))).alias("firings"),
        F.transform(history, lambda e: F.struct(
            e["a"].alias("settlementAmount"), e["t"].alias("txnId"), F.timestamp_micros(e["u"]).alias("txnInitTimestamp"))).alias("history"))


def count_trigger_stream(entries: DataFrame, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """Count-trigger profiles from a stream of entries, see :func:`fired_histories`.

    Output: key fields, ``history_length``, the firing record's position and ``value``, the history.
    """
    firings = fired_histories(entries, every_n).select(*KEY, "history", F.inline("firings"))
    return firings.select(*KEY, "history_length", "fire_partition", "fire_offset", "fire_append_ts",
                          F.slice("history", 1, F.col("history_length")).alias("value"))
