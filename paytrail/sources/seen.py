"""Dropping repeated records from a topic stream.

A record may be landed again at any later time, so the stream must know all positions that it has seen.
They are kept as ranges of offsets, one small row of state per ``BLOCK`` offsets of a topic partition. A
block without gaps is a single range, whatever the number of its records.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_BITS = 16
BLOCK = 1 << BLOCK_BITS


def unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first record of each offset of one block that no earlier micro-batch held."""
    seen = np.zeros(BLOCK, dtype=bool)
    if state.exists:
        for start, end in zip(*state.get):
            seen[start:end] = True
    for frame in frames:
        offsets = frame["topic_offset"].to_numpy() % BLOCK
        fresh = ~seen[offsets] & ~pd.Series(offsets).duplicated().to_numpy()
        seen[offsets] = True
        yield frame[fresh].drop(columns="_block")
    edges = np.diff(seen.astype(np.int8), prepend=0, append=0)
    state.update((np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))


def first_of_each_position(records: DataFrame) -> DataFrame:
    """A stream of topic records with one row for each (topic_partition, topic_offset)."""
    # Ship the function's code with the query, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = records.columns
    # Whole numbers pass through pandas unchanged, whatever the session's time zone.
    plain = records.withColumn("append_ts", F.unix_micros("append_ts"))
    kept = plain.withColumn("_block", F.shiftright("topic_offset", BLOCK_BITS)).groupBy("topic_partition", "_block").applyInPandasWithState(
        unseen, plain.schema, "starts array<int>, ends array<int>", "append", GroupStateTimeout.NoTimeout)
    return kept.withColumn("append_ts", F.timestamp_micros("append_ts")).select(names)
