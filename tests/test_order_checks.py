"""Checks that compare each row with the one before it, also for keys that are split over tasks."""

import os

import pytest

from paytrail.operators import checks as C
from paytrail.operators import messages as M
from paytrail.operators.entries import payer_entries
from paytrail.sources.topics import record_bodies
from tests.oracle import spark_rows


def test_split_keys_give_the_same_rows(spark, sf01):
    entries = payer_entries(spark.read.parquet(f"{sf01}/txn_archive.parquet"))
    whole = C.out_of_order(entries)
    assert spark_rows(whole, whole.columns) == spark_rows(C.out_of_order(entries, hot_rows=3), whole.columns) != {}
    profiles = M.parsed_profiles(record_bodies(spark.read.parquet(f"{sf01}/profile_messages.parquet")), keep=["append_ts"])
    whole = C.broken_prefixes(profiles, M.ARRIVAL)
    assert spark_rows(whole, whole.columns) == spark_rows(C.broken_prefixes(profiles, M.ARRIVAL, hot_rows=3), whole.columns) != {}
