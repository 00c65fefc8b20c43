"""Rates, quarantines and filters over the topics, compared with the plain decoder."""

import collections
import datetime
import os

import pytest

from paytrail.operators import messages as M
from paytrail.plans import streams
from paytrail.sources.topics import record_bodies
from tests.plain_decoder import decode_transaction

KOLKATA = datetime.timedelta(hours=5, minutes=30)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _records(spark, tables, topic):
    """Each record once: position, arrival in UTC, raw body and its text."""
    df = spark.read.parquet(f"{tables}/{topic}.parquet").dropDuplicates(["topic_partition", "topic_offset"])
    rows = df.selectExpr("topic_partition", "topic_offset", "unix_micros(append_ts)", "value").collect()
    return [(p, o, us, v and bytes(v), None if v is None else bytes(v).decode("utf-8", "replace")) for p, o, us, v in rows]


def _day(micros):
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=micros) + KOLKATA).date()


def test_replayed_profiles_name_the_line_that_fired_them(spark, tables):
    lines = {(r.file_name, r.line_no): r for r in streams.bounded_replay_source(spark, tables).collect()}
    histories, want = collections.defaultdict(list), {}
    for place, line in sorted(lines.items(), key=lambda item: item[1].replay_order):
        txn = decode_transaction(line.record_text)
        if txn:
            history = histories[txn["payer_account_number"], txn["payer_ifsc_code"]]
            history.append(txn["txnId"])
            if len(history) % 2 == 0:
                want[place] = list(history)
    rows = streams.replay_backfill_job(spark, tables).collect()
    assert {(r.file_name, r.line_no): [e.txnId for e in r.value] for r in rows} == want and len(rows) == len(want)


def _bodies(spark, texts):
    """Made-up message bodies as topic records."""
    rows = [(0, n, datetime.datetime(2024, 1, 1), None, bytearray(t.encode())) for n, t in enumerate(texts)]
    return record_bodies(spark.createDataFrame(
        rows, "topic_partition int, topic_offset long, append_ts timestamp, msg_key binary, value binary"))


def test_strict_parser_returns_clean_messages(spark):
    rows = M.strict_transactions(_bodies(spark, ['{"txnId":"t1","payer_settlement_amount":5}', "{}"])).collect()
    assert [(r.txnId, r.payer_settlement_amount) for r in sorted(rows, key=lambda r: r.topic_offset)] == [("t1", 5.0), (None, 0.0)]
