import os
import tempfile

import pytest

from paytrail.plans import streams
from paytrail.sources.replay import read_json_lines, replay_records
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bounded_replay_source_matches_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(streams.bounded_replay_source(spark, tables), tables, streams.BOUNDED_REPLAY_SOURCE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_backfill_matches_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(streams.archive_backfill_job(spark, tables), tables, streams.ARCHIVE_BACKFILL_JOB_SQL)


def test_json_lines_files_are_read_in_order(spark):
    folder = tempfile.mkdtemp(prefix="paytrail-backfill-")
    # Made-up backfill files: a byte-order mark, Windows line ends, blank lines.
    files = {
        "b.jsonl": "﻿{\"txnId\":\"b1\"}\r\n\r\n  \n{\"txnId\":\"b2\"}\n",
        "a.jsonl": "{\"txnId\":\"a1\"}\n{\"txnId\":\"a2\"}",
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    rows = replay_records(read_json_lines(spark, folder)).orderBy("replay_order").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.replay_order, r.record_text) for r in rows] == [
        ("a.jsonl", 1, 1, '{"txnId":"a1"}'),
        ("a.jsonl", 2, 2, '{"txnId":"a2"}'),
        ("b.jsonl", 1, 3, '{"txnId":"b1"}'),
        ("b.jsonl", 4, 4, '{"txnId":"b2"}'),
    ]


def test_rank_with_split_files_matches(spark):
    # Made-up lines: files split into line ranges must rank like the plain plan.
    lines = spark.createDataFrame([(f"f{i}", j, "{}" if j % 5 else " ") for i in range(3) for j in range(1, 41)],
                                  "file_name string, line_no long, line string")
    plain = replay_records(lines).collect()
    split = replay_records(lines, hot_rows=7).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))
    assert sorted(r.replay_order for r in plain) == list(range(1, len(plain) + 1))
