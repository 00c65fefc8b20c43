import os

import pytest
from pyspark.sql import functions as F

from paytrail.operators import history as H
from paytrail.operators.entries import payer_entries
from paytrail.plans import histories as P
from tests.oracle import assert_matches_sql

CASES = [
    ("payer_entries", P.PAYER_ENTRIES_SQL),
    ("role_entries", P.PAYEE_ENTRIES_SQL),
    ("both_role_entries", P.BOTH_ROLE_ENTRIES_SQL),
    ("collect_history", P.COLLECT_HISTORY_SQL),
    ("assemble_profile", P.ASSEMBLE_PROFILE_SQL),
    ("merge_histories", P.MERGE_HISTORIES_SQL),
    ("count_trigger_profiles", P.COUNT_TRIGGER_PROFILES_SQL),
    ("latest_trigger_profile", P.LATEST_TRIGGER_PROFILE_SQL),
    ("pending_entries", P.PENDING_ENTRIES_SQL),
    ("payee_latest_profiles", P.PAYEE_LATEST_PROFILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(getattr(P, name)(spark, tables), tables, sql)


def _txns(spark, rows):
    """Made-up transactions: (seq, payer account, payer ifsc, amount, txnId)."""
    return spark.createDataFrame(
        [(s, "PAYEE", "SHOP0000001", a, acct, ifsc, a, t, None) for s, acct, ifsc, a, t in rows],
        "seq long, payee_account_number string, payee_ifsc_code string, payee_settlement_amount double, "
        "payer_account_number string, payer_ifsc_code string, payer_settlement_amount double, txnId string, "
        "txnInitTimestamp timestamp",
    )


def _emitted(df):
    rows = [(r.accountNumber, r.history_length, tuple(e.txnId for e in r.value)) for r in df.collect()]
    return sorted(rows, key=repr)


def test_trigger_cases(spark):
    # Interleaved keys, an odd remainder, a key below the threshold and a null account.
    rows = [(1, "A", "X", 1.0, "a1"), (2, "B", "X", 2.0, "b2"), (3, "A", "X", 3.0, "a3"),
            (4, "B", "X", 4.0, "b4"), (5, "A", "X", 5.0, "a5"), (6, "C", "X", 6.0, "c6"),
            (7, None, "X", 7.0, "n7"), (8, None, "X", 8.0, "n8")]
    out = H.count_trigger_profiles(payer_entries(_txns(spark, rows)))
    assert _emitted(out) == sorted([("A", 2, ("a1", "a3")), ("B", 2, ("b2", "b4")), (None, 2, ("n7", "n8"))], key=repr)
    pend = H.pending_entries(payer_entries(_txns(spark, rows))).collect()
    assert sorted((r.accountNumber, r.pending_count, r.total_count) for r in pend) == [("A", 1, 3), ("C", 1, 1)]


def test_shuffled_arrival_and_repeated_ids(spark):
    # Rows arrive out of seq order; a repeated txnId still counts.
    rows = [(4, "A", "X", 4.0, "t"), (1, "A", "X", 1.0, "t"), (3, "A", "X", 3.0, "c"), (2, "A", "X", 2.0, "b")]
    out = H.count_trigger_profiles(payer_entries(_txns(spark, rows)).repartition(3), 2)
    assert _emitted(out) == [("A", 2, ("t", "b")), ("A", 4, ("t", "b", "c", "t"))]


def test_every_three(spark):
    rows = [(i, "A", "X", float(i), f"t{i}") for i in range(1, 8)]
    out = H.count_trigger_profiles(payer_entries(_txns(spark, rows)), 3)
    assert [r[1] for r in _emitted(out)] == [3, 6]


def test_hot_key_split_gives_same_result(spark, sf01):
    entries = payer_entries(spark.read.parquet(f"{sf01}/txn_archive.parquet"))
    plain = H.count_trigger_profiles(entries)
    split = H.count_trigger_profiles(entries, hot_rows=7, copies_per_task=50)
    cols = plain.columns
    assert plain.exceptAll(split.select(cols)).count() == 0
    assert split.select(cols).exceptAll(plain).count() == 0
    hist = H.collect_history(entries)
    hist_split = H.collect_history(entries, hot_rows=5)
    assert hist.exceptAll(hist_split).count() == 0 and hist_split.count() == hist.count()


def test_no_python_in_batch_plan(spark, sf01):
    plan = P.count_trigger_profiles(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_split_keys_with_clustered_order_values(spark):
    from paytrail.operators.ordered import positions, split_hot_keys
    # Made-up rows: key A has two far-apart clumps of order values, key B is small, key C is null.
    rows = [("A", i) for i in range(1, 301)] + [("A", 10**12 + i) for i in range(40)] + \
           [("B", i) for i in range(5)] + [(None, i) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "k string, seq long")
    plain = {(r.k, r.seq): r.position for r in positions(df, ["k"], "seq").collect()}
    split = {(r.k, r.seq): r.position for r in positions(df, ["k"], "seq", hot_rows=20).collect()}
    assert plain == split
    tagged = split_hot_keys(df, ["k"], "seq", hot_rows=20).rows
    sizes = [r["count"] for r in tagged.where("k = 'A'").groupBy("_bucket").count().collect()]
    assert max(sizes) <= 60
