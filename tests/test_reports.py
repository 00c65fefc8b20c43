"""Reports and loads compared with a plain computation over the same tables."""

import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

from paytrail import storage
from paytrail.operators import loads as L
from paytrail.operators import reports as R
from paytrail.operators.entries import payer_entries
from paytrail.operators.table import ProfileTable
from paytrail.plans import loads, reports, streams, table
from tests.oracle import assert_matches_sql, duckdb_rows, spark_rows
from tests.plain_decoder import decode_profile

KOLKATA = datetime.timedelta(hours=5, minutes=30)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _micros(df, name):
    return df.withColumn(name, F.unix_micros(name))


def _rounded(rows):
    return collections.Counter(tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows.elements())


@pytest.mark.parametrize("query,sql", [
    (reports.account_history_summary, reports.ACCOUNT_HISTORY_SUMMARY_SQL),
    (reports.loader_batch_report, reports.LOADER_BATCH_REPORT_SQL),
    (loads.incremental_profile_update, loads.INCREMENTAL_PROFILE_UPDATE_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


def test_daily_settlement_matches_reference_sql(spark, tables):
    got = reports.merchant_daily_settlement(spark, tables)
    want = duckdb_rows(tables, reports.MERCHANT_DAILY_SETTLEMENT_SQL, got.columns)
    assert _rounded(spark_rows(got, got.columns)) == _rounded(want)


def _firings(spark, tables):
    """Per firing: its key and length, arrival in microseconds, and the history so far."""
    rows = _micros(_micros(spark.read.parquet(f"{tables}/txn_arrivals.parquet"), "append_ts"), "txnInitTimestamp")
    histories, fired = collections.defaultdict(list), {}
    for r in sorted(rows.collect(), key=lambda r: r.seq):
        ms = None if r.txnInitTimestamp is None else r.txnInitTimestamp // 1000
        history = histories[r.payer_account_number, r.payer_ifsc_code]
        history.append((r.payer_settlement_amount, r.txnId, ms))
        if len(history) % 2 == 0:
            fired[r.payer_account_number, r.payer_ifsc_code, len(history)] = r.append_ts, list(history)
    return fired


def _publications(spark, tables):
    """Per published payer key and length: arrival in microseconds and history of each message."""
    found = collections.defaultdict(list)
    records = _micros(spark.read.parquet(f"{tables}/profile_messages.parquet"), "append_ts")
    for r in records.dropDuplicates(["topic_partition", "topic_offset"]).collect():
        parsed = decode_profile(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if parsed and parsed[0][2] == "Payer":
            entries = [(a, t, None if us is None else us // 1000) for a, t, us in parsed[1]]
            found[parsed[0][0], parsed[0][1], len(entries)].append((r.append_ts, entries))
    return found


def test_topic_reconciliation_matches_a_plain_comparison(spark, tables):
    fired, published = _firings(spark, tables), _publications(spark, tables)
    want = {}
    for triple in fired.keys() | published.keys():
        bodies = [entries for _, entries in published.get(triple, [])]
        if not bodies:
            want[triple] = "missing", 0
        elif triple not in fired:
            want[triple] = "unexpected", len(bodies)
        elif any(body != fired[triple][1] for body in bodies):
            want[triple] = "different", len(bodies)
        elif len(bodies) > 1:
            want[triple] = "resent", len(bodies)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.profile_topic_reconciliation(spark, tables).collect()}
    assert got == want and want


def test_topic_lag_matches_a_plain_computation(spark, tables):
    fired, published = _firings(spark, tables), _publications(spark, tables)
    days = collections.defaultdict(list)
    for triple, (at, _) in fired.items():
        day = (datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=at) + KOLKATA).date()
        first = min((m[0] for m in published.get(triple, [])), default=None)
        days[day].append(None if first is None else int((first - at) / 1000))
    got = {r.day: r for r in reports.profile_topic_lag(spark, tables).collect()}
    assert got.keys() == days.keys()
    for day, delays in days.items():
        known, row = sorted(d for d in delays if d is not None), got[day]
        assert (row.fired, row.published) == (len(delays), len(known))
        if known:
            assert row.avg_delay_ms == pytest.approx(sum(known) / len(known))
            assert (row.p95_delay_ms, row.max_delay_ms) == (known[-(-len(known) * 95 // 100) - 1], known[-1])
        else:
            assert (row.avg_delay_ms, row.p95_delay_ms, row.max_delay_ms) == (None, None, None)


def test_reports_do_not_depend_on_splitting_hot_keys(spark, sf01):
    arrivals = spark.read.parquet(f"{sf01}/txn_arrivals.parquet")
    published = reports._published_payers(spark, sf01)
    whole = R.publication_faults(payer_entries(arrivals), published)
    split = R.publication_faults(payer_entries(arrivals), published, hot_rows=3)
    assert spark_rows(whole, whole.columns) == spark_rows(split, whole.columns)


def test_daily_loads_end_in_the_table_of_one_load(spark, tables):
    rows = loads.daily_profile_loads(spark, tables).collect()
    stored = spark.read.parquet(f"{tables}/profile_versions.parquet")
    known = {(r.profileType, r.accountNumber): ((r.IFSC_Code, r.value), False)
             for r in table.current_profiles(spark, tables).collect()}
    first = stored.agg(F.max("batch_id")).first()[0] + 1
    assert sorted({r.batch_id for r in rows}) == list(range(first, first + len({r.day for r in rows})))
    for r in sorted(rows, key=lambda r: r.batch_id):
        assert r.is_new == ((r.profileType, r.accountNumber) not in known)
        known[r.profileType, r.accountNumber] = (r.IFSC_Code, r.value), True
    after = {(r.profileType, r.accountNumber): (r.IFSC_Code, r.value) for r in table.upsert_profiles(spark, tables).collect()}
    assert {k: v[0] for k, v in known.items()} == after


def _profiles(spark, rows):
    """Made-up profiles: (day, account, transaction id)."""
    data = [(datetime.date(2024, 1, d), a, "X", "Payer", [(1.0, t, None)], n) for n, (d, a, t) in enumerate(rows)]
    return spark.createDataFrame(data, "day date, accountNumber string, IFSC_Code string, profileType string, "
                                 "value array<struct<settlementAmount:double,txnId:string,txnInitTimestamp:timestamp>>, seq long")


def test_a_repeated_day_adds_nothing_and_later_days_follow(spark):
    made = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    L.load_days(made, _profiles(spark, [(1, "A", "1"), (2, "A", "2")]))
    L.load_days(made, _profiles(spark, [(2, "A", "changed"), (3, "B", "3")]))
    assert [(r.batch_id, r.day.day) for r in made.versions().orderBy("batch_id").collect()] == [(0, 1), (1, 2), (2, 3)]
    assert {r.accountNumber: r.value[0].txnId for r in made.current().collect()} == {"A": "2", "B": "3"}


def test_a_repeated_append_adds_nothing(spark, sf001):
    made = table.stored_table(spark, sf001, "append-test")
    arrivals = spark.read.parquet(f"{sf001}/txn_arrivals.parquet").where("payer_account_number <> ''")
    batch = made.next_batch_id()
    assert L.append_entries(made, payer_entries(arrivals), batch)
    before = spark_rows(made.current(), ["accountNumber", "value"])
    assert not L.append_entries(made, payer_entries(arrivals), batch)
    assert spark_rows(made.current(), ["accountNumber", "value"]) == before


def test_enrichment_adds_the_payers_past(spark, tables):
    past = {r.accountNumber: [tuple(e) for e in r.value]
            for r in table.current_profiles(spark, tables).where("profileType = 'Payer'").collect()}
    got = {r.seq: r for r in streams.transaction_profile_enrichment(spark, tables).collect()}
    arrivals = spark.read.parquet(f"{tables}/txn_arrivals.parquet").collect()
    assert len(got) == len(arrivals)
    for txn in arrivals:
        row, history = got[txn.seq], past.get(txn.payer_account_number) if txn.payer_account_number is not None else None
        amounts = [e[0] for e in history or [] if e[0] is not None]
        times = [e[2] for e in history or [] if e[2] is not None]
        assert (row.payer_account_number, row.txnId) == (txn.payer_account_number, txn.txnId)
        assert (row.has_profile, row.past_count) == (history is not None, len(history or []))
        assert (row.past_max, row.past_last_ts) == (max(amounts, default=None), max(times, default=None))
        assert row.past_mean == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)


def test_published_messages_keep_one_partition_and_order_per_account(spark, sf01):
    rows = streams.profile_stream_sink(spark, sf01).select(
        "msg_key", "topic_partition", "topic_offset", F.from_json(F.col("value").cast("string"),
        "value array<struct<txnId:string>>")["value"]["txnId"].alias("ids")).collect()
    assert len({(r.topic_partition, r.topic_offset) for r in rows}) == len(rows) > 0
    accounts = collections.defaultdict(list)
    for r in rows:
        accounts[bytes(r.msg_key)].append(r)
    assert all(len({r.topic_partition for r in messages}) == 1 for messages in accounts.values())
    fired = spark.read.parquet(f"{sf01}/txn_archive.parquet").select("seq", "txnId").collect()
    names = {r.seq: r.txnId for r in fired}
    assert all(r.ids[-1] == names[r.topic_offset] for r in rows)
