"""Reports for those who run the jobs and those who read the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators import messages as M
from paytrail.operators import reports as R
from paytrail.operators.entries import payer_entries
from paytrail.plans.table import CURRENT_PROFILES_SQL
from paytrail.schemas import PAYER
from paytrail.sources.tables import read_table
from paytrail.sources.topics import record_bodies


def _published_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    bodies = record_bodies(read_table(spark, tables_dir, "profile_messages"))
    return M.parsed_profiles(bodies, keep=["append_ts"]).where(F.col("profileType") == PAYER)


def profile_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer profiles that the topic lacks, holds without cause, altered or more than once."""
    entries = payer_entries(read_table(spark, tables_dir, "txn_arrivals"))
    faults = R.publication_faults(entries, _published_payers(spark, tables_dir))
    return faults.select("accountNumber", "IFSC_Code", "history_length", "status", "message_count")


def profile_topic_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the delay from a transaction's arrival to the publication of the profile it fired."""
    entries = payer_entries(read_table(spark, tables_dir, "txn_arrivals"), carry=["seq", "append_ts"])
    published = _published_payers(spark, tables_dir).withColumn("history_length", F.size("value"))
    return R.publication_lag(entries, published)


def account_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current profile, its number of transactions, their first and last time and total amount."""
    return R.history_summaries(read_table(spark, tables_dir, "profile_versions")).select(
        "profileType", "accountNumber", "IFSC_Code", "txn_count", "first_txn_ts", "last_txn_ts", "total_amount")


def loader_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table load, identities inserted, replaced and left, and the sentinels."""
    return R.load_report(read_table(spark, tables_dir, "profile_versions"))


def merchant_daily_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payee and day, what payers paid, what the payee received and where the two differ."""
    return R.daily_settlement(read_table(spark, tables_dir, "txn_archive"))


# Reference SQL (DuckDB dialect) stating what each report returns.

ACCOUNT_HISTORY_SUMMARY_SQL = f"""
SELECT profileType, accountNumber, IFSC_Code, len(value)::INT AS txn_count,
       list_min([e.txnInitTimestamp FOR e IN value]) AS first_txn_ts,
       list_max([e.txnInitTimestamp FOR e IN value]) AS last_txn_ts,
       coalesce(list_sum([e.settlementAmount FOR e IN value]), 0.0) AS total_amount
FROM ({CURRENT_PROFILES_SQL})
"""

LOADER_BATCH_REPORT_SQL = """
WITH v AS (SELECT batch_id, profileType AS t, key.accountNumber AS a,
                  coalesce(profileType = 'error' AND key.accountNumber = 'error' AND key.IFSC_Code = 'error'
                           AND len(value) = 0, false) AS bad
           FROM profile_versions),
ids AS (SELECT t, a, min(batch_id) AS first FROM v GROUP BY t, a),
loads AS (SELECT batch_id, count(*) FILTER (bad) AS sentinels FROM v GROUP BY batch_id),
held AS (SELECT DISTINCT batch_id, t, a FROM v)
SELECT l.batch_id,
       (SELECT count(*) FROM ids WHERE first = l.batch_id) AS inserted,
       (SELECT count(*) FROM held WHERE batch_id = l.batch_id)
         - (SELECT count(*) FROM ids WHERE first = l.batch_id) AS replaced,
       (SELECT count(*) FROM ids WHERE first <= l.batch_id)
         - (SELECT count(*) FROM held WHERE batch_id = l.batch_id) AS left_unchanged,
       l.sentinels
FROM loads l
"""

MERCHANT_DAILY_SETTLEMENT_SQL = """
SELECT payee_account_number, payee_ifsc_code, timezone('Asia/Kolkata', txnInitTimestamp)::DATE AS day,
       count(*) AS txn_count, sum(payer_settlement_amount) AS paid, sum(payee_settlement_amount) AS received,
       count(*) FILTER (payer_settlement_amount <> payee_settlement_amount) AS differing
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM txn_archive)
GROUP BY ALL
"""
