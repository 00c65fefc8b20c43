"""Queries that load the profile table from new transactions or from a backlog of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail import storage
from paytrail.functions.timestamps import local_date
from paytrail.operators import loads as L
from paytrail.operators import messages as M
from paytrail.operators.entries import payer_entries
from paytrail.operators.ordered import null_safe_join
from paytrail.operators.table import IDENTITY, lengths_since, precombine
from paytrail.plans.table import CURRENT_PROFILES_SQL, stored_table
from paytrail.sources.tables import read_table
from paytrail.sources.topics import record_bodies


def incremental_profile_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profiles extended by newly arrived transactions in one load.

    Transactions without a payer account number are set aside in a quarantine folder.
    """
    table = stored_table(spark, tables_dir, "extended-profiles")
    arrivals = read_table(spark, tables_dir, "txn_arrivals")
    missing = F.coalesce(F.col("payer_account_number"), F.lit("")) == ""
    arrivals.where(missing).write.parquet(storage.new_work_dir(spark, "arrivals-quarantine"))
    batch = table.next_batch_id()
    L.append_entries(table, payer_entries(arrivals.where(~missing)), batch)
    added = F.col("new_length") - F.coalesce("previous_length", F.lit(0))
    return lengths_since(table.versions(), batch - 1).select(
        *IDENTITY, "IFSC_Code", "value",
        F.when(F.col("batch_id") == batch, added).otherwise(0).alias("new_entries"), "batch_id")


def daily_profile_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile topic's backlog loaded day by day; every row these loads wrote.

    Messages are decoded once, into a folder per day that the loads then read.
    """
    table = stored_table(spark, tables_dir, "daily-profiles")
    bodies = record_bodies(read_table(spark, tables_dir, "profile_messages"))
    rows = M.profiles_or_sentinels(bodies, keep=["append_ts"]).withColumn("day", local_date(F.col("append_ts")))
    latest = precombine(rows, F.struct(*M.ARRIVAL), ["day", *IDENTITY]).withColumn("seq", F.col("topic_offset"))
    staged = storage.new_work_dir(spark, "profiles-by-day")
    latest.repartitionByRange("day", *IDENTITY).write.partitionBy("day").parquet(staged)
    L.load_days(table, spark.read.schema(latest.schema).parquet(staged))
    versions = table.versions().select("batch_id", "day", "profileType", "key.accountNumber", "key.IFSC_Code", "value")
    first = versions.groupBy(*IDENTITY).agg(F.min("batch_id").alias("_first"))
    return null_safe_join(versions.where("day is not null"), first, IDENTITY).select(
        "batch_id", "day", *IDENTITY, "IFSC_Code", "value", (F.col("batch_id") == F.col("_first")).alias("is_new"))


# Reference SQL (DuckDB dialect) for the load of new transactions.
INCREMENTAL_PROFILE_UPDATE_SQL = f"""
WITH stored AS ({CURRENT_PROFILES_SQL}),
fresh AS (
  SELECT 'Payer' AS profileType, payer_account_number AS accountNumber, arg_max({{'i': payer_ifsc_code}}, seq).i AS ifsc,
         list({{'settlementAmount': payer_settlement_amount, 'txnId': txnId, 'txnInitTimestamp': txnInitTimestamp}}
              ORDER BY seq) AS entries
  FROM txn_arrivals WHERE payer_account_number <> '' GROUP BY payer_account_number)
SELECT coalesce(f.profileType, s.profileType) AS profileType, coalesce(f.accountNumber, s.accountNumber) AS accountNumber,
       CASE WHEN f.entries IS NULL THEN s.IFSC_Code ELSE f.ifsc END AS IFSC_Code,
       list_concat(coalesce(s.value, []), coalesce(f.entries, [])) AS value,
       coalesce(len(f.entries), 0)::INT AS new_entries,
       CASE WHEN f.entries IS NULL THEN s.batch_id
            ELSE (SELECT coalesce(max(batch_id) + 1, 0) FROM profile_versions) END AS batch_id
FROM stored s FULL JOIN fresh f ON f.profileType = s.profileType AND f.accountNumber = s.accountNumber
"""
