"""Queries over the stored profile table and its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail import storage
from paytrail.functions.profiles import HISTORY_TYPE, profile_json
from paytrail.functions.timestamps import from_message_text, to_message_text
from paytrail.operators import messages as M
from paytrail.operators import table as TB
from paytrail.sources.tables import read_table
from paytrail.sources.topics import each_record_once, record_bodies

AS_OF_BATCH = 11


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_versions")


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> TB.ProfileTable:
    """A writable profile table in a fresh work folder on top of the stored versions."""
    return TB.ProfileTable(spark, storage.new_work_dir(spark, name), stored=_versions(spark, tables_dir))


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of each profile identity (profileType, accountNumber)."""
    return TB.current_versions(_versions(spark, tables_dir))


def profiles_as_of_batch(spark: SparkSession, tables_dir: str, batch: int = AS_OF_BATCH) -> DataFrame:
    """The table's visible content as it stood after load ``batch``."""
    return TB.current_versions(_versions(spark, tables_dir), as_of_batch=batch)


def profile_changes_since_batch(spark: SparkSession, tables_dir: str, batch: int = AS_OF_BATCH) -> DataFrame:
    """Identities whose visible profile changed after load ``batch``, with old and new lengths."""
    return TB.changes_since(_versions(spark, tables_dir), batch)


def current_profile_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table flattened to one row per history entry with its position."""
    return TB.history_entries(current_profiles(spark, tables_dir))


def stale_profile_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities whose visible history is shorter than a version stored earlier."""
    return TB.stale_overwrites(_versions(spark, tables_dir))


def compact_profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored table with its current versions only and read every stored row back."""
    uri = storage.new_work_dir(spark, "compacted-profiles")
    TB.write_compacted(_versions(spark, tables_dir), uri)
    rows = spark.read.schema(TB.STORED_VERSION).parquet(uri).withColumn("profileType", F.col("key.profileType"))
    return TB.versions_view(rows).drop("arrival")


def arrived_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile topic as one batch: latest arrival per identity, bad messages as the sentinel."""
    bodies = record_bodies(read_table(spark, tables_dir, "profile_messages"), dedupe=False)
    rows = M.profiles_or_sentinels(each_record_once(M.without_replaced_profiles(bodies)), keep=["append_ts"])
    return TB.precombine(rows, F.struct(*M.ARRIVAL)).withColumn("seq", F.col("topic_offset"))


def upsert_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the profile topic as one batch on top of the stored table; the table after it."""
    table = stored_table(spark, tables_dir, "upserted-profiles")
    table.write_batch(arrived_profiles(spark, tables_dir), table.next_batch_id())
    return table.current().select("profileType", "accountNumber", "IFSC_Code", "value", "batch_id")


def write_partitioned(current: DataFrame, uri: str) -> None:
    """Write profiles to any Hadoop URI, one folder per profileType; credentials come from
    the Hadoop configuration of the session.

    The type also stands inside the rows, since a folder name cannot tell an empty type from null.
    """
    rows = current.select("profileType", F.col("profileType").alias("storedType"), "accountNumber", "IFSC_Code", "value")
    rows.write.partitionBy("profileType").parquet(uri)


def read_partitioned(spark: SparkSession, uri: str, profile_type: str | None = None) -> DataFrame:
    kind = f"profileType string, storedType string, accountNumber string, IFSC_Code string, value {HISTORY_TYPE}"
    df = spark.read.schema(kind).parquet(uri)
    if profile_type:
        df = df.where(F.col("profileType") == F.lit(profile_type))
    elif profile_type is not None:
        df = df.where(F.col("storedType") == "")
    return df.select(F.col("storedType").alias("profileType"), "accountNumber", "IFSC_Code", "value")


def partitioned_profile_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current profiles partitioned by profileType and read them back."""
    uri = storage.new_work_dir(spark, "current-profiles")
    write_partitioned(current_profiles(spark, tables_dir), uri)
    return read_partitioned(spark, uri)


def serialize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version encoded as the JSON body the profile topic carries."""
    v = _versions(spark, tables_dir)
    return v.select("batch_id", "seq", "profileType", profile_json(F.col("key"), F.col("value")).alias("profile_json"))


def zoned_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history entry's time as Kolkata wall-clock text, and that text read back."""
    v = _versions(spark, tables_dir)
    e = v.select("batch_id", "seq", F.posexplode("value").alias("_p", "_e"))
    text = to_message_text(F.col("_e.txnInitTimestamp"))
    return e.select(
        "batch_id", "seq", (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_e.txnInitTimestamp").alias("txnInitTimestamp"),
        text.alias("kolkata_text"), from_message_text(text).alias("parsed_back"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# each query returns. Tests compare the Spark plans with these.

def _latest_versions_sql(where: str = "TRUE") -> str:
    return f"""
SELECT profileType, accountNumber, IFSC_Code, value, batch_id, seq FROM (
  SELECT profileType, key.accountNumber AS accountNumber, key.IFSC_Code AS IFSC_Code, value, batch_id, seq,
         row_number() OVER (PARTITION BY profileType, key.accountNumber ORDER BY batch_id DESC, seq DESC) AS rn
  FROM profile_versions WHERE {where})
WHERE rn = 1
"""


CURRENT_PROFILES_SQL = _latest_versions_sql()
PROFILES_AS_OF_BATCH_SQL = _latest_versions_sql(f"batch_id <= {AS_OF_BATCH}")
COMPACTED_PROFILES_SQL = CURRENT_PROFILES_SQL
PARTITIONED_PROFILES_SQL = f"SELECT profileType, accountNumber, IFSC_Code, value FROM ({CURRENT_PROFILES_SQL})"

PROFILE_CHANGES_SQL = f"""
WITH cur AS ({_latest_versions_sql()}),
prev AS ({_latest_versions_sql(f"batch_id <= {AS_OF_BATCH}")}),
mx AS (SELECT profileType, key.accountNumber AS accountNumber, max(batch_id) AS mb FROM profile_versions GROUP BY ALL)
SELECT cur.profileType, cur.accountNumber, cur.IFSC_Code, cur.batch_id, len(cur.value)::INT AS new_length,
       len(prev.value)::INT AS previous_length, cur.value
FROM cur
JOIN mx ON mx.profileType IS NOT DISTINCT FROM cur.profileType AND mx.accountNumber IS NOT DISTINCT FROM cur.accountNumber
LEFT JOIN prev ON prev.profileType IS NOT DISTINCT FROM cur.profileType
              AND prev.accountNumber IS NOT DISTINCT FROM cur.accountNumber
WHERE mx.mb > {AS_OF_BATCH}
"""

CURRENT_PROFILE_ENTRIES_SQL = f"""
SELECT profileType, accountNumber, i::INT AS position, IFSC_Code, value[i].settlementAmount AS settlementAmount,
       value[i].txnId AS txnId, value[i].txnInitTimestamp AS txnInitTimestamp
FROM ({_latest_versions_sql()}) c, generate_series(1, len(c.value)) AS t(i)
"""

STALE_PROFILE_OVERWRITES_SQL = f"""
WITH v AS (SELECT profileType, key.accountNumber AS accountNumber, key.IFSC_Code AS IFSC_Code,
                  len(value) AS l, batch_id FROM profile_versions),
cur AS (SELECT profileType, accountNumber, IFSC_Code, len(value) AS l, batch_id FROM ({_latest_versions_sql()})),
agg AS (SELECT v.profileType, v.accountNumber, max(v.l) AS max_length,
               bool_or(v.IFSC_Code IS DISTINCT FROM cur.IFSC_Code) AS ifsc_changed
        FROM v JOIN cur ON v.profileType IS NOT DISTINCT FROM cur.profileType
                       AND v.accountNumber IS NOT DISTINCT FROM cur.accountNumber
        GROUP BY ALL),
mb AS (SELECT v.profileType, v.accountNumber, min(v.batch_id) AS max_batch_id FROM v JOIN agg
       ON v.profileType IS NOT DISTINCT FROM agg.profileType AND v.accountNumber IS NOT DISTINCT FROM agg.accountNumber
       WHERE v.l = agg.max_length GROUP BY ALL)
SELECT cur.profileType, cur.accountNumber, cur.l::INT AS current_length, agg.max_length::INT AS max_length,
       cur.batch_id AS current_batch_id, mb.max_batch_id, agg.ifsc_changed
FROM cur JOIN agg ON agg.profileType IS NOT DISTINCT FROM cur.profileType AND agg.accountNumber IS NOT DISTINCT FROM cur.accountNumber
JOIN mb ON mb.profileType IS NOT DISTINCT FROM cur.profileType AND mb.accountNumber IS NOT DISTINCT FROM cur.accountNumber
WHERE cur.l < agg.max_length
"""

ZONED_TIMESTAMPS_SQL = """
SELECT batch_id, seq, i::INT AS position, value[i].txnInitTimestamp AS txnInitTimestamp,
       strftime(timezone('Asia/Kolkata', value[i].txnInitTimestamp), '%Y-%m-%d %H:%M:%S.%g') AS kolkata_text,
       date_trunc('millisecond', value[i].txnInitTimestamp) AS parsed_back
FROM profile_versions, generate_series(1, len(value)) AS t(i)
"""
