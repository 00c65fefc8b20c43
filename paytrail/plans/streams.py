"""Queries that run the streaming jobs (or their batch backfills) to completion.

Each call works in fresh folders under ``spark.checkpoint.dir``: the jobs read the landed
topics as streams from the earliest record, write through their sinks with checkpoints, and
the query returns what the sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail import storage
from paytrail.functions.transactions import REASON, decode_transactions, keep_rows
from paytrail.operators import history as H
from paytrail.operators.entries import payer_entries
from paytrail.operators.ordered import null_safe_join
from paytrail.operators.publish import as_messages, message_files
from paytrail.operators.reports import history_summaries
from paytrail.operators.table import ProfileTable, precombine
from paytrail.plans.table import stored_table
from paytrail.schemas import DEFAULT_EVERY_N, KEY_FIELDS, PAYER, TOPIC_RECORD
from paytrail.sources.replay import replay_records
from paytrail.sources.tables import read_table, stream_table
from paytrail.streaming import daily
from paytrail.streaming import jobs as J
from paytrail.streaming.count_trigger import start_with_lists
from paytrail.streaming.payment_features import start_payment_features

KEY = list(KEY_FIELDS)


def topic_stream(spark: SparkSession, tables_dir: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic as a stream from its earliest record."""
    return stream_table(spark, tables_dir, topic, TOPIC_RECORD, max_files_per_trigger)


def _landed_texts(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    work = storage.new_work_dir(spark, f"{topic}-texts")
    J.await_all(J.land_topic(topic_stream(spark, tables_dir, topic), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def transaction_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction topic streamed from the earliest record, each record once, body as text."""
    return _landed_texts(spark, tables_dir, "txn_messages")


def profile_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile topic streamed from the earliest record, each record once, body as text."""
    return _landed_texts(spark, tables_dir, "profile_messages")


def count_trigger_profiles_stream(spark: SparkSession, tables_dir: str, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """Count-trigger profiles of payer keys computed on the transaction stream with keyed state."""
    work = storage.new_work_dir(spark, "count-trigger-stream")
    J.await_all(J.start_ingest(spark, topic_stream(spark, tables_dir, "txn_messages"), f"{work}/records", f"{work}/ingest"))
    profiles = J.builder_profiles(J.ingested_transactions(spark, f"{work}/records", stream=True), every_n).select(
        *KEY, "history_length", "fire_partition", "fire_offset", "value")
    writer = profiles.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
    J.await_all(start_with_lists(writer.trigger(**J.WORK_OFF)))
    return spark.read.parquet(f"{work}/out")


# The key of a published profile. The body was written by this library's serializer: the key comes first, each entry
# names its txnId, and neither mark can stand within a text, where quotes are escaped.
_PUBLISHED_KEY = "key struct<accountNumber:string,IFSC_Code:string,profileType:string>"
_HISTORY_MARK, _ENTRY_MARK = ',"value":[', '"txnId":'


def published_profiles(spark: SparkSession, messages_path: str) -> DataFrame:
    """Published profile messages read back: key fields, history length and JSON body."""
    msgs = J.read_messages(spark, messages_path).select(F.col("value").cast("string").alias("profile_json"))
    body, mark = F.col("profile_json"), F.lit(_ENTRY_MARK)
    key = F.from_json(F.concat(F.substring_index(body, _HISTORY_MARK, 1), F.lit("}")), _PUBLISHED_KEY)
    marks = F.octet_length(body) - F.octet_length(F.replace(body, mark, F.lit("")))
    shaped = msgs.select("profile_json", key.alias("_p"), (marks / len(_ENTRY_MARK)).cast("int").alias("history_length"))
    return shaped.select("_p.key.*", "history_length", "profile_json")


def run_builder(spark: SparkSession, tables_dir: str, work: str) -> str:
    J.await_all(J.start_profile_builder(spark, topic_stream(spark, tables_dir, "txn_messages"),
                                        f"{work}/messages", f"{work}/records", f"{work}/checkpoint"))
    return f"{work}/messages"


def profile_builder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The builder run over the transaction topic: every published profile message."""
    work = storage.new_work_dir(spark, "profile-builder")
    return published_profiles(spark, run_builder(spark, tables_dir, work))


def daily_builder_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The builder run once for each day of the transaction topic, in order; what each run did."""
    work = storage.new_work_dir(spark, "daily-builder")
    records = read_table(spark, tables_dir, "txn_messages")
    daily.build_days(spark, records, f"{work}/messages", f"{work}/checkpoint", daily.days_of(records))
    return daily.run_report(spark, f"{work}/messages", f"{work}/checkpoint")


def profile_loader_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The loader run over the profile topic into a copy of the stored table; the table after it."""
    table = stored_table(spark, tables_dir, "loaded-profiles")
    checkpoint = storage.new_work_dir(spark, "profile-loader-checkpoint")
    messages = topic_stream(spark, tables_dir, "profile_messages", max_files_per_trigger)
    J.await_all(J.start_profile_loader(spark, messages, table, checkpoint))
    return table.current().select("profileType", "accountNumber", "IFSC_Code", "value")


def end_to_end_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builder and loader chained through message files into a fresh table."""
    work = storage.new_work_dir(spark, "end-to-end")
    messages = run_builder(spark, tables_dir, work)
    J.await_all(J.start_profile_loader(spark, J.stream_messages(spark, messages), ProfileTable(spark, f"{work}/table"),
                                       f"{work}/loader-checkpoint", quarantine_path=f"{work}/profile-quarantine"))
    return ProfileTable(spark, f"{work}/table").current().select("profileType", "accountNumber", "IFSC_Code", "value")


def transaction_archive_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid transaction message landed once in a typed table partitioned by day."""
    work = storage.new_work_dir(spark, "archive-load")
    J.await_all(J.start_ingest(spark, topic_stream(spark, tables_dir, "txn_messages"), f"{work}/table", f"{work}/checkpoint", by_day=True))
    return J.ingested_transactions(spark, f"{work}/table")


def transaction_profile_enrichment(spark: SparkSession, tables_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Each arriving transaction with what the profile table knows of its payer's past."""
    work = storage.new_work_dir(spark, "enrichment")
    payers = read_table(spark, tables_dir, "profile_versions").where(F.col("profileType") == PAYER)
    history_summaries(payers).write.parquet(f"{work}/payers")
    transactions = stream_table(spark, tables_dir, "txn_arrivals", max_files_per_trigger=max_files_per_trigger)
    J.await_all(J.start_enrichment(transactions, spark.read.parquet(f"{work}/payers"), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def live_payment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each arriving payment, what its payer had done before it."""
    work = storage.new_work_dir(spark, "payment-features")
    J.await_all(start_payment_features(
        spark, topic_stream(spark, tables_dir, "txn_messages"), f"{work}/out", f"{work}/records", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def profile_stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-trigger profiles of the archive published as keyed message files.

    A transaction fires at most one profile, so its ``seq`` serves as the message's offset and the
    message bodies are written where they were made.
    """
    profiles = H.count_trigger_profiles(payer_entries(read_table(spark, tables_dir, "txn_archive")))
    path = storage.new_work_dir(spark, "profile-messages")
    messages = as_messages(profiles, J.DEFAULT_MESSAGE_PARTITIONS).withColumn("topic_offset", F.col("fire_seq"))
    message_files(messages).write.parquet(path)
    return spark.read.parquet(path).select("msg_key", "value", "topic_partition", "topic_offset")


def archive_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles built from the transaction archive, upserted into the stored table as one load.

    Transactions with a null or empty payer account are set aside in a quarantine folder.
    """
    table = stored_table(spark, tables_dir, "backfilled-profiles")
    archive = read_table(spark, tables_dir, "txn_archive")
    acct = F.col("payer_account_number")
    missing = acct.isNull() | (acct == "")
    archive.where(missing).write.parquet(storage.new_work_dir(spark, "archive-quarantine"))
    latest = H.latest_trigger_profile(payer_entries(archive.where(~missing)))
    batch = precombine(latest.withColumn("seq", F.col("fire_seq")).select(*KEY, "value", "seq"), F.col("seq"))
    table.write_batch(batch, table.next_batch_id())
    return table.current().select("profileType", "accountNumber", "IFSC_Code", "value", "batch_id")


def bounded_replay_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill lines cleaned and ranked in (file name, line number) order."""
    return replay_records(read_table(spark, tables_dir, "replay_lines"))


def replay_backfill_job(spark: SparkSession, tables_dir: str, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """Count-trigger profiles of JSON-lines backfill files in file order; bad lines quarantined."""
    records = replay_records(read_table(spark, tables_dir, "replay_lines"))
    decoded = decode_transactions(records, text="record_text")
    keep_rows(decoded, F.col(REASON).isNotNull()).select(
        "file_name", "line_no", "record_text", F.col(REASON).alias("reason")).write.parquet(
        storage.new_work_dir(spark, "replay-quarantine"))
    valid = keep_rows(decoded, F.col(REASON).isNull())
    # The line goes along with its entry as part of the order, so the long histories are never joined.
    order = ["replay_order", "file_name", "line_no"]
    profiles = H.count_trigger_profiles(payer_entries(valid, carry=order), every_n, order=order)
    return profiles.select(*KEY, "history_length", "fire_seq.file_name", "fire_seq.line_no", "value")


# Reference SQL (DuckDB dialect) for the backfill source: cleaned lines and their rank.
BOUNDED_REPLAY_SOURCE_SQL = """
WITH cleaned AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS record_text
  FROM replay_lines)
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS replay_order, record_text
FROM cleaned WHERE NOT regexp_matches(record_text, '^\\s*$')
"""

ARCHIVE_BACKFILL_JOB_SQL = """
WITH e AS (
  SELECT payer_account_number AS a, payer_ifsc_code AS i, seq,
         {'settlementAmount': payer_settlement_amount, 'txnId': txnId, 'txnInitTimestamp': txnInitTimestamp} AS entry,
         row_number() OVER (PARTITION BY payer_account_number, payer_ifsc_code ORDER BY seq) AS p,
         count(*) OVER (PARTITION BY payer_account_number, payer_ifsc_code) AS n
  FROM txn_archive WHERE payer_account_number IS NOT NULL AND payer_account_number <> ''),
h AS (SELECT a, i, list(entry ORDER BY seq) AS l FROM e GROUP BY a, i),
last AS (SELECT e.a, e.i, e.seq AS fire_seq, h.l[1:e.p] AS value
         FROM e JOIN h ON e.a = h.a AND e.i IS NOT DISTINCT FROM h.i
         WHERE e.n >= 2 AND e.p = (e.n // 2) * 2),
fresh AS (SELECT 'Payer' AS profileType, a AS accountNumber, i AS IFSC_Code, value,
                 row_number() OVER (PARTITION BY a ORDER BY fire_seq DESC) AS rk FROM last),
stored AS (
  SELECT profileType, key.accountNumber AS accountNumber, key.IFSC_Code AS IFSC_Code, value, batch_id,
         row_number() OVER (PARTITION BY profileType, key.accountNumber ORDER BY batch_id DESC, seq DESC) AS rk
  FROM profile_versions)
SELECT profileType, accountNumber, IFSC_Code, value, (SELECT max(batch_id) + 1 FROM profile_versions) AS batch_id
FROM fresh WHERE rk = 1
UNION ALL
SELECT s.profileType, s.accountNumber, s.IFSC_Code, s.value, s.batch_id FROM stored s
WHERE s.rk = 1 AND NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.rk = 1 AND f.profileType = s.profileType
                          AND f.accountNumber IS NOT DISTINCT FROM s.accountNumber)
"""
