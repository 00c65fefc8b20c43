import os
import shutil
import tempfile

from pyspark.sql import functions as F
from paytrail.operators import history as H
from paytrail.operators.entries import payer_entries
from paytrail.operators.messages import valid_transactions
from paytrail.schemas import TOPIC_RECORD
from paytrail.sources.topics import record_bodies
from paytrail.operators.table import ProfileTable


def _split_topic(spark, tables_dir, topic, parts):
    """Copy a landed topic into ``parts`` files, consecutive in append time, oldest first."""
    folder = tempfile.mkdtemp(prefix="paytrail-topic-")
    records = spark.read.parquet(f"{tables_dir}/{topic}.parquet")
    cuts = records.select(F.percentile_approx("append_ts", [i / parts for i in range(1, parts)]).alias("c")).first()["c"]
    bounds = [None] + list(cuts) + [None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("append_ts") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("append_ts") <= F.lit(bounds[i + 1]))
        out = os.path.join(folder, f"part-{i}")
        records.where(cond).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_000_000 + i * 100, 1_000_000 + i * 100))
    return folder


def _stream(spark, folder, per_trigger=1):
    return (spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", per_trigger).parquet(folder))


def _batch_profiles(spark, tables_dir):
    valid = valid_transactions(record_bodies(spark.read.parquet(f"{tables_dir}/txn_messages.parquet")))
    entries = payer_entries(valid, carry=["append_ts", "topic_partition", "topic_offset"])
    out = H.count_trigger_profiles(entries, 2, order=["append_ts", "topic_partition", "topic_offset"])
    return out.select(*H.KEY, "history_length", F.col("fire_seq.topic_partition").alias("fire_partition"),
                      F.col("fire_seq.topic_offset").alias("fire_offset"), "value")


def _progress(query):
    query.awaitTermination()
    return [p for p in query.recentProgress if p.numInputRows]


def test_end_to_end_table_holds_each_identitys_last_profile(spark, sf001):
    from paytrail.plans.streams import end_to_end_profile_table
    got = end_to_end_profile_table(spark, sf001)
    fired = _batch_profiles(spark, sf001).where("accountNumber IS NOT NULL AND accountNumber != ''")
    valid = valid_transactions(record_bodies(spark.read.parquet(f"{sf001}/txn_messages.parquet")))
    arrival = valid.select("topic_partition", "topic_offset", "append_ts").withColumnRenamed(
        "topic_partition", "fire_partition").withColumnRenamed("topic_offset", "fire_offset")
    last = fired.join(arrival, ["fire_partition", "fire_offset"]).groupBy("profileType", "accountNumber").agg(
        F.max_by(F.struct("IFSC_Code", "value"), F.struct("append_ts", "fire_partition", "fire_offset")).alias("w"))
    want = last.select("profileType", "accountNumber", "w.IFSC_Code", "w.value")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0
