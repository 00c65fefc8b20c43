"""The transaction and profile topics, read from Kafka or from landed Parquet copies.

A landed topic has one row per record read: ``topic_partition``, ``topic_offset``,
``append_ts``, ``msg_key`` and ``value`` (bytes). Reading always starts at the earliest
record; streaming reads keep their read position in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.sources.seen import first_of_each_position

POSITION = ["topic_partition", "topic_offset"]


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, *, stream: bool = True,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Read a Kafka topic from the earliest offset with the landed-topic columns.

    Needs the Spark Kafka connector on the classpath. Security settings (``kafka.*``
    options) come from ``options``, which callers fill from configuration, not code.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if not stream:
        reader = reader.option("endingOffsets", "latest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("append_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def each_record_once(records: DataFrame) -> DataFrame:
    """Keep one row per (topic_partition, topic_offset); a record landed twice counts once.

    On a stream this keeps ranges of seen offsets in state. A Kafka source yields each offset
    once already and does not need it.
    """
    return first_of_each_position(records) if records.isStreaming else records.dropDuplicates(POSITION)


def body_text(value: str = "value"):
    """The message body decoded as UTF-8; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def record_texts(records: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Records with their position, append time and body as text; ``msg_key`` is dropped.

    Nothing is trimmed, parsed or filtered.
    """
    df = each_record_once(records) if dedupe else records
    return df.select("topic_partition", "topic_offset", "append_ts", body_text().alias("value_text"))


def record_bodies(records: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Like :func:`record_texts`, but also keeps the raw body bytes as ``raw_value``."""
    df = each_record_once(records) if dedupe else records
    return df.select("topic_partition", "topic_offset", "append_ts", F.col("value").alias("raw_value"),
                     body_text().alias("value_text"))
