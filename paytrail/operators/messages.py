"""Decoded views of the transaction and profile topics, and their quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail import storage
from paytrail.functions.profiles import decode_profiles, plain_profile_key, with_sentinel
from paytrail.functions.timestamps import local_date
from paytrail.functions.transactions import REASON, decode_transactions, fail_on_bad, keep_rows
from paytrail.schemas import KEY_FIELDS, TRANSACTION_FIELDS

ARRIVAL = ["append_ts", "topic_partition", "topic_offset"]
#: So many record positions are sent to every executor rather than shuffling the records to them.
BROADCAST_MAX_POSITIONS = 4_000_000


def valid_transactions(bodies: DataFrame) -> DataFrame:
    """Typed transactions of every valid message; bad ones are left out."""
    dec = decode_transactions(bodies)
    return keep_rows(dec, F.col(REASON).isNull()).select(
        "topic_partition", "topic_offset", "append_ts", *TRANSACTION_FIELDS)


def quarantined(bodies: DataFrame, decode=decode_transactions) -> DataFrame:
    """Every bad message with its raw bytes and the first problem found."""
    dec = decode(bodies)
    return keep_rows(dec, F.col(REASON).isNotNull()).select(
        "topic_partition", "topic_offset", "append_ts", "raw_value", F.col(REASON).alias("reason"))


def strict_transactions(bodies: DataFrame) -> DataFrame:
    """Typed transactions; the job stops at the first bad message and names it."""
    dec = decode_transactions(bodies).select("topic_partition", "topic_offset", REASON, *TRANSACTION_FIELDS)
    return fail_on_bad(dec)


def daily_bad_share(decoded: DataFrame, bad_name: str = "bad") -> DataFrame:
    """Per Kolkata calendar day of arrival: total records, bad records and their share."""
    out = decoded.groupBy(local_date(F.col("append_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col(REASON).isNotNull(), F.lit(1))).alias(bad_name),
    )
    return out.withColumn("bad_share", F.col(bad_name) / F.col("total"))


def late_transactions(valid: DataFrame, lag_seconds: int = 300) -> DataFrame:
    """Valid transactions that reached the topic more than ``lag_seconds`` after they began."""
    lag_us = F.unix_micros("append_ts") - F.unix_micros("txnInitTimestamp")
    return valid.where(F.col("txnInitTimestamp").isNotNull() & (lag_us > F.lit(lag_seconds * 1_000_000))).select(
        "topic_partition", "topic_offset", "payer_account_number", "payer_ifsc_code", "txnId",
        F.expr("(unix_micros(append_ts) - unix_micros(txnInitTimestamp)) div 1000").alias("lag_ms"),
    )


def landed_copies(records: DataFrame, topic: str) -> DataFrame:
    """Positions landed more than once, with the copy count and whether all copies agree."""
    row = F.struct(*[F.col(c) for c in records.columns])
    return records.groupBy("topic_partition", "topic_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    ).where(F.col("copies") > 1).select(
        F.lit(topic).alias("topic"), "topic_partition", "topic_offset", "copies",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def parsed_profiles(bodies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid profile messages as key fields plus history; bad ones are left out."""
    dec = decode_profiles(bodies)
    return keep_rows(dec, F.col(REASON).isNull()).select("topic_partition", "topic_offset", *(keep or []),
                                                    *KEY_FIELDS, "value")


def profiles_or_sentinels(bodies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every profile message, the bad ones replaced by the sentinel profile."""
    keep = keep or []
    dec = with_sentinel(decode_profiles(bodies))
    return dec.select("topic_partition", "topic_offset", *keep, *KEY_FIELDS, "value", "is_sentinel")


def positions_to_decode(bodies: DataFrame) -> DataFrame:
    """Positions of the last plainly valid profile record of each identity, and of all records that aren't plainly valid."""
    position = F.struct(*ARRIVAL)
    keyed = bodies.select(position.alias("position"), plain_profile_key(F.col("value_text")).alias("key"))
    odd = F.when(F.col("key").isNull(), F.col("position"))
    return keyed.groupBy("key.profileType", "key.accountNumber", odd.alias("odd")).agg(F.max("position").alias("last")).select("last.*")


def without_replaced_profiles(bodies: DataFrame) -> DataFrame:
    """The profile records of one load, less those that a later one of the same identity is known to replace.

    Histories only grow, so the replaced records are most of a topic. They need no decoding.
    """
    path = storage.new_work_dir(bodies.sparkSession, "positions-to-decode")
    positions_to_decode(bodies).write.parquet(path)
    wanted = bodies.sparkSession.read.parquet(path)
    return bodies.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_MAX_POSITIONS else wanted, ARRIVAL, "left_semi")
