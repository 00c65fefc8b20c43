"""Data-quality reports over transaction entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions.profiles import entry_json_bytes, key_json_bytes
from paytrail.operators.history import KEY, entry_struct
from paytrail.operators.ordered import HOT_KEY_ROWS, positions


def branch_collisions(entries: DataFrame) -> DataFrame:
    """Accounts seen at two or more IFSC codes, whose histories overwrite one table row."""
    rows = entries.where(F.col("accountNumber").isNotNull() & F.col("IFSC_Code").isNotNull())
    out = rows.groupBy("accountNumber").agg(
        F.array_sort(F.collect_set("IFSC_Code")).alias("ifsc_codes"),
        F.count(F.lit(1)).alias("entry_count"),
    )
    return out.where(F.size("ifsc_codes") >= 2).select(
        "accountNumber", F.size("ifsc_codes").cast("int").alias("ifsc_count"), "ifsc_codes", "entry_count")


def repeated_txn_ids(entries: DataFrame) -> DataFrame:
    """Transaction ids entering one key's history more than once."""
    content = F.struct("settlementAmount", "txnInitTimestamp")
    agg = entries.where(F.col("txnId").isNotNull()).groupBy(*KEY, "txnId").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    return agg.where(F.col("occurrences") > 1).select(
        *KEY, "txnId", "occurrences", "first_seq", "last_seq",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"))


def out_of_order(entries: DataFrame, order: str = "seq", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Entries whose time is earlier than the entry before them in arrival order."""
    ranked = positions(entries, KEY, order, previous={"_before": F.col("txnInitTimestamp")}, hot_rows=hot_rows)
    both = ranked.withColumn("previous_time", F.col("_before.v"))
    return both.where(F.unix_micros("previous_time") > F.unix_micros("txnInitTimestamp")).select(
        *KEY, order, F.col("position").cast("int").alias("position"), "txnInitTimestamp", "previous_time",
        F.expr("(unix_micros(previous_time) - unix_micros(txnInitTimestamp)) div 1000").alias("back_ms"))


def broken_prefixes(profiles: DataFrame, order: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Profiles whose history doesn't extend that of their key's profile before, with both lengths."""
    ranked = positions(profiles, KEY, order, previous={"_before": F.col("value")}, hot_rows=hot_rows)
    before = F.col("_before.v")
    extends = (F.size("value") > F.size(before)) & F.slice("value", 1, F.size(before)).eqNullSafe(before)
    return ranked.where(F.col("_before").isNotNull() & ~extends).select(
        *[name for name in profiles.columns if name != "value"],
        F.size("value").cast("int").alias("history_length"), F.size(before).cast("int").alias("previous_length"))


def oversized_emissions(entries: DataFrame, limit_bytes: int = 1_000_000, every_n: int = 2,
                        order: str = "seq") -> DataFrame:
    """Count-trigger emissions whose JSON message would exceed ``limit_bytes``.

    The size of emission n is the key's fixed part plus a running total of entry sizes and
    n-1 commas, so no history is built.
    """
    sized = entries.withColumn("_bytes", entry_json_bytes(entry_struct()).cast("long"))
    ranked = positions(sized, KEY, order, sums={"_run": F.col("_bytes")})
    total = (key_json_bytes(F.col("accountNumber"), F.col("IFSC_Code"), F.col("profileType"))
             + F.col("_run") + F.col("position") - 1)
    return ranked.where(F.pmod(F.col("position"), F.lit(every_n)) == 0).select(
        *KEY, F.col("position").cast("int").alias("history_length"), total.cast("long").alias("json_bytes")
    ).where(F.col("json_bytes") > F.lit(limit_bytes))
