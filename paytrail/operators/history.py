"""Per-key histories in arrival order and the cumulative count trigger.

A key's history is every entry of that key in ascending arrival order, repeats included.
The count trigger fires at every Nth entry and emits the whole history so far; it never
clears, so a key with ``m`` entries emits ``floor(m/N)`` profiles of lengths N, 2N, ... and
the trailing ``m mod N`` entries stay pending.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.operators.ordered import HOT_KEY_ROWS, null_safe_join, ordered_lists, ordered_lists_split
from paytrail.schemas import DEFAULT_EVERY_N, HISTORY

KEY = ["accountNumber", "IFSC_Code", "profileType"]

# Emitting profiles copies N*f*(f+1)/2 entries for a key with f firings. Keys whose copy work
# exceeds this many entries have their firings spread over several tasks.
ENTRY_COPIES_PER_TASK = 20_000_000
MAX_SPLITS_PER_KEY = 4096


def entry_struct() -> Column:
    """The history entry of an entries row, as stored in a profile."""
    return F.struct(
        F.col("settlementAmount").alias("settlementAmount"),
        F.col("txnId").alias("txnId"),
        F.col("txnInitTimestamp").alias("txnInitTimestamp"),
    )


def _histories(entries: DataFrame, order: str, keys: list[str], hot_rows: int) -> DataFrame:
    return ordered_lists(entries, keys, order, entry_struct(), items="value", hot_rows=hot_rows)


def collect_history(entries: DataFrame, order: str = "seq", keys: list[str] = KEY,
                    hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each key's full history in ``order``: no trigger, no dedup, no cap."""
    h = _histories(entries, order, keys, hot_rows)
    return h.select(*keys, F.col("_n").cast("int").alias("entry_count"),
                    F.col("_last").alias("last_seq"), "value")


def assemble_profile(histories: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Wrap key fields and history as one profile record: ``key`` struct plus ``value``."""
    return histories.select(F.struct(*[F.col(k) for k in keys]).alias("key"), "value")


def merge_histories(left: DataFrame, right: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Combine partial histories of two disjoint, consecutive input parts, left first.

    Both inputs have the key columns and ``value``; a key missing on one side counts as an
    empty part. Nothing is deduplicated, so the parts must not overlap.
    """
    none = F.lit(None).cast(HISTORY)
    lhs = left.select(*keys, F.col("value").alias("_left"), none.alias("_right"))
    rhs = right.select(*keys, none.alias("_left"), F.col("value").alias("_right"))
    merged = lhs.unionByName(rhs).groupBy(*keys).agg(
        F.first("_left", ignorenulls=True).alias("_left"),
        F.first("_right", ignorenulls=True).alias("_right"),
    )
    return merged.select(
        *keys,
        F.when(F.col("_left").isNull(), 0).otherwise(F.size("_left")).cast("int").alias("left_length"),
        F.when(F.col("_right").isNull(), 0).otherwise(F.size("_right")).cast("int").alias("right_length"),
        F.concat(F.coalesce("_left", F.array().cast(HISTORY)), F.coalesce("_right", F.array().cast(HISTORY))).alias("value"),
    )


def count_trigger_profiles(entries: DataFrame, every_n: int = DEFAULT_EVERY_N, order: str = "seq",
                           keys: list[str] = KEY, hot_rows: int = HOT_KEY_ROWS,
                           copies_per_task: int = ENTRY_COPIES_PER_TASK,
                           published: Callable[[Column], Column] | None = None) -> DataFrame:
    """For each key, the whole history so far at every ``every_n``-th entry.

    Columns: key fields, ``history_length`` n, ``fire_seq`` (order value of entry n) and
    ``value`` (entries 1..n). Output is quadratic in a key's entry count and is not capped.
    When the largest key's copy work fits one task, each key's firings are sliced from its
    history where it was built; otherwise every key's firings are spread over several tasks,
    each holding its own copy of that key's history. ``published`` tells from an order value whether an
    earlier run has dealt with that entry; profiles that fired there are not built again.
    """
    if every_n < 1:
        raise ValueError("every_n must be at least 1")
    n = F.lit(every_n)
    h, split = ordered_lists_split(entries, keys, order, entry_struct(), items="value", hot_rows=hot_rows)
    h = h.where(F.col("_n") >= n)
    fired = F.floor(F.col("_n") / n)
    first = n
    if published is not None:
        first = (F.floor(F.size(F.filter("_orders", published)) / n) + 1) * n
        h = h.where(first <= fired * n)
    lengths = F.sequence(first.cast("long"), (fired * n).cast("long"), n.cast("long"))
    largest = split.max_rows // every_n
    if every_n * largest * (largest + 1) // 2 <= copies_per_task:
        firings = h.select(*keys, "_orders", "value", F.explode(lengths).alias("history_length"))
        return firings.select(
            *keys, F.col("history_length").cast("int").alias("history_length"),
            F.element_at("_orders", F.col("history_length").cast("int")).alias("fire_seq"),
            F.slice("value", 1, F.col("history_length").cast("int")).alias("value"))
    work = n * fired * (fired + 1) / 2
    splits = F.greatest(F.lit(1), F.least(F.lit(MAX_SPLITS_PER_KEY), F.ceil(work / F.lit(copies_per_task)))).cast("int")
    h = h.withColumn("_splits", splits)
    firings = h.select(*keys, "_splits", "_orders", F.explode(lengths).alias("history_length")).select(
        *keys,
        F.pmod((F.col("history_length") / n).cast("long"), F.col("_splits")).alias("_salt"),
        F.col("history_length").cast("int").alias("history_length"),
        F.element_at("_orders", F.col("history_length").cast("int")).alias("fire_seq"),
    )
    copies = h.select(*keys, "value", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)).alias("_salt"))
    joined = null_safe_join(firings, copies, keys + ["_salt"], "inner")
    return joined.select(*keys, "history_length", "fire_seq",
                         F.slice("value", 1, F.col("history_length")).alias("value"))


def latest_trigger_profile(entries: DataFrame, every_n: int = DEFAULT_EVERY_N, order: str = "seq",
                           keys: list[str] = KEY, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Only the last profile each key emitted: its first ``floor(m/N)*N`` entries.

    This is what a table of current profiles ends up holding, without building the
    quadratic output of every firing. Keys with fewer than N entries are absent.
    """
    n = F.lit(every_n)
    h = _histories(entries, order, keys, hot_rows).where(F.col("_n") >= n)
    length = (F.floor(F.col("_n") / n) * n).cast("int")
    return h.select(
        *keys,
        length.alias("history_length"),
        F.element_at("_orders", length).alias("fire_seq"),
        F.slice("value", 1, length).alias("value"),
    )


def pending_entries(entries: DataFrame, every_n: int = DEFAULT_EVERY_N, order: str = "seq",
                    keys: list[str] = KEY, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per key, the trailing entries no firing has covered yet (``m mod N`` of them)."""
    n = F.lit(every_n)
    h = _histories(entries, order, keys, hot_rows)
    pending = F.pmod(F.col("_n"), n)
    return h.where(pending > 0).select(
        *keys,
        pending.cast("int").alias("pending_count"),
        F.col("_n").cast("int").alias("total_count"),
        F.slice("value", (F.col("_n") - pending + 1).cast("int"), pending.cast("int")).alias("value"),
    )
