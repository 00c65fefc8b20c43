"""Order-dependent work per key that stays distributed when one key is hot.

Histories are kept in arrival order, so most operators need, per key, either each row's
position or the whole ordered list. The plain plan (``Window.partitionBy(key)`` or
``groupBy(key)``) sends all rows of a key to one task; a merchant account that receives a
third of all transactions would then be sorted by one core. Here a cheap per-key count runs
first. Keys with more than ``hot_rows`` rows are split into contiguous ranges of the order
column ("buckets"), each bucket is numbered or sorted on its own task, and small per-bucket
totals stitch the pieces back together. Keys below the threshold keep the one-shuffle plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with more rows than this are split into ranges of about this many rows each.
HOT_KEY_ROWS = 200_000
# A side is broadcast only when its counted size is at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000
# A hot key's order values are cut at this many approximate quantiles first, and each
# quantile range is then divided evenly, so clustered values still give even buckets.
QUANTILE_RANGES = 64

BUCKET = "_bucket"


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` where null equals null (keys are grouped that way everywhere here)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def _order_cols(order: str | list[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _range_value(df: DataFrame, order: str | list[str]) -> Column:
    """A number that never decreases along the order: its first column, as a long."""
    first = _order_cols(order)[0]
    dtype = df.schema[first].dataType.simpleString()
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(first).cast("timestamp"))
    return F.col(first).cast("long")


@dataclass
class KeySplit:
    """Rows tagged with a bucket number; ``hot`` lists the keys that were split."""

    rows: DataFrame
    keys: list[str]
    order: list[str]
    hot: DataFrame | None
    hot_count: int
    bucket_count: int
    max_rows: int = 0

    @property
    def split(self) -> bool:
        return self.hot_count > 0


def split_hot_keys(df: DataFrame, keys: list[str], order: str | list[str],
                   hot_rows: int = HOT_KEY_ROWS) -> KeySplit:
    """Tag every row with ``_bucket``: 0 for ordinary keys, a range number for hot keys.

    One small job counts the hot keys and their buckets; that count decides whether the
    hot-key table is broadcast (bounded size) or joined by a shuffle. A hot key's buckets
    follow approximate quantiles of its order values, each quantile range divided evenly,
    and never decrease along the order.
    """
    order = _order_cols(order)
    df = df.withColumn("_rv", _range_value(df, order))
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rv").alias("_lo"), F.max("_rv").alias("_hi")
    )
    hot = stats.where(F.col("_n") > hot_rows).withColumn(
        "_nb", F.ceil(F.col("_n") / F.lit(hot_rows)).cast("long")
    )
    is_hot = F.col("_n") > hot_rows
    sizes = stats.agg(
        F.count(F.when(is_hot, F.lit(1))).alias("k"),
        F.coalesce(F.sum(F.when(is_hot, F.ceil(F.col("_n") / F.lit(hot_rows)))), F.lit(0)).alias("b"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("m"),
    ).first()
    hot_count, bucket_count, max_rows = int(sizes["k"]), int(sizes["b"]), int(sizes["m"])
    if hot_count == 0:
        return KeySplit(df.drop("_rv").withColumn(BUCKET, F.lit(0).cast("long")), keys, order, None, 0, 0, max_rows)
    small = hot_count <= BROADCAST_MAX_ROWS
    hot_rows_only = null_safe_join(df, hot.select(*keys), keys, "left_semi", broadcast_right=small)
    fractions = [i / QUANTILE_RANGES for i in range(1, QUANTILE_RANGES)]
    cuts = hot_rows_only.groupBy(*keys).agg(F.percentile_approx("_rv", fractions, 10_000).alias("_cuts"))
    hot = null_safe_join(hot, cuts, keys, "inner")
    tagged = null_safe_join(df, hot.select(*keys, "_lo", "_hi", "_nb", "_cuts"), keys, "left", broadcast_right=small)
    per_range = F.ceil(F.col("_nb") / F.lit(QUANTILE_RANGES))
    q = F.size(F.filter("_cuts", lambda c: c < F.col("_rv")))
    lo = F.when(q == 0, F.col("_lo")).otherwise(F.element_at("_cuts", q))
    hi = F.when(q == QUANTILE_RANGES - 1, F.col("_hi")).otherwise(F.element_at("_cuts", q + 1))
    span = (hi - lo + F.lit(1)).cast("double")
    sub = F.least(per_range - 1, F.greatest(F.lit(0), F.floor((F.col("_rv") - lo).cast("double") * per_range / span)))
    bucket = q.cast("long") * per_range + sub.cast("long")
    tagged = tagged.withColumn(BUCKET, F.when(F.col("_nb").isNull(), F.lit(0)).otherwise(bucket).cast("long"))
    bucket_count = bucket_count + hot_count * QUANTILE_RANGES
    return KeySplit(tagged.drop("_lo", "_hi", "_nb", "_rv", "_cuts"), keys, order, hot, hot_count, bucket_count,
                    max_rows)


def positions(df: DataFrame, keys: list[str], order: str | list[str], *, sums: dict[str, Column] | None = None,
              previous: dict[str, Column] | None = None, position: str = "position",
              hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add the 1-based ``position`` of each row within its key in ``order``.

    ``sums`` maps output names to numeric columns; each output is the running total of that
    column up to and including the row, in the same order. ``previous`` maps output names to columns;
    each output is a struct whose ``v`` is that column's value in the key's row before, and null in its
    first row.
    """
    sums, previous = sums or {}, {name: F.struct(col.alias("v")) for name, col in (previous or {}).items()}
    ks = split_hot_keys(df, keys, order, hot_rows)
    rows = ks.rows
    for name, col in sums.items():
        rows = rows.withColumn(f"_v_{name}", col)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(position, F.row_number().over(w).cast("long"))
    for name in sums:
        rows = rows.withColumn(name, F.sum(f"_v_{name}").over(running))
    for name, col in previous.items():
        rows = rows.withColumn(name, F.lag(col).over(w))
    if ks.split:
        hot_rows_df = null_safe_join(ks.rows, ks.hot.select(*keys), keys, "left_semi",
                                     broadcast_right=ks.hot_count <= BROADCAST_MAX_ROWS)
        for name, col in sums.items():
            hot_rows_df = hot_rows_df.withColumn(f"_v_{name}", col)
        totals = hot_rows_df.groupBy(*keys, BUCKET).agg(
            F.count(F.lit(1)).alias("_bn"), *[F.sum(f"_v_{n}").alias(f"_bs_{n}") for n in sums],
            *[F.max_by(col, F.struct(*_order_cols(order))).alias(f"_bl_{n}") for n, col in previous.items()]
        )
        before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *keys, BUCKET,
            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
            *[F.sum(f"_bs_{n}").over(before).alias(f"_off_{n}") for n in sums],
            *[F.lag(f"_bl_{n}").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias(f"_off_{n}") for n in previous],
        )
        # Values of rows before can be long, so then Spark chooses the join by size.
        rows = null_safe_join(rows, offsets, keys + [BUCKET], "left",
                              broadcast_right=ks.bucket_count <= BROADCAST_MAX_ROWS and not previous)
        rows = rows.withColumn(position, F.col(position) + F.coalesce(F.col("_off"), F.lit(0)))
        for name in sums:
            rows = rows.withColumn(
                name, F.when(F.col(f"_off_{name}").isNull(), F.col(name))
                .otherwise(F.col(name) + F.col(f"_off_{name}")))
        for name in previous:
            rows = rows.withColumn(name, F.coalesce(name, f"_off_{name}"))
        rows = rows.drop("_off", *[f"_off_{n}" for n in [*sums, *previous]])
    return rows.drop(BUCKET, *[f"_v_{n}" for n in sums])


def ordered_lists(df: DataFrame, keys: list[str], order: str | list[str], item: Column, *,
                  items: str = "items", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """See :func:`ordered_lists_split`; this returns only the lists."""
    return ordered_lists_split(df, keys, order, item, items=items, hot_rows=hot_rows)[0]


def ordered_lists_split(df: DataFrame, keys: list[str], order: str | list[str], item: Column, *,
                        items: str = "items", hot_rows: int = HOT_KEY_ROWS) -> tuple[DataFrame, KeySplit]:
    """One row per key: ``items``, the key's ``item`` values in ``order``, plus ``_n`` (count),
    ``_last`` (highest order value) and ``_orders`` (the order values, aligned with items).

    Hot keys are sorted in buckets on separate tasks and the sorted buckets concatenated.
    """
    ks = split_hot_keys(df, keys, order, hot_rows)
    cols = _order_cols(order)
    sort_key = F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])
    pair = F.struct(sort_key.alias("o"), item.alias("i"))
    if not ks.split:
        grouped = ks.rows.groupBy(*keys).agg(F.array_sort(F.collect_list(pair)).alias("_l"))
    else:
        parts = ks.rows.groupBy(*keys, BUCKET).agg(F.array_sort(F.collect_list(pair)).alias("_l"))
        grouped = parts.groupBy(*keys).agg(
            F.array_sort(F.collect_list(F.struct(F.col(BUCKET).alias("b"), F.col("_l").alias("l")))).alias("_p")
        ).select(*keys, F.flatten(F.transform("_p", lambda p: p["l"])).alias("_l"))
    lists = grouped.select(
        *keys,
        F.transform("_l", lambda x: x["i"]).alias(items),
        F.transform("_l", lambda x: x["o"]).alias("_orders"),
        F.size("_l").cast("long").alias("_n"),
        F.element_at("_l", -1)["o"].alias("_last"),
    )
    return lists, ks
