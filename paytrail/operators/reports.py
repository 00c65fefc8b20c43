"""Reports on the jobs and the data: published profiles, table loads, histories and settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.functions.timestamps import local_date, truncate_to_millis
from paytrail.operators.history import KEY, entry_struct
from paytrail.operators.ordered import HOT_KEY_ROWS, null_safe_join, ordered_lists, positions
from paytrail.operators.table import IDENTITY, version_order, versions_view
from paytrail.schemas import DEFAULT_EVERY_N, SENTINEL_VALUE

PUBLISHED = [*KEY, "history_length"]


def history_summaries(versions: DataFrame) -> DataFrame:
    """Per visible profile: entries, first and last time, and total, mean and largest amount.

    Every stored version is summed up before the newest one is picked, so no history is shuffled.
    Null times and amounts are left out; a history without any gives null (a total of 0.0).
    """
    amounts = F.array_compact(F.col("value.settlementAmount"))
    total = F.aggregate(amounts, F.lit(0.0), lambda done, amount: done + amount)
    summary = F.struct(
        "IFSC_Code",
        F.size("value").alias("txn_count"),
        F.array_min("value.txnInitTimestamp").alias("first_txn_ts"),
        F.array_max("value.txnInitTimestamp").alias("last_txn_ts"),
        total.alias("total_amount"),
        F.try_divide(total, F.size(amounts)).alias("mean_amount"),
        F.array_max(amounts).alias("max_amount"),
    )
    rows = versions_view(versions).select(*IDENTITY, summary.alias("_s"), version_order().alias("_order"))
    return rows.groupBy(*IDENTITY).agg(F.max_by("_s", "_order").alias("_s")).select(*IDENTITY, "_s.*")


def load_report(versions: DataFrame) -> DataFrame:
    """Per load: identities inserted, replaced and left as they were, and the sentinels it wrote.

    The last step runs over one small row per load.
    """
    sentinel = F.size("value") == 0
    for field in KEY:
        sentinel = sentinel & (F.col(field) == SENTINEL_VALUE)
    held = versions_view(versions).groupBy(*IDENTITY, "batch_id").agg(F.count_if(sentinel).alias("_sentinels"))
    first = F.min("batch_id").over(Window.partitionBy(*IDENTITY))
    loads = held.withColumn("_new", F.col("batch_id") == first).groupBy("batch_id").agg(
        F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new")).alias("replaced"),
        F.sum("_sentinels").alias("sentinels"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum("inserted").over(earlier), F.lit(0))
    return loads.select("batch_id", "inserted", "replaced", (known - F.col("replaced")).alias("left_unchanged"), "sentinels")


def daily_settlement(transactions: DataFrame) -> DataFrame:
    """Per payee and Kolkata day: transactions, amounts paid and received, and those that differ.

    Rows that are equal but for ``seq`` are one transaction that was loaded again.
    """
    once = transactions.drop("seq").distinct()
    paid, received = F.col("payer_settlement_amount"), F.col("payee_settlement_amount")
    return once.groupBy("payee_account_number", "payee_ifsc_code", local_date(F.col("txnInitTimestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(paid).alias("paid"), F.sum(received).alias("received"),
        F.count_if(paid != received).alias("differing"))


def publication_lag(entries: DataFrame, published: DataFrame, every_n: int = DEFAULT_EVERY_N,
                    hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per Kolkata day, how long after a firing entry's arrival its profile was first published.

    ``entries`` has the key fields, ``seq`` and ``append_ts``; ``published`` the key fields,
    ``history_length`` and ``append_ts``. The exact 95th percentile comes from counts per delay in
    whole milliseconds, so a busy day costs no more than its range of delays.
    """
    ranked = positions(entries.select(*KEY, "seq", "append_ts"), KEY, "seq", hot_rows=hot_rows)
    fired = ranked.where(F.pmod("position", F.lit(every_n)) == 0).select(
        *KEY, F.col("position").cast("int").alias("history_length"), F.col("append_ts").alias("_fired"))
    first = published.groupBy(*PUBLISHED).agg(F.min("append_ts").alias("_published"))
    delay = F.expr("(unix_micros(_published) - unix_micros(_fired)) div 1000")
    counts = null_safe_join(fired, first, PUBLISHED, "left").groupBy(
        local_date(F.col("_fired")).alias("day"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("day")
    known = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    shares = counts.select("*", known.alias("known"), F.sum(known).over(day.orderBy("delay")).alias("upto"),
                           F.sum(known).over(day).alias("all"))
    enough = F.col("upto") * 100 >= F.col("all") * 95
    return shares.groupBy("day").agg(
        F.sum("n").alias("fired"), F.sum("known").alias("published"),
        F.try_divide(F.sum(F.col("delay") * F.col("n")), F.sum("known")).alias("avg_delay_ms"),
        F.min(F.when(enough, F.col("delay"))).alias("p95_delay_ms"), F.max("delay").alias("max_delay_ms"))


def publication_faults(entries: DataFrame, published: DataFrame, every_n: int = DEFAULT_EVERY_N,
                       hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Profiles that were lost, published without cause, altered or published again.

    ``entries`` are those the builder read, in ``seq`` order; ``published`` has the key fields and
    ``value``. Each message is compared with the start of its key's one full history, so the
    expected profiles, whose volume is quadratic, are never built. Times count to the millisecond.
    """
    entries = entries.withColumn("txnInitTimestamp", truncate_to_millis(F.col("txnInitTimestamp")))
    histories = ordered_lists(entries, KEY, "seq", entry_struct(), items="_history", hot_rows=hot_rows)
    due = histories.where(F.col("_n") >= every_n).select(
        *KEY, F.explode(F.sequence(F.lit(every_n), F.col("_n").cast("int"), F.lit(every_n))).alias("history_length"),
        F.lit(True).alias("_due"), F.lit(None).cast("boolean").alias("_same"))
    messages = published.select(*KEY, F.size("value").alias("history_length"), F.transform("value", lambda e: e.withField(
        "txnInitTimestamp", truncate_to_millis(e["txnInitTimestamp"]))).alias("_body"))
    start = F.slice("_history", F.lit(1), F.col("history_length"))
    compared = null_safe_join(messages, histories.select(*KEY, "_history"), KEY, "left").select(
        *PUBLISHED, F.lit(None).cast("boolean").alias("_due"), F.col("_body").eqNullSafe(start).alias("_same"))
    triples = due.unionByName(compared).groupBy(*PUBLISHED).agg(
        F.count("_due").alias("_due"), F.count("_same").alias("message_count"), F.every("_same").alias("_same"))
    status = (F.when(F.col("message_count") == 0, "missing").when(F.col("_due") == 0, "unexpected")
              .when(~F.col("_same"), "different").when(F.col("message_count") > 1, "resent"))
    return triples.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *PUBLISHED, "status", "message_count")
