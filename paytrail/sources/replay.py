"""JSON-lines backfill files as a finite, ordered record set.

Lines are cleaned (one leading byte-order mark and one trailing carriage return removed),
blank lines are dropped, and every kept line gets its 1-based rank in (file name, line
number) order. The rank is computed without a global single-task window: a file's offset
is the count of kept lines in files that sort before it, plus the line's position within
its own file (big files are split by line ranges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.operators.ordered import BROADCAST_MAX_ROWS, HOT_KEY_ROWS, positions

BYTE_ORDER_MARK = "\ufeff"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files as (file_name, line_no, line) rows, one per text line.

    Spark's text reader does not number lines, so each file is read whole (``wholetext``)
    and split on new lines; a backfill file must therefore fit in one task's memory.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value"))
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def clean_line(line: str = "line"):
    no_bom = F.regexp_replace(F.col(line), f"^{BYTE_ORDER_MARK}", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def replay_records(lines: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Kept lines with ``record_text`` (the cleaned line) and ``replay_order`` (1-based)."""
    kept = lines.select("file_name", "line_no", clean_line().alias("record_text")).where(
        ~F.col("record_text").rlike("^\\s*$"))
    ranked = positions(kept, ["file_name"], "line_no", position="_in_file", hot_rows=hot_rows)
    per_file = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    file_count = per_file.count()
    if file_count <= BROADCAST_MAX_ROWS:
        offsets = F.broadcast(offsets)
    out = ranked.join(offsets, "file_name")
    return out.select("file_name", "line_no", (F.col("_off") + F.col("_in_file")).alias("replay_order"),
                      "record_text")
