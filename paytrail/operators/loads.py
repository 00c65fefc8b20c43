"""Loads of the profile table that build on what it holds: appended entries, and a backlog by day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.operators.history import entry_struct
from paytrail.operators.ordered import HOT_KEY_ROWS, null_safe_join, ordered_lists
from paytrail.operators.table import IDENTITY, ProfileTable
from paytrail.schemas import HISTORY


def append_entries(table: ProfileTable, entries: DataFrame, batch_id: int, hot_rows: int = HOT_KEY_ROWS) -> bool:
    """Append new history entries, in ``seq`` order, to the stored profiles as load ``batch_id``.

    Only extended profiles are written. They take the branch of their last new entry. Running the
    same load again appends nothing, and returns False.
    """
    item = F.struct("IFSC_Code", entry_struct().alias("entry"))
    added = ordered_lists(entries, IDENTITY, "seq", item, items="_new", hot_rows=hot_rows)
    stored = table.current(as_of_batch=batch_id - 1).select(*IDENTITY, F.col("value").alias("_old"))
    extended = null_safe_join(added, stored, IDENTITY, "left").select(
        *IDENTITY, F.element_at("_new", -1)["IFSC_Code"].alias("IFSC_Code"),
        F.concat(F.coalesce("_old", F.array().cast(HISTORY)), F.col("_new.entry")).alias("value"),
        F.col("_last").alias("seq"))
    return table.write_batch(extended, batch_id)


def load_days(table: ProfileTable, profiles: DataFrame) -> None:
    """Write the profiles of each ``day`` as a load of its own, in day order.

    The rows keep their day. Another run therefore goes on after the last finished day, and a day that
    the table holds already adds nothing.
    """
    def days_of(rows: DataFrame) -> set[date]:
        return {row.day for row in rows.select("day").where("day is not null").distinct().collect()}

    for day in sorted(days_of(profiles) - days_of(table.versions())):
        table.write_batch(profiles.where(F.col("day") == F.lit(day)), table.next_batch_id())
