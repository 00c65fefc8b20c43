"""Message times: wall-clock text in Asia/Kolkata with milliseconds, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytrail.schemas import MESSAGE_TIME_FORMAT, MESSAGE_ZONE

# The exact shape of a message time: date, time and exactly three fraction digits.
MESSAGE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def to_message_text(ts: Column, zone: str = MESSAGE_ZONE) -> Column:
    """Format an instant as zone wall-clock text, truncated (not rounded) to milliseconds.

    The zone is explicit, so the result does not depend on the session time zone.
    """
    text = F.to_csv(F.struct(ts.alias("t")), {"timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": zone})
    return F.when(ts.isNotNull(), text)


def from_message_text(text: Column, zone: str = MESSAGE_ZONE) -> Column:
    """Read zone wall-clock text with milliseconds as an instant; null unless the text has
    exactly the message shape and names a real calendar date and time."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(f" {zone}")), F.lit(f"{MESSAGE_TIME_FORMAT} VV"))
    return F.when(text.rlike(MESSAGE_TIME_SHAPE), parsed)


def truncate_to_millis(ts: Column) -> Column:
    return F.date_trunc("millisecond", ts)


def local_date(ts: Column, zone: str = MESSAGE_ZONE) -> Column:
    """The calendar date of an instant in ``zone``, whatever the session time zone."""
    text = F.to_csv(F.struct(ts.alias("t")), {"timestampFormat": "yyyy-MM-dd", "timeZone": zone})
    return F.when(ts.isNotNull(), F.to_date(text, "yyyy-MM-dd"))
