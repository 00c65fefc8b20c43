"""Strict decoding of transaction messages.

A message is valid when its body is exactly one JSON object (text after it is ignored)
whose field names are among the eight transaction fields in exact case, with:

- text fields holding text, a number (kept as its text) or nothing; never an object or array;
- amounts holding a number or text holding one; missing or null reads as 0.0;
- ``txnInitTimestamp`` holding Kolkata wall-clock text ``yyyy-MM-dd HH:mm:ss.SSS`` on a
  real date, or an integer of epoch milliseconds; missing or null reads as null.

Anything else is bad, and the decoder names the first problem found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions import json_fields as J
from paytrail.schemas import (TRANSACTION_AMOUNT_FIELDS, TRANSACTION_FIELDS,
                              TRANSACTION_TEXT_FIELDS)

REASON = "bad_reason"


def body_checks(text: str, v: str, obj: str) -> list[tuple[str, str]]:
    """Checks every JSON message body must pass, in order, before its fields are looked at."""
    return [
        (f"{text} IS NULL", "'null value'"),
        (f"trim(BOTH ' \\t\\r\\n' FROM {text}) = ''", "'empty or blank value'"),
        (f"{v} IS NULL AND startswith(ltrim(' \\t\\r\\n', {text}), '{{\\'')", "'single-quoted JSON'"),
        (f"{v} IS NULL", "'not valid JSON'"),
        (f"{obj} IS NULL", "'not a JSON object'"),
    ]


def _fields(prefix: str, v: str, names: tuple[str, ...]) -> dict[str, str]:
    return {f"_x_{prefix}{n}": J.field(v, n) for n in names}


def _kinds(prefix: str, names: tuple[str, ...]) -> dict[str, str]:
    return {f"_k_{prefix}{n}": J.kind(f"_x_{prefix}{n}") for n in names}


def decode_transactions(df: DataFrame, text: str = "value_text") -> DataFrame:
    """Add ``bad_reason`` (null for a valid message) and the eight typed transaction fields.

    Fields of a bad message are null, so a partial parse never leaks.
    """
    t = f"`{text}`"
    step = df.select("*", F.expr(J.parse(t, TRANSACTION_TEXT_FIELDS)).alias("_v"))
    step = step.select("*", F.expr(J.as_object("_v")).alias("_obj"),
                       *[F.expr(e).alias(n) for n, e in _fields("", "_v", TRANSACTION_FIELDS).items()])
    step = step.select("*", *[F.expr(e).alias(n) for n, e in _kinds("", TRANSACTION_FIELDS).items()])
    amounts = {f: f"_a_{f}" for f in TRANSACTION_AMOUNT_FIELDS}
    step = step.select(
        "*",
        *[F.expr(J.amount_number(f"_x_{f}", f"_k_{f}")).alias(a) for f, a in amounts.items()],
        F.expr(J.time_instant("_x_txnInitTimestamp", "_k_txnInitTimestamp")).alias("_time"),
    )
    checks = body_checks(t, "_v", "_obj")
    known = " + ".join(f"int(_k_{f} IS NOT NULL)" for f in TRANSACTION_FIELDS)
    checks.append((f"size(_obj) > {known}",
                   f"concat('unknown field: ', array_join({J.unknown_names('_obj', TRANSACTION_FIELDS)}, ','))"))
    for f in TRANSACTION_TEXT_FIELDS:
        checks.append((J.text_bad(f"_k_{f}"), J.quote(f"object or array in text field {f}")))
    for f, a in amounts.items():
        checks.append((f"{a} IS NULL", J.quote(f"amount {f} is not a number")))
    checks.append((J.time_bad("_k_txnInitTimestamp", "_time"), "'txnInitTimestamp is not a valid time'"))
    step = step.select("*", F.expr(J.first_problem(checks)).alias(REASON))
    ok = F.col(REASON).isNull()
    values = {f: F.expr(J.text_value(f"_x_{f}", f"_k_{f}")) for f in TRANSACTION_TEXT_FIELDS}
    values.update({f: F.col(a) for f, a in amounts.items()})
    values["txnInitTimestamp"] = F.col("_time")
    return step.select(*df.columns, REASON, *[F.when(ok, values[f]).alias(f) for f in TRANSACTION_FIELDS])


def fail_on_bad(df: DataFrame, what: str = "transaction message") -> DataFrame:
    """Stop the job at the first bad row read, naming its position and problem.

    Every output column carries the check, so whichever columns a consumer reads, a bad row
    cannot pass unnoticed.
    """
    where = F.concat_ws(" ", F.lit(f"bad {what} at partition"), F.col("topic_partition").cast("string"),
                        F.lit("offset"), F.col("topic_offset").cast("string"), F.lit(":"), F.col(REASON))
    bad = F.col(REASON).isNotNull()
    return df.select(*[F.when(bad, F.raise_error(where)).otherwise(F.col(c)).alias(c)
                       for c in df.columns if c != REASON])


def keep_rows(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, without letting the optimizer copy the
    decoding expressions into the filter.

    A plain ``where`` on a decoded column is pushed below the decoding projections with the
    whole decoder inlined into it, so every message would be parsed several times. Emitting
    each row through a generator (zero or one copy) keeps the decoded columns computed once.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
