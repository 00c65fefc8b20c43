"""Profile messages: strict decoding, the sentinel for bad messages, and serialization.

A profile message is ``{"key": {accountNumber, IFSC_Code, profileType}, "value": [entry, ...]}``
with entries ``{settlementAmount, txnId, txnInitTimestamp}``. Decoding follows the
transaction rules at every level, plus: no field names other than these in their places,
``key`` an object, ``value`` an array of objects; a missing or null ``key`` gives null key
fields and a missing or null ``value`` an empty history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions import json_fields as J
from paytrail.functions.timestamps import to_message_text
from paytrail.functions.transactions import REASON, body_checks
from paytrail.schemas import ENTRY_FIELDS, KEY_FIELDS, MESSAGE_TIME_FORMAT, MESSAGE_ZONE, PROFILE_FIELDS, SENTINEL_VALUE

TEXT_FIELDS = (*KEY_FIELDS, "txnId")
ENTRY_TYPE = "struct<settlementAmount:double,txnId:string,txnInitTimestamp:timestamp>"
HISTORY_TYPE = f"array<{ENTRY_TYPE}>"
KEY_TYPE = "struct<accountNumber:string,IFSC_Code:string,profileType:string>"
PROFILE_TYPE = f"struct<key:{KEY_TYPE},value:{HISTORY_TYPE}>"


def _entry_kinds_sql(arr: str) -> str:
    """Each history element decoded in three steps, each reading the one before, so every
    part is extracted once: its object form and field variants, their kinds, then values."""
    fields = dict(zip(("a", "t", "ts"), ENTRY_FIELDS))
    first = ", ".join([f"'o', {J.as_object('e')}"] + [f"'{s}', {J.field('e', f)}" for s, f in fields.items()])
    step1 = f"transform({arr}, e -> named_struct({first}))"
    second = ", ".join([f"'{s}', e.{s}" for s in ("o", *fields)] + [f"'k{s}', {J.kind(f'e.{s}')}" for s in fields])
    step2 = f"transform({step1}, e -> named_struct({second}))"
    third = (f"'o', e.o, 'kt', e.kt, 'kts', e.kts, 'am', {J.amount_number('e.a', 'e.ka')}, "
             f"'tx', {J.text_value('e.t', 'e.kt')}, 'ti', {J.time_instant('e.ts', 'e.kts')}")
    return f"transform({step2}, e -> named_struct({third}))"


def _entry_checks(ents: str) -> list[tuple[str, str]]:
    return [
        (f"coalesce(exists({ents}, e -> e.o IS NULL), false)", "'history entry is not an object'"),
        (f"coalesce(exists({ents}, e -> {J.has_unknown('e.o', ENTRY_FIELDS)}), false)", "'unknown entry field'"),
        (f"coalesce(exists({ents}, e -> {J.text_bad('e.kt')}), false)", "'object or array in entry field txnId'"),
        (f"coalesce(exists({ents}, e -> e.am IS NULL), false)", "'entry settlementAmount is not a number'"),
        (f"coalesce(exists({ents}, e -> {J.time_bad('e.kts', 'e.ti')}), false)",
         "'entry txnInitTimestamp is not a valid time'"),
    ]


def _history_value_sql(ents: str) -> str:
    entry = "named_struct('settlementAmount', e.am, 'txnId', e.tx, 'txnInitTimestamp', e.ti)"
    return f"coalesce(transform({ents}, e -> {entry}), CAST(array() AS {HISTORY_TYPE}))"


def _profile_checks(text: str, v: str, obj: str, key: str, key_kind: str, keyobj: str, key_kinds: dict[str, str],
                    value_kind: str, arr: str, ents: str) -> list[tuple[str, str]]:
    checks = body_checks(text, v, obj)
    checks.append((J.has_unknown(obj, PROFILE_FIELDS),
                   f"concat('unknown field: ', array_join({J.unknown_names(obj, PROFILE_FIELDS)}, ','))"))
    checks.append((f"(NOT {J.absent(key_kind)} AND {keyobj} IS NULL)", "'key is not an object'"))
    checks.append((f"(NOT {J.absent(key_kind)} AND {J.has_unknown(keyobj, KEY_FIELDS)})",
                   f"concat('unknown key field: ', array_join({J.unknown_names(keyobj, KEY_FIELDS)}, ','))"))
    for f in KEY_FIELDS:
        checks.append((J.text_bad(key_kinds[f]), J.quote(f"object or array in key field {f}")))
    checks.append((f"(NOT {J.absent(value_kind)} AND {arr} IS NULL)", "'history is not an array'"))
    return checks + _entry_checks(ents)


def decode_profiles(df: DataFrame, text: str = "value_text") -> DataFrame:
    """Add ``bad_reason`` (null when valid), the key fields and ``value`` (the history).

    Fields of a bad message are null: a partial parse never leaks. Each part of the message
    is extracted once, in layers, and every rule reads those columns.
    """
    t = f"`{text}`"
    step = df.select("*", F.expr(J.parse(t, TEXT_FIELDS)).alias("_v"))
    step = step.select("*", F.expr(J.as_object("_v")).alias("_obj"), F.expr(J.field("_v", "key")).alias("_key"),
                       F.expr(J.field("_v", "value")).alias("_val"))
    step = step.select("*", F.expr(J.kind("_key")).alias("_kkey"), F.expr(J.as_object("_key")).alias("_keyobj"),
                       F.expr(J.kind("_val")).alias("_kval"), F.expr(J.as_array("_val")).alias("_arr"),
                       *[F.expr(J.field("_key", f)).alias(f"_x_{f}") for f in KEY_FIELDS])
    step = step.select("*", *[F.expr(J.kind(f"_x_{f}")).alias(f"_k_{f}") for f in KEY_FIELDS],
                       F.expr(_entry_kinds_sql("_arr")).alias("_ents"))
    checks = _profile_checks(t, "_v", "_obj", "_key", "_kkey", "_keyobj", {f: f"_k_{f}" for f in KEY_FIELDS},
                             "_kval", "_arr", "_ents")
    step = step.select("*", F.expr(J.first_problem(checks)).alias(REASON))
    ok = F.col(REASON).isNull()
    return step.select(
        *df.columns, REASON,
        *[F.when(ok, F.expr(J.text_value(f"_x_{f}", f"_k_{f}"))).alias(f) for f in KEY_FIELDS],
        F.when(ok, F.expr(_history_value_sql("_ents"))).cast(HISTORY_TYPE).alias("value"),
    )


# Messages as :func:`profile_json` writes them, with an account number. All of them are valid, though others are too:
# times on a 29 February, for one, are left to the decoder. No quantifier ever steps back, so long histories are no trouble.
_TEXT = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt])*+"'
_AMOUNT = r"-?(?:0|[1-9][0-9]{0,17}+)(?:[.][0-9]{1,18}+)?+(?:E-?[0-9]{1,2}+)?+"
_DAY = ("(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)")
_TIME = f'"(?:19[5-9]|20[0-9])[0-9]-{_DAY} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{{3}}"'
_ENTRY = f'[{{]"settlementAmount":{_AMOUNT},"txnId":(?:null|{_TEXT}),"txnInitTimestamp":(?:null|{_TIME})[}}]'
_PLAIN_MESSAGE = (f'\\A[{{]"key":[{{]"accountNumber":(?!""){_TEXT},"IFSC_Code":(?:null|{_TEXT}),"profileType":(?:null|{_TEXT})[}}],'
                  f'"value":\\[(?:{_ENTRY}(?:,{_ENTRY})*+)?+\\][}}]\\z')
#: Longer messages are left to the decoder, which can't parse any number of bytes.
_PLAIN_BYTES = 8_000_000


def plain_profile_key(text: Column) -> Column:
    """The key fields of a message that is plainly valid, without decoding its history; null for any other message."""
    key = F.from_json(F.concat(F.substring_index(text, ',"value":[', 1), F.lit("}")), f"key {KEY_TYPE}")["key"]
    return F.when((F.octet_length(text) <= _PLAIN_BYTES) & text.rlike(_PLAIN_MESSAGE), key)


def profile_or_sentinel_sql(text: str) -> str:
    """SQL turning message text into a profile struct, or the sentinel when it is bad.

    A single expression, so it can be the body of a SQL function. The message, its parts and the parts'
    kinds are each bound to a name, and so worked out once.
    """
    message = ", ".join(["'o', " + J.as_object("v"), "'key', " + J.field("v", "key"), "'val', " + J.field("v", "value")])
    parts = ", ".join([
        f"'kk', {J.kind('m.key')}", f"'ko', {J.as_object('m.key')}", f"'kv', {J.kind('m.val')}", f"'arr', {J.as_array('m.val')}",
        *[f"'{f}', {J.field('m.key', f)}" for f in KEY_FIELDS]])
    kinds = ", ".join([f"'ents', {_entry_kinds_sql('p.arr')}", *[f"'{f}', {J.kind(f'p.{f}')}" for f in KEY_FIELDS]])
    checks = _profile_checks(text, "v", "m.o", "m.key", "p.kk", "p.ko", {f: f"k.{f}" for f in KEY_FIELDS}, "p.kv", "p.arr", "k.ents")
    s = J.quote(SENTINEL_VALUE)
    sentinel = (f"named_struct('key', named_struct('accountNumber', {s}, 'IFSC_Code', {s}, 'profileType', {s}), "
                f"'value', CAST(array() AS {HISTORY_TYPE}))")
    fields = ", ".join(f"{J.quote(f)}, {J.text_value(f'p.{f}', f'k.{f}')}" for f in KEY_FIELDS)
    parsed = f"named_struct('key', named_struct({fields}), 'value', {_history_value_sql('k.ents')})"
    profile = f"CASE WHEN ({J.first_problem(checks)}) IS NULL THEN {parsed} ELSE {sentinel} END"
    for value, name in ((f"named_struct({kinds})", "k"), (f"named_struct({parts})", "p"), (f"named_struct({message})", "m"),
                        (J.parse(text, TEXT_FIELDS), "v")):
        profile = J.bind(value, name, profile)
    return f"CAST({profile} AS {PROFILE_TYPE})"


def with_sentinel(decoded: DataFrame) -> DataFrame:
    """Replace every bad message by the sentinel profile instead of dropping it.

    The sentinel has all key fields ``error`` and an empty history; ``is_sentinel`` marks it.
    """
    bad = F.col(REASON).isNotNull()
    out = decoded
    for f in KEY_FIELDS:
        out = out.withColumn(f, F.when(bad, F.lit(SENTINEL_VALUE)).otherwise(F.col(f)))
    out = out.withColumn("value", F.when(bad, F.array().cast(HISTORY_TYPE)).otherwise(F.col("value")))
    return out.withColumn("is_sentinel", bad)


def register_profile_parser(spark: SparkSession, name: str = "extractColumn") -> None:
    """Register ``name(text)`` in SQL: a profile struct, or the sentinel for bad or null text."""
    body = profile_or_sentinel_sql("text")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS {PROFILE_TYPE} RETURN {body}")


JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": MESSAGE_ZONE}


def profile_json(key: Column, value: Column) -> Column:
    """Compact profile JSON as the profile topic carries it.

    Fields in their fixed order, null fields written as null, an empty history as ``[]``,
    times as Kolkata wall-clock text truncated to milliseconds.
    """
    return F.to_json(F.struct(key.alias("key"), value.alias("value")), JSON_OPTIONS)


def entry_json_bytes(entry: Column) -> Column:
    """UTF-8 byte length of one serialized history entry, with the amount spelled as the
    shortest plain decimal that reads back as the same double (always with a fraction)."""
    amount = entry["settlementAmount"]
    txn = entry["txnId"]
    ts = entry["txnInitTimestamp"]
    amount_len = F.when(amount.isNull(), F.lit(4)).otherwise(plain_decimal_length(amount))
    txn_len = F.when(txn.isNull(), F.lit(4)).otherwise(F.octet_length(F.to_json(F.array(txn))) - 2)
    ts_len = F.when(ts.isNull(), F.lit(4)).otherwise(F.octet_length(to_message_text(ts)) + 2)
    fixed = len('{"settlementAmount":,"txnId":,"txnInitTimestamp":}')
    return F.lit(fixed) + amount_len + txn_len + ts_len


def key_json_bytes(account: Column, ifsc: Column, role: Column) -> Column:
    """UTF-8 byte length of a profile message without its history entries and commas."""
    key_json = F.to_json(F.struct(account.alias("accountNumber"), ifsc.alias("IFSC_Code"), role.alias("profileType")),
                         JSON_OPTIONS)
    return F.octet_length(key_json) + F.lit(len('{"key":,"value":[]}'))


def plain_decimal_length(x: Column) -> Column:
    """Length of the shortest plain decimal spelling of a double, with a fraction part.

    Spark spells doubles like Java, switching to ``d.dddE±k`` outside [1e-3, 1e7); the
    digits are the same, so the plain length follows from the mantissa and exponent.
    """
    s = x.cast("string")
    sign = F.when(s.startswith("-"), F.lit(1)).otherwise(F.lit(0))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.split_part(body, F.lit("E"), F.lit(1))
    exponent = F.split_part(body, F.lit("E"), F.lit(2)).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, "[.]", ""), "0+$", "")
    d = F.greatest(F.length(digits), F.lit(1))
    big = F.lit(1) + exponent + F.lit(1) + F.greatest(d - exponent - 1, F.lit(1))
    small = F.lit(2) + (-exponent - 1) + d
    expanded = F.when(exponent >= 0, big).otherwise(small)
    return sign + F.when(s.contains("E"), expanded).otherwise(F.length(body))
