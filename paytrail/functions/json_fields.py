"""Rules for single JSON fields of a parsed (variant) message, shared by every decoder.

The rules are built as Spark SQL expression text so the same definition serves DataFrame
code (through ``F.expr``) and SQL functions registered for analysts. Decoding happens in
layers: a field's raw variant ``x`` and its JSON kind ``k`` are computed once, then every
rule reads them. ``k`` comes from ``schema_of_variant``: STRING, BIGINT, DECIMAL(..), DOUBLE,
BOOLEAN, VOID (JSON null), OBJECT<..> or ARRAY<..>; a missing field has ``k`` null.
"""

from __future__ import annotations

from paytrail.schemas import MESSAGE_TIME_FORMAT, MESSAGE_ZONE

# The exact shape of a message time: date, time and exactly three fraction digits.
MESSAGE_TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}$"

# Epoch milliseconds of the years 1 to 9999. Other numbers, such as nanoseconds, are no time.
FIRST_MILLIS, LAST_MILLIS = -62135596800000, 253402300799999


# A JSON number, and a number in text (white space around it and a sign are fine).
_JSON_NUMBER = "-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER_TEXT = "^\\\\s*[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\\\\s*$"


def _name_pattern(name: str) -> str:
    """Matches a field name of which any character may be written as an escape."""
    return "".join(f"(?:{c}|\\\\\\\\u(?i:{ord(c):04x}))" for c in name)


def quote_numbers(text: str, names: tuple[str, ...]) -> str:
    """JSON text in which the numbers of the fields ``names``, at any depth, are text.

    A parsed number loses its spelling (``12.50``, ``1e5``, or digits beyond a double), so it is quoted
    before. Within a JSON string no name can stand between plain quotes and before a colon.
    Few texts have such a number, and a search for the plain names tells sooner which may.
    """
    fields = "|".join(map(_name_pattern, names))
    quoted = f"regexp_replace({text}, '(\"(?:{fields})\"\\\\s*:\\\\s*)({_JSON_NUMBER})(?=[\\\\s,}}])', '$1\"$2\"')"
    plain = f"{text} RLIKE '\"(?:{'|'.join(names)})\"\\\\s*:\\\\s*[-0-9]'"
    return f"CASE WHEN contains({text}, '\\\\u') OR {plain} THEN {quoted} ELSE {text} END"


def parse(text: str, text_names: tuple[str, ...]) -> str:
    """Parse JSON text; null for invalid JSON (also single quotes and repeated names).

    Numbers in the fields ``text_names`` are read as text.
    """
    return f"try_parse_json({quote_numbers(text, text_names)})"


def bind(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def field(v: str, name: str) -> str:
    """The raw variant of field ``name`` of object ``v`` (null when missing)."""
    return f"variant_get({v}, '$.{name}', 'variant')"


def kind(x: str) -> str:
    return f"schema_of_variant({x})"


def as_object(x: str) -> str:
    """The object as a map of its fields; null when ``x`` is not a JSON object."""
    return f"try_variant_get({x}, '$', 'map<string,variant>')"


def as_array(x: str) -> str:
    """The array's elements; null when ``x`` is not a JSON array."""
    return f"try_variant_get({x}, '$', 'array<variant>')"


def unknown_names(obj: str, allowed: tuple[str, ...]) -> str:
    """Field names of a map-typed object that are not in ``allowed`` (exact case)."""
    names = ", ".join(f"'{a}'" for a in allowed)
    return f"filter(map_keys({obj}), k -> NOT k IN ({names}))"


def has_unknown(obj: str, allowed: tuple[str, ...]) -> str:
    return f"exists(map_keys({obj}), k -> NOT k IN ({', '.join(repr(a) for a in allowed)}))"


def absent(k: str) -> str:
    """Missing, or JSON null."""
    return f"({k} IS NULL OR {k} = 'VOID')"


def text_bad(k: str) -> str:
    """A text field may hold text, a number or a boolean; an object or array is bad."""
    return f"(startswith({k}, 'OBJECT') OR startswith({k}, 'ARRAY'))"


def text_value(x: str, k: str) -> str:
    """Text as given; a boolean becomes its text. Missing or null gives null."""
    return f"CASE WHEN {absent(k)} THEN CAST(NULL AS STRING) ELSE variant_get({x}, '$', 'string') END"


def _number(k: str) -> str:
    return f"({k} IN ('BIGINT', 'INT', 'DOUBLE', 'FLOAT') OR startswith({k}, 'DECIMAL'))"


def amount_number(x: str, k: str) -> str:
    """The amount as a double: 0.0 when missing or null; null when it is not a number or
    text holding one (booleans, objects and arrays included)."""
    return (f"CASE WHEN {absent(k)} THEN CAST(0.0 AS DOUBLE) "
            f"WHEN {_number(k)} OR ({k} = 'STRING' AND variant_get({x}, '$', 'string') RLIKE '{NUMBER_TEXT}') "
            f"THEN try_variant_get({x}, '$', 'double') END")


def time_text_value(text: str) -> str:
    """Kolkata wall-clock text of the exact message shape, as an instant; null otherwise."""
    return (f"CASE WHEN {text} RLIKE '{MESSAGE_TIME_SHAPE}' THEN try_to_timestamp(concat({text}, ' {MESSAGE_ZONE}'), "
            f"'{MESSAGE_TIME_FORMAT} VV') END")


def time_instant(x: str, k: str) -> str:
    """The time as an instant: from message text or epoch milliseconds; null when absent
    and also when invalid (tell them apart with :func:`time_bad`)."""
    text = f"variant_get({x}, '$', 'string')"
    return (f"CASE WHEN {k} = 'STRING' THEN {time_text_value(text)} "
            f"WHEN {k} IN ('BIGINT', 'INT') AND try_variant_get({x}, '$', 'bigint') BETWEEN {FIRST_MILLIS} AND {LAST_MILLIS} "
            f"THEN timestamp_millis(try_variant_get({x}, '$', 'bigint')) END")


def time_bad(k: str, instant: str) -> str:
    """A present time that is neither valid message text nor epoch milliseconds."""
    return f"(NOT {absent(k)} AND {instant} IS NULL)"


def first_problem(checks: list[tuple[str, str]]) -> str:
    """The reason of the first failing check, or null when all pass.

    Each reason is SQL expression text (a quoted literal, or an expression).
    """
    arms = " ".join(f"WHEN {bad} THEN {reason}" for bad, reason in checks)
    return f"CASE {arms} END"


def quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
