"""Mending of transaction messages that are bad by form while their content is whole."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from paytrail.schemas import TRANSACTION_FIELDS

_BLANKS = " \t\r\n"
_QUOTED = re.compile(r'"(?:[^"\\]|\\.)*"|\'((?:[^\'\\]|\\.)*)\'', re.DOTALL)
_ESCAPED = re.compile(r'\\.|"', re.DOTALL)
_TIME_WITHOUT_MILLIS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_FIELDS = {name.translate(_LOWER_CASE): name for name in TRANSACTION_FIELDS}


class _Number(str):
    """A number as it was spelled."""


class _Object(list):
    """The fields of an object, repeated names included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _double_quoted(found: re.Match) -> str:
    if found[1] is None:
        return found[0]
    return '"' + _ESCAPED.sub(lambda part: {'"': '\\"', "\\'": "'"}.get(part[0], part[0]), found[1]) + '"'


def mended_message(text: str | None) -> str | None:
    """The message as one JSON object with transaction fields only, or None when nothing can be read.

    An array of one object is read as that object, and single quotes as double ones. Field names get their
    usual case, other fields are dropped, and a time without milliseconds gets them. Numbers keep their
    spelling. Values are not checked here: the decoder has to accept the result.
    """
    reader = json.JSONDecoder(object_pairs_hook=_Object, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
    try:
        message, _ = reader.raw_decode(_QUOTED.sub(_double_quoted, text or "").lstrip(_BLANKS))
    except (ValueError, RecursionError):
        return None
    if type(message) is list and len(message) == 1:
        message = message[0]
    if not isinstance(message, _Object):
        return None
    fields = [(_FIELDS[name.translate(_LOWER_CASE)], value) for name, value in message if name.translate(_LOWER_CASE) in _FIELDS]
    kept = dict(fields)
    if not kept or len(kept) < len(fields) or any(isinstance(value, list) for value in kept.values()):
        return None
    time = kept.get("txnInitTimestamp")
    if isinstance(time, _Number) and len(time) < 20 and time.lstrip("-").isdigit():
        kept["txnInitTimestamp"] = int(time)
    elif isinstance(time, str) and _TIME_WITHOUT_MILLIS.fullmatch(time):
        kept["txnInitTimestamp"] = time + ".000"
    return json.dumps(kept)


def _mend(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(mended_message).astype(object)


def mended_messages(texts: Column) -> Column:
    """:func:`mended_message` for a column of message texts."""
    # Ship this module's code with the query, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.pandas_udf(_mend, "string")(texts)
