"""A plain-Python statement of the message rules, used as a brute-force check of the Spark
decoders on small tables."""

from __future__ import annotations

import datetime
import json
import math
import re
from zoneinfo import ZoneInfo

TXN_FIELDS = ("payee_ifsc_code", "payee_account_number", "payee_settlement_amount", "payer_ifsc_code",
              "payer_account_number", "payer_settlement_amount", "txnId", "txnInitTimestamp")
TXN_AMOUNTS = ("payee_settlement_amount", "payer_settlement_amount")
TIME_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
KOLKATA = ZoneInfo("Asia/Kolkata")


class Bad(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("repeated name")
    return dict(pairs)


def first_object(text):
    if text is None or text.strip(" \t\r\n") == "":
        raise Bad("empty")
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=_no_repeats).raw_decode(text.lstrip(" \t\r\n"))
    except ValueError as e:
        raise Bad(str(e))
    if not isinstance(obj, dict):
        raise Bad("not an object")
    return obj


def text_value(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        raise Bad("container in text")
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def amount_value(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Bad("amount")
    if isinstance(v, (int, float)):
        return float(v)
    try:
        x = float(v.strip())
    except ValueError:
        raise Bad("amount text")
    if math.isnan(x) and v.strip().lower() not in ("nan",):
        raise Bad("amount text")
    return x


def time_value(v):
    """Epoch microseconds of a message time, or None."""
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list, float)):
        raise Bad("time")
    if isinstance(v, int):
        return v * 1000
    if not TIME_SHAPE.fullmatch(v):
        raise Bad("time shape")
    try:
        local = datetime.datetime.strptime(v, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=KOLKATA)
    except ValueError:
        raise Bad("time date")
    return round(local.timestamp() * 1_000_000)


def decode_transaction(text):
    """The eight fields (times as epoch microseconds), or None for a bad message."""
    try:
        obj = first_object(text)
        if set(obj) - set(TXN_FIELDS):
            raise Bad("unknown field")
        out = {}
        for f in TXN_FIELDS:
            v = obj.get(f)
            if f in TXN_AMOUNTS:
                out[f] = amount_value(v)
            elif f == "txnInitTimestamp":
                out[f] = time_value(v)
            else:
                out[f] = text_value(v)
        return out
    except Bad:
        return None


def decode_profile(text):
    """(key fields, history as (amount, txnId, micros) tuples), or None for a bad message."""
    try:
        obj = first_object(text)
        if set(obj) - {"key", "value"}:
            raise Bad("unknown field")
        key = obj.get("key")
        if key is None:
            key = {}
        if not isinstance(key, dict) or set(key) - {"accountNumber", "IFSC_Code", "profileType"}:
            raise Bad("key")
        fields = tuple(text_value(key.get(f)) for f in ("accountNumber", "IFSC_Code", "profileType"))
        hist = obj.get("value")
        if hist is None:
            hist = []
        if not isinstance(hist, list):
            raise Bad("history")
        entries = []
        for e in hist:
            if not isinstance(e, dict) or set(e) - {"settlementAmount", "txnId", "txnInitTimestamp"}:
                raise Bad("entry")
            entries.append((amount_value(e.get("settlementAmount")), text_value(e.get("txnId")),
                            time_value(e.get("txnInitTimestamp"))))
        return fields, entries
    except Bad:
        return None
