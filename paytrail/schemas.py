"""Record types, field names and the constants the message formats depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# Profile roles: the type id and the name stored in every profile key.
PAYER = "Payer"
PAYEE = "Payee"
PROFILE_TYPES = {0: PAYER, 1: PAYEE}

# The count trigger fires at every Nth entry of a key.
DEFAULT_EVERY_N = 2

# Times in messages are wall-clock text in this zone, with milliseconds.
MESSAGE_ZONE = "Asia/Kolkata"
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Key fields of a malformed profile message after it is replaced by the sentinel.
SENTINEL_VALUE = "error"

# The eight fields of a transaction message, in their usual order.
TRANSACTION_FIELDS = (
    "payee_ifsc_code",
    "payee_account_number",
    "payee_settlement_amount",
    "payer_ifsc_code",
    "payer_account_number",
    "payer_settlement_amount",
    "txnId",
    "txnInitTimestamp",
)
TRANSACTION_TEXT_FIELDS = (
    "payee_ifsc_code",
    "payee_account_number",
    "payer_ifsc_code",
    "payer_account_number",
    "txnId",
)
TRANSACTION_AMOUNT_FIELDS = ("payee_settlement_amount", "payer_settlement_amount")

KEY_FIELDS = ("accountNumber", "IFSC_Code", "profileType")
ENTRY_FIELDS = ("settlementAmount", "txnId", "txnInitTimestamp")
PROFILE_FIELDS = ("key", "value")

TRANSACTION = T.StructType(
    [
        T.StructField("payee_ifsc_code", T.StringType()),
        T.StructField("payee_account_number", T.StringType()),
        T.StructField("payee_settlement_amount", T.DoubleType()),
        T.StructField("payer_ifsc_code", T.StringType()),
        T.StructField("payer_account_number", T.StringType()),
        T.StructField("payer_settlement_amount", T.DoubleType()),
        T.StructField("txnId", T.StringType()),
        T.StructField("txnInitTimestamp", T.TimestampType()),
    ]
)

PROFILE_KEY = T.StructType(
    [
        T.StructField("accountNumber", T.StringType()),
        T.StructField("IFSC_Code", T.StringType()),
        T.StructField("profileType", T.StringType()),
    ]
)

PROFILE_ENTRY = T.StructType(
    [
        T.StructField("settlementAmount", T.DoubleType()),
        T.StructField("txnId", T.StringType()),
        T.StructField("txnInitTimestamp", T.TimestampType()),
    ]
)

HISTORY = T.ArrayType(PROFILE_ENTRY)

PROFILE = T.StructType([T.StructField("key", PROFILE_KEY), T.StructField("value", HISTORY)])

# A landed topic: one row per record read from the topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("append_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Stored profile versions: the profile plus its position, load number and partition column.
PROFILE_VERSION = T.StructType(
    [
        T.StructField("key", PROFILE_KEY),
        T.StructField("value", HISTORY),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("profileType", T.StringType()),
    ]
)

# Message files written in place of a topic.
MESSAGE_FILE = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
    ]
)

TYPED_TRANSACTION = T.StructType([T.StructField("seq", T.LongType())] + list(TRANSACTION.fields))
