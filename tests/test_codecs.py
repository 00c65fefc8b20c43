import datetime

import pytest
from pyspark.sql import functions as F

from paytrail.functions.profiles import (decode_profiles, profile_json, register_profile_parser,
                                         with_sentinel)
from paytrail.functions.timestamps import from_message_text, local_date, to_message_text
from paytrail.functions.transactions import decode_transactions, fail_on_bad

# Made-up transaction bodies for the test.
BASE = ('"payee_ifsc_code":"SHOP0000001","payee_account_number":"000123","payee_settlement_amount":250.75,'
        '"payer_ifsc_code":"BANK0000042","payer_account_number":"0012",'
        '"payer_settlement_amount":251.5,"txnId":"T1","txnInitTimestamp":"2026-02-14 09:30:15.250"')

TXN_CASES = [
    ("{" + BASE + "}", True),
    ("  {" + BASE + '} {"note":"resent"}', True),
    ("{" + BASE.replace('"payee_settlement_amount":250.75,', "") + "}", True),
    ("{" + BASE.replace("250.75", '"250.75"') + "}", True),
    ("{" + BASE.replace('"0012"', "12") + "}", True),
    ("{" + BASE.replace('"2026-02-14 09:30:15.250"', "1771041615250") + "}", True),
    ("{" + BASE.replace(',"txnId":"T1"', "") + "}", True),
    ("{\n  " + BASE.replace(",", ",\n  ") + "\n}\n", True),
    (None, False),
    ("", False),
    ("   \n", False),
    ("null", False),
    ("[{" + BASE + "}]", False),
    ("{" + BASE.replace('"', "'") + "}", False),
    ("{" + BASE[:40], False),
    ("{" + BASE + ',"channel":"UPI"}', False),
    ("{" + BASE.replace('"txnId"', '"TxnId"') + "}", False),
    ("{" + BASE.replace(".250", "") + "}", False),
    ("{" + BASE.replace("2026-02-14", "2026-02-30") + "}", False),
    ("{" + BASE.replace('"000123"', '{"id":"000123"}') + "}", False),
    ("{" + BASE.replace("250.75", '"abc"') + "}", False),
    ("{" + BASE.replace("250.75", "true") + "}", False),
]


def _decode(spark, texts):
    df = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)],
                               "topic_offset long, topic_partition int, value_text string")
    return {r.topic_offset: r for r in decode_transactions(df).collect()}


def test_transaction_rules(spark):
    rows = _decode(spark, [t for t, _ in TXN_CASES])
    for i, (text, valid) in enumerate(TXN_CASES):
        assert (rows[i].bad_reason is None) == valid, (text, rows[i].bad_reason)
        if not valid:
            assert rows[i].payer_account_number is None and rows[i].txnId is None


def test_transaction_values(spark):
    rows = _decode(spark, [t for t, _ in TXN_CASES[:7]])
    expected_time = datetime.datetime(2026, 2, 14, 4, 0, 15, 250000, tzinfo=datetime.timezone.utc)
    assert rows[0].payee_account_number == "000123" and rows[0].payer_settlement_amount == 251.5
    assert rows[0].txnInitTimestamp.replace(tzinfo=datetime.timezone.utc) == expected_time
    assert rows[2].payee_settlement_amount == 0.0
    assert rows[3].payee_settlement_amount == 250.75
    assert rows[4].payer_account_number == "12"
    assert rows[5].txnInitTimestamp.replace(tzinfo=datetime.timezone.utc) == expected_time
    assert rows[6].txnId is None


def test_strict_parse_fails_on_bad_message(spark):
    df = spark.createDataFrame([(0, 1, "{" + BASE + "}"), (0, 2, "null")],
                               "topic_partition int, topic_offset long, value_text string")
    strict = fail_on_bad(decode_transactions(df).drop("value_text"))
    with pytest.raises(Exception, match="offset 2"):
        strict.select("txnId").collect()


# Made-up profile bodies for the test.
ENTRY = '{"settlementAmount":250.75,"txnId":"T1","txnInitTimestamp":"2026-02-14 09:30:15.250"}'
KEY = '{"accountNumber":"0012","IFSC_Code":"BANK0000042","profileType":"Payer"}'
PROFILE_CASES = [
    ('{"key":' + KEY + ',"value":[' + ENTRY + "," + ENTRY + "]}", True),
    ('{"value":[' + ENTRY + '],"key":' + KEY + "}", True),
    ('{"key":' + KEY.replace('"BANK0000042"', "null") + ',"value":[]}', True),
    ('{"key":' + KEY + ',"value":[{"txnId":"T2","txnInitTimestamp":"2026-02-14 09:30:15.250"}]}', True),
    ('{"key":' + KEY + "}", True),
    ('{"key":{"accountNumber":"error","IFSC_Code":"error","profileType":"error"},"value":[]}', True),
    ('{"key":' + KEY + ',"value":"[]"}', False),
    ('{"key":' + KEY + ',"value":[' + ENTRY.replace(".250", "") + "]}", False),
    ('{"key":' + KEY + ',"value":[' + ENTRY + '],"extra":1}', False),
    ('{"key":' + KEY.replace("}", ',"channel":"x"}') + ',"value":[]}', False),
    ('{"key":' + KEY + ',"value":[' + ENTRY.replace("}", ',"x":1}') + "]}", False),
    ('{"key":' + KEY + ',"value":[1]}', False),
    ('{"key":"0012","value":[]}', False),
    ("", False),
    (None, False),
    ("null", False),
]


def test_profile_rules_and_sentinel(spark):
    df = spark.createDataFrame([(i, 0, t) for i, (t, _) in enumerate(PROFILE_CASES)],
                               "topic_offset long, topic_partition int, value_text string")
    rows = {r.topic_offset: r for r in with_sentinel(decode_profiles(df)).collect()}
    for i, (text, valid) in enumerate(PROFILE_CASES):
        r = rows[i]
        assert r.is_sentinel == (not valid), (text, r.bad_reason)
        if not valid:
            assert (r.accountNumber, r.IFSC_Code, r.profileType, r.value) == ("error", "error", "error", [])
    assert rows[3].value[0].settlementAmount == 0.0
    assert rows[4].value == []
    assert rows[5].is_sentinel is False
    register_profile_parser(spark, "extractColumn")
    df.createOrReplaceTempView("made_up_profiles")
    sql_rows = {r.topic_offset: r.p for r in spark.sql(
        "SELECT topic_offset, extractColumn(value_text) AS p FROM made_up_profiles").collect()}
    for i in rows:
        assert sql_rows[i].key.accountNumber == rows[i].accountNumber
        assert sql_rows[i].value == rows[i].value


def test_serialize_then_parse_is_identity(spark, sf01):
    versions = spark.read.parquet(f"{sf01}/profile_versions.parquet")
    encoded = versions.select("key", "value", profile_json(F.col("key"), F.col("value")).alias("value_text"))
    decoded = decode_profiles(encoded.select(F.lit(0).alias("topic_partition"), F.lit(0).alias("topic_offset"),
                                             "value_text", F.struct("key", "value").alias("orig")))
    assert decoded.where("bad_reason IS NOT NULL").count() == 0
    truncated = F.transform("orig.value", lambda e: F.struct(
        e["settlementAmount"].alias("settlementAmount"), e["txnId"].alias("txnId"),
        F.date_trunc("millisecond", e["txnInitTimestamp"]).alias("txnInitTimestamp")))
    diff = decoded.where(~F.col("value").eqNullSafe(truncated) | ~F.col("accountNumber").eqNullSafe(F.col("orig.key.accountNumber")))
    assert diff.count() == 0
    missing = versions.where(F.col("key.IFSC_Code").isNull()).count()
    assert encoded.where(F.col("value_text").contains('"IFSC_Code":null')).count() == missing


def test_times_do_not_depend_on_session_zone(spark):
    ts = datetime.datetime(2026, 2, 14, 4, 0, 15, 250999, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
    results = []
    for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([tuple(r) for r in df.select(
            to_message_text(F.col("t")).alias("text"),
            F.unix_micros(from_message_text(to_message_text(F.col("t")))).alias("back"),
            local_date(F.col("t")).cast("string").alias("day")).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0][0] == ("2026-02-14 09:30:15.250", 1771041615250000, "2026-02-14")
    assert results[0][1] == (None, None, None)
