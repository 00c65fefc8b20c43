"""Values that a parsed message could lose or that could stop a job. All bodies are made up."""

import pytest
from pyspark.sql import functions as F

from paytrail.functions.profiles import decode_profiles, register_profile_parser
from paytrail.functions.transactions import decode_transactions, fail_on_bad

NANOSECONDS = "1771041615250000000"


def _rows(spark, *texts):
    return spark.createDataFrame(
        [(0, n, t) for n, t in enumerate(texts)], "topic_partition int, topic_offset long, value_text string")


@pytest.mark.parametrize("number", ["12.50", "1e5", "-0.10", "123456789012345678901234567890123456789012", "17"])
def test_numbers_in_text_fields_keep_their_spelling(spark, number):
    row = decode_transactions(_rows(spark, f'{{"txnId" : {number},"payer_account_number":"\\"txnId\\": 9.90"}}')).first()
    assert row.txnId == number and row.payer_account_number == '"txnId": 9.90'
    escaped = decode_transactions(_rows(spark, f'{{"t\\u0078n\\u0049d":{number}}}')).first()
    assert escaped.txnId == number
    text = f'{{"key":{{"accountNumber":{number}}},"value":[{{"txnId":{number} }},{{"settlementAmount":2,"txnId":{number}}}]}}'
    row = decode_profiles(_rows(spark, text)).first()
    assert [row.accountNumber, *(entry.txnId for entry in row.value)] == [number] * 3
    register_profile_parser(spark, "read_profile")
    profile = _rows(spark, text).select(F.expr("read_profile(value_text)")).first()[0]
    assert profile.key.accountNumber == number and profile.value == row.value


def test_text_that_only_begins_like_a_number_is_no_amount(spark):
    texts = ["12d", "0x1p3", "1f", "", " ", "1 2", "1e", "--1", "12", " 1.5 ", "+2", "1e3", ".5", "5."]
    rows = decode_transactions(_rows(spark, *[f'{{"payer_settlement_amount":"{text}"}}' for text in texts])).orderBy("topic_offset").collect()
    assert [r.payer_settlement_amount for r in rows] == [None] * 8 + [12.0, 1.5, 2.0, 1000.0, 0.5, 5.0]
    entries = [f'{{"value":[{{"settlementAmount":"{text}"}}]}}' for text in texts]
    found = decode_profiles(_rows(spark, *entries)).orderBy("topic_offset").collect()
    assert [r.bad_reason is None for r in found] == [False] * 8 + [True] * 6


def test_invalid_numbers_stay_invalid(spark):
    rows = decode_transactions(_rows(spark, *[f'{{"txnId":{number}}}' for number in ("01", "1.", "+1", "-", "1e", ".5", "NaN")]))
    assert all(r.bad_reason == "not valid JSON" for r in rows.collect())


def test_the_sql_function_parses_a_message_once(spark):
    register_profile_parser(spark, "read_profile")
    plan = _rows(spark, "{}").select(F.expr("read_profile(value_text)"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1


def test_a_time_out_of_range_is_a_bad_record(spark):
    rows = _rows(spark, f'{{"txnInitTimestamp":{NANOSECONDS}}}', '{"txnInitTimestamp":1771041615250}')
    bad, good = decode_transactions(rows).orderBy("topic_offset").collect()
    assert "not a valid time" in bad.bad_reason and good.bad_reason is None and good.txnInitTimestamp
    entry = f'{{"key":{{}},"value":[{{"txnInitTimestamp":{NANOSECONDS}}}]}}'
    assert "not a valid time" in decode_profiles(_rows(spark, entry)).first().bad_reason


def test_strict_decoding_passes_clean_input(spark):
    rows = fail_on_bad(decode_transactions(_rows(spark, '{"txnId":"a"}', '{"txnId":"b"}')))
    assert sorted(r.txnId for r in rows.collect()) == ["a", "b"]
