"""The loader decodes only the last profile of each identity, and every message that isn't plainly valid."""

import datetime

from pyspark.sql import functions as F

from paytrail.functions.profiles import decode_profiles, plain_profile_key
from paytrail.operators import messages as M
from paytrail.operators.table import precombine
from paytrail.plans.table import arrived_profiles
from paytrail.schemas import KEY_FIELDS, TOPIC_RECORD
from paytrail.sources.topics import record_bodies

# Made-up messages: an account's growing history at two branches, another account, and odd ones.
ENTRY = '{"settlementAmount":%s,"txnId":"t\\"1","txnInitTimestamp":%s}'
GOOD = ENTRY % ("12.5", '"2026-01-31 10:00:00.000"')


def _message(account, ifsc, *entries):
    return '{"key":{"accountNumber":%s,"IFSC_Code":"%s","profileType":"Payer"},"value":[%s]}' % (account, ifsc, ",".join(entries))


MESSAGES = [
    _message('"1"', "A", GOOD, GOOD), _message('"1"', "B", GOOD, GOOD), _message('"1"', "A", *[GOOD] * 4), _message('"2"', "A", GOOD, GOOD),
    _message('"1"', "A", ENTRY % ("1.0", '"2026-02-30 10:00:00.000"')), _message("null", "A", GOOD), _message('""', "A", GOOD),
    _message('"2"', "A", ENTRY % ('"NaN"', "null")), _message('"1"', "A", GOOD) + " ", None]


def _records(spark):
    day = datetime.datetime(2026, 1, 1)
    rows = [(0, n, day, None, text and bytearray(text.encode())) for n, text in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_only_last_and_odd_messages_are_decoded(spark):
    positions = M.positions_to_decode(record_bodies(_records(spark))).collect()
    assert sorted(row.topic_offset for row in positions) == [2, 3, 4, 5, 6, 7, 8, 9]


def test_plain_messages_have_the_decoders_key(spark, sf01):
    topic = spark.read.parquet(f"{sf01}/profile_messages.parquet").unionByName(_records(spark))
    decoded = decode_profiles(record_bodies(topic, dedupe=False)).withColumn("plain", plain_profile_key(F.col("value_text")))
    plain = decoded.where("plain IS NOT NULL")
    assert plain.count() > 300
    assert plain.where(F.col("bad_reason").isNotNull() | ~F.col("plain").eqNullSafe(F.struct(*KEY_FIELDS))).isEmpty()


def test_a_load_holds_the_last_profile_of_each_identity(spark, sf01):
    every = M.profiles_or_sentinels(record_bodies(spark.read.parquet(f"{sf01}/profile_messages.parquet")), keep=["append_ts"])
    want = precombine(every, F.struct(*M.ARRIVAL)).withColumn("seq", F.col("topic_offset"))
    got = arrived_profiles(spark, sf01)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
