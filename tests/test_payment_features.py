"""The payer's past of each payment compared with a plain search, in one micro-batch and in several."""

import datetime
import math
import os

import pytest

from paytrail import storage
from paytrail.plans import streams
from paytrail.schemas import TOPIC_RECORD
from paytrail.streaming.payment_features import ExactSum, start_payment_features

DAY = datetime.timedelta(days=1)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_micro_batches_change_no_row(spark, sf001):
    work = storage.new_work_dir(spark, "cut-topic")
    topic = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    middle = topic.selectExpr("percentile_approx(append_ts, array(0.3, 0.6))").first()[0]
    for part in (topic.append_ts < middle[0], (topic.append_ts >= middle[0]) & (topic.append_ts < middle[1]), topic.append_ts >= middle[1]):
        topic.where(part).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        # Each start works off what has arrived since the last one.
        records = spark.readStream.schema(TOPIC_RECORD).parquet(f"{work}/topic")
        for query in start_payment_features(spark, records, f"{work}/out", f"{work}/records", f"{work}/checkpoint"):
            query.awaitTermination()
    whole = streams.live_payment_features(spark, sf001)
    assert sorted(map(str, spark.read.parquet(f"{work}/out").collect())) == sorted(map(str, whole.collect()))


def test_exact_sum_forgets_what_is_taken_away():
    total = ExactSum()
    for amount in (0.1, 1e300, math.inf, 5e-324):
        total.add(amount)
    assert total.over() == math.inf
    total.add(math.inf, -1)
    total.add(1e300, -1)
    total.add(5e-324, -1)
    assert (total.over(), total.over(2)) == (0.1, 0.05)
    for _ in range(2):
        total.add(1.7e308)
    assert total.over() == math.inf
