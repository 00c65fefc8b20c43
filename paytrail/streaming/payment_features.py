"""What a payer had done before each arriving payment, on a stream, to score payments and to train on the same values.

State per payer account: the number and sum of its payments, its last arrival, the payments of the last 24 hours,
and the payee and a digest of every payment, by which new payees and retries are known. Payers are dealt over
groups that are worked on together, as the histories of the count trigger are. Sums are exact, so they do not
depend on how the stream is cut into micro-batches. Payments without an account have no past. They are spread
over all groups, since only their retries need to meet.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from paytrail.schemas import TRANSACTION_AMOUNT_FIELDS, TRANSACTION_FIELDS
from paytrail.streaming import count_trigger
from paytrail.streaming import jobs as J
from paytrail.streaming.count_trigger import ARRIVAL, BUCKETS, GrowingLists, in_arrival_order, start_with_lists

DAY_US = 24 * 60 * 60 * 1_000_000
_SMALLEST = 1074  # doubles are whole multiples of 2 ** -1074
_OUTPUT = ("topic_partition int, topic_offset long, payer_account_number string, txnId string, past_count long, past_mean double, "
           "day_count long, day_amount double, since_last_ms long, new_payee boolean")


class ExactSum:
    """A sum of doubles that is rounded only when it is read, so that the order of payments can't change it."""

    def __init__(self, units: int = 0, endless: int = 0) -> None:
        self.units, self.endless = units, endless

    def add(self, amount: float, times: int = 1) -> None:
        if math.isfinite(amount):
            whole, parts = amount.as_integer_ratio()
            self.units += times * (whole << (_SMALLEST + 1 - parts.bit_length()))
        else:
            self.endless += times

    def over(self, count: int = 1) -> float:
        """The sum divided by ``count``; infinite with an amount beyond the range of doubles."""
        try:
            return math.inf if self.endless else self.units / (count << _SMALLEST)
        except OverflowError:
            return math.inf


class PaymentPast(StatefulProcessor):
    """Reports the past of a micro-batch's payments for a group of payers, and adds the payments to it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._totals = handle.getMapState(
            "totals", "payer string", "units string, endless long, last_us long, arrivals array<long>, amounts array<double>")
        self._payments = GrowingLists(handle, "payer string", "digests array<string>, payees array<string>")

    def _past(self, payer: str | None, payments: list[tuple], known: bool) -> Iterator[tuple]:
        sizes = self._payments.sizes((payer,)) if known else []
        lists = digests, payees = self._payments.read((payer,), sizes)
        met, paid, count = set(digests), set(payees), len(digests)
        units, endless, last, *recent = (self._totals.getValue((payer,)) if sizes and payer is not None else None) or ("0", 0, None, [], [])
        total, today, oldest, recent = ExactSum(int(units, 16), endless), ExactSum(), 0, list(zip(*recent))
        for _, amount in recent:
            today.add(amount)
        for txn_id, payee, amount, digest, now, partition, offset in payments:
            if digest in met:
                continue
            met.add(digest)
            digests.append(digest)
            payees.append(payee)
            if payer is None:
                yield partition, offset, None, txn_id, 0, None, 0, 0.0, None, True
                continue
            while oldest < len(recent) and recent[oldest][0] < now - DAY_US:
                today.add(recent[oldest][1], -1)
                oldest += 1
            past = len(digests) - 1
            yield (partition, offset, payer, txn_id, past, total.over(past) if past else None, len(recent) - oldest, today.over(),
                   (now - last) // 1000 if past else None, payee not in paid)
            paid.add(payee)
            recent.append((now, amount))
            total.add(amount)
            today.add(amount)
            last = now
        if len(digests) > count:
            self._payments.store((payer,), sizes, len(digests) - count, lists)
            if payer is not None:
                arrivals, amounts = map(list, zip(*recent[oldest:]))
                self._totals.updateValue((payer,), (f"{total.units:x}", total.endless, last, arrivals, amounts))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        payers = {}
        for payer, *payment in in_arrival_order(rows, ["payer_account_number", "txnId", "payee", "amount", "digest", *ARRIVAL]):
            payers.setdefault(payer, []).append(payment)
        known, names = self._payments.any(), [field.split()[0] for field in _OUTPUT.split(", ")]
        found = [row for payer, payments in payers.items() for row in self._past(payer, payments, known)]
        yield pd.DataFrame(found, columns=names).astype({"past_count": "Int64", "since_last_ms": "Int64", "past_mean": "Float64"})

    def close(self) -> None:
        pass


def payment_features(transactions: DataFrame) -> DataFrame:
    """One row per payment of a stream of ingested transactions, with its payer's past. Retries are left out."""
    # Ship the state function's code with the query, so executors need not have this package installed.
    for module in (sys.modules[__name__], count_trigger):
        cloudpickle.register_pickle_by_value(module)
    content = [F.col(name) + 0.0 if name in TRANSACTION_AMOUNT_FIELDS else F.col(name) for name in TRANSACTION_FIELDS]  # -0.0 is 0.0
    digest = F.sha2(F.to_json(F.struct(*(c.alias(n) for c, n in zip(content, TRANSACTION_FIELDS))), {"ignoreNullFields": "false"}), 256)
    payer = F.col("payer_account_number")
    prepared = transactions.select(
        payer, "topic_partition", "topic_offset", F.unix_micros("append_ts").alias("arrival_us"), "txnId",
        F.col("payee_account_number").alias("payee"), F.col("payer_settlement_amount").alias("amount"), digest.alias("digest"))
    bucket = F.pmod(F.hash(F.coalesce(payer, "digest")), F.lit(BUCKETS))
    grouped = prepared.withColumn("bucket", bucket).groupBy("bucket")
    return grouped.transformWithStateInPandas(PaymentPast(), _OUTPUT, "Append", "None")


def start_payment_features(spark: SparkSession, records: DataFrame, path: str, records_path: str, checkpoint: str, *,
                           dedupe: bool = True, trigger: dict | None = None) -> list[StreamingQuery]:
    """Write the features of every payment of a transaction topic to ``path``. Bad messages stay in ``records_path``.

    A restart on the same ``checkpoint`` neither loses nor repeats a payment.
    """
    ingest = J.start_ingest(spark, records, records_path, f"{checkpoint}/records", dedupe=dedupe, trigger=trigger)
    if trigger is None:
        ingest.awaitTermination()
    features = payment_features(J.ingested_transactions(spark, records_path, stream=True))
    writer = features.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/features")
    return [ingest, start_with_lists(writer.trigger(**trigger or J.WORK_OFF))]
