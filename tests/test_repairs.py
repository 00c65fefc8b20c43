"""Repairs compared with plain Python over the same tables, and single cases that each repair must settle."""

import datetime
import json
import os

import pytest

from paytrail.functions.mending import mended_message
from paytrail.operators.messages import strict_transactions
from paytrail.operators.table import current_versions
from tests.plain_decoder import decode_profile


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _candidates(spark, tables):
    """(type, account, branch), order, and history of every stored version and every message."""
    for r in spark.read.parquet(f"{tables}/profile_versions.parquet").collect():
        yield (r.profileType, r.key.accountNumber, r.key.IFSC_Code), (0, r.batch_id, r.seq), [e.txnId for e in r.value]
    for r in spark.read.parquet(f"{tables}/profile_messages.parquet").collect():
        (account, branch, kind), history = decode_profile(
            None if r.value is None else bytes(r.value).decode("utf-8", "replace")) or (("error",) * 3, [])
        yield (kind, account, branch), (1, r.append_ts, r.topic_partition, r.topic_offset), [e[1] for e in history]


# Made-up messages: broken text and the fields that its repair keeps (None: lost).
BROKEN = [
    ('[{"txnId": "a"}]', {"txnId": "a"}),
    ('[{"txnId": "a"}, {"txnId": "b"}]', None),
    ('[[{"txnId": "a"}]]', None),
    ("{'txnId': 'it\\'s \"b\"', 'payer_ifsc_code': \"o'k\"}", {"txnId": 'it\'s "b"', "payer_ifsc_code": "o'k"}),
    ('{"TXNID": 12.50, "extra": {"txnId": 1}, "extra": 2}', {"txnId": "12.50"}),
    ('{"txnId": "a", "txnID": "b"}', None),
    ('{"txnInitTimestamp": "2025-01-02 03:04:05"}', {"txnInitTimestamp": "2025-01-02 03:04:05.000"}),
    ('{"TxnInitTimestamp": 1735787045000}', {"txnInitTimestamp": 1735787045000}),
    ('{"other": 1}', None), ("{}", None), ('{"txnId": "a"', None), ('{"txnId": {"a": 1}}', None),
    ('{"txnId": NaN}', None), ("", None), (None, None), ("[" * 100_000, None), ("'" * 99_999, None),
]


@pytest.mark.parametrize("text,fields", BROKEN, ids=range(len(BROKEN)))
def test_mended_message(text, fields):
    mended = mended_message(text)
    assert (mended and json.loads(mended)) == fields
