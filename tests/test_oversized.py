import json
from zoneinfo import ZoneInfo

from paytrail.operators import history as H
from paytrail.operators.checks import oversized_emissions
from paytrail.operators.entries import payer_entries, role_entries
from paytrail.schemas import PAYEE

KOLKATA = ZoneInfo("Asia/Kolkata")


def _time_text(ts):
    if ts is None:
        return None
    local = ts.astimezone(KOLKATA)
    return local.strftime("%Y-%m-%d %H:%M:%S.") + f"{local.microsecond // 1000:03d}"


def _message_bytes(row):
    body = {
        "key": {"accountNumber": row.accountNumber, "IFSC_Code": row.IFSC_Code, "profileType": row.profileType},
        "value": [{"settlementAmount": e.settlementAmount, "txnId": e.txnId,
                   "txnInitTimestamp": _time_text(e.txnInitTimestamp)} for e in row.value],
    }
    return len(json.dumps(body, separators=(",", ":"), ensure_ascii=False).encode("utf-8"))


def test_sizes_match_serialized_messages(spark, sf01):
    archive = spark.read.parquet(f"{sf01}/txn_archive.parquet")
    for entries in (payer_entries(archive), role_entries(archive, PAYEE)):
        sizes = {(r.accountNumber, r.IFSC_Code, r.history_length): r.json_bytes
                 for r in oversized_emissions(entries, limit_bytes=0).collect()}
        emitted = H.count_trigger_profiles(entries).collect()
        assert len(sizes) == len(emitted)
        for row in emitted:
            assert sizes[(row.accountNumber, row.IFSC_Code, row.history_length)] == _message_bytes(row)
