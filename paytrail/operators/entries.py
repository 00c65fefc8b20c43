"""Split transactions into a profile key and a history entry for one role or both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.schemas import PAYEE, PAYER

ENTRY_COLUMNS = ["accountNumber", "IFSC_Code", "profileType", "settlementAmount", "txnId", "txnInitTimestamp"]

_ROLE_PREFIX = {PAYER: "payer", PAYEE: "payee"}


def _role_struct(role: str) -> Column:
    prefix = _ROLE_PREFIX[role]
    return F.struct(
        F.col(f"{prefix}_account_number").alias("accountNumber"),
        F.col(f"{prefix}_ifsc_code").alias("IFSC_Code"),
        F.lit(role).alias("profileType"),
        F.col(f"{prefix}_settlement_amount").alias("settlementAmount"),
        F.col("txnId").alias("txnId"),
        F.col("txnInitTimestamp").alias("txnInitTimestamp"),
    )


def role_entries(transactions: DataFrame, role: str = PAYER, carry: list[str] | None = None) -> DataFrame:
    """One entry per transaction for ``role`` (``Payer`` by default, as the builder emits).

    The key is that party's account number, IFSC code and the role name; the entry is that
    party's settlement amount, the transaction id and its time. Values are copied as they
    are. ``carry`` names order columns to keep (``seq`` by default).
    """
    if role not in _ROLE_PREFIX:
        raise ValueError(f"unknown profile role {role!r}; expected one of {sorted(_ROLE_PREFIX)}")
    carry = ["seq"] if carry is None else carry
    return transactions.select(*carry, _role_struct(role).alias("_e")).select(*carry, "_e.*")


def payer_entries(transactions: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The payer side of every transaction; the payee fields are dropped."""
    return role_entries(transactions, PAYER, carry)


def both_role_entries(transactions: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Payer and payee entries of every transaction from a single scan, tagged by role."""
    carry = ["seq"] if carry is None else carry
    return transactions.select(
        *carry, F.inline(F.array(_role_struct(PAYER), _role_struct(PAYEE)))
    )
