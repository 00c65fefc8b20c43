"""Data-quality reports over the typed transaction archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytrail.operators import checks as C
from paytrail.operators.entries import payer_entries, role_entries
from paytrail.schemas import PAYEE
from paytrail.sources.tables import read_table


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer_entries(read_table(spark, tables_dir, "txn_archive"))


def branch_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer accounts seen at more than one IFSC code."""
    return C.branch_collisions(_entries(spark, tables_dir))


def duplicate_txn_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids entering one payer key's history more than once."""
    return C.repeated_txn_ids(_entries(spark, tables_dir))


def out_of_order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History entries dated earlier than the entry before them."""
    return C.out_of_order(_entries(spark, tables_dir))


def oversized_profiles(spark: SparkSession, tables_dir: str, limit_bytes: int = 1_000_000) -> DataFrame:
    """Emissions of either role whose JSON message would exceed ``limit_bytes``."""
    archive = read_table(spark, tables_dir, "txn_archive")
    return C.oversized_emissions(payer_entries(archive), limit_bytes).unionByName(
        C.oversized_emissions(role_entries(archive, PAYEE), limit_bytes))


# Reference SQL (DuckDB dialect) stating what each report returns.

BRANCH_COLLISION_REPORT_SQL = """
SELECT payer_account_number AS accountNumber, count(DISTINCT payer_ifsc_code)::INT AS ifsc_count,
       list_sort(list(DISTINCT payer_ifsc_code)) AS ifsc_codes, count(*) AS entry_count
FROM txn_archive WHERE payer_account_number IS NOT NULL AND payer_ifsc_code IS NOT NULL
GROUP BY payer_account_number HAVING count(DISTINCT payer_ifsc_code) >= 2
"""

DUPLICATE_TXN_IDS_SQL = """
SELECT payer_account_number AS accountNumber, payer_ifsc_code AS IFSC_Code, 'Payer' AS profileType, txnId,
       count(*) AS occurrences, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT {'a': payer_settlement_amount, 't': txnInitTimestamp}) = 1 AS same_content
FROM txn_archive WHERE txnId IS NOT NULL
GROUP BY payer_account_number, payer_ifsc_code, txnId HAVING count(*) > 1
"""

OUT_OF_ORDER_ENTRIES_SQL = """
WITH e AS (
  SELECT payer_account_number AS a, payer_ifsc_code AS i, seq, txnInitTimestamp AS t,
         row_number() OVER (PARTITION BY payer_account_number, payer_ifsc_code ORDER BY seq) AS p,
         lag(txnInitTimestamp) OVER (PARTITION BY payer_account_number, payer_ifsc_code ORDER BY seq) AS pt
  FROM txn_archive)
SELECT a AS accountNumber, i AS IFSC_Code, 'Payer' AS profileType, seq, p::INT AS position,
       t AS txnInitTimestamp, pt AS previous_time, (epoch_us(pt) - epoch_us(t)) // 1000 AS back_ms
FROM e WHERE p > 1 AND t IS NOT NULL AND pt IS NOT NULL AND t < pt
"""
