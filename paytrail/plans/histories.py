"""Queries over the typed transaction archive: entries, histories and the count trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators import entries as E
from paytrail.operators import history as H
from paytrail.operators.ordered import positions
from paytrail.schemas import DEFAULT_EVERY_N, PAYEE
from paytrail.sources.tables import read_table


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_archive")


def payer_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived transaction as a payer key plus entry; payee fields dropped."""
    return E.payer_entries(_archive(spark, tables_dir))


def role_entries(spark: SparkSession, tables_dir: str, role: str = PAYEE) -> DataFrame:
    """Every archived transaction as a key plus entry of ``role`` (the payee by default)."""
    return E.role_entries(_archive(spark, tables_dir), role)


def both_role_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer and payee entries of every archived transaction from one scan."""
    return E.both_role_entries(_archive(spark, tables_dir))


def collect_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payer key's full history in arrival (seq) order."""
    return H.collect_history(payer_entries(spark, tables_dir))


def assemble_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payer key and its full history as one nested profile record."""
    return H.assemble_profile(H.collect_history(payer_entries(spark, tables_dir)))


def lower_median(df: DataFrame, column: str) -> int | None:
    """The exact lower median of a column (rank ceil(count/2) in ascending order).

    Ranks come from the distributed positions operator, so no task holds all values.
    """
    values = df.select(F.lit(0).alias("_all"), F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    total = values.count()
    if total == 0:
        return None
    rank = (total + 1) // 2
    ranked = positions(values, ["_all"], "_v")
    return ranked.where(F.col("position") == rank).first()["_v"]


def merge_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories built separately before and after the median seq, then merged in order.

    The merge of the two disjoint parts equals the history built in one piece.
    """
    entries = payer_entries(spark, tables_dir)
    cut = lower_median(entries, "seq")
    left = H.collect_history(entries.where(F.col("seq") < F.lit(cut)))
    right = H.collect_history(entries.where(F.col("seq") >= F.lit(cut)))
    return H.merge_histories(left, right)


def count_trigger_profiles(spark: SparkSession, tables_dir: str, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """For each payer key, the whole history so far at every Nth entry (N = 2)."""
    return H.count_trigger_profiles(payer_entries(spark, tables_dir), every_n)


def latest_trigger_profile(spark: SparkSession, tables_dir: str, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """Only the last profile each payer key emitted."""
    return H.latest_trigger_profile(payer_entries(spark, tables_dir), every_n)


def pending_entries(spark: SparkSession, tables_dir: str, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """Per payer key, the trailing entries the count trigger has not emitted yet."""
    return H.pending_entries(payer_entries(spark, tables_dir), every_n)


def payee_latest_profiles(spark: SparkSession, tables_dir: str, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """The last count-trigger profile of every payee key, hot merchant keys included."""
    return H.latest_trigger_profile(E.role_entries(_archive(spark, tables_dir), PAYEE), every_n)


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# each query returns. Tests compare the Spark plans with these.

_PAYER_ENTRY_SQL = """
  SELECT seq, payer_account_number AS accountNumber, payer_ifsc_code AS IFSC_Code, 'Payer' AS profileType,
         {'settlementAmount': payer_settlement_amount, 'txnId': txnId, 'txnInitTimestamp': txnInitTimestamp} AS entry
  FROM txn_archive
"""

PAYER_ENTRIES_SQL = """
SELECT seq, payer_account_number AS accountNumber, payer_ifsc_code AS IFSC_Code, 'Payer' AS profileType,
       payer_settlement_amount AS settlementAmount, txnId, txnInitTimestamp
FROM txn_archive
"""

PAYEE_ENTRIES_SQL = """
SELECT seq, payee_account_number AS accountNumber, payee_ifsc_code AS IFSC_Code, 'Payee' AS profileType,
       payee_settlement_amount AS settlementAmount, txnId, txnInitTimestamp
FROM txn_archive
"""

BOTH_ROLE_ENTRIES_SQL = PAYER_ENTRIES_SQL + " UNION ALL " + PAYEE_ENTRIES_SQL

COLLECT_HISTORY_SQL = f"""
WITH e AS ({_PAYER_ENTRY_SQL})
SELECT accountNumber, IFSC_Code, profileType, count(*)::INT AS entry_count, max(seq) AS last_seq,
       list(entry ORDER BY seq) AS value
FROM e GROUP BY accountNumber, IFSC_Code, profileType
"""

ASSEMBLE_PROFILE_SQL = f"""
WITH e AS ({_PAYER_ENTRY_SQL})
SELECT {{'accountNumber': accountNumber, 'IFSC_Code': IFSC_Code, 'profileType': profileType}} AS key,
       list(entry ORDER BY seq) AS value
FROM e GROUP BY accountNumber, IFSC_Code, profileType
"""

MERGE_HISTORIES_SQL = f"""
WITH e AS ({_PAYER_ENTRY_SQL}),
cut AS (SELECT seq AS c FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS r, count(*) OVER () AS n FROM txn_archive)
        WHERE r = (n + 1) // 2)
SELECT accountNumber, IFSC_Code, profileType,
       count(*) FILTER (WHERE seq < c)::INT AS left_length,
       count(*) FILTER (WHERE seq >= c)::INT AS right_length,
       list(entry ORDER BY seq) AS value
FROM e, cut GROUP BY accountNumber, IFSC_Code, profileType
"""


def _trigger_sql(side: str, role: str, which: str) -> str:
    """Count-trigger emissions (N = 2) of one role; ``which`` picks all, the last or the rest."""
    keep = {"all": "p % 2 = 0", "last": "p = (n // 2) * 2 AND n >= 2"}[which]
    return f"""
WITH e AS (
  SELECT {side}_account_number AS a, {side}_ifsc_code AS i, seq,
         {{'settlementAmount': {side}_settlement_amount, 'txnId': txnId, 'txnInitTimestamp': txnInitTimestamp}} AS entry,
         row_number() OVER (PARTITION BY {side}_account_number, {side}_ifsc_code ORDER BY seq) AS p,
         count(*) OVER (PARTITION BY {side}_account_number, {side}_ifsc_code) AS n
  FROM txn_archive),
h AS (SELECT a, i, list(entry ORDER BY seq) AS l FROM e GROUP BY a, i)
SELECT e.a AS accountNumber, e.i AS IFSC_Code, '{role}' AS profileType, e.p::INT AS history_length,
       e.seq AS fire_seq, h.l[1:e.p] AS value
FROM e JOIN h ON e.a IS NOT DISTINCT FROM h.a AND e.i IS NOT DISTINCT FROM h.i
WHERE {keep}
"""


COUNT_TRIGGER_PROFILES_SQL = _trigger_sql("payer", "Payer", "all")
LATEST_TRIGGER_PROFILE_SQL = _trigger_sql("payer", "Payer", "last")
PAYEE_LATEST_PROFILES_SQL = _trigger_sql("payee", "Payee", "last")

PENDING_ENTRIES_SQL = f"""
WITH e AS ({_PAYER_ENTRY_SQL})
SELECT accountNumber, IFSC_Code, profileType, (count(*) % 2)::INT AS pending_count, count(*)::INT AS total_count,
       list(entry ORDER BY seq)[count(*) - count(*) % 2 + 1:] AS value
FROM e GROUP BY accountNumber, IFSC_Code, profileType
HAVING count(*) % 2 > 0
"""
