"""paytrail: per-account payment profiles built with Spark DataFrames, SQL and Structured Streaming.

Transactions arrive as JSON messages on a topic (or as typed tables and JSON-lines backfill
files). For every account the library keeps the transaction history in arrival order and, at
every Nth transaction of a key, emits the whole history so far as a *profile*. Profiles are
published as messages and loaded into a table of current profiles that is partitioned by
profile type and upserted by account number.
"""

__all__ = ["schemas"]
