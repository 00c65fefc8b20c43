"""The table of current profiles: a partitioned Parquet table read merge-on-read.

Layout: ``<table>/batch_id=<b>/attempt=<id>/profileType=<t>/part-*.parquet`` holding ``key``,
``value`` and ``seq``. Every attempt at a load writes straight to a folder of its own, which counts
once Spark has put its ``_SUCCESS`` file there. Nothing is renamed or overwritten, so this is safe on
object stores: a load that died half-written stays invisible, its rerun completes it, and a replayed
batch id that is already complete does nothing. The visible content is, per identity
``(profileType, key.accountNumber)``, the version with the highest ``(batch_id, seq)``; whole rows
win, histories are never merged. Versions that a streaming loader wrote also hold their message's
``arrival``. They rank by it, after all loads from before the stream, so it doesn't matter how the
stream was cut into batches. Versions of a load by day hold their ``day``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paytrail import storage
from paytrail.operators.messages import ARRIVAL
from paytrail.schemas import PROFILE_VERSION, TOPIC_RECORD

IDENTITY = ["profileType", "accountNumber"]
CHECKPOINT_MARKER = "_checkpoint_binding"
STORED_VERSION = StructType(
    [*PROFILE_VERSION.fields, StructField("arrival", StructType([TOPIC_RECORD[name] for name in ARRIVAL])),
     StructField("day", DateType())])


def precombine(rows: DataFrame, order: Column, keys: list[str] = IDENTITY) -> DataFrame:
    """One row per identity (profileType, accountNumber); the row latest in ``order`` wins whole.

    ``rows`` has the key fields as columns plus any payload; ties cannot occur when ``order``
    is unique. A map-side partial ``max_by`` keeps a hot identity cheap.
    """
    payload = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_w"))
    return best.select(*keys, "_w.*")


def versions_view(versions: DataFrame) -> DataFrame:
    """Stored versions flattened to the identity columns plus ``IFSC_Code``, ``value``,
    ``batch_id``, ``seq`` and ``arrival`` (null for versions without one)."""
    arrival = F.col("arrival") if "arrival" in versions.columns else F.lit(None).cast(STORED_VERSION["arrival"].dataType)
    return versions.select(
        "profileType", F.col("key.accountNumber").alias("accountNumber"),
        F.col("key.IFSC_Code").alias("IFSC_Code"), "value", "batch_id", "seq", arrival.alias("arrival"))


def version_order() -> Column:
    """What ranks the versions of an identity; nulls come first."""
    return F.struct("arrival", "batch_id", "seq")


def _winners(flat: DataFrame) -> DataFrame:
    best = flat.groupBy(*IDENTITY).agg(
        F.max_by(F.struct("IFSC_Code", "value", "batch_id", "seq", "arrival"), version_order()).alias("_w"))
    return best.select(*IDENTITY, "_w.*")


def current_versions(versions: DataFrame, as_of_batch: int | None = None) -> DataFrame:
    """The visible content: the latest version of each identity.

    With ``as_of_batch``, only loads up to and including that batch count (time travel); the
    filter reaches the scan, so a partitioned table reads only those folders.
    """
    flat = versions_view(versions)
    if as_of_batch is not None:
        flat = flat.where(F.col("batch_id") <= F.lit(as_of_batch))
    return _winners(flat).drop("arrival")


def lengths_since(versions: DataFrame, batch: int) -> DataFrame:
    """The visible content with two history lengths, in one pass.

    ``new_length`` is the current history length, ``previous_length`` the length visible as
    of ``batch`` (null when the identity did not exist then).
    """
    flat = versions_view(versions)
    old = F.col("batch_id") <= F.lit(batch)
    order = version_order()
    agg = flat.groupBy(*IDENTITY).agg(
        F.max_by(F.struct("IFSC_Code", "value", "batch_id"), order).alias("_now"),
        F.max_by(F.size("value"), F.when(old, order)).alias("previous_length"),
    )
    return agg.select(
        *IDENTITY, "_now.IFSC_Code", "_now.batch_id",
        F.size("_now.value").cast("int").alias("new_length"),
        F.col("previous_length").cast("int").alias("previous_length"),
        "_now.value")


def changes_since(versions: DataFrame, batch: int) -> DataFrame:
    """Identities whose visible profile changed after load ``batch``, with both lengths."""
    return lengths_since(versions, batch).where(F.col("batch_id") > F.lit(batch))


def stale_overwrites(versions: DataFrame) -> DataFrame:
    """Identities whose visible history is shorter than some stored version, in one pass."""
    flat = versions_view(versions).withColumn("_len", F.size("value"))
    agg = flat.groupBy(*IDENTITY).agg(
        F.max_by(F.struct("_len", "batch_id", "IFSC_Code"), version_order()).alias("_now"),
        F.max("_len").alias("max_length"),
        F.min_by("batch_id", F.struct((-F.col("_len")).alias("l"), F.col("batch_id").alias("b"))).alias("max_batch_id"),
        F.min(F.struct("IFSC_Code")).alias("_ifsc_lo"),
        F.max(F.struct("IFSC_Code")).alias("_ifsc_hi"),
    )
    return agg.where(F.col("_now._len") < F.col("max_length")).select(
        *IDENTITY,
        F.col("_now._len").cast("int").alias("current_length"),
        F.col("max_length").cast("int").alias("max_length"),
        F.col("_now.batch_id").alias("current_batch_id"),
        "max_batch_id",
        (~F.col("_ifsc_lo").eqNullSafe(F.col("_ifsc_hi"))).alias("ifsc_changed"),
    )


def history_entries(current: DataFrame) -> DataFrame:
    """One row per history entry of each visible profile, with its 1-based position."""
    return current.select(*IDENTITY, "IFSC_Code", F.posexplode("value").alias("_p", "_e")).select(
        *IDENTITY, (F.col("_p") + 1).cast("int").alias("position"), "IFSC_Code",
        "_e.settlementAmount", "_e.txnId", "_e.txnInitTimestamp")


def _stored_rows(profiles: DataFrame) -> DataFrame:
    """Profile rows (key fields as columns) as stored: key struct, value, seq, profileType, any arrival and day."""
    acct = F.col("accountNumber")
    checked = F.when(acct.isNull() | (acct == ""), F.raise_error(
        F.concat(F.lit("profile with a null or empty account number (profileType "),
                 F.coalesce(F.col("profileType"), F.lit("null")), F.lit(")")))).otherwise(acct)
    return profiles.select(
        F.struct(checked.alias("accountNumber"), F.col("IFSC_Code"), F.col("profileType")).alias("key"),
        "value", F.col("seq").cast("long").alias("seq"), "profileType",
        *(name for name in profiles.columns if name in ("arrival", "day")))


def write_compacted(versions: DataFrame, uri: str) -> None:
    """Write only the visible version of each identity to a new folder, with its batch id and ``seq``.

    The versions stay as they are. Readers change over when they are given the new folder.
    """
    _winners(versions_view(versions)).select(
        F.struct("accountNumber", "IFSC_Code", "profileType").alias("key"), "value", "seq", "batch_id", "profileType", "arrival",
    ).write.partitionBy("profileType").parquet(uri)


class ProfileTable:
    """A profile table at a Hadoop path (HDFS, S3A, GCS or local).

    ``stored`` holds versions that other loads left elsewhere. They are read in place, as loads
    before this table's own.
    """

    def __init__(self, spark: SparkSession, path: str, stored: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.stored = stored

    def _loads(self) -> dict[int, str]:
        """The complete attempt of each of this table's own loads."""
        loads = [name for name in storage.list_dirs(self.spark, self.path) if name.startswith("batch_id=")]
        found = {int(load.split("=", 1)[1]): storage.complete_attempt(self.spark, f"{self.path}/{load}") for load in loads}
        return {batch: attempt for batch, attempt in found.items() if attempt}

    def batch_ids(self) -> list[int]:
        """Ids of this table's own complete loads."""
        return sorted(self._loads())

    def next_batch_id(self) -> int:
        """The first free batch id. A table that a stream loads has none: all further ids are the stream's."""
        if storage.exists(self.spark, f"{self.path}/{CHECKPOINT_MARKER}"):
            raise ValueError(f"table {self.path} is loaded by a stream, which takes all further batch ids")
        last = self.batch_ids()[-1:]
        if self.stored is not None:
            last += [b for b in self.stored.agg(F.max("batch_id")).first() if b is not None]
        return max(last, default=-1) + 1

    def versions(self) -> DataFrame:
        """Every stored version: key, value, seq, batch_id, profileType, arrival, day."""
        own = list(self._loads().values())
        if own:
            rows = self.spark.read.schema(STORED_VERSION).option("basePath", self.path).parquet(*own)
            rows = rows.withColumn("profileType", F.col("key.profileType")).select(*STORED_VERSION.fieldNames())
        else:
            rows = self.spark.createDataFrame([], STORED_VERSION)
        if self.stored is None:
            return rows
        missing = [F.lit(None).cast(STORED_VERSION[name].dataType).alias(name) for name in ("arrival", "day")]
        before = self.stored.select(*PROFILE_VERSION.fieldNames(), *missing)
        return before.unionAll(rows) if own else before

    def current(self, as_of_batch: int | None = None) -> DataFrame:
        return current_versions(self.versions(), as_of_batch)

    def write_batch(self, profiles: DataFrame, batch_id: int) -> bool:
        """Write one load of profiles (key fields as columns, ``value``, ``seq``, maybe ``arrival``) as ``batch_id``.

        Returns False, writing nothing, when that batch id is already complete (a replay). A
        row with a null or empty account number fails the write and leaves the table as it was.
        """
        load = f"{self.path}/batch_id={batch_id}"
        if storage.complete_attempt(self.spark, load):
            return False
        _stored_rows(profiles).write.partitionBy("profileType").parquet(storage.new_attempt(load))
        return True

    def bind_checkpoint(self, checkpoint: str) -> int:
        """Tie the table to one streaming checkpoint and return the first batch id it loads.

        A new checkpoint restarts micro-batch ids at 0; batch ids of the table are offset by
        the first free id at the first start, and a different checkpoint is refused.
        """
        marker = f"{self.path}/{CHECKPOINT_MARKER}"
        text = storage.read_text(self.spark, marker)
        if text is not None:
            bound = json.loads(text)
            if bound["checkpoint"] != checkpoint.rstrip("/"):
                raise ValueError(f"table {self.path} is tied to checkpoint {bound['checkpoint']}, not {checkpoint}")
            return int(bound["first_batch"])
        first = self.next_batch_id()
        storage.mkdirs(self.spark, self.path)
        storage.write_text(self.spark, marker, json.dumps({"checkpoint": checkpoint.rstrip("/"), "first_batch": first}))
        return first


def hudi_options(table_name: str, *, shuffle_parallelism: int | None = None) -> dict[str, str]:
    """Settings for keeping the profile table in Hudi where its connector is installed.

    Merge-on-read, upsert by account number within each profileType partition, later
    writes winning whole (no payload merge). The record key is the account number, as in
    the Parquet table's identity.
    """
    opts = {
        "hoodie.table.name": table_name,
        "hoodie.datasource.write.table.type": "MERGE_ON_READ",
        "hoodie.datasource.write.operation": "upsert",
        "hoodie.datasource.write.recordkey.field": "key.accountNumber",
        "hoodie.datasource.write.partitionpath.field": "profileType",
        "hoodie.datasource.write.precombine.field": "seq",
        "hoodie.datasource.write.hive_style_partitioning": "true",
    }
    if shuffle_parallelism:
        opts["hoodie.upsert.shuffle.parallelism"] = str(shuffle_parallelism)
    return opts


def write_hudi(profiles: DataFrame, path: str, table_name: str) -> None:
    """Upsert one precombined batch of profiles into a Hudi table (connector required)."""
    _stored_rows(profiles).write.format("hudi").options(**hudi_options(table_name)).mode("append").save(path)
