import pytest
from pyspark.sql import functions as F

from paytrail import storage
from paytrail.operators.table import STORED_VERSION, ProfileTable, current_versions, write_compacted
from paytrail.plans import table as PT


def _profiles(spark, rows):
    """Made-up profile rows: (accountNumber, IFSC_Code, profileType, txn ids, seq)."""
    data = [(a, i, t, [(1.0, x, None) for x in ids], s) for a, i, t, ids, s in rows]
    return spark.createDataFrame(
        data, "accountNumber string, IFSC_Code string, profileType string, "
              "value array<struct<settlementAmount:double,txnId:string,txnInitTimestamp:timestamp>>, seq long")


def _visible(table):
    return sorted((r.profileType, r.accountNumber, r.IFSC_Code, tuple(e.txnId for e in r.value))
                  for r in table.current().collect())


def test_upsert_replay_and_collisions(spark):
    table = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    first = _profiles(spark, [("A", "X", "Payer", ["1", "2", "3", "4"], 4), ("B", "X", "Payer", ["9"], 1)])
    assert table.write_batch(first, 0)
    # Branch Y of account A collides with branch X; a later, shorter history wins whole.
    second = _profiles(spark, [("A", "Y", "Payer", ["5", "6"], 6)])
    assert table.write_batch(second, 1)
    assert _visible(table) == [("Payer", "A", "Y", ("5", "6")), ("Payer", "B", "X", ("9",))]
    # Replaying batch 1 with other content is a no-op.
    assert not table.write_batch(_profiles(spark, [("A", "Z", "Payer", ["7"], 7)]), 1)
    assert _visible(table) == [("Payer", "A", "Y", ("5", "6")), ("Payer", "B", "X", ("9",))]


def test_null_account_fails_and_leaves_table(spark):
    table = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    table.write_batch(_profiles(spark, [("A", "X", "Payer", ["1"], 1)]), 0)
    with pytest.raises(Exception, match="null or empty account"):
        table.write_batch(_profiles(spark, [(None, "X", "Payer", ["2"], 2)]), 1)
    with pytest.raises(Exception, match="null or empty account"):
        table.write_batch(_profiles(spark, [("", "X", "Payer", ["2"], 2)]), 1)
    assert table.batch_ids() == [0]
    assert _visible(table) == [("Payer", "A", "X", ("1",))]


def test_checkpoint_binding(spark):
    table = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    table.write_batch(_profiles(spark, [("A", "X", "Payer", ["1"], 1)]), 0)
    assert table.bind_checkpoint("/ck/one") == 1
    assert table.bind_checkpoint("/ck/one") == 1
    with pytest.raises(ValueError):
        table.bind_checkpoint("/ck/two")


def test_partitioned_write_prunes(spark, sf01):
    uri = storage.new_work_dir(spark, "partitioned")
    current = current_versions(spark.read.parquet(f"{sf01}/profile_versions.parquet"))
    PT.write_partitioned(current, uri)
    payee = PT.read_partitioned(spark, uri, "Payee")
    assert payee.count() == current.where(F.col("profileType") == "Payee").count()
    plan = payee._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(profileType" in plan


def test_hudi_settings_name_the_table_identity():
    from paytrail.operators.table import hudi_options
    opts = hudi_options("profiles")
    assert opts["hoodie.datasource.write.recordkey.field"] == "key.accountNumber"
    assert opts["hoodie.datasource.write.partitionpath.field"] == "profileType"
    assert opts["hoodie.datasource.write.table.type"] == "MERGE_ON_READ"


def test_half_written_load_is_invisible_and_completed_by_its_rerun(spark):
    table = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    table.write_batch(_profiles(spark, [("A", "X", "Payer", ["1"], 1)]), 0)
    second = _profiles(spark, [("A", "X", "Payer", ["1", "2"], 2)])
    # A load that died: files, but no success marker.
    second.select(F.struct("accountNumber", "IFSC_Code", "profileType").alias("key"), "value", "seq").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/batch_id=1/attempt=dead/profileType=Payer")
    assert table.batch_ids() == [0] and _visible(table) == [("Payer", "A", "X", ("1",))]
    assert table.write_batch(second, 1)
    assert table.batch_ids() == [0, 1] and _visible(table) == [("Payer", "A", "X", ("1", "2"))]


def test_every_new_load_is_visible(spark):
    stored = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    stored.write_batch(_profiles(spark, [("A", "X", "Payer", ["0"], 5)]), 7)
    table = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"), stored=stored.versions())
    for n in range(3):
        assert table.next_batch_id() == 8 + n
        table.write_batch(_profiles(spark, [("A", "X", "Payer", [f"new {n}"], n)]), table.next_batch_id())
        assert _visible(table) == [("Payer", "A", "X", (f"new {n}",))]


def test_compacted_versions_are_the_visible_ones(spark):
    table = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    for n in range(3):
        table.write_batch(_profiles(spark, [("A", "X", "Payer", [str(n)], n), (f"B{n}", "X", "", ["9"], n)]), n)
    uri = storage.new_work_dir(spark, "compacted")
    write_compacted(table.versions(), uri)
    compacted = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"), stored=spark.read.schema(STORED_VERSION).parquet(
        uri).withColumn("profileType", F.col("key.profileType")))
    assert compacted.versions().count() == 4 and _visible(compacted) == _visible(table)
    assert table.versions().count() == 6 and compacted.next_batch_id() == 3


def test_profile_types_come_back_exactly(spark):
    rows = _profiles(spark, [(f"A{n}", "X", kind, ["1"], n) for n, kind in enumerate(["", None, "007", "Payer"])])
    table = ProfileTable(spark, storage.new_work_dir(spark, "made-up-table"))
    table.write_batch(rows, 0)
    want = {"A0": "", "A1": None, "A2": "007", "A3": "Payer"}
    assert {r.accountNumber: r.profileType for r in table.current().collect()} == want
    uri = storage.new_work_dir(spark, "partitioned")
    PT.write_partitioned(table.current(), uri)
    assert {r.accountNumber: r.profileType for r in PT.read_partitioned(spark, uri).collect()} == want
    assert [r.accountNumber for r in PT.read_partitioned(spark, uri, "").collect()] == ["A0"]
