"""Topics stored as folders of part files give what the same topic gives as one file."""

import os
import shutil
import tempfile

import pytest

from paytrail.plans import streams


@pytest.fixture(scope="module")
def folders(spark, sf001):
    made = tempfile.mkdtemp(prefix="topic-folders-")
    for name in os.listdir(sf001):
        if name in ("txn_messages.parquet", "profile_messages.parquet"):
            spark.read.parquet(f"{sf001}/{name}").repartition(3).write.parquet(f"{made}/{name}")
        elif name == "profile_versions.parquet":
            shutil.copy(f"{sf001}/{name}", made)
    return made


@pytest.mark.parametrize("query", [
    streams.transaction_stream_source,
    streams.profile_stream_source,
    streams.count_trigger_profiles_stream,
    streams.profile_builder_job,
    streams.profile_loader_job,
    streams.end_to_end_profile_table,
    streams.transaction_archive_load,
])
def test_part_files_give_the_same_rows(spark, sf001, folders, query):
    one, many = query(spark, sf001), query(spark, folders)
    assert many.count() == one.count() > 0
    columns = [c for c in one.columns if c not in ("topic_offset", "seq")]
    assert many.select(columns).exceptAll(one.select(columns)).count() == 0
