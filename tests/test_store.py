"""Tests for publishing datasets, staging tables and resolving the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.session import get_shared_folder
from tallyloom.sinks import store as stores
from tallyloom.sinks.store import Store, Upsert
from tallyloom.staging import stage, staging_scope
from tests.compare import assert_rows_equal


def test_uncommitted_writes_are_invisible_to_other_readers(spark, tmp_path):
    folder = tmp_path / "odd [name] *"
    Store(spark, folder).write({"numbers": spark.range(2)}).commit(run=1)
    uncommitted_store = Store(spark, folder).write(
        {"numbers": spark.range(5), "extra": spark.range(1)}
    )
    assert uncommitted_store.read("numbers").count() == 5

    reader = Store(spark, folder)
    assert (reader.read("numbers").count(), reader.facts, "extra" in reader) == (
        2,
        {"run": 1},
        False,
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert Store(spark, tmp_path).facts == {"by": "first"}


def test_upserts_replace_matching_keys_and_full_tiers_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "FOLDERS_PER_TIER", 2)
    for run in range(5):
        df = spark.range(run, run + 2).withColumn("run", lit(run))
        store = (
            Store(spark, tmp_path)
            .write(append={"log": df}, upsert={"latest": Upsert(df, ["id"])})
            .commit()
        )
        assert (
            len(store.paths("log"))
            == len(store.paths("latest"))
            == (run + 1).bit_count()
        )
    assert (store.version, store.read("log").count()) == (5, 10)
    assert_rows_equal(store.read("latest"), [(i, min(i, 4)) for i in range(6)])
    assert_rows_equal(
        store.matching("latest", spark.range(1, 9, 3), "id"), [(1, 1), (4, 4)]
    )
    assert_rows_equal(store.unseen("log", spark.range(1, 9, 3), "id"), [(7,)])


def test_read_key_scans_only_matching_bucket(spark, tmp_path):
    store = Store(spark, tmp_path)
    for start in (0, 100):
        df = spark.range(start, start + 100).withColumn("key", col("id") % 50)
        store.write(append={"rows": store.by_key(df, "key", "id")}).commit()
    matched_df = Store(spark, tmp_path).read_key("rows", "key", 7)
    assert_rows_equal(matched_df.select("id"), zip([7, 57, 107, 157]))
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1


def test_buckets_are_compacted_in_tiers_and_empty_writes_add_no_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "FOLDERS_PER_TIER", 2)
    n_rows = 0
    for batch_size in (0, 100, 100, 0, 100, 100, 100):
        store, df = Store(spark, tmp_path), spark.range(
            n_rows, n_rows + batch_size
        ).withColumn("key", col("id") % 50)
        store.write(append={"rows": store.by_key(df, "key", "id")}).commit()
        n_rows += batch_size
        assert (
            len({Path(path).parent for path in store.paths("rows")})
            == (n_rows // 100).bit_count()
        )
    assert_rows_equal(store.read("rows"), [(i, i % 50) for i in range(n_rows)])
    matched_df = store.read_key("rows", "key", 7)
    assert_rows_equal(matched_df.select("id"), zip(range(7, n_rows, 50)))
    assert len({Path(file).parent for file in matched_df.inputFiles()}) == 2


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with staging_scope():
        assert stage(outer_df.limit(2)).count() == stage(outer_df).count() - 1
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
