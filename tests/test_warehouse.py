"""Tests for warehouse commits, merges and scratch space."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.comparing import assert_same_rows
from viatica import runtime
from viatica.errors import ConcurrentCommitError, TableNotFoundError, PublishError
from viatica.plans.maintenance import compact_tables, run_sql
from viatica.runtime import create_local_df, materialize, scratch_path, scratch_scope
from viatica.sinks.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a folder ç"))


def test_changes_are_visible_only_after_commit_and_old_versions_remain_readable(
    spark, warehouse
):
    warehouse.publish("a", spark.range(1))
    warehouse.replace_all({"a": spark.range(2), "b": spark.range(3)})
    before_commit = warehouse.published()
    warehouse.commit(note="done")

    assert (
        before_commit.read("a").count()
        == Warehouse(spark, warehouse.root.uri, version=1).read("a").count()
        == 1
    )
    with pytest.raises(TableNotFoundError):
        before_commit.read("b")
    latest = warehouse.published()
    assert (latest.read("a").count(), latest.read("b").count(), latest.properties) == (
        2,
        3,
        {"note": "done"},
    )


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.publish("a", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace_all(
            {"a": spark.range(5), "b": spark.range(5).selectExpr("1 / (id - 3) AS id")}
        )
    with pytest.raises(PublishError, match="5 rows instead of 6"):
        warehouse.replace("a", spark.range(5), expected_rows=6)
    assert (
        list(warehouse.published().tables) == ["a"]
        and warehouse.published().read("a").count() == 1
    )


def test_concurrent_commit_is_rejected(spark, warehouse):
    concurrent_writer = warehouse.published()
    warehouse.publish("a", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        concurrent_writer.publish("a", spark.range(2))
    assert warehouse.published().read("a").count() == 1


def test_append_matches_columns_by_name(spark, warehouse):
    warehouse.append("t", spark.sql("SELECT 'a' AS `Missao?`, 'b' AS `viagem `"))
    warehouse.append("t", spark.sql("SELECT 'd' AS `viagem `, 'c' AS `Missao?`"))
    assert_same_rows(warehouse.read("t"), [("a", "b"), ("c", "d")])
    with pytest.raises(ValueError, match="expected the columns"):
        warehouse.append("t", spark.sql("SELECT 'e' AS `Missao?`, 'f' AS viagem"))


def test_merge_rewrites_only_affected_files(spark, warehouse):
    schema = "key int, value string"
    warehouse.append(
        "t",
        create_local_df(spark, [(1, "untouched"), (2, "untouched")], schema).coalesce(
            1
        ),
    )
    unaffected_files = warehouse.read("t").inputFiles()
    warehouse.append(
        "t",
        create_local_df(
            spark, [(3, "old"), (3, "old"), (None, "old"), (4, "kept")], schema
        ).coalesce(1),
    )
    affected_files = set(warehouse.read("t").inputFiles()) - set(unaffected_files)

    stale_keys_df = create_local_df(spark, [(3,), (None,)], "key int")
    warehouse.merge(
        "t", stale_keys_df, create_local_df(spark, [(3, "new"), (5, "new")], schema)
    )
    warehouse.commit()
    merged_df = warehouse.published().read("t")
    assert_same_rows(
        merged_df,
        [(1, "untouched"), (2, "untouched"), (3, "new"), (4, "kept"), (5, "new")],
    )
    assert set(unaffected_files) <= set(
        merged_df.inputFiles()
    ) and affected_files.isdisjoint(merged_df.inputFiles())


def test_copied_warehouse_is_independent_of_original(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "original")).publish("numbers", spark.range(4))
    copied_df = Warehouse(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    ).read("numbers")
    assert copied_df.count() == 4 and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_compaction_merges_small_files_and_preserves_rows(spark, warehouse):
    for _ in range(3):
        warehouse.append("numbers", spark.range(4))
    warehouse.add_column("numbers", "note", "string")
    warehouse.commit()
    assert [row[:3] for row in compact_tables(spark, warehouse.root.uri).collect()] == [
        (2, "numbers", 1)
    ]
    assert_same_rows(
        run_sql(spark, warehouse.root.uri, "SELECT sum(id), count(note) FROM numbers"),
        [(18, 0)],
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3), "dropped").inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        scratch_path(spark, "table")
        .removeprefix("file:")
        .startswith(checkpoint_dir.removeprefix("file:"))
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(runtime, "runs_in_one_process", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(spark, "table")
