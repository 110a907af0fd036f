"""Tests for table storage and shared folder configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slopewise.plans.execution import create_small_df
from slopewise.storage.folders import get_shared_folder
from slopewise.storage.tables import Workspace

SCHEMA = "key int, value string"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "with space")


def test_replace_and_upsert_are_idempotent(spark, workspace):
    table = workspace.table("models")
    table.replace(create_small_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    for _ in range(2):
        table.upsert(create_small_df(spark, [(2, None), (3, "c")], SCHEMA), "key")
        assert sorted(workspace.table("models").read().collect()) == [
            (1, "a"),
            (2, None),
            (3, "c"),
        ]
    table.replace(create_small_df(spark, [(4, "retried")], SCHEMA), number=1)
    assert sorted(spark.read.parquet(table.path).drop("commit").collect()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
    assert sorted(
        spark.read.parquet(f"{table.path}/_history/commit=*0_*").collect()
    ) == [(1, "a"), (2, "b")]


def test_append_is_idempotent_per_commit_number(spark, workspace):
    log = workspace.log("events", SCHEMA, partition_by=["key"])
    assert log.read().collect() == []
    for commit_number, value in [(0, "a"), (1, "b"), (1, "retried")]:
        log.append(
            create_small_df(spark, [(commit_number, value)], SCHEMA), commit_number
        )
    assert sorted(log.read().select("key", "value").collect()) == [(0, "a"), (1, "b")]


def test_failed_write_is_not_visible_to_readers(spark, workspace):
    table = workspace.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace(
            spark.range(100).where(
                F.assert_true(F.col("id") < 99, "made up for the test").isNull()
            )
        )
    assert table.read().count() == spark.read.parquet(table.path).count() == 3


def test_default_workspace_is_under_checkpoint_dir(spark):
    assert Path(Workspace(spark).root).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
