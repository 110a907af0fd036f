"""Tests that streaming results are independent of micro-batch boundaries, arrival order and crash timing."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from slopewise.jobs import all_jobs, streams
from slopewise.storage.tables import Table, Workspace
from slopewise.streaming.late_labels import _read_nearby_days
from tests.support import expected, tables
from tests.support.compare import assert_same_rows, collect_dicts, run_reference_sql
from tests.support.tables import HOUR

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]


def get_expected_rows(job, dataset):
    return (
        getattr(expected, job)(dataset)
        if hasattr(expected, job)
        else run_reference_sql(job, dataset)
    )


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings("spark.sql.shuffle.partitions", "2")


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_recovers_from_crashes_before_and_after_commit(
    spark, tmp_path, monkeypatch, job
):
    dataset = tables.write_tables(tmp_path / "data", tables.awkward(), files=3)
    original_commit = Table._commit
    pending_crashes = [(1, "after"), (2, "before")]

    def maybe_crash(*crash_point):
        if crash_point in pending_crashes:
            pending_crashes.remove(crash_point)
            raise OSError("this crash is made up for the test")

    def flaky_commit(table, df, commit_id):
        maybe_crash(commit_id, "before")
        original_commit(table, df, commit_id)
        maybe_crash(commit_id, "after")

    def run_job():
        return getattr(streams, job)(
            spark, str(dataset.folder), str(tmp_path / "output"), batch_bytes=1
        )

    monkeypatch.setattr(Table, "_commit", flaky_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            run_job()
    assert_same_rows(collect_dicts(run_job()), get_expected_rows(job, dataset))


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_rerun_ingests_new_files_and_late_files_with_old_mtimes(spark, tmp_path, job):
    rows = tables.awkward()
    dataset = tables.write_tables(
        tmp_path / "data", {"start_weights": rows["start_weights"]}
    )
    for batch in ("early", "late", "stragglers"):
        for name in ("observations", "label_updates"):
            ordered = sorted(rows[name], key=lambda row: (row[-1], row[0]))
            delayed_rows = ordered[10:20]
            mid = len(ordered) // 2
            batches = {
                "early": ordered[:10] + ordered[20:mid],
                "late": ordered[mid - 5 :],
                "stragglers": delayed_rows,
            }
            tables.write_file(
                path := dataset.folder / f"{name}.parquet" / f"{batch}.parquet",
                name,
                batches[batch],
            )
            if batch == "stragglers":
                os.utime(path, (1e9, 1e9))
        result_df = getattr(streams, job)(
            spark, str(dataset.folder), str(tmp_path / "output")
        )
    assert_same_rows(collect_dicts(result_df), get_expected_rows(job, dataset))


def test_late_record_does_not_scan_intermediate_day_partitions(spark, tmp_path):
    log = Workspace(spark, tmp_path).log("arrivals", partition_by=["day"])
    log.append(spark.range(30).selectExpr("id", "int(id) AS day"), 0)
    nearby_df = _read_nearby_days(
        log, spark.range(2, 31, 28).selectExpr("int(id) AS day"), 1, 30 * HOUR
    )
    assert sorted(row.day for row in nearby_df.collect()) == [0, 1, 2, 3, 4, 28, 29]
    assert nearby_df.select(F.input_file_name()).distinct().count() == 7
