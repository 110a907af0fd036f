"""Tests for job output tables and their behavior on reruns."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from slopewise import Momentum, Sgd
from slopewise.jobs import (
    comparison,
    ingestion,
    lifecycle,
    per_source,
    prediction,
    training,
)
from slopewise.operators.blocks import select_block
from slopewise.operators.preparation import accepted, quarantined
from slopewise.operators.resumable import ResumableRun
from slopewise.storage.tables import Workspace
from tests.support import tables
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.frames import random_examples, train_reference, make_training_set


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("tables"), tables.awkward(), files=2
    )


@pytest.fixture
def run(spark, t, tmp_path):
    return lambda job: job(spark, str(t.folder), str(tmp_path))


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads an output table as plain Parquet, without its commit column."""
    return lambda name: spark.read.parquet(str(tmp_path / name)).drop("commit")


def test_comparison_writes_all_traces_and_validation_counts(t, run, stored):
    run(comparison.compare_optimizers)
    step_counts = dict(stored("weight_trace").groupBy("run").count().collect())
    assert step_counts == {
        "batch": 10,
        "minibatch": 27,
        "sgd": 27,
        "momentum": 27,
        "normalized": 27,
    }
    input_count = len(t["observations"])
    assert stored("validation").collect() == [
        (input_count, len(t.flat), input_count - len(t.flat))
    ]


def test_training_table_is_partitioned_by_block_and_sorted_by_row_id(
    t, run, stored, fragmented
):
    for _ in range(2):
        run(ingestion.build_training_table)
    training_df = stored("training")
    rejected = quarantined(training_df).collect()
    assert sorted(row.row_id for row in rejected + t.flat) == sorted(
        e.row_id for e in t.observations
    )
    assert {row.status for row in rejected} == {"bad_element", "no_label", "bad_label"}

    files = sorted(
        Path(urlparse(f).path)
        for f in training_df.inputFiles()
        if "outcome=accepted/block_id=3/" in f
    )
    row_ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["row_id"].to_pylist()
    ]
    assert len(files) > 1
    assert row_ids == sorted(e.row_id for e in t.flat if e.row_id % 10 == 3)
    assert select_block(accepted(training_df), 3).count() == len(row_ids)


@pytest.mark.parametrize("kind", ["flat", "vector"])
def test_load_is_idempotent_and_quarantines_invalid_lines_with_raw_text(
    t, run, stored, kind
):
    for _ in range(2):
        run(getattr(ingestion, f"load_{kind}_files"))
    text_by_id = {line["line_id"]: line["line_text"] for line in t[f"{kind}_lines"]}
    valid, invalid = (
        filter_fn(stored(f"{kind}_uploads")).collect()
        for filter_fn in (accepted, quarantined)
    )
    assert sorted(row.line_id for row in valid + invalid) == sorted(text_by_id)
    assert valid and all(
        row.line_text == text_by_id[row.line_id] and row.status != "ok"
        for row in invalid
    )


def test_validation_accepts_only_trainable_examples(t, run, stored):
    run(ingestion.validate_examples)
    valid_df = accepted(stored("checked_examples")).select(
        "row_id", "features", "label"
    )
    assert sorted(valid_df.collect()) == sorted(e[:3] for e in t.vectors)


def test_only_successful_runs_have_a_trace(run, stored):
    run(lifecycle.run_configured_fits)
    runs = stored("runs").collect()
    assert all((row.problem is None) == (row.status == "done") for row in runs)
    traced_runs = stored("weight_trace").select("run_id").distinct().collect()
    assert {row.run_id for row in traced_runs} == {
        row.run_id for row in runs if row.status == "done"
    }


def test_diverging_and_failing_runs_do_not_block_other_runs(
    spark, tmp_path, stored, monkeypatch
):
    def raise_error(*args):
        raise OSError("this failure is made up for the test")

    monkeypatch.setattr("slopewise.operators.fitting.relay", raise_error)
    diverging_request = (1, "sgd", 0.01, None, 2_000_000_000, 100)
    requests = [
        diverging_request,
        (2, "normalized", 0.01, None, 1, 1),
        (3, "sgd", 1e-7, None, 2, 3),
    ]
    t = tables.write_tables(
        tmp_path / "data", tables.awkward() | {"run_settings": requests}
    )
    runs_df = lifecycle.run_configured_fits(spark, str(t.folder), str(tmp_path))
    assert dict(runs_df.select("run_id", "status").collect()) == {
        1: "diverged",
        2: "failed",
        3: "done",
    }
    assert stored("weight_trace").groupBy("run_id").count().collect() == [(3, 6)]


def test_warm_start_upsert_is_idempotent(run):
    assert_same_rows(
        *(collect_dicts(run(per_source.warm_start_upsert)) for _ in range(2))
    )


def test_wide_fit_logs_non_increasing_mse(run, stored):
    run(training.fit_wide_to_convergence)
    mse_history = [row.mse for row in sorted(stored("epoch_errors").collect())]
    assert mse_history == sorted(mse_history, reverse=True)
    assert stored("model").select("mse", "converged").collect() == [
        (mse_history[-1], True)
    ]


@pytest.mark.parametrize(
    ("job", "table", "label_at"),
    [
        (prediction.predict_missing_labels, "examples", 2),
        (prediction.predict_per_source, "observations", 4),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, run, tmp_path, job, table, label_at
):
    def corrupt_label(row):
        is_holdout = row[0] % 10 == 0 and tables.are_finite(row[label_at])
        return (*row[:label_at], 1e6, *row[label_at + 1 :]) if is_holdout else row

    other = tables.write_tables(
        tmp_path / "other",
        {table: list(map(corrupt_label, tables.awkward()[table]))},
        files=2,
    )
    assert_same_rows(
        collect_dicts(job(spark, str(other.folder))), collect_dicts(run(job))
    )


@pytest.mark.parametrize(
    ("optimizer", "collected"),
    [(Momentum(0.001), 100), (Sgd(0.002), 100), (Sgd(0.002), 3)],
)
def test_run_resumes_from_any_checkpoint(
    spark, tmp_path, monkeypatch, optimizer, collected
):
    monkeypatch.setattr("slopewise.plans.moments.COLLECTED_MATRICES", collected)
    examples = random_examples(200, 3)

    def open_run(run_optimizer=optimizer):
        return ResumableRun(
            Workspace(spark, tmp_path),
            make_training_set(spark, examples),
            run_optimizer,
        )

    for stop_at in [(1, 0), (1, 7), (3, 0), None, None]:
        open_run().attempt(stop_at)
    rows = sorted(open_run().trace().collect())
    expected_steps = train_reference(examples, optimizer)
    assert [row[:3] for row in rows] == [step[:3] for step in expected_steps]
    assert [row.attempt for row in rows] == [2] * 7 + [3] * 13 + [4] * 10
    assert rows[-1].weights == pytest.approx(expected_steps[-1].weights, rel=1e-10)
    with pytest.raises(ValueError, match="cannot go on"):
        open_run(optimizer.replace(learning_rate=0.5)).attempt()
