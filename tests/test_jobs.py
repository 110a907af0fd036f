"""Tests for every job against the bundled, edge-case, minimal and empty datasets."""

from __future__ import annotations

import inspect
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from slopewise.jobs import all_jobs
from slopewise.jobs.sql import statements
from tests.support import expected, sequential, tables
from tests.support.compare import assert_same_rows, collect_dicts, run_reference_sql
from tests.support.sequential import Example, train_final_weights, group_by, mse
from tests.support.tables import Tables, are_finite, is_finite_vector

pytestmark = pytest.mark.filterwarnings(
    "ignore:(overflow|invalid value) encountered:RuntimeWarning"
)

REFERENCE_IMPLEMENTATIONS = {
    name: function
    for name, function in inspect.getmembers(expected, inspect.isfunction)
    if function.__module__ == expected.__name__ and not name.startswith("_")
}
#: These jobs use a fixed order of floating-point operations and must match the reference bit for bit.
BIT_EXACT_JOBS = (
    "fit_normalized",
    "fit_normalized_vectors",
    "fit_normalized_per_source",
    "load_vector_files",
)


@pytest.fixture(scope="module", params=["shipped", "awkward", "minimal", "empty"])
def t(request, spark, tmp_path_factory) -> Tables:
    if request.param == "shipped":
        return Tables(
            request.getfixturevalue("data_root") / request.config.getoption("--scale")
        )
    rows = getattr(tables, request.param)()
    return tables.write_tables(
        tmp_path_factory.mktemp("tables"),
        rows,
        files=3 if request.param == "awkward" else 1,
    )


@pytest.fixture(scope="module")
def result(request, spark, t):
    """Yield a function that returns a job's output rows by job name.

    Jobs are submitted up front and run concurrently. A job runs only if its name appears in a selected test's name.
    """
    jobs = all_jobs()
    test_names = " ".join(
        item.name for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda job: collect_dicts(job(spark, str(t.folder))), job)
            for name, job in jobs.items()
            if name in test_names
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_matches_brute_force(job, t, result):
    tolerance = 0.0 if job in BIT_EXACT_JOBS else 1e-8
    assert_same_rows(
        result(job),
        REFERENCE_IMPLEMENTATIONS[job](t),
        rel=tolerance,
        absolute=tolerance / 10,
    )


@pytest.mark.parametrize("job", statements())
def test_matches_sql(job, t, result):
    expected_rows = run_reference_sql(job, t)
    assert [list(row) for row in result(job)] == [list(row) for row in expected_rows]
    assert_same_rows(result(job), expected_rows)


def test_resample_blocks(t, result):
    rows = result("resample_blocks")
    assert sorted((r["row_id"], r["block_id"]) for r in rows) == sorted(
        (e["row_id"], e["row_id"] % 10) for e in t["examples"]
    )
    for group in [rows, *group_by(rows, lambda r: r["block_id"]).values()]:
        sample_counts = [r["copies"] for r in group]
        if len(sample_counts) >= 30:
            assert abs(np.mean(sample_counts) - 30) <= 4 * math.sqrt(
                30 / len(sample_counts)
            )
            assert abs(np.var(sample_counts) - 30) <= 200 / math.sqrt(
                len(sample_counts)
            )


def test_sampled_mean_gradient(t, result):
    rows = result("sampled_mean_gradient")
    assert [row["n_rows"] for row in rows] == [len(t.flat)] * bool(t.flat)
    for row in rows:
        estimate = [row["gradient_1"], row["gradient_2"]]
        assert (
            abs(row["n_drawn"] - 0.1 * len(t.flat))
            <= 4 * math.sqrt(0.1 * len(t.flat)) + 1
        )
        if row["n_drawn"]:
            grads = sequential.gradients(t.flat, [1.5, 1.0])
            assert np.all(
                abs(estimate - grads.mean(0))
                <= 4 * grads.std(0) / math.sqrt(row["n_drawn"]) + 1e-6
            )
        else:
            assert estimate == [None, None]


def test_fit_sampled_minibatch(t, result):
    rows = sorted(result("fit_sampled_minibatch"), key=lambda row: row["step"])
    assert [tuple(row.values())[:4] for row in rows] == [
        row[:4] for row in expected.fit_minibatch(t)
    ]
    blocks = group_by(t.flat, lambda e: e.row_id % 10)
    weights = np.zeros(2)
    for row in rows:
        grads = sequential.gradients(blocks[row["block_id"]], weights)
        unsampled_weights = weights - 1e-6 * grads.mean(0)
        weights = np.array([row["weight_1"], row["weight_2"]])
        assert abs(row["n_drawn"] - 30 * len(grads)) <= 5 * math.sqrt(30 * len(grads))
        assert np.all(
            abs(weights - unsampled_weights)
            <= 5e-6 * grads.std(0) / math.sqrt(row["n_drawn"]) + 1e-12
        )
    draws = {
        tuple(row["n_drawn"] for row in epoch)
        for epoch in group_by(rows, lambda row: row["epoch"]).values()
    }
    assert len(draws) == (3 if rows else 0)


def test_compare_with_resampling(t, result):
    n_rows = len(t["observations"])
    rows = result("compare_with_resampling")
    examples = [
        Example(i, [x := 1.0 + (i - 1) % 1000, x + 5], 5 * x + 2)
        for i in range(1, n_rows + 1)
    ]
    runs = {
        "batch": (("batch", 1e-6, 10), 1e-9),
        "sampled": (("minibatch", 1e-6), 0.05 / math.sqrt(n_rows or 1)),
        "sgd": (("sgd", 1e-6), 1e-9),
        "momentum": (("momentum", 1e-6), 1e-8),
        "normalized": (("normalized", 0.0025), 0),
    }
    assert sorted(row["optimizer"] for row in rows) == sorted(runs) * bool(n_rows)
    for row in rows:
        (settings, tolerance), weights = runs[row["optimizer"]], [
            row["weight_1"],
            row["weight_2"],
        ]
        assert weights == pytest.approx(
            train_final_weights(examples, *settings), rel=0, abs=tolerance
        )
        assert (row["n_rows"], row["mse"]) == (
            n_rows,
            pytest.approx(mse(examples, weights), rel=1e-7),
        )


def test_physical_partition_report(t, result):
    n_rows = len(t["observations"])
    by_count = group_by(result("physical_partition_report"), lambda r: r["n_requested"])
    assert sorted(by_count) == [10, 12] * bool(n_rows)
    for n_partitions, rows in by_count.items():
        assert sorted(row["partition_id"] for row in rows) == list(range(n_partitions))
        assert sum(row["n_rows"] for row in rows) == n_rows
        assert {(row["partitions_after"], row["total_rows"]) for row in rows} == {
            (n_partitions, n_rows)
        }
        assert all(
            abs(row["n_rows"] - n_rows / n_partitions) <= row["partitions_before"]
            for row in rows
        )


def test_fit_in_stored_order(t, result):
    rows = sorted(result("fit_in_stored_order"), key=lambda row: row["step"])
    n_valid = sum(
        are_finite(row["v1"], row["v2"], row["w"]) for row in t["observations"]
    )
    assert [row["step"] for row in rows] == list(range(1, len(rows) + 1))
    assert sum(row["n_rows"] for row in rows) == 3 * n_valid
    assert all(
        mse(t.flat, [row["weight_1"], row["weight_2"]]) < mse(t.flat, [0.0, 0.0])
        for row in rows
    )


def test_fit_normalized_parallel(t, result):
    rows = sorted(result("fit_normalized_parallel"), key=lambda row: row["feature_no"])
    assert [(r["feature_no"], r["n_rows"]) for r in rows] == [
        (i, len(t.vectors)) for i in range(1, 13) if t.vectors
    ]
    if rows:
        reference_weights = train_final_weights(t.vectors, "normalized", 0.0025)
        diff = sequential.as_arrays(t.vectors)[0] @ (
            np.array([row["weight"] for row in rows]) - reference_weights
        )
        assert np.mean(diff**2) <= 0.02 * mse(t.vectors, reference_weights)


def test_fit_wide_to_convergence(t, result):
    rows = sorted(result("fit_wide_to_convergence"), key=lambda row: row["feature_no"])
    assert [(r["feature_no"], r["n_rows"]) for r in rows] == [
        (i, len(t.wide)) for i in range(1, 513) if t.wide
    ]
    if rows:
        model_mse = mse(t.wide, [row["weight"] for row in rows])
        labels = np.array([e.y for e in t.wide])
        assert [row["mse"] for row in rows] == pytest.approx(
            [model_mse] * 512, rel=1e-5, abs=1e-18
        )
        assert model_mse <= mse(
            t.wide, sequential.least_squares(t.wide)
        ) + 1e-9 * np.mean(labels**2)


def test_time_to_target(t, result):
    rows = result("time_to_target")
    assert sorted(row["place"] for row in rows) == [1, 2, 3, 4, 5] * bool(t.vectors)
    for row in rows:
        assert row["seconds"] > 0
        assert row["reached"] == (
            row["mse"]
            <= 1.1 * mse(t.vectors, sequential.least_squares(t.vectors)) + 1e-20
        )
        assert row["reached"] or len(t.vectors) < (
            100 if row["optimizer"] == "batch" else 3_000
        )


def test_residual_quantiles(t, result):
    rows = sorted(result("residual_quantiles"), key=lambda row: row["per_mille"])
    assert [row["per_mille"] for row in rows] == [
        100,
        250,
        500,
        750,
        900,
        990,
        999,
    ] * bool(t.flat)
    errors = (
        np.sort(
            np.abs(
                sequential.residuals(
                    t.flat, train_final_weights(t.flat, "batch", 1e-6, 10)
                )
            )
        )
        if rows
        else []
    )
    for row in rows:
        ranks = (
            np.flatnonzero(np.isclose(errors, row["abs_error"], rtol=1e-8, atol=0)) + 1
        )
        assert row["n_rows"] == len(errors)
        assert (
            min(abs(ranks - len(errors) * row["per_mille"] / 1000))
            <= 0.0005 * len(errors) + 1
        )


def test_bootstrap_weight_errors(t, result):
    rows = sorted(result("bootstrap_weight_errors"), key=lambda row: row["feature_no"])
    assert len(rows) == (2 if len(t.flat) > 1 else 0)
    if rows:
        x = sequential.as_arrays(t.flat)[0]
        weights = sequential.least_squares(t.flat)
        influence = np.linalg.solve(
            x.T @ x, x.T * sequential.residuals(t.flat, weights)
        )
        assert [row["weight"] for row in rows] == pytest.approx(weights, rel=1e-9)
        assert [row["std_error"] for row in rows] == pytest.approx(
            np.linalg.norm(influence, axis=1), rel=0.2
        )


def test_predict_missing_labels(t, result):
    examples_with_intercept = [
        Example(row["row_id"], [1.0, *row["features"]], row["label"])
        for row in t["examples"]
        if is_finite_vector(row["features"], 12)
    ]
    training, held_out, errors = _check_predictions(
        examples_with_intercept, result("predict_missing_labels")
    )
    if len(training) >= 300:
        assert np.mean(errors**2) <= 1.05 * mse(
            held_out, sequential.least_squares(training)
        )


def test_predict_per_source(t, result):
    valid_examples = [e for e in t.observations if are_finite(*e.x)]
    training, held_out, errors = _check_predictions(
        valid_examples, result("predict_per_source")
    )
    if len(training) >= 1000:
        global_model = sequential.least_squares(training)
        sources = group_by(training, lambda e: e.row["source_id"])
        models = {
            s: sequential.least_squares(rows)
            for s, rows in sources.items()
            if s is not None and len(rows) >= 20
        }
        baseline_errors = [
            np.dot(e.x, models.get(e.row["source_id"], global_model)) - e.y
            for e in held_out
        ]
        assert np.abs(errors).mean() <= 1.02 * np.abs(baseline_errors).mean()


def _check_predictions(examples, rows):
    """Assert that exactly the expected rows are scored, and return the training rows, held-out rows and errors."""
    training = [e for e in examples if are_finite(e.y) and e.row_id % 10]
    to_score = [
        e for e in examples if training and not (are_finite(e.y) and e.row_id % 10)
    ]
    assert sorted((r["row_id"], r["held_out"]) for r in rows) == sorted(
        (e.row_id, are_finite(e.y)) for e in to_score
    )
    predictions = {row["row_id"]: row["prediction"] for row in rows}
    assert are_finite(*predictions.values())
    held_out = [e for e in to_score if are_finite(e.y)]
    return training, held_out, np.array([predictions[e.row_id] - e.y for e in held_out])
