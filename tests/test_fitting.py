"""Tests that distributed training matches the sequential reference regardless of partitioning."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from slopewise import (
    fit,
    fit_final,
    fit_in_stored_order,
    fit_per_key,
    from_vectors,
    last_visits,
    mean_squared_errors,
)
from slopewise.operators.averaging import (
    fit_block_averaging,
    fit_normalized_in_parallel,
)
from slopewise.operators.evaluation import with_mse
from slopewise.optimizers import (
    Adagrad,
    Batch,
    MiniBatch,
    Momentum,
    Normalized,
    SampledMiniBatch,
    Sgd,
)
from slopewise.plans import epochs, moments
from slopewise.plans.relay import CHUNK_BYTES_SETTING
from slopewise.storage.folders import get_shared_folder
from slopewise.training_set import SourceTable, TrainingSet
from tests.support import sequential
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    assert_trace,
    create_examples_df,
    random_examples,
    train_reference,
    make_training_set,
)

RUNS = [
    Batch(0.01),
    MiniBatch(0.01),
    Sgd(0.002),
    Momentum(0.001),
    Normalized(0.01),
    Adagrad(0.05),
]


def assert_all_traces(trace, examples, runs, **initial_state):
    rows = trace.collect()
    for name, run in runs.items():
        exact = isinstance(run, Normalized)
        assert_trace(
            [r for r in rows if r.run == name],
            train_reference(examples, run, **initial_state),
            0 if exact else 1e-10,
        )


def runs_by_name(runs, **overrides):
    return {run.name: run.replace(**overrides) for run in runs}


def final_weights(trace):
    return {row.run: row.weights for row in last_visits(trace).collect()}


@pytest.mark.parametrize("width", [1, 5, 40])
def test_fit_matches_reference_across_partitions_and_batches(spark, fragmented, width):
    examples = random_examples(600, width)
    runs = runs_by_name(RUNS, blocks=12)
    assert_all_traces(fit(make_training_set(spark, examples), runs), examples, runs)


def test_fit_supports_runs_with_different_block_counts(spark, fragmented):
    examples = random_examples(500, 2)
    runs = {
        f"{run.name} {blocks}": run.replace(blocks=blocks)
        for run in RUNS[1:4]
        for blocks in (1, 7, 14)
    }
    assert_all_traces(fit(make_training_set(spark, examples), runs), examples, runs)


@pytest.mark.parametrize("width", [2, 6])
def test_fit_supports_block_counts_above_collect_limit(spark, fragmented, width):
    examples = random_examples(3_000, width)
    runs = runs_by_name(RUNS[1:5], blocks=9_000, epochs=2)
    training = make_training_set(spark, examples)
    assert_all_traces(fit(training, runs), examples, runs)
    del runs["normalized"]
    for name, fitted in fit_final(training, runs).items():
        expected = train_reference(examples, runs[name])[-1]
        assert (fitted.weights, fitted.n_visits) == (
            pytest.approx(expected.weights, rel=1e-10),
            expected.step,
        )


@pytest.mark.parametrize("harmless_copies", [100, 1_000_000])
def test_fit_deduplicates_rows_above_and_below_skew_threshold(
    spark, fragmented, harmless_copies
):
    examples = random_examples(300, 2)
    duplicated_examples = random.Random(1).sample(
        examples * 2 + examples[:1] * 400, 1_000
    )
    df = create_examples_df(spark, duplicated_examples)
    source = SourceTable(df, "row_id", harmless_copies)
    assert source.is_crowded() == (harmless_copies == 100)
    assert not SourceTable(df, "row_id", harmless_copies=900).is_crowded()
    assert_all_traces(
        fit(TrainingSet(df, 2, source), RUNS), examples, runs_by_name(RUNS)
    )


@pytest.mark.parametrize("harmless_copies", [10, 1_000_000])
@pytest.mark.parametrize("run", [Sgd(0.01), Normalized(0.01)], ids=lambda run: run.name)
def test_fit_rejects_conflicting_rows_with_same_id(spark, run, harmless_copies):
    first, second = random_examples(2, 2)
    df = create_examples_df(
        spark, [first] * 50 + [second._replace(row_id=first.row_id)]
    )
    with pytest.raises(Exception, match="different examples with the same row_id"):
        fit(TrainingSet(df, 2, SourceTable(df, "row_id", harmless_copies)), run)


def test_equivalent_optimizer_configs_produce_same_weights(spark):
    examples = [
        e._replace(row_id=row_id) for row_id, e in enumerate(random_examples(50, 3))
    ]
    runs = {
        "batch": Batch(0.01),
        "one block": MiniBatch(0.01, blocks=1),
        "sgd": Sgd(0.01, blocks=50),
        "one row per block": MiniBatch(0.01, blocks=50),
        "no momentum": Momentum(0.01, blocks=50, momentum=0.0),
    }
    weights_by_run = final_weights(fit(make_training_set(spark, examples), runs))
    assert weights_by_run["one block"] == pytest.approx(weights_by_run["batch"])
    assert weights_by_run["one row per block"] == pytest.approx(weights_by_run["sgd"])
    assert weights_by_run["no momentum"] == pytest.approx(weights_by_run["sgd"])


def test_normalized_step_size_is_bounded_by_learning_rate(spark):
    rows = sorted(
        fit(
            make_training_set(spark, random_examples(50, 3)),
            Normalized(0.02, blocks=1_000),
        ).collect()
    )
    assert all(math.dist(a.weights, b.weights) <= 0.02 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize(
    "run", [Momentum(0.001), Adagrad(0.05)], ids=lambda run: run.name
)
def test_warm_start_from_weights_and_optimizer_state(spark, run):
    examples = random_examples(100, 2)
    trace = fit(make_training_set(spark, examples), run, start=[1.0, -2.0, 0.5, 0.25])
    assert_all_traces(
        trace, examples, runs_by_name([run]), weights=[1.0, -2.0], memory=[0.5, 0.25]
    )


def test_diverging_run_does_not_affect_other_runs(spark):
    examples = random_examples(900, 2)
    weights_by_run = final_weights(
        fit(make_training_set(spark, examples), {"wild": Sgd(50.0), "tame": Sgd(0.002)})
    )
    assert not any(map(math.isfinite, weights_by_run["wild"]))
    assert weights_by_run["tame"] == pytest.approx(
        train_reference(examples, Sgd(0.002))[-1].weights
    )


@pytest.mark.parametrize("collected", [1, 100])
def test_zero_labels_keep_zero_weights_at_unstable_learning_rate(
    spark, monkeypatch, collected
):
    monkeypatch.setattr(moments, "COLLECTED_MATRICES", collected)
    training = make_training_set(
        spark, [e._replace(y=0.0) for e in random_examples(900, 2)]
    )
    run = Sgd(50.0, blocks=2)
    assert (
        final_weights(fit(training, run))["sgd"]
        == fit_final(training, run)["sgd"].weights.tolist()
        == [0, 0]
    )


def test_empty_sample_leaves_weights_unchanged(spark):
    run = SampledMiniBatch(0.01, epochs=5, fraction=0.2)
    rows = sorted(fit(make_training_set(spark, random_examples(30, 2)), run).collect())
    step_outcomes = [
        (after.n_drawn > 0, after.weights != before.weights)
        for before, after in zip(rows, rows[1:])
    ]
    assert set(step_outcomes) == {(True, True), (False, False)}


def test_stored_order_follows_partition_order(spark, fragmented):
    examples = random_examples(500, 2)
    training = TrainingSet(create_examples_df(spark, examples).drop("row_id"), 2)
    reindexed_examples = [
        e._replace(row_id=position) for position, e in enumerate(examples)
    ]
    expected = train_reference(reindexed_examples, Momentum(0.001, blocks=1))[
        -1
    ].weights
    assert final_weights(fit_in_stored_order(training, Momentum(0.001)))[
        "momentum"
    ] == pytest.approx(expected)


def test_chunked_run_matches_reference_and_removes_scratch_files(
    spark, fragmented, settings
):
    settings(CHUNK_BYTES_SETTING, 24 * 150)
    examples = random_examples(400, 2)
    runs = runs_by_name(RUNS[4:5], epochs=2, blocks=2)
    assert_all_traces(fit(make_training_set(spark, examples), runs), examples, runs)
    assert not list(Path(get_shared_folder(spark)).glob("slopewise/scratch-*"))


@pytest.mark.parametrize(("width", "rate"), [(2, 0.02), (5, 0.5)])
def test_adagrad_shooting_method_matches_reference(spark, fragmented, width, rate):
    examples = [e._replace(x=[*e.x, 0.0]) for e in random_examples(1_500, width)]
    run = Adagrad(rate, blocks=4)
    assert_trace(
        fit(make_training_set(spark, examples), run).collect(),
        train_reference(examples, run),
        rel=1e-9,
    )


@pytest.mark.parametrize("huge", [1e160, 1e308])
def test_adagrad_shooting_method_matches_reference_on_overflow(spark, huge):
    examples = random_examples(60, 2)
    run = Adagrad(0.05, epochs=2, blocks=3)
    examples.append(examples[0]._replace(row_id=1_000, y=huge))
    actual = [
        row.weights + row.squares
        for row in sorted(fit(make_training_set(spark, examples), run).collect())
    ]
    assert actual == [
        pytest.approx(step.weights + step.memory, nan_ok=True)
        for step in train_reference(examples, run)
    ]


def test_distributed_and_collected_paths_return_same_results(spark, monkeypatch):
    def compute_results():
        training = make_training_set(spark, random_examples(60, 2))
        trace = fit(
            training,
            [
                SampledMiniBatch(0.01, epochs=20, fraction=0.3),
                Momentum(0.001, 50, 2),
                Sgd(0.002),
            ],
        )
        return [
            *with_mse(training, trace).collect(),
            *enumerate(fit_block_averaging(training, Sgd(0.002))),
        ]

    collected_results = compute_results()
    monkeypatch.setattr(moments, "COLLECTED_MATRICES", 4)
    monkeypatch.setattr(epochs, "TRACE_CELLS", 70)
    monkeypatch.setattr("slopewise.operators.evaluation.COLLECTED_CELLS", 20)
    assert_same_rows(compute_results(), collected_results)


def test_chunked_trace_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(epochs, "TRACE_CELLS", 70)
    examples = random_examples(60, 2)
    runs = runs_by_name(RUNS[:4], epochs=50, blocks=2)
    assert_all_traces(fit(make_training_set(spark, examples), runs), examples, runs)


@pytest.mark.parametrize("leg_rows", [90, 400])
def test_fit_per_key_matches_reference_for_each_group(
    spark, fragmented, settings, leg_rows
):
    settings(CHUNK_BYTES_SETTING, 48 * leg_rows)
    key = F.expr(
        "CASE WHEN row_id > 0 THEN 'busy' WHEN row_id > -900 THEN string(row_id % 40) END"
    )
    training = make_training_set(
        spark, examples := random_examples(500, 5)
    ).with_column("shop", key)
    key_by_row_id = dict(training.rows.select("row_id", "shop").collect())
    groups = sequential.group_by(examples, lambda e: key_by_row_id[e.row_id])
    runs = runs_by_name(RUNS[:5], epochs=2)
    rows = fit_per_key(training, "shop", runs, start=[0.5] * 5).collect()
    assert (
        len(rows)
        == len({(row.run, row.shop) for row in rows})
        == len(groups) * len(runs)
    )
    for row in rows:
        expected = train_reference(groups[row.shop], runs[row.run], weights=[0.5] * 5)[
            -1
        ].weights
        assert (row.n_rows, row.weights) == (
            len(groups[row.shop]),
            pytest.approx(expected, rel=1e-10),
        )


@pytest.mark.parametrize("noise", [1.0, 0.01, 0.0])
def test_parallel_normalized_fit_approximates_reference_with_many_shards(spark, noise):
    examples = [
        e._replace(y=noise * e.y + (1 - noise) * sum(e.x))
        for e in random_examples(8_000, 3)
    ]
    weights, _ = fit_normalized_in_parallel(
        make_training_set(spark, examples), run := Normalized(0.001)
    )
    expected = train_reference(examples, run)[-1].weights
    x = sequential.as_arrays(examples)[0]
    step_tolerance = (2 * run.learning_rate) ** 2 * (x * x).sum(axis=1).mean()
    assert ((x @ (weights - expected)) ** 2).mean() < max(
        0.01 * sequential.mse(examples, expected), step_tolerance
    )


def test_task_retries_do_not_affect_results(spark, fragmented):
    @F.arrow_udf("double")
    def fail_first_attempt(labels: pa.Array) -> pa.Array:
        task = TaskContext.get()
        if task.partitionId() == 0 and task.attemptNumber() == 0:
            raise OSError("this failure is made up for the test")
        return labels

    examples = random_examples(300, 2)
    training = from_vectors(
        create_examples_df(spark, examples).withColumn(
            "label", fail_first_attempt("label")
        ),
        2,
    )
    assert_all_traces(fit(training, RUNS[:5]), examples, runs_by_name(RUNS[:5]))


def test_mse_preserves_precision_for_near_exact_fit(spark):
    examples = [
        e._replace(y=1e6 * e.x[0] + 1e-3 * e.y) for e in random_examples(200, 2)
    ]
    models = [[1e6, 0.0], [1e6, 1e-3], [0.0, 0.0]]
    expected = [sequential.mse(examples, weights) for weights in models]
    assert mean_squared_errors(
        make_training_set(spark, examples), models
    ) == pytest.approx(expected, rel=1e-6)
