"""Tests for execution plans: scans, shuffles and data transfer from the JVM to Python."""

from __future__ import annotations

import uuid
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slopewise import (
    Batch,
    MiniBatch,
    Momentum,
    Normalized,
    SampledMiniBatch,
    Sgd,
    fit,
    fit_per_key,
    from_columns,
)
from slopewise.jobs import all_jobs
from slopewise.operators.blocks import partition_count
from slopewise.operators.joins import as_of_join
from slopewise.operators.selection import backtest_daily
from slopewise.plans import affine
from slopewise.plans.panels import Panels
from slopewise.sources.training_sets import load_flat_set_with_source
from slopewise.sources.uploads import parse_json_lines
from tests.support import tables
from tests.support.frames import (
    assert_trace,
    random_examples,
    train_reference,
    make_training_set,
)

ROW_WISE_JOBS = [
    "vector_add",
    "vector_dot",
    "vector_fill",
    "row_gradient",
    "normalized_rate",
    "resample_blocks",
]
AGGREGATION_JOBS = [
    "block_gradient_sum",
    "block_gradient_mean",
    "mean_gradient",
    "block_sizes",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("job", ROW_WISE_JOBS + AGGREGATION_JOBS)
def test_column_operations_run_in_jvm_with_single_scan(spark, data_dir, plan_of, job):
    plan = plan_of(all_jobs()[job](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
    assert ("Exchange" in plan) == ("partial_" in plan) == (job in AGGREGATION_JOBS)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    plan = plan_of(all_jobs()["block_gradient_mean"](spark, data_dir))
    assert "ReadSchema: struct<row_id:bigint,v1:double,v2:double,w:double>" in plan
    assert "PushedFilters: [IsNotNull(v1)" in plan
    assert "SortAggregate" not in plan


def test_per_key_runs_and_deduplication_share_one_sort(spark, data_dir, plan_of):
    plan = plan_of(
        fit_per_key(
            load_flat_set_with_source(spark, data_dir),
            "source_id",
            [Sgd(1e-7), Momentum(1e-7)],
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange rangepartitioning") == 1
    assert "hashpartitioning(row_id" not in plan


def test_as_of_join_plan_stays_small_with_thousands_of_slices(spark, settings, plan_of):
    settings("spark.sql.shuffle.partitions", "2000")
    events_df = spark.range(100_000).selectExpr(
        "id AS row_id", "1 AS shop", "timestamp_seconds(id) AS at"
    )
    versions_df = spark.range(100).selectExpr(
        "id AS version", "1 AS shop", "timestamp_seconds(1000 * id) AS since"
    )
    assert (
        len(
            plan_of(
                as_of_join(events_df, versions_df, "shop", "at", "since", "version")
            )
        )
        < 30_000
    )


@pytest.mark.parametrize("kind", [Batch, MiniBatch, SampledMiniBatch, Sgd, Momentum])
def test_spark_job_count_is_independent_of_epochs(spark, kind):
    def count_spark_jobs(epochs):
        job_group = uuid.uuid4().hex
        training = make_training_set(spark, random_examples(100, 2))
        training.origin.count()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        fit(training, kind(0.001, epochs))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_spark_jobs(epochs=1) == count_spark_jobs(epochs=50) <= 4


@pytest.fixture
def metered(spark):
    """Return a training set of 1,000 distinct rows, each appearing twice, and an accumulator of feature reads."""
    read_count = spark.sparkContext.accumulator(0)

    @F.arrow_udf("double")
    def feature_udf(ids: pa.Array) -> pa.Array:
        read_count.add(len(ids))
        return ids.cast(pa.float64())

    df = (
        spark.range(2_000)
        .selectExpr("id DIV 2 AS row_id")
        .withColumn("x", feature_udf.asNondeterministic()("row_id"))
    )
    return from_columns(df, ["x"], F.lit(1.0), has_repeats=True), read_count


def test_sgd_reads_features_once(metered):
    training, read_count = metered
    fit(training, Sgd(1e-7))
    assert read_count.value == 2_000


def test_backtest_reads_features_once(metered):
    training, read_count = metered
    timestamped_training = training.with_column(
        "at", F.timestamp_seconds(1_000 * F.col("row_id"))
    )
    assert (
        len(backtest_daily(timestamped_training, Batch(1e-7), 7, "at", "at").collect())
        == 11
    )
    assert read_count.value == 2_000


def test_optimizer_comparison_reads_and_shuffles_rows_once(metered, plan_of):
    examples, read_count = metered
    with examples.laid_out(10) as training:
        assert training.rows is training.in_visiting_order(10)
        assert plan_of(training.rows).count("Exchange") == 1
        trace = fit(
            training,
            [Batch(1e-7), MiniBatch(1e-7), Sgd(1e-7), Momentum(1e-7), Normalized(1e-4)],
        )
    assert {n_rows for _, n_rows in trace.groupBy("run").sum("n_rows").collect()} == {
        3_000
    }
    assert read_count.value == 2_000


@pytest.mark.parametrize(
    "job", ["fit_adagrad", "weight_trace", "time_to_target", "fit_normalized_parallel"]
)
def test_parallelizable_jobs_do_not_use_sequential_plan(
    spark, data_dir, monkeypatch, job
):
    monkeypatch.delattr("slopewise.operators.fitting.relay")
    assert all_jobs()[job](spark, data_dir).count() > 0


def test_json_lines_are_parsed_in_jvm(spark, plan_of):
    plan = plan_of(
        parse_json_lines(spark.range(1).selectExpr("string(id) AS line_text"), 12)
    )
    assert "Python" not in plan and plan.count("parseJson") == 1


@pytest.mark.parametrize("partitions", [3, 12])
def test_repartition_blocks_produces_sorted_balanced_partitions(
    spark, tmp_path, partitions
):
    t = tables.write_tables(
        tmp_path, {"examples": tables.awkward()["examples"]}, files=3
    )
    repartitioned_df = all_jobs()["repartition_blocks"](
        spark, str(tmp_path), partitions=partitions
    )
    rows = repartitioned_df.select("row_id", F.spark_partition_id()).collect()
    assert [row_id for row_id, _ in rows] == sorted(
        (e.row_id for e in t.vectors), key=lambda key: (key % 10, key)
    )
    sizes = Counter(partition for _, partition in rows)
    assert (
        list(sizes) == list(range(partitions))
        and partition_count(repartitioned_df) == partitions
    )
    assert max(sizes.values()) <= 1.3 * len(rows) / partitions


def test_panel_solver_memory_is_bounded_for_large_batch_of_wide_rows(
    spark, settings, monkeypatch
):
    class MemoryLimitedPanels(Panels):
        def solve(self, *args):
            maps, residuals = super().solve(*args)
            if maps.nbytes > 10 << 20:
                raise MemoryError(f"{maps.nbytes} bytes of step maps at once")
            return maps, residuals

    monkeypatch.setattr(affine, "Panels", MemoryLimitedPanels)
    settings("spark.sql.shuffle.partitions", "1")
    examples = random_examples(2_000, 512)
    run = Sgd(1e-5, epochs=1, blocks=2)
    assert_trace(
        fit(make_training_set(spark, examples), run).collect(),
        train_reference(examples, run),
    )
