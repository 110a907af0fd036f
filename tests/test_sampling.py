"""Tests for deterministic sampling with replacement."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewise.operators.sampling import (
    UNSAMPLED,
    resample,
    compute_sampled_moments,
    with_sample_counts,
)
from slopewise.plans.moments import collect_moments
from tests.support.frames import random_examples, make_training_set

N_ROWS = 50_000


def draw_sample_counts(df, fraction, **options):
    return (
        with_sample_counts(df, fraction, **options)
        .toArrow()
        .sort_by("row_id")["copies"]
        .to_numpy()
    )


@pytest.fixture
def ids(spark):
    return spark.range(-N_ROWS // 2, N_ROWS // 2).toDF("row_id")


@pytest.mark.parametrize("fraction", [0.1, 1, 30, 2_000])
def test_sample_counts_follow_poisson_distribution(ids, fraction):
    observed_pmf = np.bincount(draw_sample_counts(ids, fraction)) / N_ROWS
    expected_pmf = [
        math.exp(k * math.log(fraction) - fraction - math.lgamma(k + 1))
        for k in range(len(observed_pmf))
    ]
    assert np.abs(np.cumsum(observed_pmf - expected_pmf)).max() < 2 / math.sqrt(N_ROWS)


def test_sample_counts_depend_on_seed_but_not_partitioning(ids):
    counts = draw_sample_counts(ids, 3)
    assert np.array_equal(counts, draw_sample_counts(ids.repartition(5), 3))
    assert abs(np.corrcoef(counts, draw_sample_counts(ids, 3, seed=1))[0, 1]) < 0.02
    assert abs(np.corrcoef(counts[1:], counts[:-1])[0, 1]) < 0.02


def test_resample_repeats_rows_by_sample_count(ids):
    counts = dict(
        resample(ids.where("abs(row_id) < 200"), 1.5)
        .groupBy("row_id")
        .count()
        .collect()
    )
    assert counts == dict(
        with_sample_counts(ids, 1.5).where("abs(row_id) < 200 AND copies > 0").collect()
    )


@pytest.mark.parametrize("width", [2, 7])
def test_sampled_moments_weight_rows_by_sample_count(spark, width):
    examples = sorted(random_examples(200, width))
    training = make_training_set(spark, examples)
    rows = np.array([[*e.x, e.y] for e in examples])
    moments = collect_moments(compute_sampled_moments(training, 2, fraction=1.5), width)
    for sample_no in (UNSAMPLED, 1, 2):
        sample_df = training.rows.withColumn("number", F.lit(sample_no))
        counts = (
            np.ones(200)
            if sample_no == UNSAMPLED
            else draw_sample_counts(sample_df, 1.5, sample_no="number")
        )
        assert moments[sample_no,].n_rows == counts.sum()
        assert moments[sample_no,].sums == pytest.approx(rows.T * counts @ rows)
