"""Test that error metrics retain numerical precision when the labels have little or no noise."""

from __future__ import annotations

import random

import pytest

from slopewise.jobs import all_jobs
from tests.support import expected, tables
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.tables import HOUR, START

JOBS = [
    "best_optimizer_per_source",
    "cross_validate_rates",
    "daily_backtest",
    "stream_batch_refit",
    "stream_hourly_minibatch",
    "stream_sgd_per_source",
]


@pytest.fixture(scope="module", params=[1e-4, 0.0])
def t(request, spark, tmp_path_factory):
    """Build synthetic tables with independent features, scaled for fast convergence at the jobs' learning rates."""
    rng = random.Random(3)
    observations = []
    examples = []
    for row_id in range(3_000):
        v1 = rng.uniform(-900, 900)
        v2 = rng.uniform(-900, 900)
        ts = START + rng.randrange(300) * HOUR
        observations.append(
            (
                row_id,
                rng.randrange(4),
                v1,
                v2,
                1.5 * v1 + v2 + rng.gauss(0, request.param),
                ts,
                ts,
            )
        )
    for row_id in range(600):
        features = [rng.gauss(0, 88) for _ in range(12)]
        examples.append((row_id, features, sum(features) + rng.gauss(0, request.param)))
    rows = {"observations": observations, "examples": examples}
    return tables.write_tables(tmp_path_factory.mktemp("tables"), rows, files=2)


@pytest.mark.parametrize("job", JOBS)
def test_error_metrics_match_reference(spark, settings, t, job):
    settings("spark.sql.shuffle.partitions", "2")
    options = {"batch_bytes": 1} if job.startswith("stream_") else {}
    actual = collect_dicts(all_jobs()[job](spark, str(t.folder), **options))
    reference = getattr(expected, job)(t)
    if job == "best_optimizer_per_source" and max(row[4] for row in reference) < 1e-18:
        # Losses this small are rounding noise, so the selected optimizer is arbitrary and is not compared.
        actual, reference = (
            [(*row[:3], *row[4:]) for row in rows]
            for rows in ([[*r.values()] for r in actual], reference)
        )
    assert_same_rows(actual, reference, rel=1e-6, absolute=1e-18)
