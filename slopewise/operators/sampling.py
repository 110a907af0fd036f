"""Deterministic sampling with replacement.

Each row's sample count is a Poisson draw derived from a hash of its id. Unlike ``DataFrame.sample``, this is
independent of row order and partitioning, so a retried task produces the same sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.optimizers import DEFAULT_SEED, require_positive
from slopewise.plans.moments import aggregate_moments
from slopewise.training_set import TrainingSet

#: The sample number that ``compute_sampled_moments`` uses for the original, unsampled rows.
UNSAMPLED = 0

_HASH_BITS = 53
#: Counts more than this many standard deviations from the mean have probabilities below the hash's resolution.
_TAIL_WIDTH = 9


def with_sample_counts(
    rows: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    sample_no: str | None = None,
) -> DataFrame:
    """Add ``copies``, the number of times each row is drawn, with mean ``fraction``. Zero-count rows are retained.

    ``sample_no`` names a column that identifies independent samples.
    """
    require_positive("fraction", fraction)
    row_hash = F.xxhash64(F.lit(seed), "row_id", *([sample_no] if sample_no else []))
    hashed_df = rows.withColumn(
        "_uniform", F.shiftrightunsigned(row_hash, 64 - _HASH_BITS)
    )
    return hashed_df.withColumn(
        "copies", F.expr(_poisson_quantile("_uniform", fraction))
    ).drop("_uniform")


def resample(rows: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample with replacement, returning one row per draw."""
    counts_df = with_sample_counts(rows, fraction, seed)
    return counts_df.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(1), "copies"))
    ).drop("copies")


def compute_sampled_moments(
    training: TrainingSet,
    n_samples: int,
    fraction: float,
    seed: int = DEFAULT_SEED,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute moments of samples 1 to ``n_samples`` and of the unsampled rows, by ``sample_no`` and ``group_cols``.

    Runs in a single pass. Sample counts act as aggregation weights, so no sample is materialized or shuffled.
    """
    exploded_df = training.rows.withColumn(
        "sample_no", F.expr(f"explode(sequence({UNSAMPLED}, {n_samples}))")
    )
    counts_df = with_sample_counts(exploded_df, fraction, seed, "sample_no")
    weighted_df = counts_df.withColumn(
        "copies", F.expr(f"IF(sample_no = {UNSAMPLED}, 1, copies)")
    )
    return aggregate_moments(
        weighted_df, training.width, ["sample_no", *group_cols], "copies"
    )


def _poisson_quantile(uniform_col: str, mean: float) -> str:
    """Build a SQL expression that maps a uniform integer to a Poisson count by binary search over the CDF."""
    margin = _TAIL_WIDTH * (math.sqrt(mean) + 1)
    counts = range(max(0, math.floor(mean - margin)), math.ceil(mean + margin) + 1)
    probabilities = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts
    )
    bounds = [int(total * 2**_HASH_BITS) for total in accumulate(probabilities)]

    def bisect(low: int, high: int) -> str:
        if low == high:
            return str(counts[low])
        middle = (low + high) // 2
        return f"IF({uniform_col} < {bounds[middle]}L, {bisect(low, middle)}, {bisect(middle + 1, high)})"

    return bisect(0, len(counts) - 1)
