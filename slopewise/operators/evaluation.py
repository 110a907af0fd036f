"""Error metrics for evaluating model weights."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.model import prediction
from slopewise.operators.gradients import with_residuals
from slopewise.plans.batches import to_matrix
from slopewise.plans.execution import top_n
from slopewise.plans.moments import COLLECTED_CELLS, CenteredMoments, Moments
from slopewise.training_set import TrainingSet

#: Accuracy passed to ``percentile_approx``. The relative rank error is at most ``1 / QUANTILE_ACCURACY``.
QUANTILE_ACCURACY = 10_000


def mean_squared_errors(training: TrainingSet, weights: ArrayLike) -> np.ndarray:
    """Return the mean of ``(x @ b - y) ** 2`` over the training set for each row ``b`` of ``weights``.

    One set of moments can score any number of models. A very close fit causes catastrophic cancellation, so
    in that case a second pass computes the moments of the best model's residuals and scores relative to it.
    """
    weights = np.reshape(weights, (-1, training.width))
    return (
        compute_centered_moments(training, weights).mse(weights)
        if len(weights)
        else np.empty(0)
    )


def compute_centered_moments(training: TrainingSet, weights: np.ndarray) -> Moments:
    """Return the training set's moments, centered on the best row of ``weights`` if it is a close fit."""
    moments = training.moments()
    if not (moments and moments.fit_closely(weights).any()):
        return moments
    best_weights = weights[np.nanargmin(moments.mse(weights))]
    residuals = training.with_column(
        "label", F.col("label") - prediction("features", best_weights)
    )
    return CenteredMoments(
        moments.n_rows, moments.sums, best_weights, residuals.moments()
    )


def compute_min_mse(training: TrainingSet) -> float:
    """Return the lowest achievable mean squared error, or NaN if the training set is empty."""
    moments = training.moments()
    return (
        float(mean_squared_errors(training, moments.optimum())[0])
        if moments
        else np.nan
    )


def with_mse(training: TrainingSet, models: DataFrame) -> DataFrame:
    """Add ``mse`` to a DataFrame with a ``weights`` column, such as a trace.

    Models are scored on the executors if there are too many to collect to the driver.
    """
    max_models = COLLECTED_CELLS // training.width
    table = models.coalesce(1).limit(max_models + 1).toArrow()
    weights = (
        table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, training.width)
    )
    if table.num_rows <= max_models:
        errors = pa.array(mean_squared_errors(training, weights))
        return training.spark.createDataFrame(table.append_column("mse", errors))
    moments = compute_centered_moments(training, weights)

    @F.arrow_udf("double")
    def compute_mse(vectors: pa.Array) -> pa.Array:
        return pa.array(moments.mse(to_matrix(vectors)))

    return models.withColumn("mse", compute_mse("weights"))


def error_report(
    training: TrainingSet, weights: Sequence[float], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``bias``, ``mae``, ``mse`` and ``r2`` per group. ``r2`` is null if the label is constant."""
    residuals = with_residuals(training.rows, weights)
    mse = F.avg(F.col("residual") * F.col("residual"))
    r2 = 1 - F.try_divide(mse, F.var_pop("label"))
    return residuals.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg("residual").alias("bias"),
        F.avg(F.abs("residual")).alias("mae"),
        mse.alias("mse"),
        F.when(F.min("label") < F.max("label"), r2).alias("r2"),
    )


def largest_residuals(
    training: TrainingSet, weights: Sequence[float], count: int
) -> DataFrame:
    """Return the top ``count`` examples by absolute residual, ranked in ``place``. Ties break by ascending id."""
    residuals = with_residuals(training.rows, weights).drop("features")
    top_residuals = top_n(residuals, count, F.abs("residual").desc(), "row_id")
    return top_residuals.selectExpr(
        "row_number() OVER (ORDER BY abs(residual) DESC, row_id) AS place", "*"
    )


def error_quantiles(
    training: TrainingSet, weights: Sequence[float], per_mille: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles of the absolute error as ``per_mille``, ``n_rows`` (exact) and ``abs_error``."""
    probabilities = [level / 1000 for level in per_mille]
    summary = with_residuals(training.rows, weights).agg(
        F.count("*").alias("n_rows"),
        F.lit(list(per_mille)).alias("per_mille"),
        F.percentile_approx(F.abs("residual"), probabilities, QUANTILE_ACCURACY).alias(
            "abs_error"
        ),
    )
    quantiles = summary.where("n_rows > 0").select(
        "n_rows", F.inline(F.arrays_zip("per_mille", "abs_error"))
    )
    return quantiles.select("per_mille", "n_rows", "abs_error")
