"""Predictions and gradients at fixed weights, per row and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import model, vectors
from slopewise.optimizers import Normalized


def with_residuals(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``prediction`` (the dot product of features and weights) and ``residual`` (prediction minus label)."""
    predictions = examples.withColumn(
        "prediction", model.prediction("features", weights)
    )
    return predictions.withColumn("residual", F.expr("prediction - label"))


def with_gradients(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``prediction``, ``residual`` and ``gradient``. Non-finite values and nulls propagate."""
    return with_residuals(examples, weights).withColumn(
        "gradient", model.gradient("features", "residual")
    )


def with_normalized_steps(
    examples: DataFrame, weights: Sequence[float], optimizer: Normalized
) -> DataFrame:
    """Add ``gradient_norm``, ``rate`` and ``step_length`` for a normalized gradient step on each row."""
    gradients = with_gradients(examples, weights).withColumn(
        "_square", vectors.squared_norm("gradient")
    )
    norm = F.sqrt("_square")
    rate = model.normalized_rate("_square", optimizer.learning_rate, optimizer.epsilon)
    return gradients.withColumns(
        {"gradient_norm": norm, "rate": rate, "step_length": rate * norm}
    ).drop("_square")


def gradient_totals(
    examples: DataFrame,
    weights: Sequence[float],
    group_cols: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Sum and average the gradients of finite examples, returning one row per non-empty group.

    ``copies`` names a column of per-row frequency weights. The result has ``n_rows``, ``n_drawn`` (the sum
    of ``copies``), ``gradient_sum`` and ``gradient_mean``, whose elements are null if ``n_drawn`` is zero.
    Partial aggregation within each task keeps the shuffle size independent of the row count.
    """
    frequency = f"`{copies}`" if copies else "1"
    slopes = with_residuals(examples, weights).selectExpr(
        "*", f"2 * residual * {frequency} AS _slope"
    )
    counts = [F.expr("count(*) AS n_rows"), F.expr(f"sum({frequency}) AS n_drawn")]
    if len(weights) <= model.MAX_UNROLLED_FEATURES:
        sum_exprs = ", ".join(
            f"sum(features[{i}] * _slope)" for i in range(len(weights))
        )
        totals = slopes.groupBy(*group_cols).agg(
            *counts, F.expr(f"array({sum_exprs}) AS gradient_sum")
        )
    else:
        # One column per feature would exceed codegen limits, so explode and group by feature index instead.
        exploded = slopes.selectExpr("*", "posexplode(features) AS (_index, _element)")
        by_index = exploded.groupBy(*group_cols, "_index").agg(
            *counts, F.expr("sum(_element * _slope) AS total")
        )
        totals = by_index.groupBy(*group_cols, "n_rows", "n_drawn").agg(
            F.expr(
                "sort_array(collect_list(struct(_index, total))).total AS gradient_sum"
            )
        )
    mean = F.expr("transform(gradient_sum, total -> try_divide(total, n_drawn))")
    return totals.where("n_rows > 0").withColumn("gradient_mean", mean)
