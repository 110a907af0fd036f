"""Second moments: sufficient statistics for the squared error over a set of rows.

The sums of ``[x, y] [x, y]^T`` do not depend on the weights. Once Spark has aggregated them, the mean
gradient and the error can be computed for any weights without rescanning the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.model import prediction
from slopewise.plans.batches import (
    get_column_ddl,
    example_column,
    sending_rows_of,
    to_matrix,
    with_positions,
)
from slopewise.plans.summaries import SUMMARY_SCHEMA, SummaryMerger, build_summary_batch

#: Up to this many features, native ``sum`` aggregates are faster than matrix products over Arrow batches.
MAX_SCALAR_FEATURES = 4
#: Limits on the number of matrices, and of total cells, that a job may collect to the driver.
COLLECTED_MATRICES = 4_096
COLLECTED_CELLS = 1 << 24
#: Eigenvalues below this fraction of the largest one are treated as zero.
RANK_TOLERANCE = 1e-13
#: An MSE below this fraction of the mean ``y^2`` has lost too much precision to cancellation.
CLOSE_FIT_THRESHOLD = 1e-6


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count and the sums of ``[x, y] [x, y]^T`` for a set of rows."""

    n_rows: int
    sums: np.ndarray

    @classmethod
    def total(cls, partials: Iterable[Moments], width: int) -> Moments:
        """Sum partial moments into the moments of all their rows."""
        return sum(partials, cls(0, np.zeros((width + 1, width + 1))))

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n_rows + other.n_rows, self.sums + other.sums)

    def __bool__(self) -> bool:
        return self.n_rows > 0

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.sums) - 1

    @property
    def gram(self) -> np.ndarray:
        """The mean of ``x x^T``."""
        return self.sums[:-1, :-1] / self.n_rows

    @property
    def cross(self) -> np.ndarray:
        """The mean of ``x y``."""
        return self.sums[:-1, -1] / self.n_rows

    @property
    def label_square(self) -> float:
        """The mean of ``y^2``, which is the MSE at zero weights."""
        return float(self.sums[-1, -1] / self.n_rows)

    def gradient(self, weights: ArrayLike) -> np.ndarray:
        """Return the mean gradient for a weight vector, or for each vector in a stack."""
        return 2 * (np.asarray(weights) @ self.gram - self.cross)

    def mse(self, weights: ArrayLike) -> np.ndarray:
        """Return the mean squared error for a weight vector, or for each vector in a stack."""
        augmented = np.insert(
            np.asarray(weights, dtype=float), self.width, -1.0, axis=-1
        )
        with np.errstate(all="ignore"):
            return np.abs(np.vecdot(augmented @ self.sums, augmented)) / self.n_rows

    def fit_closely(self, weights: ArrayLike) -> np.ndarray:
        """Return whether the MSE at ``weights`` is too small to compute accurately from uncentered sums."""
        return Moments.mse(self, weights) < CLOSE_FIT_THRESHOLD * self.label_square

    def of_residuals(self, weights: np.ndarray) -> Moments:
        """Return the moments with the label replaced by the residual ``y - x @ weights``."""
        transform = np.eye(self.width + 1)
        transform[-1, :-1] = -weights
        return Moments(self.n_rows, transform @ self.sums @ transform.T)

    def step_map(self, learning_rate: float) -> np.ndarray:
        """Return the matrix that applies one gradient descent step to ``[b, 1]``, or the identity if empty."""
        matrix = np.eye(self.width + 1)
        if self:
            with np.errstate(all="ignore"):
                matrix[:-1] -= (
                    learning_rate * 2 * np.column_stack([self.gram, -self.cross])
                )
        return matrix

    def descend(
        self, learning_rate: float, epochs: int, start: ArrayLike | None = None
    ) -> np.ndarray:
        """Run full-batch gradient descent from ``start`` (zero by default) and return the final weights."""
        weights = (
            np.zeros(self.width) if start is None else np.asarray(start, dtype=float)
        )
        with np.errstate(all="ignore"):
            for _ in range(epochs):
                weights = weights - learning_rate * self.gradient(weights)
        return weights

    def eigenvalues(self) -> np.ndarray:
        """Return the eigenvalues of the Gram matrix in ascending order, or NaNs if the sums have overflowed."""
        if not np.isfinite(self.gram).all():
            return np.full(self.width, np.nan)
        return np.linalg.eigvalsh(self.gram)

    def optimum(self) -> np.ndarray:
        """Return the minimum-norm least-squares solution.

        Features are rescaled before determining the rank, so that a small scale is not mistaken for collinearity.
        """
        if not np.isfinite(self.sums[:-1]).all():
            return np.full(self.width, np.nan)
        scale = np.sqrt(np.diag(self.gram))
        scale[scale == 0] = 1.0
        eigvals, eigvecs = np.linalg.eigh(self.gram / np.outer(scale, scale))
        eigvecs /= scale[:, None]
        is_nonzero = eigvals > RANK_TOLERANCE * eigvals[-1]
        weights = eigvecs[:, is_nonzero] @ (
            self.cross @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
        )
        null_basis = np.linalg.qr(eigvecs[:, ~is_nonzero]).Q
        return weights - null_basis @ (weights @ null_basis)

    def of_features(self, transform: np.ndarray) -> Moments:
        """Return the moments with the features replaced by ``transform @ x``."""
        augmented = np.pad(transform, (0, 1))
        augmented[-1, -1] = 1.0
        return Moments(self.n_rows, augmented @ self.sums @ augmented.T)


@dataclass(frozen=True, eq=False)
class CenteredMoments(Moments):
    """Moments that also store the residual moments at the weights ``center``, aggregated directly from the rows.

    This avoids catastrophic cancellation: near the center, the error is a sum of small terms instead of a
    difference of large ones.
    """

    center: np.ndarray
    residuals: Moments

    def __add__(self, other: Moments) -> CenteredMoments:
        center = (
            other.center
            if isinstance(other, CenteredMoments) and other.n_rows > self.n_rows
            else self.center
        )
        residuals = self.of_residuals(center) + other.of_residuals(center)
        return CenteredMoments(
            residuals.n_rows, self.sums + other.sums, center, residuals
        )

    __radd__ = __add__

    def mse(self, weights: ArrayLike) -> np.ndarray:
        return np.where(
            self.fit_closely(weights),
            self.residuals.mse(weights - self.center),
            super().mse(weights),
        )

    def of_residuals(self, weights: np.ndarray) -> Moments:
        return self.residuals.of_residuals(weights - self.center)


def max_collectable_matrices(size: int) -> int:
    """Return the maximum number of square matrices of this size that a job may collect to the driver."""
    return max(1, min(COLLECTED_MATRICES, COLLECTED_CELLS // size**2))


def aggregate_moments(
    rows: DataFrame,
    width: int,
    group_cols: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Aggregate ``features`` and ``label`` by ``group_cols`` into the columns ``n_rows`` and ``moments``.

    ``copies`` names an optional column of frequency weights. Groups are pre-aggregated within each task.
    """
    if width <= MAX_SCALAR_FEATURES:
        return _aggregate_scalar_moments(rows, width, group_cols, copies)
    return _aggregate_matrix_moments(rows, width, group_cols, copies)


def collect_moments(moments_df: DataFrame, width: int) -> dict[tuple, Moments]:
    """Collect the output of ``aggregate_moments``, sorted by group. The caller must bound the number of groups."""
    with sending_rows_of(moments_df.sparkSession, (width + 1) ** 2):
        table = moments_df.where("n_rows > 0").toArrow()
    if not table.num_rows:
        return {}
    groups = [
        tuple(row.values())
        for row in table.drop_columns(["n_rows", "moments"]).to_pylist()
    ]
    matrices = to_matrix(table["moments"].combine_chunks()).reshape(
        -1, width + 1, width + 1
    )
    moments_by_group = dict(
        zip(groups, map(Moments, table["n_rows"].to_pylist(), matrices), strict=True)
    )
    return {group: moments_by_group[group] for group in sorted(moments_by_group)}


def compute_precise_moments(
    rows: DataFrame, width: int, key: str
) -> dict[int, Moments]:
    """Compute numerically stable moments per ``key``, sorted by key. The caller must bound the key cardinality.

    If the full dataset or any one key has a near-exact fit, a second pass centers the moments on that fit.
    """

    def collect_by_key(df: DataFrame) -> dict[int, Moments]:
        return {
            k: m
            for (k,), m in collect_moments(
                aggregate_moments(df, width, [key]), width
            ).items()
        }

    uncentered = collect_by_key(rows)
    largest_first = sorted(
        [Moments.total(uncentered.values(), width), *uncentered.values()],
        key=lambda m: -m.n_rows,
    )
    for moments in largest_first:
        if moments.n_rows > 2 * width and moments.fit_closely(
            center := moments.optimum()
        ):
            residuals = collect_by_key(
                rows.withColumn(
                    "label", F.col("label") - prediction("features", center)
                )
            )
            return {
                k: CenteredMoments(m.n_rows, m.sums, center, residuals[k])
                for k, m in uncentered.items()
            }
    return uncentered


def _aggregate_scalar_moments(
    rows: DataFrame, width: int, group_cols: Sequence[str], copies: str | None
) -> DataFrame:
    value_exprs = [f"features[{i}]" for i in range(width)] + ["label"]
    flat_df = rows.selectExpr(
        "*", *(f"{expr} AS _value_{i}" for i, expr in enumerate(value_exprs))
    )
    factor = f"`{copies}` * " if copies else ""
    indices = range(width + 1)
    sums_sql = ", ".join(
        f"sum({factor}_value_{min(i, j)} * _value_{max(i, j)})"
        for i in indices
        for j in indices
    )
    count_sql = f"sum(`{copies}`)" if copies else "count(*)"
    return flat_df.groupBy(*group_cols).agg(
        F.expr(f"{count_sql} AS n_rows"), F.expr(f"array({sums_sql}) AS moments")
    )


def _aggregate_matrix_moments(
    rows: DataFrame, width: int, group_cols: Sequence[str], copies: str | None
) -> DataFrame:
    merger = SummaryMerger((width + 1, width + 1), np.add)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, batch in with_positions(batches):
            for chunk, starts in merger.stretches(batch, group_cols):
                examples = to_matrix(chunk["example"])
                counts = (
                    chunk[copies].to_numpy().astype(np.int64)
                    if copies
                    else np.ones(len(chunk), np.int64)
                )
                weighted = examples * counts[:, None] if copies else examples
                pairs = zip(
                    np.split(weighted, starts[1:]),
                    np.split(examples, starts[1:]),
                    strict=True,
                )
                yield build_summary_batch(
                    {name: chunk[name].take(starts) for name in group_cols},
                    np.full(len(starts), position),
                    np.add.reduceat(counts, starts),
                    np.stack([left.T @ right for left, right in pairs]),
                )

    partial_df = rows.select(
        *group_cols, example_column(), *([copies] if copies else [])
    ).mapInArrow(
        lambda batches: merger.within_task(summarize(batches), group_cols),
        ", ".join([*get_column_ddl(rows, group_cols), SUMMARY_SCHEMA]),
    )
    return merger.across_tasks(partial_df, group_cols).select(
        *group_cols, "n_rows", F.col("matrix").alias("moments")
    )
