"""Standardize features and add an intercept in the same pass that computes the moments."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from slopewise.functions import vectors
from slopewise.functions.numbers import vector_literal
from slopewise.plans.moments import Moments
from slopewise.training_set import TrainingSet


@dataclass(frozen=True, eq=False)
class StandardizedMoments:
    """Block moments of the features ``[1, (x - means) * scales]``. A constant feature has scale zero."""

    means: np.ndarray
    scales: np.ndarray
    blocks: dict[int, Moments]

    @property
    def moments(self) -> Moments:
        """The moments summed over all blocks."""
        return Moments.total(self.blocks.values(), len(self.means) + 1)

    def in_original_units(self, weights: np.ndarray) -> np.ndarray:
        """Convert standardized weights to the equivalent intercept and weights on the original feature scale."""
        slopes = weights[1:] * self.scales
        return np.concatenate([[weights[0] - slopes @ self.means], slopes])


def standardize(training: TrainingSet, blocks: int = 1) -> StandardizedMoments | None:
    """Standardize a training set by its means and population standard deviations. Return None if it is empty.

    Features are shifted by a reference example before aggregation. This avoids catastrophic cancellation in the
    variance of features with a large offset, and gives constant features a variance of exactly zero.
    """
    reference_row = training.deliveries.select("features").first()
    if reference_row is None:
        return None
    features = F.array_prepend(
        vectors.subtract("features", vector_literal(reference_row.features)), 1.0
    )
    shifted = TrainingSet(
        training.deliveries.withColumn("features", features),
        training.width + 1,
        training.origin,
    )
    block_moments = shifted.block_moments(blocks)

    gram = shifted.moments().gram
    offsets = gram[0, 1:]
    stddevs = np.sqrt(np.maximum(np.diag(gram)[1:] - offsets**2, 0))
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    transform = np.diag([1.0, *scales])
    transform[1:, 0] = -offsets * scales
    standardized = {
        block_id: moments.of_features(transform)
        for block_id, moments in block_moments.items()
    }
    return StandardizedMoments(reference_row.features + offsets, scales, standardized)
