"""Sequential Adagrad, computed in parallel by multiple shooting.

Rows are split into segments, one per partition and block. Each iteration runs all segments of all epochs at once,
each from an estimate of its start state. The estimates are then corrected in order, until every segment starts
from the end state of the previous one. The result matches sequential training up to rounding error.

Convergence usually takes 10 to 20 iterations, and is guaranteed because each makes at least one more segment exact.
It is only fast if the update rule depends smoothly on its start state, which the normalized update does not.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slopewise.optimizers import Adagrad
from slopewise.plans.adaptive_steps import apply_row_updates
from slopewise.plans.batches import find_segment_starts, to_list_array, to_matrix
from slopewise.plans.epochs import build_epoch_visits
from slopewise.plans.moments import COLLECTED_CELLS

logger = logging.getLogger(__name__)

#: Relative convergence tolerance for segment start states. The expected rounding error is used instead if larger.
TOLERANCE = 1e-12

_SEGMENT_SCHEMA = "position bigint, block_id bigint, n_rows bigint, gram array<double>, ends array<double>"


def max_partitions(width: int, optimizer: Adagrad) -> int:
    """Return the maximum partition count for which one iteration's results can be collected to the driver."""
    return max(1, COLLECTED_CELLS // (width * (width + 2 * optimizer.epochs)))


def fit_by_multiple_shooting(
    packs: DataFrame, width: int, optimizer: Adagrad, start: Sequence[float]
) -> pa.RecordBatch:
    """Train on cached packs sorted in training order and return the block visits."""
    initial_state = np.array(optimizer.initial_state(width, start))
    estimates: dict[int, np.ndarray] = {}
    start_states = initial_state
    for iteration in count(1):
        table = _run_segments(packs, optimizer, initial_state, estimates).toArrow()
        if not table.num_rows:
            return build_epoch_visits(
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros((0, 0, 2 * width)),
            )
        (segments,) = table.sort_by("position").combine_chunks().to_batches()
        end_states = (
            to_matrix(segments["ends"])
            .reshape(-1, optimizer.epochs, 2 * width)
            .swapaxes(0, 1)
        )
        grams = to_matrix(segments["gram"]).reshape(-1, width, width)
        tolerance = max(
            TOLERANCE,
            math.ulp(1)
            * math.sqrt(optimizer.epochs * segments["n_rows"].to_numpy().sum()),
        )
        with np.errstate(all="ignore"):
            previous_starts = np.broadcast_to(start_states, end_states.shape)
            start_states, corrected_ends = _correct_boundary_states(
                previous_starts, end_states, grams, optimizer
            )
            unconverged = ~(
                np.abs(_state_delta(previous_starts, start_states))
                <= tolerance * _convergence_scales(corrected_ends, width)
            ).all(axis=-1)
        logger.info(
            "pass %d: %d of %d stretches have not settled",
            iteration,
            unconverged.sum(),
            unconverged.size,
        )
        if not unconverged.any():
            return _segments_to_visits(segments, corrected_ends)
        estimates = dict(
            zip(
                segments["position"].to_pylist(),
                start_states.swapaxes(0, 1),
                strict=True,
            )
        )


def _run_segments(
    packs: DataFrame,
    optimizer: Adagrad,
    initial_state: np.ndarray,
    estimates: Mapping[int, np.ndarray],
) -> DataFrame:
    """Run each segment once per epoch from its estimated start states, defaulting to ``initial_state``."""
    width = len(initial_state) // 2

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for block_id, segment in groupby(records, itemgetter("block_id")):
            n_rows, gram = 0, np.zeros((1, width, width))
            for pack in segment:
                if not n_rows:
                    position = pack["position"]
                    states = estimates.get(position, [initial_state] * optimizer.epochs)
                examples = np.frombuffer(pack["examples"]).reshape(-1, width + 1)
                states = [
                    apply_row_updates(optimizer, list(state), examples)
                    for state in states
                ]
                n_rows = n_rows + len(examples)
                gram = gram + examples[:, :-1].T @ examples[:, :-1]
            metadata = {
                "position": [position],
                "block_id": [block_id],
                "n_rows": [n_rows],
            }
            yield pa.record_batch(
                {
                    **metadata,
                    "gram": to_list_array(gram),
                    "ends": to_list_array(np.array([states])),
                }
            )

    return packs.mapInArrow(train_partition, _SEGMENT_SCHEMA)


def _correct_boundary_states(
    start_states: np.ndarray,
    end_states: np.ndarray,
    grams: np.ndarray,
    optimizer: Adagrad,
) -> tuple[np.ndarray, np.ndarray]:
    """Start each segment from the previous segment's corrected end state and estimate its new end state.

    Changes to the sums of squares propagate unchanged. Changes to the weights decay by ``exp(-2 D G)``, where ``D``
    holds the segment's mean learning rates and ``G`` is its Gram matrix, the sum of ``x x^T``. A poor estimate slows
    convergence but does not affect accuracy.
    """
    width = grams.shape[-1]
    root_sums = np.sqrt(start_states[..., width:] + optimizer.epsilon) + np.sqrt(
        end_states[..., width:] + optimizer.epsilon
    )
    scale = np.sqrt(2 * optimizer.learning_rate / root_sums)[..., None]
    eigvals, eigvecs = np.linalg.eigh(_zero_non_finite(2 * scale * grams * scale.mT))
    jacobians = (scale * eigvecs * np.exp(-np.maximum(eigvals, 0))[..., None, :]) @ (
        eigvecs / scale
    ).mT

    new_starts = np.empty_like(end_states)
    new_ends = np.empty_like(end_states)
    state = start_states[0, 0]
    for index in np.ndindex(end_states.shape[:2]):
        delta = _state_delta(start_states[index], state)
        delta[:width] = _zero_non_finite(jacobians[index]) @ delta[:width]
        new_starts[index] = state
        new_ends[index] = state = end_states[index] + delta
    return new_starts, new_ends


def _state_delta(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return ``new - old``, with zeros where both values are NaN or the same infinity."""
    return np.where((old == new) | (np.isnan(old) & np.isnan(new)), 0.0, new - old)


def _zero_non_finite(values: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(values), values, 0.0)


def _convergence_scales(states: np.ndarray, width: int) -> np.ndarray:
    """Return the scales for the relative tolerance. Weights can cross zero, so each uses its maximum magnitude."""
    magnitudes = np.abs(_zero_non_finite(states))
    magnitudes[..., :width] = magnitudes[..., :width].max(axis=(0, 1))
    return magnitudes


def _segments_to_visits(
    segments: pa.RecordBatch, end_states: np.ndarray
) -> pa.RecordBatch:
    starts = find_segment_starts(segments, ["block_id"])
    block_end_states = end_states[:, np.append(starts[1:], len(segments)) - 1]
    n_rows = np.add.reduceat(segments["n_rows"].to_numpy(), starts)
    return build_epoch_visits(
        segments["block_id"].to_numpy()[starts], n_rows, block_end_states
    )
