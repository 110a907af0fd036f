"""Compute the optimizer state after each block from per-block step maps.

A small number of maps is collected and applied sequentially. When the block count grows with the table, the
maps stay on the executors and a parallel prefix product computes the same states. In both cases, the amount
of data on the driver is bounded regardless of the number of epochs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.plans.affine import compose
from slopewise.plans.batches import to_list_array, to_matrix
from slopewise.plans.moments import Moments, max_collectable_matrices
from slopewise.plans.summaries import SummaryMerger, reduce_segments
from slopewise.storage.folders import materialize

VISIT_SCHEMA = (
    "step bigint, epoch int, block_id bigint, n_rows bigint, state array<double>"
)

#: Approximate limit on the number of trace values that one process computes at a time.
TRACE_CELLS = 1 << 18


@dataclass(frozen=True, eq=False)
class Epoch:
    """A bounded list of step maps in training order, with the id and row count of each block."""

    block_ids: np.ndarray
    n_rows: np.ndarray
    maps: np.ndarray

    @classmethod
    def from_moments(
        cls, blocks: Mapping[int, Moments], width: int, learning_rate: float
    ) -> Epoch:
        """Build an epoch with one mini-batch step per block."""
        ids = sorted(blocks)
        maps = np.reshape(
            [blocks[i].step_map(learning_rate) for i in ids], (-1, width + 1, width + 1)
        )
        return cls(
            np.array(ids, np.int64),
            np.array([blocks[i].n_rows for i in ids], np.int64),
            maps,
        )

    @classmethod
    def from_arrow(cls, maps: pa.Table, size: int) -> Epoch:
        """Build an epoch from an Arrow table with the columns ``key``, ``n_rows`` and ``matrix``."""
        maps = maps.sort_by("key")
        matrices = (
            maps["matrix"].combine_chunks().flatten().to_numpy().reshape(-1, size, size)
        )
        return cls(
            maps["key"].to_numpy().astype(np.int64), maps["n_rows"].to_numpy(), matrices
        )

    def __len__(self) -> int:
        return len(self.maps)

    def between(self, start_block: int, end_block: int) -> Epoch:
        """Return the epoch restricted to block ids in ``[start_block, end_block)``."""
        in_range = (start_block <= self.block_ids) & (self.block_ids < end_block)
        return Epoch(
            self.block_ids[in_range], self.n_rows[in_range], self.maps[in_range]
        )

    def reusable(self) -> Epoch:
        """Return this epoch unchanged. Its maps are in memory, so reuse does not rescan the input."""
        return self

    def mean_map(self) -> np.ndarray | None:
        """Return the mean step map weighted by row count, or None if the epoch is empty."""
        return np.average(self.maps, axis=0, weights=self.n_rows) if len(self) else None

    def states(self, start: Sequence[float], epochs: int) -> np.ndarray:
        """Return the initial state and the state after each block visit, each augmented with a trailing 1."""
        states = np.zeros((epochs * len(self) + 1, self.maps.shape[-1]))
        states[0, : len(start)], states[0, -1] = start, 1.0
        for step in range(len(states) - 1):
            states[step + 1] = _apply_maps(self.maps[step % len(self)], states[step])
        return states

    def trace(
        self, spark: SparkSession, start: Sequence[float], epochs: int
    ) -> pa.RecordBatch | DataFrame:
        """Return one ``VISIT_SCHEMA`` row per block visit. Executors compute long traces in independent chunks."""
        chunk_epochs = (
            max(1, TRACE_CELLS // (len(self) * self.maps.shape[-1]))
            if len(self)
            else epochs
        )

        def build_chunk(before: int) -> pa.RecordBatch:
            n_epochs = min(chunk_epochs, epochs - before) if len(self) else 0
            states = self.states(self.finish(start, before)[0], n_epochs)[1:, :-1]
            states_by_epoch = states.reshape(n_epochs, len(self), states.shape[-1])
            return build_epoch_visits(
                self.block_ids, self.n_rows, states_by_epoch, before
            )

        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                build_chunk(before)
                for batch in batches
                for before in batch["id"].to_pylist()
            )

        return (
            build_chunk(0)
            if epochs <= chunk_epochs
            else spark.range(0, epochs, chunk_epochs).mapInArrow(
                build_chunks, VISIT_SCHEMA
            )
        )

    def finish(self, start: Sequence[float], epochs: int) -> tuple[np.ndarray, int]:
        """Return the final state and the number of block visits. The cost is logarithmic in ``epochs``."""
        state = self.states(start, epochs=0)[0]
        if len(self) and epochs:
            epoch_map = reduce_segments(self.maps, np.array([0]), compose)[0]
            if state[:-1].any() or epoch_map[:-1, -1].any():
                with np.errstate(all="ignore"):
                    state = np.linalg.matrix_power(epoch_map, epochs) @ state
        return state[:-1], epochs * len(self)


@dataclass(frozen=True, eq=False)
class DistributedEpoch:
    """An epoch too large to collect, backed by a DataFrame of ``key`` (the block id), ``n_rows`` and ``matrix``.

    Adjacent blocks are grouped into a bounded number of *spans*. Only the product of each span is collected.
    """

    maps: DataFrame
    blocks: int
    size: int
    is_stored: bool = False

    def between(self, start_block: int, end_block: int) -> DistributedEpoch:
        """Return the epoch restricted to block ids in ``[start_block, end_block)``."""
        return replace(
            self, maps=self.maps.where(F.col("key").between(start_block, end_block - 1))
        )

    def reusable(self) -> DistributedEpoch:
        """Return the epoch with its maps materialized, so reuse does not rescan the input."""
        return (
            self
            if self.is_stored
            else replace(self, maps=materialize(self.maps), is_stored=True)
        )

    def mean_map(self) -> np.ndarray | None:
        """Return the mean step map weighted by row count, or None if the epoch is empty."""
        cells = self.maps.select("n_rows", F.posexplode("matrix")).groupBy("pos")
        means = (
            cells.agg(F.expr("sum(n_rows * col) / sum(n_rows)"))
            .toArrow()
            .sort_by("pos")[1]
            .to_numpy()
        )
        return means.reshape(self.size, self.size) if len(means) else None

    def finish(self, start: Sequence[float], epochs: int) -> tuple[np.ndarray, int]:
        """Return the final state and the number of block visits."""
        spans = self._spans(self.maps)
        return spans.finish(start, epochs)[0], epochs * int(spans.n_rows.sum())

    def trace(
        self, spark: SparkSession, start: Sequence[float], epochs: int
    ) -> DataFrame:
        """Return one ``VISIT_SCHEMA`` row per block visit. Each span starts from the product of earlier spans."""
        maps, size = self.reusable().maps, self.size
        spans = self._spans(maps)
        span_ids = spans.block_ids
        blocks_per_epoch = int(spans.n_rows.sum())
        span_offsets = np.cumsum(spans.n_rows) - spans.n_rows
        initial_state = spans.states(start, epochs=0)[0]
        span_prefixes = [np.eye(size)]
        for span_map in spans.maps:
            span_prefixes.append(_compose_pair(span_prefixes[-1], span_map))

        def trace_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            running_maps = list(span_prefixes)
            step_counts = span_offsets.copy()
            for batch in batches:
                span_indices = np.searchsorted(span_ids, batch["span"].to_numpy())
                prefix_maps = to_matrix(batch["matrix"]).reshape(-1, size, size).copy()
                steps = np.empty(len(batch), np.int64)
                for row, span in enumerate(span_indices):
                    prefix_maps[row] = running_maps[span] = _compose_pair(
                        running_maps[span], prefix_maps[row]
                    )
                    steps[row] = step_counts[span] = step_counts[span] + 1
                state = initial_state
                for epoch in range(epochs):
                    yield _build_visit_batch(
                        steps + epoch * blocks_per_epoch,
                        np.full(len(batch), epoch + 1),
                        batch["key"].to_numpy(),
                        batch["n_rows"].to_numpy(),
                        _apply_maps(prefix_maps, state)[:, :-1],
                    )
                    state = _apply_maps(span_prefixes[-1], state)

        partitioned_df = (
            maps.withColumn("span", self._span())
            .repartition("span")
            .sortWithinPartitions("key")
        )
        return partitioned_df.mapInArrow(trace_partition, VISIT_SCHEMA)

    def _span(self) -> Column:
        return F.expr(
            f"key DIV {-(-self.blocks // max_collectable_matrices(self.size))}"
        )

    def _spans(self, maps: DataFrame) -> Epoch:
        """Collect the composed step map of each span. In the result, ``n_rows`` counts blocks."""
        summaries_df = maps.select(
            self._span().alias("key"),
            F.col("key").cast("bigint").alias("position"),
            F.lit(1).cast("bigint").alias("n_rows"),
            "matrix",
        )
        span_maps_df = SummaryMerger((self.size, self.size), compose).across_tasks(
            summaries_df, ["key"]
        )
        return Epoch.from_arrow(span_maps_df.toArrow(), self.size)


def build_epoch_visits(
    block_ids: np.ndarray, n_rows: np.ndarray, states: np.ndarray, before: int = 0
) -> pa.RecordBatch:
    """Build ``VISIT_SCHEMA`` rows from states indexed by epoch and block, offset by ``before`` completed epochs."""
    epochs, blocks, state_size = states.shape
    return _build_visit_batch(
        before * blocks + np.arange(1, epochs * blocks + 1),
        before + np.repeat(np.arange(1, epochs + 1), blocks),
        np.tile(block_ids, epochs),
        np.tile(n_rows, epochs),
        states.reshape(-1, state_size),
    )


def _apply_maps(maps: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Apply step maps to a state.

    As in ``compose``, a zero state uses only the last column of each map, in case the others have overflowed.
    """
    with np.errstate(all="ignore"):
        return maps @ state if state[:-1].any() else maps[..., -1]


def _compose_pair(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        return compose(earlier[None], later[None])[0]


def _build_visit_batch(
    steps: np.ndarray,
    epochs: np.ndarray,
    block_ids: np.ndarray,
    n_rows: np.ndarray,
    states: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "step": steps,
            "epoch": epochs.astype(np.int32),
            "block_id": block_ids.astype(np.int64),
            "n_rows": n_rows,
            "state": to_list_array(states),
        }
    )
