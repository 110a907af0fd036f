"""Aggregation of one matrix per group with an associative, but not necessarily commutative, operation.

A *summary* is a partial aggregate over a segment of a group's rows. It consists of the grouping columns,
``position``, ``n_rows`` and ``matrix``. Summaries are combined map-side before the shuffle, so even a heavily
skewed group sends only one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.plans.batches import (
    OFFSET_BITS,
    cluster_rows_by,
    find_segment_starts,
    to_list_array,
    to_matrix,
)

SUMMARY_SCHEMA = "position bigint, n_rows bigint, matrix array<double>"

#: A task flushes its buffered summaries once they exceed either of these limits.
MAX_BUFFERED_SUMMARIES = 2_048
MAX_BUFFERED_BYTES = 64 << 20
#: Matrices with more cells than this are merged in two stages, the first over ``2**FAN_IN_BITS`` tasks.
LARGE_MATRIX_THRESHOLD = 1_024
FAN_IN_BITS = 8

CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def build_summary_batch(
    group_keys: dict[str, pa.Array],
    positions: np.ndarray,
    n_rows: np.ndarray,
    matrices: np.ndarray,
) -> pa.RecordBatch:
    """Build an Arrow record batch of summaries."""
    return pa.record_batch(
        {
            **group_keys,
            "position": positions,
            "n_rows": n_rows,
            "matrix": to_list_array(matrices),
        }
    )


def reduce_segments(
    values: np.ndarray, starts: np.ndarray, combine: CombineFn
) -> np.ndarray:
    """Reduce each segment of ``values`` to one value by combining adjacent pairs, vectorized across segments."""
    lengths = np.diff(starts, append=len(values))
    while len(values) > len(lengths):
        rank = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        right_idx = np.flatnonzero(rank % 2)
        reduced = values[rank % 2 == 0]
        with np.errstate(all="ignore"):
            reduced[right_idx - 1 - np.arange(len(right_idx))] = combine(
                values[right_idx - 1], values[right_idx]
            )
        values, lengths = reduced, (lengths + 1) // 2
    return values


@dataclass(frozen=True)
class SummaryMerger:
    """Merges summaries by combining their matrices, all of the given ``shape``, with ``join(earlier, later)``."""

    shape: tuple[int, ...]
    join: CombineFn

    def stretches(
        self, batch: pa.RecordBatch, group_cols: Sequence[str]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Group a batch's rows and yield slices with their group offsets, sized so their summaries fit in memory."""
        batch = cluster_rows_by(batch, group_cols)
        bounds = np.append(find_segment_starts(batch, group_cols), batch.num_rows)
        groups_per_slice = max(1, MAX_BUFFERED_BYTES // (8 * math.prod(self.shape)))
        for first_group in range(0, len(bounds) - 1, groups_per_slice):
            slice_bounds = bounds[first_group : first_group + groups_per_slice + 1]
            yield batch[slice_bounds[0] : slice_bounds[-1]], slice_bounds[
                :-1
            ] - slice_bounds[0]

    def within_task(
        self, summaries: Iterable[pa.RecordBatch], group_cols: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Merge one task's summaries map-side, in the order they are produced."""
        buffered = None
        for batch in summaries:
            if buffered is not None:
                batch = self._merge_neighbours(
                    cluster_rows_by(pa.concat_batches([buffered, batch]), group_cols),
                    group_cols,
                )
            buffered = batch
            if (
                buffered.num_rows > MAX_BUFFERED_SUMMARIES
                or buffered.nbytes > MAX_BUFFERED_BYTES
            ):
                yield buffered
                buffered = None
        if buffered is not None:
            yield buffered

    def across_tasks(
        self, summaries: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return exactly one summary per group, merged in ascending ``position`` order."""
        if math.prod(self.shape) > LARGE_MATRIX_THRESHOLD:
            branch = F.shiftright("position", OFFSET_BITS + FAN_IN_BITS)
            summaries = self._shuffle_and_merge(
                summaries.withColumn("branch", branch), [*group_cols, "branch"]
            )
        return self._shuffle_and_merge(summaries, group_cols)

    def _shuffle_and_merge(
        self, summaries: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pending = []
            for batch in batches:
                merged = self._merge_neighbours(
                    pa.concat_batches([*pending, batch]), group_cols
                )
                yield merged[:-1]
                pending = [merged[-1:]]
            yield from pending

        summaries = summaries.select(*group_cols, "position", "n_rows", "matrix")
        partitioned_df = (
            summaries.repartition(*group_cols)
            if group_cols
            else summaries.repartition(1)
        )
        return partitioned_df.sortWithinPartitions(*group_cols, "position").mapInArrow(
            merge_sorted, summaries.schema
        )

    def _merge_neighbours(
        self, batch: pa.RecordBatch, group_cols: Sequence[str]
    ) -> pa.RecordBatch:
        starts = find_segment_starts(batch, group_cols)
        if len(starts) == batch.num_rows:
            return batch
        merged = build_summary_batch(
            {name: batch[name].take(starts) for name in group_cols},
            batch["position"].take(starts),
            np.add.reduceat(batch["n_rows"].to_numpy(), starts),
            reduce_segments(
                to_matrix(batch["matrix"]).reshape(-1, *self.shape), starts, self.join
            ),
        )
        return merged.cast(batch.schema)
