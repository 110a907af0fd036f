"""The input dataset for all training operators."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.blocks import compute_block_id
from slopewise.functions.model import MAX_UNROLLED_FEATURES
from slopewise.plans.execution import cached, get_shuffle_partitions
from slopewise.plans.moments import (
    Moments,
    collect_moments,
    max_collectable_matrices,
    aggregate_moments,
)
from slopewise.plans.ranges import RANGE_COLUMN, partition_by_range
from slopewise.storage.folders import scratch_folder

#: Number of duplicates of one row that a single task can comfortably handle.
MAX_SAFE_DUPLICATES = 1_000_000
#: Skew is detected by sampling IDs. An ID over the limit appears in the sample roughly this many times or more.
SAMPLED_DUPLICATES = 100
#: IDs sampled per range to pick partition boundaries. Once every core has a range, ranges grow to ``RANGE_BYTES``.
SAMPLES_PER_RANGE = 64
RANGE_BYTES = 64 << 20


class SourceTable:
    """The table that examples are selected from. If set, ``repeated_id`` is the column that identifies duplicates."""

    def __init__(
        self,
        table: DataFrame,
        repeated_id: str | None = None,
        harmless_copies: int = MAX_SAFE_DUPLICATES,
    ) -> None:
        self.table = table
        self.repeated_id = repeated_id
        self._harmless_copies = harmless_copies
        self._n_rows: int | None = None
        self._is_crowded: bool | None = None
        self._lock = threading.RLock()

    def count(self) -> int:
        """Return the row count, including duplicates. For a stored table, no columns are read."""
        with self._lock:
            if self._n_rows is None:
                self._n_rows = self.table.count()
            return self._n_rows

    def without_repeats(self) -> SourceTable:
        """Return the same source without ``repeated_id``, for examples that are already deduplicated."""
        source = SourceTable(self.table)
        source._n_rows = self._n_rows
        return source

    def is_crowded(self) -> bool:
        """Return whether the table is skewed: some row has too many duplicates for a single task."""
        with self._lock:
            if self._is_crowded is None:
                self._is_crowded = bool(self.repeated_id) and self._has_crowded_id()
            return self._is_crowded

    def _has_crowded_id(self) -> bool:
        if self.count() <= self._harmless_copies:
            return False
        fraction = min(1.0, SAMPLED_DUPLICATES / self._harmless_copies)
        counts = (
            self.table.select(self.repeated_id)
            .sample(fraction, seed=0)
            .groupBy(self.repeated_id)
            .count()
        )
        return not counts.where(
            F.col("count") > self._harmless_copies * fraction
        ).isEmpty()


class TrainingSet:
    """Validated examples that are ready for training.

    ``deliveries`` has ``row_id``, ``features`` of exactly ``width`` finite doubles and a finite ``label``.
    Other columns, such as a key, pass through. IDs are unique unless ``origin`` has a ``repeated_id``.
    ``ids`` is an optional, cheaper DataFrame with roughly the same ``row_id`` values, used to pick range boundaries.
    Create instances with the functions in ``slopewise.operators.preparation``.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        width: int,
        origin: SourceTable | None = None,
        ids: DataFrame | None = None,
    ) -> None:
        self.deliveries = deliveries
        self.width = width
        self.origin = origin or SourceTable(deliveries)
        self._ids = ids
        self._laid_out_for: int | None = None
        self._block_moments: dict[int, dict[int, Moments]] = {}

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.deliveries.sparkSession

    @cached_property
    def rows(self) -> DataFrame:
        """The deduplicated examples. Deduplication costs one shuffle, preceded by a map-side partial aggregation."""
        if not self.origin.repeated_id:
            return self.deliveries
        aggs = {
            name: f"first(`{name}`)"
            for name in self.deliveries.columns
            if name != "row_id"
        }
        if self.width <= MAX_UNROLLED_FEATURES:
            # Scalars allow hash aggregation, whereas an array would force a sort-based aggregation.
            aggs["features"] = (
                "array("
                + ", ".join(f"first(features[{i}])" for i in range(self.width))
                + ")"
            )
        return self.deliveries.groupBy("row_id").agg(
            *(F.expr(f"{sql} AS `{name}`") for name, sql in aggs.items())
        )

    def sortable(self) -> DataFrame:
        """Return the examples for a plan that sorts by ID and skips adjacent duplicates.

        Such a plan avoids the shuffle in ``rows``, unless a row has too many duplicates for a single task.
        """
        return (
            self.deliveries.distinct() if self.origin.is_crowded() else self.deliveries
        )

    def in_visiting_order(
        self, blocks: int, partitions: int | None = None
    ) -> DataFrame:
        """Return the ``sortable`` examples with ``block_id``, evenly range-partitioned and sorted by block and ID.

        A large block spans multiple partitions. The features are read only once.
        """
        if blocks == self._laid_out_for and partitions in (None, self.partitions()):
            return self.deliveries
        partitioned = self._in_ranges(blocks, partitions or self.partitions())
        return partitioned.sortWithinPartitions("block_id", "row_id").drop(RANGE_COLUMN)

    @contextmanager
    def laid_out(self, blocks: int) -> Iterator[TrainingSet]:
        """Cache the deduplicated examples in block and ID order within the context, so all plans share one shuffle."""
        deduplicated = self._in_ranges(blocks, self.partitions()).distinct()
        with cached(
            deduplicated.sortWithinPartitions("block_id", "row_id").drop(RANGE_COLUMN)
        ) as sorted_df:
            training = TrainingSet(sorted_df, self.width, self.origin.without_repeats())
            training._laid_out_for = blocks
            yield training

    def partitions(self) -> int:
        """Return the default number of range partitions."""
        partitions_by_size = self.origin.count() * 8 * (self.width + 2) // RANGE_BYTES
        return min(
            get_shuffle_partitions(self.spark),
            max(self.spark.sparkContext.defaultParallelism, partitions_by_size),
        )

    def _in_ranges(self, blocks: int, partitions: int) -> DataFrame:
        ids = self.deliveries if self._ids is None else self._ids
        fraction = min(
            1.0, SAMPLES_PER_RANGE * partitions / max(1, self.origin.count())
        )
        sampled_ids = (
            ids.select("row_id")
            .sample(fraction, seed=0)
            .toArrow()["row_id"]
            .to_pylist()
        )
        with_block_id = self.sortable().withColumn("block_id", compute_block_id(blocks))
        return partition_by_range(
            with_block_id,
            ["block_id", "row_id"],
            [(row_id % blocks, row_id) for row_id in sampled_ids],
            partitions,
        )

    def derive(self, df: DataFrame) -> TrainingSet:
        """Create a training set from ``df``, a row-wise transformation of these examples."""
        return TrainingSet(df, self.width, self.origin)

    def where(self, condition: Column | str) -> TrainingSet:
        """Filter the examples by a condition."""
        return self.derive(self.deliveries.where(condition))

    def with_column(self, name: str, value: Column) -> TrainingSet:
        """Return a training set with a column added or replaced."""
        return self.derive(self.deliveries.withColumn(name, value))

    @contextmanager
    def stored(self) -> Iterator[TrainingSet]:
        """Materialize the deduplicated examples in shared storage within the context, for multi-pass workloads."""
        with scratch_folder(self.spark) as folder:
            self.rows.write.parquet(folder)
            yield TrainingSet(
                self.spark.read.schema(self.rows.schema).parquet(folder), self.width
            )

    def moments(self) -> Moments:
        """Return the moments of all examples."""
        return Moments.total(self.block_moments(1).values(), self.width)

    def block_moments(self, blocks: int) -> dict[int, Moments]:
        """Return the moments of each non-empty block, in ascending block order.

        Results take one pass to compute and are cached. No pass is needed if ``blocks`` divides a cached block count.
        """
        if blocks > max_collectable_matrices(self.width + 1):
            raise ValueError(
                f"the moments of {blocks} blocks of {self.width} features are too large to collect"
            )
        cached_multiple = next(
            (count for count in list(self._block_moments) if count % blocks == 0), None
        )
        if cached_multiple is None:
            sums = aggregate_moments(
                self.rows.withColumn("block_id", compute_block_id(blocks)),
                self.width,
                ["block_id"],
            )
            collected = collect_moments(sums, self.width)
            self._block_moments[blocks] = {
                block: moments for (block,), moments in collected.items()
            }
            return self._block_moments[blocks]
        partial_moments = defaultdict(list)
        for block, moments in self._block_moments[cached_multiple].items():
            partial_moments[block % blocks].append(moments)
        return {
            block: Moments.total(partial_moments[block], self.width)
            for block in sorted(partial_moments)
        }
