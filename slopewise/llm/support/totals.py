"""Distributed element-wise sum of fixed-size arrays, one per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Arrays are shuffled in compressed slices of ``SLAB`` values and pre-aggregated per ``TASKS_PER_GROUP`` tasks.
SLAB, TASKS_PER_GROUP = 1 << 17, 1024

_SCHEMA = "start long, group long, data_type string, size long, packed binary"


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the arrays that ``summarize`` returns for the non-empty partitions. Only the total is collected."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            values, group = (
                summarize(chain([first], batches)),
                TaskContext.get().partitionId() // TASKS_PER_GROUP,
            )
            yield from (
                _serialize_slice(start, group, values[start : start + SLAB])
                for start in range(0, size, SLAB)
            )

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_slice(
            key[0].as_py(), 0, sum(values for _, values in _deserialize_slices(batches))
        )

    partial_df = (
        df.mapInArrow(map_partition, _SCHEMA)
        .groupBy("start", "group")
        .applyInArrow(sum_slices, _SCHEMA)
    )
    total = np.zeros(size)
    for start, values in _deserialize_slices(
        partial_df.groupBy("start")
        .applyInArrow(sum_slices, _SCHEMA)
        .toArrow()
        .to_batches()
    ):
        total[start : start + len(values)] = values
    return total


def _serialize_slice(start: int, group: int, values: np.ndarray) -> pa.RecordBatch:
    packed = pa.compress(values.tobytes(), "zstd", asbytes=True)
    return pa.RecordBatch.from_pylist(
        [
            {
                "start": start,
                "group": group,
                "data_type": values.dtype.str,
                "size": values.nbytes,
                "packed": packed,
            }
        ]
    )


def _deserialize_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        raw = pa.decompress(row["packed"], row["size"], "zstd")
        yield row["start"], np.frombuffer(raw, row["data_type"]).astype(np.float64)
