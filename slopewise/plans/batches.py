"""Helpers for processing Arrow batches and converting them to and from NumPy arrays in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Number of low bits of a position that hold the row offset within a partition. The high bits hold the partition id.
OFFSET_BITS = 36

#: Up to this many values per row, Spark's row limit per batch is enough to bound the batch size in bytes.
NARROW_ROW_THRESHOLD = 800
_BYTE_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_BYTE_LIMIT = str(2**31 - 1)


@contextmanager
def sending_rows_of(spark: SparkSession, numbers: int) -> Iterator[None]:
    """Tune Arrow batching for actions that send at most ``numbers`` values per row to Python.

    Spark checks the batch size after appending each row, which costs several times as much as transferring a
    narrow row. This disables the check for narrow rows. It affects only the current thread, and an explicit
    session config takes precedence.
    """
    sc = spark.sparkContext
    previous = sc.getLocalProperty(_BYTE_LIMIT_SETTING)
    sc.setLocalProperty(
        _BYTE_LIMIT_SETTING, _NO_BYTE_LIMIT if numbers <= NARROW_ROW_THRESHOLD else None
    )
    try:
        yield
    finally:
        sc.setLocalProperty(_BYTE_LIMIT_SETTING, previous)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def with_positions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each batch with the position of its first row. Positions increase monotonically across a DataFrame."""
    position = TaskContext.get().partitionId() << OFFSET_BITS
    for batch in batches:
        yield position, batch
        position += batch.num_rows


def without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate adjacent rows of sorted batches by ``row_id``, if that column is present.

    Raises ``ValueError`` if different rows share an id, because their order would be undefined.
    """
    last_row: list[pa.RecordBatch] = []
    for batch in batches:
        if "row_id" in batch.column_names:
            rows = pa.concat_batches([*last_row, batch])
            ids = rows["row_id"].to_numpy()
            is_new = np.append(True, ids[1:] != ids[:-1])
            if len(duplicate_indices := np.flatnonzero(~is_new)):
                if not rows.take(duplicate_indices).equals(
                    rows.take(duplicate_indices - 1)
                ):
                    raise ValueError(
                        "the training set holds different examples with the same row_id"
                    )
                batch = batch.filter(is_new[len(last_row) :])
            last_row = [rows[-1:]]
        if batch.num_rows:
            yield batch


def example_column() -> Column:
    """Pack ``[x, y]`` into one ``example`` column, since Arrow serialization cost grows with the column count."""
    return F.expr("array_append(features, label) AS example")


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D NumPy array."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert ``values`` to an Arrow list array, flattening all axes but the first."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * int(
        np.prod(values.shape[1:])
    )
    return pa.ListArray.from_arrays(offsets, values.ravel())


def find_segment_starts(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the start offset of each segment of consecutive rows with equal ``columns``. Nulls compare equal."""
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[0] = True
    for name in columns:
        codes = pc.dictionary_encode(
            batch[name], null_encoding="encode"
        ).indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_start)


def cluster_rows_by(batch: pa.RecordBatch, columns: Sequence[str]) -> pa.RecordBatch:
    """Stable-sort the batch by ``columns`` so that rows with equal keys are adjacent."""
    if not columns:
        return batch
    order = pc.sort_indices(batch, [(name, "ascending") for name in columns])
    return batch if np.array_equal(order, np.arange(len(order))) else batch.take(order)


def get_column_ddl(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the DDL definitions of the given columns, for use in a task's output schema."""
    dtypes = dict(df.dtypes)
    return [f"`{name}` {dtypes[name]}" for name in columns]
