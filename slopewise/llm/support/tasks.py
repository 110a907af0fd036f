"""Helpers for running NumPy code on texts inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.corpus import sanitized_text
from slopewise.llm.support.spans import text_bytes

T = TypeVar("T")

#: Texts are processed in batches of roughly this size to bound the memory used by intermediate arrays.
MAX_BATCH_BYTES = 1 << 19


def portions(bounds: np.ndarray, batch_size: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Split segments into consecutive slices of at most ``batch_size`` items, not counting a slice's last segment."""
    starts = np.flatnonzero(np.diff(bounds[:-1] // batch_size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(bounds) - 1])
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches based on the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in portions(text_bytes(batch["text"])[1]))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the full document texts as an Arrow UDF, in size-limited batches."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in portions(text_bytes(texts)[1])]
        )

    return apply_in_batches(sanitized_text())


def broadcast(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast an object of bounded size along with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object even where its class is not installed."""

    def __init__(self, wrapped: object) -> None:
        self.wrapped = wrapped

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.wrapped),)
