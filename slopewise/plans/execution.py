"""Helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
#: Maximum number of tasks that send candidate rows to the final top-N merge.
TOP_N_TASKS = 1_024


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context, unless already cached. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If overlapping contexts set the same value, the first restores it."""
    previous = spark.conf.get(name)
    if previous == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that one with few tasks does not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n(frame: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order. The final merge is bounded regardless of the file count.

    Each partition first keeps its local top ``n``, using the low 33 bits of ``monotonically_increasing_id``
    as the row number.
    """
    local_top_df = frame.sortWithinPartitions(*order_by).where(
        F.monotonically_increasing_id() % 2**33 < n
    )
    return (
        local_top_df.repartition(
            min(TOP_N_TASKS, get_shuffle_partitions(frame.sparkSession))
        )
        .orderBy(*order_by)
        .limit(n)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any] | Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids running a Python job to read them."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
