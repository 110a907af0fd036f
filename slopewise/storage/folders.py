"""Utilities for folders and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slopewise.plans.execution import session_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A function that computes a DataFrame once and returns it with its lineage truncated.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slopewise-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/slopewise/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary shared folder that is deleted when the context exits."""
    folder = unique_folder_path(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda frame: _materialize(frame, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def bucketed_table(
    spark: SparkSession, parts: Iterable[DataFrame], key: str, n_buckets: int
) -> Iterator[DataFrame]:
    """Yield one or more DataFrames as a single temporary table, bucketed so that grouping by ``key`` avoids a shuffle.

    The DataFrames are written sequentially, and each one's shuffle files are cleaned up before the next.
    """
    table_name = f"slopewise_scratch_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with scratch_folder(spark) as folder:
        try:
            for part in parts:
                with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
                    part.write.bucketBy(n_buckets, key).saveAsTable(
                        table_name, "parquet", "append", path=folder
                    )
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder, where it is kept until the application exits.

    The result has its lineage truncated and survives executor loss.
    """
    folder = unique_folder_path(frame.sparkSession, "result")
    materialized_df = _materialize(frame, folder)
    file_system, path = _resolve_hadoop_path(frame.sparkSession, folder)
    file_system.deleteOnExit(path)
    return materialized_df


def _materialize(frame: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame and read it back. Its shuffle files are no longer needed and are cleaned up immediately."""
    spark = frame.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark would resolve it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern, sorted by name."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a folder. Raises an error if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark has no public API for either."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
