"""Write a stream to a table with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.plans.execution import cached
from slopewise.storage.tables import SnapshotTable, Table

#: Defaults for configs the session has not set. RocksDB keeps large state off-heap. None of these jobs uses
#: a watermark, so no-data micro-batches would be wasted work.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_SETTINGS_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Drop duplicates by key. No watermark is set because it would drop late rows, so every key stays in state."""
    return stream.dropDuplicates(list(key_cols))


def process_available_data(
    stream: DataFrame, table: Table, commit_batch: Callable[[DataFrame, int], object]
) -> None:
    """Process all available data, storing the checkpoint next to the table.

    ``commit_batch`` may read its batch any number of times and must end with a single commit to ``table`` under the
    batch ID. If Spark replays a committed batch after a crash, it is skipped, which makes writes idempotent.
    """

    def commit_if_new(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Upstream stateful operators must process the whole batch once, even if it is already committed.
            batch.count()
            if batch_id not in table.commits():
                commit_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(commit_if_new).trigger(availableNow=True)
    with _stream_defaults(stream.sparkSession):
        query = writer.option("checkpointLocation", f"{table.path}_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_totals(
    table: SnapshotTable, increments: DataFrame, key: str, batch_id: int
) -> None:
    """Upsert running totals per period by adding the non-key columns of ``increments`` to each key's stored values."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name != key]
    table.replace(
        increments.unionByName(table.read()).groupBy(key).agg(*sums).coalesce(1),
        batch_id,
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults. They are only needed at startup, when a query copies the session config."""
    sc = spark.sparkContext
    defaults = {
        **STREAM_SETTINGS,
        # Spark cannot change the partition count of stateful operators at runtime.
        "spark.sql.shuffle.partitions": sc.defaultParallelism,
        # In local mode the executor shares the driver JVM, and a state store still compacting can crash it on exit.
        "spark.sql.streaming.stateStore.unloadOnCommit": sc.master.startswith("local"),
    }
    with _SETTINGS_LOCK:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, defaults[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
