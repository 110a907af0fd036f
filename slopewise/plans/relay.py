"""Exact per-row training for the adaptive optimizers, whose updates cannot be composed in advance.

Rows are read, sorted and packed in parallel. Each value of the ``lane`` key has its own model, so lanes also
train in parallel, while updates within a lane are sequential. A task receives at most one chunk of each lane.
Larger lanes are written out in chunks, indexed by the ``leg`` column, and their state is checkpointed to the
shared folder between jobs. Losing an executor only requires recomputing one chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.optimizers import Adaptive
from slopewise.plans.adaptive_steps import apply_row_updates
from slopewise.plans.batches import (
    OFFSET_BITS,
    get_column_ddl,
    example_column,
    sending_rows_of,
    find_segment_starts,
    to_matrix,
    with_positions,
    without_repeats,
)
from slopewise.plans.epochs import VISIT_SCHEMA
from slopewise.plans.execution import cached, union_all
from slopewise.storage.folders import materialize, scratch_folder

#: Session config key for the chunk size, in bytes of features and labels.
CHUNK_BYTES_SETTING = "spark.slopewise.legBytes"
DEFAULT_CHUNK_BYTES = 64 << 20

_VISITS_PER_BATCH = 4_096
#: Sentinel chunk ID for lanes that fit in a single chunk.
_UNCHUNKED = -1


def pack_examples(sorted_df: DataFrame, *keys: str) -> DataFrame:
    """Pack examples that have a ``block_id`` and are sorted in training order within ``keys``, such as ``lane``.

    Each pack holds up to one Arrow batch of consecutive examples with the same key and block, as raw doubles.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, batch in with_positions(without_repeats(batches)):
            starts = find_segment_starts(batch, [*keys, "block_id"])
            examples = to_matrix(batch["example"])
            bounds = np.append(starts, len(batch))
            offsets = (bounds * examples[0].nbytes).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(examples.tobytes())]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(starts) for name in (*keys, "block_id")},
                    "position": position + starts,
                    "n_rows": np.diff(bounds),
                    "examples": pa.Array.from_buffers(
                        pa.binary(), len(starts), buffers
                    ),
                }
            )

    examples_df = sorted_df.select(
        *keys, F.col("block_id").cast("bigint"), "row_id", example_column()
    )
    key_ddl = ", ".join(get_column_ddl(examples_df, [*keys, "block_id"]))
    return examples_df.mapInArrow(
        pack_batches, f"{key_ddl}, position bigint, n_rows bigint, examples binary"
    )


def leg_rows(spark: SparkSession, width: int) -> int:
    """Return the number of examples that fit in one chunk."""
    chunk_bytes = int(spark.conf.get(CHUNK_BYTES_SETTING, str(DEFAULT_CHUNK_BYTES)))
    return max(1, chunk_bytes // (8 * (width + 1)))


def relay(
    packs: DataFrame,
    width: int,
    optimizer: Adaptive,
    start: Sequence[float],
    max_rows: int,
) -> DataFrame:
    """Train one model per lane from ``start``, returning ``lane``, ``VISIT_SCHEMA`` and ``is_last`` per block visit.

    ``max_rows`` is an upper bound on the total number of examples across all packs.
    """
    chunk_size = leg_rows(packs.sparkSession, width)
    if max_rows <= chunk_size:
        return train_on_packs(packs.repartition("lane"), width, optimizer, start)
    with cached(packs):
        with sending_rows_of(packs.sparkSession, width + 1):
            all_lanes_fit = (
                packs.groupBy("lane")
                .agg(F.sum("n_rows").alias("total"))
                .where(f"total > {chunk_size}")
                .isEmpty()
            )
        if all_lanes_fit:
            # With only a few large lanes, range partitioning causes less skew than hash partitioning.
            return materialize(
                train_on_packs(
                    packs.repartitionByRange("lane"), width, optimizer, start
                )
            )
        with scratch_folder(packs.sparkSession) as folder:
            return materialize(
                _train_in_chunks(
                    _assign_chunks(packs, chunk_size), width, optimizer, start, folder
                )
            )


def train_on_packs(
    packs: DataFrame,
    width: int,
    optimizer: Adaptive,
    start: Sequence[float],
    epoch: int | None = None,
) -> DataFrame:
    """Train for all epochs, or only ``epoch``, on packs partitioned by lane with at most one chunk per lane.

    If a lane includes a checkpoint row (its latest block visit), training resumes from that row's state.
    """
    schema = StructType.fromDDL(
        f"{get_column_ddl(packs, ['lane'])[0]}, {VISIT_SCHEMA}, is_last boolean"
    )
    arrow_schema = to_arrow_schema(schema)
    epochs = range(1, optimizer.epochs + 1) if epoch is None else [epoch]
    initial_visit = {
        "step": 0,
        "epoch": 0,
        "block_id": None,
        "state": optimizer.initial_state(width, start),
    }

    def train_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (record for batch in batches for record in batch.to_pylist())
        for lane, group in groupby(records, itemgetter("lane")):
            chunk = list(group)
            checkpoint = (
                chunk.pop(0)
                if chunk[0]["examples"] is None
                else {"lane": lane, **initial_visit}
            )
            yield from _train_on_chunk(chunk, checkpoint, width, optimizer, epochs)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = train_lanes(batches)
        while visit_batch := list(islice(visits, _VISITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(visit_batch, arrow_schema)

    return packs.sortWithinPartitions("lane", F.asc_nulls_first("position")).mapInArrow(
        train_partition, schema
    )


def _train_on_chunk(
    chunk: list[dict],
    visit: dict,
    width: int,
    optimizer: Adaptive,
    epochs: Iterable[int],
) -> Iterator[dict]:
    """Yield each block visit as it completes. The last is flagged because it may continue in the next chunk."""
    for epoch in epochs:
        for pack in chunk:
            if (epoch, pack["block_id"]) != (visit["epoch"], visit["block_id"]):
                if visit["step"]:
                    yield {**visit, "is_last": False}
                visit.update(
                    step=visit["step"] + 1,
                    epoch=epoch,
                    block_id=pack["block_id"],
                    n_rows=0,
                )
            visit["n_rows"] += pack["n_rows"]
            examples = np.frombuffer(pack["examples"]).reshape(-1, width + 1)
            visit["state"] = apply_row_updates(optimizer, visit["state"], examples)
    yield {**visit, "is_last": True}


def _assign_chunks(packs: DataFrame, chunk_size: int) -> DataFrame:
    """Assign chunk IDs within each lane. The running total needs only one row per lane and partition."""
    packs = packs.withColumn("partition", F.shiftright("position", OFFSET_BITS))
    lane_window = Window.partitionBy("lane")
    offsets_df = (
        packs.groupBy("lane", "partition")
        .agg(F.sum("n_rows").alias("share"), F.min("position").alias("first"))
        .select(
            F.struct("lane", "partition").alias("share_id"),
            (
                F.sum("share").over(lane_window.orderBy("partition"))
                - F.col("share")
                - F.col("first")
            ).alias("shift"),
            (F.sum("share").over(lane_window) <= chunk_size).alias("is_short"),
        )
    )
    chunk_id = F.expr(
        f"IF(is_short, {_UNCHUNKED}, (position + shift) DIV {chunk_size})"
    )
    joined_df = packs.withColumn("share_id", F.struct("lane", "partition")).join(
        offsets_df, "share_id"
    )
    return joined_df.select(
        "lane", "block_id", "position", "n_rows", "examples", chunk_id.alias("leg")
    )


def _train_in_chunks(
    packs: DataFrame,
    width: int,
    optimizer: Adaptive,
    start: Sequence[float],
    folder: str,
) -> DataFrame:
    spark = packs.sparkSession
    packs.write.partitionBy("leg").parquet(f"{folder}/packs", compression="none")
    staged_df = spark.read.schema(packs.schema).parquet(f"{folder}/packs")
    chunk_ids = sorted(
        row.leg
        for row in staged_df.select("leg").distinct().collect()
        if row.leg != _UNCHUNKED
    )
    unchunked_visits = train_on_packs(
        staged_df.where(f"leg = {_UNCHUNKED}").repartition("lane"),
        width,
        optimizer,
        start,
    )

    checkpoints = []
    for epoch, chunk_id in product(range(1, optimizer.epochs + 1), chunk_ids):
        path = f"{folder}/visits/{epoch}-{chunk_id}"
        chunk_df = union_all(
            [staged_df.where(f"leg = {chunk_id}"), *checkpoints]
        ).repartition("lane")
        train_on_packs(chunk_df, width, optimizer, start, epoch).write.parquet(path)
        checkpoints = [
            spark.read.schema(unchunked_visits.schema).parquet(path).where("is_last")
        ]
    chunked_visits = spark.read.schema(unchunked_visits.schema).parquet(
        f"{folder}/visits", recursiveFileLookup=True
    )
    return union_all(
        [unchunked_visits, chunked_visits.where("NOT is_last"), *checkpoints]
    )
