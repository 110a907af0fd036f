"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's weight, and the record
goes to the shard with the lowest score. Shards therefore fill in proportion to their weights. A score is independent
of the other shards, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.support.ranks import hash_range_bucket, with_exclusive_prefix_sum

#: Either a count of equally weighted shards, numbered from 0, or a mapping from shard id to weight.
ShardSpec = int | Mapping[int, float]


def compute_shard_id(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard id for each key. Null is a valid key, and a shard with weight 0 receives no records."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative and not all zero")
    shard_ids = [shard_id for shard_id, weight in weights.items() if weight]

    def score_shard(shard_id: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard_id), 12) + 0.5) / 2.0**52
        return F.struct(
            (-F.log(uniform) / weight).alias("wait"), shard_id.alias("shard")
        )

    rates = F.lit([float(weights[shard_id]) for shard_id in shard_ids])
    return F.array_min(F.zip_with(F.lit(shard_ids), rates, score_shard))["shard"]


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, computed from ``key``, and ``slot``, the record's position within that shard.

    Slots are contiguous from 0 and ordered by a hash of ``id_col``, so rows with equal or null ids get adjacent slots.
    Records that share a key, such as a source, go to the same shard regardless of their count. No other column is
    used, so texts may be null, empty or of any length. Existing ``shard`` and ``slot`` columns are replaced, and empty
    input produces empty output.
    """
    sharded = records.select(
        F.struct("*").alias("row"),
        compute_shard_id(key, shards).alias("shard"),
        F.xxhash64(id_col).alias("draw"),
    )
    bucket = hash_range_bucket(records.sparkSession, "draw")
    ranked = with_exclusive_prefix_sum(
        sharded, "slot", F.lit(1), ["shard"], bucket, ["draw"]
    )
    passthrough_cols = [
        name for name in records.columns if name.lower() not in ("shard", "slot")
    ]
    return ranked.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def find_moved_records(
    records: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: str = "doc_id",
) -> DataFrame:
    """Return the key, ``old_shard`` and ``new_shard`` of every row that resharding would move."""
    assignments = records.select(
        key,
        compute_shard_id(key, old_shards).alias("old_shard"),
        compute_shard_id(key, new_shards).alias("new_shard"),
    )
    return assignments.where("old_shard != new_shard")


def write_shards(
    records: DataFrame,
    shards: ShardSpec,
    path: str,
    key: str = "doc_id",
    id_col: str = "doc_id",
) -> None:
    """Write a new Parquet table partitioned by shard. A large shard spans multiple files, ordered by slot."""
    partitioned = assign_shards(records, shards, key, id_col).repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
