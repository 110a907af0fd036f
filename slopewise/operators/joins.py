"""Skew-tolerant joins between rows and their per-key models."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.plans.execution import get_shuffle_partitions, create_small_df, union_all

#: Maximum row count for broadcasting a narrow table, such as a model table.
MAX_BROADCAST_ROWS = 500_000
#: Fraction of rows sampled to detect skewed keys when the lookup table is too large to broadcast.
SKEW_SAMPLE_FRACTION = 0.01

#: Maximum number of timeline slices in an as-of join, and the rows sampled per slice to choose their boundaries.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str = "row_id",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``df``, whose rows are identified by ``spread_by``, to a narrow lookup table with one row per key.

    The lookup table is counted first, so it should be materialized or cached. If it is too large to broadcast,
    each key with more rows than an average partition is salted across as many partitions as it would fill.
    """
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), key, "left")
    skewed_keys = F.broadcast(_find_skewed_keys(df, key))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined = input_df.join(skewed_keys, F.expr(f"`{key}` <=> _busy_key"), "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_busy_key", "_salts")

    salted = add_salt(df, f"pmod(hash(`{spread_by}`), coalesce(_salts, 1))")
    replicated_lookup = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def get_latest_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation keeps one row per key in each task."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    version_id: str,
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time.

    Events are deduplicated by ``row_id``. Ties between versions with the same timestamp go to the
    highest ``version_id``.

    Events and versions are unioned into one timeline per key and versions are forward-filled, which avoids a
    per-key cross join. The timeline of a skewed key is split into slices, each starting with a copy of the
    version in effect. Slice boundaries are sampled but do not affect the result.
    """

    def to_timeline(
        df: DataFrame, time_col: str, rank: int, id_col: str, payload: Column
    ) -> DataFrame:
        position = F.expr(
            f"struct(unix_micros(`{time_col}`) AS time, {rank} AS rank, `{id_col}` AS id) AS position"
        )
        return df.select(F.col(key).alias("key"), position, payload)

    valid = versions.where(F.isnotnull(key) & F.isnotnull(version_time))
    version_rows = to_timeline(
        valid,
        version_time,
        0,
        version_id,
        F.struct(*valid.drop(key).columns).alias("version"),
    )
    event_rows = to_timeline(
        events, event_time, 1, "row_id", F.struct("*").alias("event")
    )
    bounds, max_bounds = _compute_slice_boundaries(
        union_all([event_rows, version_rows]).select("key", "position")
    )

    version_rows = _assign_slices(version_rows, bounds, max_bounds)
    timeline = union_all(
        [
            _assign_slices(event_rows, bounds, max_bounds),
            version_rows,
            _forward_fill_versions(version_rows),
        ]
    )
    slice_window = Window.partitionBy("key", "slice").orderBy("time", "rank", "id")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = timeline.select("key", "slice", "position.*", "event", "version").select(
        "event",
        F.last("version", ignorenulls=True).over(running_window).alias("version"),
        F.lag("event.row_id").over(slice_window).alias("previous_id"),
    )
    return filled.where(
        "event IS NOT NULL AND NOT event.row_id <=> previous_id"
    ).select("event.*", "version.*")


def _find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that exceed one partition, with their salt counts. There are fewer such keys than partitions."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    sample = df.select(key).sample(SKEW_SAMPLE_FRACTION, seed=0)
    rows_per_partition = sample.count() // n_partitions + 1
    counts = (
        sample.groupBy(key).count().where(f"count > {rows_per_partition}").collect()
    )
    salt_counts = [(value, -(-count // rows_per_partition)) for value, count in counts]
    return create_small_df(
        df.sparkSession, salt_counts, f"_busy_key {dict(df.dtypes)[key]}, _salts int"
    )


def _compute_slice_boundaries(timeline: DataFrame) -> tuple[DataFrame, int]:
    """Return evenly spaced boundaries as a sorted array for each key that has any, and the maximum array length."""
    spark = timeline.sparkSession
    n_slices = min(MAX_SLICES, 4 * get_shuffle_partitions(spark))
    fraction = min(1.0, n_slices * SAMPLES_PER_SLICE / max(1, timeline.count()))
    sample = timeline.sample(fraction, seed=0).toArrow()
    fields = sample.flatten()
    # Spark searches these boundaries, so they must match its nulls-first sort order.
    order = pc.sort_indices(
        fields,
        [(name, "ascending") for name in fields.column_names],
        null_placement="at_start",
    )
    bounds = defaultdict(list)
    for bound in sample.take(order[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]).to_pylist():
        bounds[bound["key"]].append(bound["position"])
    dtypes = dict(timeline.dtypes)
    bounds_df = create_small_df(
        spark,
        bounds.items(),
        f"cut_key {dtypes['key']}, cuts array<{dtypes['position']}>",
    )
    return bounds_df, max(map(len, bounds.values()), default=0)


def _assign_slices(
    timeline: DataFrame, bounds: DataFrame, max_bounds: int
) -> DataFrame:
    """Add ``slice``, the number of the key's boundaries at or before the row's position, using binary search.

    Each search step is a separate projection, which keeps the search in generated code. Do not filter on ``slice``
    directly: predicate pushdown would inline all the steps into one exponentially large expression.
    """
    sliced = timeline.join(
        F.broadcast(bounds), F.expr("key <=> cut_key"), "left"
    ).withColumn("slice", F.lit(0))
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = f"slice + {1 << bit}"
        sliced = sliced.withColumn(
            "slice",
            F.expr(f"IF(get(cuts, {candidate} - 1) <= position, {candidate}, slice)"),
        )
    return sliced.withColumn("last_slice", F.array_size("cuts")).drop("cut_key", "cuts")


def _forward_fill_versions(version_rows: DataFrame) -> DataFrame:
    """Forward-fill each slice's latest version into later slices, up to and including the next one with a version."""
    latest_per_slice = (
        version_rows.where("last_slice IS NOT NULL")
        .groupBy("key", "slice", "last_slice")
        .agg(
            F.max("position").alias("position"),
            F.max_by("version", "position").alias("version"),
        )
    )
    end_slice = F.coalesce(
        F.lead("slice").over(Window.partitionBy("key").orderBy("slice")), "last_slice"
    )
    fill_ranges = latest_per_slice.withColumn("reach", end_slice).where("slice < reach")
    return fill_ranges.selectExpr(
        "key", "position", "version", "explode(sequence(slice + 1, reach)) AS slice"
    )
