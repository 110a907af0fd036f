"""Tests for lookup and as-of joins to per-key models, and for merging late-arriving labels."""

from __future__ import annotations

import random

import pytest

from slopewise.operators.joins import (
    _compute_slice_boundaries,
    _assign_slices,
    as_of_join,
    lookup_join,
)
from slopewise.operators.labels import merge_labels
from slopewise.plans.execution import create_small_df
from tests.support.tables import HOUR, START


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_lookup_join_preserves_rows_above_and_below_broadcast_threshold(
    spark, settings, broadcast_rows
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(row_id, [7, 7, None, row_id % 500][row_id % 4]) for row_id in range(3_000)]
    values = {key: key / 2 for key in range(300)}
    lookup_df = create_small_df(spark, values.items(), "key int, value double")
    joined_df = lookup_join(
        create_small_df(spark, rows, "row_id bigint, key int"),
        lookup_df,
        "key",
        "row_id",
        broadcast_rows,
    )
    assert sorted(joined_df.select("row_id", "value").collect()) == [
        (row_id, values.get(key)) for row_id, key in rows
    ]


@pytest.mark.parametrize("n_versions", [0, 6, 2_000])
def test_as_of_join_forward_fills_versions_across_hot_key_slices(spark, n_versions):
    rng = random.Random(n_versions)

    def make_rows(count):
        times = (
            rng.choice([None, START, START + rng.randrange(-99, 99) * HOUR])
            for _ in range(count)
        )
        return [
            (i, rng.choice(["busy", "busy", "busy", "calm", None]), time)
            for i, time in enumerate(times)
        ]

    def find_effective_version(key, time):
        candidates = [
            (since, version)
            for version, shop, since in versions
            if key and time and since and shop == key
        ]
        return max(
            ((since, version) for since, version in candidates if since <= time),
            default=(None, None),
        )[1]

    events = make_rows(1_500)
    versions = make_rows(n_versions)
    joined_df = as_of_join(
        create_small_df(spark, events * 2, "row_id bigint, shop string, at timestamp"),
        create_small_df(
            spark, versions, "version bigint, shop string, since timestamp"
        ),
        *("shop", "at", "since", "version"),
    )
    expected = [
        (row_id, find_effective_version(key, time)) for row_id, key, time in events
    ]
    assert sorted(joined_df.select("row_id", "version").collect()) == expected


@pytest.mark.parametrize("partitions", [8, 66, 200])
@pytest.mark.parametrize("null_percent", [5, 60])
def test_hot_key_slices_are_balanced_with_null_timestamps(
    spark, settings, partitions, null_percent
):
    settings("spark.sql.shuffle.partitions", partitions)
    time = f"IF(id % 100 < {null_percent}, NULL, xxhash64(id))"
    timeline_df = spark.range(200_000).selectExpr(
        "1 AS key", f"struct({time} AS time, 1 AS rank, id) AS position"
    )
    sliced_df = _assign_slices(timeline_df, *_compute_slice_boundaries(timeline_df))
    sizes = [size for _, size in sliced_df.groupBy("slice").count().collect()]
    assert len(sizes) > 3 * partitions
    assert max(sizes) <= 3 * sum(sizes) / len(sizes)


def test_merge_labels_is_idempotent_and_ignores_stale_updates(spark):
    def apply_updates(df, *updates):
        schema = "update_id bigint, row_id bigint, label double, arrived_at timestamp"
        return merge_labels(df, create_small_df(spark, updates, schema))

    examples_df = create_small_df(
        spark, [(1, None), (2, 2.0), (3, 3.0), (4, 4.0)], "row_id bigint, label double"
    )
    updates = [
        (1, 1, 10.0, START),
        (3, 2, 20.0, START),
        (2, 2, 21.0, START),
        (4, 3, None, START),
        (5, 9, 0.0, START),
    ]
    merged_df = apply_updates(examples_df, *updates)
    assert dict(merged_df.select("row_id", "label").collect()) == {
        1: 10.0,
        2: 20.0,
        3: None,
        4: 4.0,
    }
    remerged_df = apply_updates(
        apply_updates(merged_df, *updates),
        (9, 2, 22.0, START - HOUR),
        (8, 3, 33.0, START - HOUR),
    )
    assert sorted(remerged_df.collect()) == sorted(merged_df.collect())
