from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from slopewise.llm.sharding import (
    assign_shards,
    find_moved_records,
    compute_shard_id,
    write_shards,
)
from tests.llm.corpora import awkward, create_documents_df, sort_rows, collect_tuples


@pytest.fixture
def records(spark):
    return spark.range(0, 60_000, 3).toDF("doc_id")


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return slots


def test_shard_sizes_are_proportional_to_weights_and_slots_are_contiguous(records):
    shard_slots = slots_by_shard(
        assign_shards(records, {0: 1, 3: 2, 7: 5, 9: 0}).collect()
    )
    sizes = {shard: len(slots) for shard, slots in shard_slots.items()}
    assert sizes == pytest.approx({0: 2500, 3: 5000, 7: 12500}, rel=0.06)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )


def test_adding_shard_moves_records_evenly_and_only_to_new_shard(records):
    moves = find_moved_records(records, 9, 10).collect()
    assert {move.new_shard for move in moves} == {9}
    assert Counter(move.old_shard for move in moves) == pytest.approx(
        dict.fromkeys(range(9), 2000 / 9), rel=0.3
    )


def test_removing_or_reweighting_shard_only_moves_records_from_or_to_it(records):
    assert {
        move.old_shard
        for move in find_moved_records(records, 3, {0: 1, 2: 1}).collect()
    } == {1}
    assert {
        move.new_shard
        for move in find_moved_records(records, 3, {0: 1, 1: 2.5, 2: 1}).collect()
    } == {1}


def test_shard_assignment_is_independent_of_input_partitioning(records):
    columns = ("doc_id", "shard", "slot")
    assert collect_tuples(assign_shards(records, 5), *columns) == collect_tuples(
        assign_shards(records.repartition(13), 5), *columns
    )


def test_hot_key_maps_to_one_shard_without_task_skew(records, fragmented):
    skewed_df = records.selectExpr(
        "doc_id", "if(doc_id % 2 = 0, 'busy', string(doc_id)) as source"
    )
    rows = (
        assign_shards(skewed_df, 6, key="source")
        .selectExpr("*", "spark_partition_id() as task")
        .collect()
    )
    assert len({row.shard for row in rows if row.source == "busy"}) == 1
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in slots_by_shard(rows).values()
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_other_columns(spark):
    docs_df = create_documents_df(spark, awkward()).selectExpr(
        "*", "'old' as shard", "'old' as Slot", "1 as draw", "2 as _base"
    )
    result_df = assign_shards(docs_df, 3)
    assert result_df.columns == [
        name for name in docs_df.columns if name not in ("shard", "Slot")
    ] + ["shard", "slot"]
    rows = result_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(awkward())
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in slots_by_shard(rows).values()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_written_shards_match_assignments(spark, records, tmp_path):
    write_shards(records, 4, str(tmp_path / "shards"))
    columns = ("doc_id", "shard", "slot")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_tuples(assign_shards(records, 4), *columns)


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: -1, 1: 2}, {0: float("nan")}])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError, match="weights"):
        compute_shard_id("doc_id", shards)
