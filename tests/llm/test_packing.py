from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slopewise.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_best_fit,
)
from tests.llm.corpora import (
    awkward,
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_tuples,
)


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths[seq_lengths.index(max(candidates))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_based_plan_matches_reference_best_fit(lengths):
    seq_lengths = Counter()
    for step in plan_best_fit(Counter(lengths), 24):
        for piece_index in range(step.n_pieces):
            sequence_id = step.first_sequence + piece_index // step.per_sequence
            assert (
                seq_lengths[sequence_id]
                == step.first_offset + piece_index % step.per_sequence * step.length
            )
            seq_lengths[sequence_id] += step.length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert sorted(seq_lengths.values()) == reference_best_fit(lengths, 24)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(1, 10**12) for length in range(1, 2049)}, 2048
            )
        )
        < 10 * 2048
    )


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packs_every_token_exactly_once(spark, token_ids, capacity):
    rng = random.Random(2)
    documents = awkward() + [
        (100 + i, generate_prose(rng, rng.randrange(40))) for i in range(300)
    ]
    packed_df = pack_documents(create_documents_df(spark, documents), capacity)
    rows = sorted(packed_df.collect(), key=lambda row: row.offset)

    expected = []
    for doc_id, text in documents:
        ids = token_ids(text)
        ends = list(range(len(ids), 0, -capacity))[::-1]
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    pieces = (
        (row.doc_id, row.piece, row.start, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    )
    assert sort_rows(pieces) == sort_rows(expected)

    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append(row)
    for seq_rows in sequences.values():
        assert [row.offset for row in seq_rows] == [
            0,
            *accumulate(row.length for row in seq_rows),
        ][:-1]
    seq_lengths = sorted(
        sum(row.length for row in seq_rows) for seq_rows in sequences.values()
    )
    assert seq_lengths == reference_best_fit([row.length for row in rows], capacity)
    assert collect_tuples(
        assemble_sequences(packed_df), "sequence_id", "token_ids"
    ) == sort_rows(
        (sequence_id, b"".join(row.token_ids for row in seq_rows))
        for sequence_id, seq_rows in sequences.items()
    )


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, 1 + id * id % 31) as length", "'old' as offset"
    )
    columns = ("id", "sequence_id", "offset")
    assert collect_tuples(pack_pieces(pieces_df, 32), *columns) == collect_tuples(
        pack_pieces(pieces_df.repartition(11), 32), *columns
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), 8)
