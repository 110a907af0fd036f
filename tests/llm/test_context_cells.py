from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from slopewise.llm.context_cells import iter_cells_with_indices, iter_cells_with_counts
from slopewise.llm.context_mixing import (
    N_CONTEXTS,
    ContextPredictors,
    SparseCounts,
    NibbleEncoder,
    EncodedStreams,
    to_byte_stream,
)
from slopewise.llm.support.integers import count_values, find_sorted, factorize
from tests.llm.corpora import awkward, generate_prose


def make_mixed_portions():
    """Generate synthetic texts: edge cases, prose, one random word that spans mini-batches, and control bytes."""
    rng = random.Random(24)
    return [
        [text or "" for _, text in awkward()],
        [generate_prose(rng, 400) for _ in range(40)]
        + ["".join(chr(rng.randrange(33, 0x3000)) for _ in range(60_000))],
        ["".join(rng.choices("aB\0 \n", k=rng.randrange(12))) for _ in range(300)],
    ]


@pytest.mark.parametrize(
    "portions", [[[""]], [["a a"], ["", "a"]], make_mixed_portions()]
)
def test_cells_from_distinct_windows_and_words_match_direct_encoding(portions):
    streams = [to_byte_stream(pa.array(texts)) for texts in portions]
    encoder = NibbleEncoder(
        np.bincount(np.concatenate(streams), minlength=256), table_bits=45
    )
    expected = [
        nibbles._replace(text=nibbles.text + text_offset)
        for texts, text_offset in zip(
            portions, np.cumsum([0, *map(len, portions[:-1])]), strict=True
        )
        for nibbles in encoder.spell(pa.array(texts))
    ]
    encoded = EncodedStreams(encoder, streams)

    expanded = [
        cells if indices is None else cells[indices]
        for cells, indices in iter_cells_with_indices(encoded)
    ]
    np.testing.assert_equal(list(encoded.nibbles(expanded)), expected)
    for cells_with_counts, cells in zip(
        iter_cells_with_counts(encoded),
        np.hstack([nibbles.cells for nibbles in expected]),
        strict=True,
    ):
        np.testing.assert_equal(
            count_values(*cells_with_counts), np.unique(cells, return_counts=True)
        )


@pytest.mark.parametrize("leave_out", [False, True])
def test_sparse_count_predictions_match_dense_table(leave_out):
    rng = np.random.default_rng(25)
    encoder = NibbleEncoder(np.zeros(256), table_bits=13)
    counts = rng.choice([0, 1, 2, 30], 16 << 13, p=[0.97, 0.02, 0.005, 0.005])
    dense = ContextPredictors(encoder, np.tile(counts, N_CONTEXTS), leave_out)
    nonzero_cells = np.flatnonzero(counts)
    cells = nonzero_cells if leave_out else np.arange(len(counts))
    predicted = SparseCounts.from_cells(nonzero_cells, counts[nonzero_cells]).predict(
        cells, leave_out
    )
    np.testing.assert_equal(
        predicted, (dense.odds[0, cells], dense.familiarity[0, cells >> 4])
    )


@pytest.mark.parametrize("bits", [1, 20, 63])
def test_factorize_handles_hash_collisions(bits):
    rng = np.random.default_rng(bits)
    values = rng.choice(rng.integers(0, 2**bits, 60_000), 100_000)
    uniques, codes = factorize(values)
    np.testing.assert_equal(
        (np.sort(uniques), uniques[codes]), (np.unique(values), values)
    )


@pytest.mark.parametrize("n_wanted", [0, 1, 5_000])
@pytest.mark.parametrize("n_held", [0, 1, 2_000])
def test_find_sorted_returns_all_matches(n_held, n_wanted):
    rng = np.random.default_rng(26)
    table = np.unique(rng.integers(100, 2_900, n_held))
    queries = np.sort(rng.integers(0, 3_000, n_wanted))
    query_idx, table_idx = find_sorted(table, queries)
    np.testing.assert_equal(
        (query_idx, table[table_idx]),
        (np.flatnonzero(np.isin(queries, table)), queries[query_idx]),
    )
