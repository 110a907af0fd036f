from __future__ import annotations

import random
from itertools import takewhile

from slopewise.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from slopewise.llm.suffix_array import find_longest_previous_matches
from slopewise.plans.execution import create_small_df
from slopewise.storage.folders import scratch_tables
from tests.llm.corpora import (
    awkward,
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_tuples,
)


def longest_earlier_matches(symbols):
    """Map each position to the length of its longest match at an earlier position. None terminates a match."""
    symbol_positions, match_lengths = {}, {}
    for pos, symbol in enumerate(symbols):
        for prev_pos in (
            symbol_positions.setdefault(symbol, []) if symbol is not None else ()
        ):
            pairs = enumerate(zip(symbols[pos:], symbols[prev_pos:]))
            prefix_length = next(
                offset
                for offset, (left, right) in pairs
                if left is None or left != right
            )
            match_lengths[pos] = max(match_lengths.get(pos, 0), prefix_length)
        symbol_positions.setdefault(symbol, []).append(pos)
    return match_lengths


def brute_force_dedup(documents, min_chars):
    """Return (doc_id, text) pairs with repeated line runs removed. Document IDs must be unique."""
    documents = sorted(documents)
    lines = [line for _, text in documents for line in (*text.split("\n"), None)]
    symbols = [line and line.strip(" \t\r") for line in lines]
    deleted = set()
    for pos, length in longest_earlier_matches(symbols).items():
        if sum(map(len, symbols[pos : pos + length])) >= min_chars:
            deleted.update(range(pos, pos + length))
    remaining = (line for pos, line in enumerate(lines) if pos not in deleted)
    return [
        (doc_id, "\n".join(takewhile(lambda line: line is not None, remaining)))
        for doc_id, _ in documents
    ]


def test_longest_previous_matches_equal_brute_force(spark):
    rng = random.Random(6)
    symbols = [
        (
            None
            if rng.random() < 0.05
            else rng.choice([0, 0, 0, 1, 1, 2, rng.randrange(999)])
        )
        for _ in range(500)
    ]
    symbols += [
        None,
        *[7] * 13,
        None,
        *[7] * 6,
        None,
        *[3, 4] * 6,
        None,
        *symbols[40:55],
        None,
    ]
    rows = [
        (symbols[:pos].count(None), pos, symbol)
        for pos, symbol in enumerate(symbols)
        if symbol is not None
    ]
    df = create_small_df(spark, rows, "sequence long, place long, symbol long")
    with scratch_tables(spark) as store:
        assert sort_rows(
            find_longest_previous_matches(df, store, block=16).collect()
        ) == sort_rows(longest_earlier_matches(symbols).items())


def test_deduplicate_lines_matches_brute_force(spark):
    rng = random.Random(7)
    line_pool = [
        "",
        "}",
        "Yes.",
        "  Yes.\r",
        "ok then",
        *(generate_prose(rng, size) for size in (1, 2, 2, 3, 9, 12)),
    ]
    texts = [
        "\n".join(
            rng.choice([*line_pool, generate_prose(rng, 5)])
            for _ in range(rng.randint(1, 7))
        )
        for _ in range(150)
    ]
    documents = list(zip(rng.sample(range(-500, 500), 160), texts + texts[:10]))
    rows = deduplicate_lines(create_documents_df(spark, documents)).collect()
    assert sorted(row[:2] for row in rows) == brute_force_dedup(documents, 20)
    for row in rows:
        removed = {
            run.first_line + offset
            for run in row.removed_runs
            for offset in range(run.n_lines)
        }
        lines = dict(documents)[row.doc_id].split("\n")
        assert row.n_lines == len(lines)
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_drop_repeated_lines_preserves_schema_and_drops_fully_duplicated_documents(
    spark,
):
    footer = "All rights reserved by nobody."
    extra = [
        (20, f"one\n{footer}"),
        (21, f"Yes.\n{footer}\ntwo"),
        (22, f"{footer}\n"),
        (23, "Yes."),
    ]
    docs_df = create_documents_df(spark, awkward() + extra)
    result_df = drop_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [*awkward(), extra[0], (21, "Yes.\ntwo"), extra[3]]
    expected.remove((None, dict(awkward())[2**63 - 1]))
    expected_rows = (
        (doc_id, text, text if text is None else len(text), "extra")
        for doc_id, text in expected
    )
    assert collect_tuples(
        result_df, "doc_id", "text", "n_chars", "record"
    ) == sort_rows(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
