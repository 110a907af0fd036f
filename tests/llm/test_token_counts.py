from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from slopewise.llm.support.spans import find_words
from slopewise.llm.token_counts import LongestMatchAutomaton, count_tokens, read_pieces
from slopewise.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import (
    SYLLABLES,
    awkward,
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_tuples,
)

WORDS = st.text("abé", min_size=1, max_size=12).map(str.encode)
PIECES = st.builds(
    bytes.__add__,
    st.sampled_from([b"", b" "]),
    st.text("abé", max_size=4).map(str.encode),
)


def count_greedy_pieces(word: bytes, pieces: set[bytes], max_length: int) -> int:
    """Count the pieces in a word using greedy longest match. Return 0 if the word cannot be tokenized."""
    word, pos, count = b" " + word, 0, 0
    while pos < len(word):
        size = next(
            (
                size
                for size in range(min(max_length, len(word) - pos), 0, -1)
                if word[pos : pos + size] in pieces
            ),
            0,
        )
        if not size:
            return 0
        pos, count = pos + size, count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    st.sets(PIECES, max_size=40),
    st.lists(WORDS, min_size=1, max_size=10),
    st.sampled_from([1, 40]),
)
def test_automaton_matches_greedy_reference(pieces, words, n_copies):
    data = np.frombuffer(b" ".join(words * n_copies), np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]))
    expected = [count_greedy_pieces(word, pieces, 9) for word in words] * n_copies
    assert (
        LongestMatchAutomaton(pieces).count_pieces(data, starts, ends).tolist()
        == expected
    )


@pytest.mark.parametrize("file_name", ["vocab.txt", "pieces.json"])
def test_counts_match_wordpiece_tokenizer(spark, tmp_path, file_name):
    rng = random.Random(3)
    stems = sorted(
        {
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))[: rng.randint(2, 6)]
            for _ in range(400)
        }
    )
    tokens = list(
        dict.fromkeys(
            [
                "[UNK]",
                "the",
                "##.",
                *stems,
                *(f"##{stem}" for stem in stems + SYLLABLES),
            ]
        )
    )
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(tokens)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = tmp_path / file_name
    path.write_text(
        tokenizer.to_str() if path.suffix == ".json" else "\n".join(tokens) + "\n",
        encoding="utf-8",
    )

    documents = [(doc_id, generate_prose(rng, 80)) for doc_id in range(30)]
    counts_df = count_tokens(
        create_documents_df(spark, documents),
        LongestMatchAutomaton(read_pieces(str(path))),
    )
    encoded = [(doc_id, tokenizer.encode(text).ids) for doc_id, text in documents]
    expected = sort_rows((doc_id, len(ids), ids.count(0)) for doc_id, ids in encoded)
    assert collect_tuples(counts_df, "doc_id", "n_tokens", "n_unknown") == expected


def test_counts_edge_case_documents_with_byte_level_vocabulary(spark):
    pieces = set(read_pieces())
    automaton = LongestMatchAutomaton(pieces)
    max_length = max(map(len, pieces))
    doc_words = [(doc_id, (text or "").encode().split()) for doc_id, text in awkward()]
    expected = [
        (
            doc_id,
            len(words),
            sum(count_greedy_pieces(w, pieces, max_length) for w in words),
            0,
        )
        for doc_id, words in doc_words
    ]
    assert sort_rows(
        count_tokens(create_documents_df(spark, awkward()), automaton).collect()
    ) == sort_rows(expected)
    assert count_tokens(create_documents_df(spark, []), automaton).collect() == []


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="start of a word"):
        read_pieces(str(resolve_tokenizer_path().with_name("word_bpe_49k.json")))
