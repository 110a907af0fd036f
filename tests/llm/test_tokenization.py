from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slopewise.llm import tokenization
from slopewise.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.corpora import generate_prose

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000.,'!aZé東7🙂",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_word_level_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    assert encoder.by_word
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_cache_limits_do_not_affect_encoding(monkeypatch, token_ids):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 16)
    monkeypatch.setattr(tokenization, "REMEMBERED_IDS", 1000)
    encoder, rng = Encoder(), random.Random(0)
    for size in (50, 50, 50, 50, 2000, 50, 50):
        text = generate_prose(rng, size)
        assert encode_texts(encoder, [text]) == [token_ids(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = str(resolve_tokenizer_path().with_name("word_bpe_49k.json"))
    encoder = Encoder(path, end_id=49407)
    text = "Two  Words,\nand MORE."
    assert not encoder.by_word
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(encoder, [text, ""]) == [[*expected, 49407], [49407]]
