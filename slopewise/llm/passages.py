"""Split texts into passages and extract numeric features for each passage."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from slopewise.llm.support.spans import (
    lengths_to_bounds,
    find_words,
    hash_spans,
    lower_ascii,
    parent_indices,
    mix64,
    sums,
    text_bytes,
    window_hashes,
)

PASSAGE_WORDS = 48
WORD_BUCKETS = 1 << 18

#: ASCII character classes whose ratios are used as passage features. All other bytes form one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "\"'()-:;",
    "#$%&*+/<=>@[\\]^_`{|}~",
    " \t",
    "\r\n",
)


class Passages(NamedTuple):
    """Passage features for a batch of texts.

    ``statistics`` has one row per passage, and ``bounds`` holds each text's offsets into those rows. ``words`` holds
    the hash bucket of each word, and ``word_bounds`` holds each passage's offsets into ``words``.
    """

    statistics: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray


def extract_passage_features(texts: pa.Array) -> Passages:
    """Split each full text into evenly sized passages of at most ``PASSAGE_WORDS`` words and compute their features.

    The features are the ratios of each character class, of short, long and repeated words, and of trigrams seen
    earlier in the text, plus the log word length, log passage length and log text length. A text with no words
    yields one empty passage.
    """
    data, byte_bounds = text_bytes(texts)
    starts, ends, text_word_bounds = find_words(data, byte_bounds)
    n_words = np.diff(text_word_bounds)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bounds = lengths_to_bounds(n_passages)
    text_idx = parent_indices(bounds)
    passage_idx = np.arange(len(text_idx)) - bounds[text_idx]
    word_bounds = np.append(
        text_word_bounds[text_idx]
        + passage_idx * n_words[text_idx] // n_passages[text_idx],
        len(starts),
    )
    passage_byte_bounds = np.append(starts, len(data))[word_bounds]
    passage_byte_bounds[bounds] = byte_bounds

    word_hashes = hash_spans(lower_ascii(data), starts, ends)
    word_lengths = ends - starts
    passage_lengths = np.diff(word_bounds)
    word_to_passage = parent_indices(word_bounds)
    word_to_text = parent_indices(text_word_bounds)
    n_following = text_word_bounds[word_to_text + 1] - np.arange(len(word_hashes)) - 1
    word_features = (
        word_lengths <= 3,
        word_lengths >= 15,
        np.log(word_lengths),
        (word_hashes == np.roll(word_hashes, -1)) & (n_following >= 1),
        _is_duplicate_in_scope(word_hashes, word_to_passage),
        _is_duplicate_in_scope(window_hashes(word_hashes, 3), word_to_text)
        & (n_following >= 2),
    )
    statistics = np.column_stack(
        [
            _character_class_ratios(data, passage_byte_bounds),
            *(
                sums(feature, word_bounds) / np.maximum(passage_lengths, 1)
                for feature in word_features
            ),
            np.log1p(passage_lengths),
            np.log1p(n_words[text_idx]),
        ]
    )
    return Passages(
        statistics,
        bounds,
        (word_hashes % np.uint64(WORD_BUCKETS)).astype(np.int32),
        word_bounds,
    )


def _is_duplicate_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    return pd.Series(hashes ^ mix64(scope_ids)).duplicated().to_numpy()


def _character_class_ratios(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES) + 1
    sizes = np.diff(bounds)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    counts = np.bincount(
        parent_indices(bounds) * n_classes + byte_to_class[data],
        minlength=len(sizes) * n_classes,
    )
    return counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None]
