"""Encode text as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from slopewise.llm.support.spans import (
    lengths_to_bounds,
    hash_spans,
    is_space,
    concat_ranges,
    text_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

#: Per-worker cache capacity in words and token ids (64 MB in total). The cache resets when the id buffer fills up.
REMEMBERED_WORDS = 1 << 21
REMEMBERED_IDS = 1 << 23
#: Maximum number of uncached words concatenated into one tokenizer input. Batching halves the cost per word.
WORDS_PER_CALL = 128


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the default byte-level tokenizer file in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts exactly as a ``tokenizers`` file does, without special tokens, and appends ``end_id`` to each.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and only words
    missing from the worker's cache are tokenized. The tokenizer file is read on the driver and its contents are
    serialized with this object.
    """

    def __init__(self, tokenizer_file: str | None = None, end_id: int = 0) -> None:
        self.definition = resolve_tokenizer_path(tokenizer_file).read_text(
            encoding="utf-8"
        )
        self.end_id = end_id
        self._encoder: _TextEncoder | None = None

    @property
    def largest_id(self) -> int:
        """The largest possible token id, including ``end_id``."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    @property
    def by_word(self) -> bool:
        """Whether the tokenizer allows words to be encoded independently."""
        return _splits_at_word_ends(json.loads(self.definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian uint32) and the offsets of each text."""
        if self._encoder is None:
            self._encoder = (_CachingWordEncoder if self.by_word else _TextEncoder)(
                self.definition
            )
        ids, bounds = self._encoder.encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _TextEncoder:
    """Passes whole texts directly to the tokenizer."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.encode_strings(texts.to_pylist())

    def encode_strings(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), lengths_to_bounds(
            [len(ids) for ids in id_lists]
        )


class _CachingWordEncoder(_TextEncoder):
    """Caches the token ids of recent words, keyed by 64-bit word hash."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.hashes = np.zeros(REMEMBERED_WORDS, np.uint64)
        self.places = np.zeros((REMEMBERED_WORDS, 2), np.int32)
        self.ids = np.zeros(REMEMBERED_IDS, "<u4")
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(texts)
        if self.used + len(data) > len(self.ids):
            self.hashes[:] = 0
            self.ids, self.used = np.zeros(max(REMEMBERED_IDS, len(data)), "<u4"), 0
        is_boundary = _word_end_mask(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        hashes = hash_spans(data, word_bounds[:-1], word_bounds[1:])
        slots = (hashes % np.uint64(len(self.hashes))).view(np.int64)
        id_spans = self.places.take(slots, axis=0)

        misses = np.flatnonzero(self.hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        lengths = word_bounds[unique_misses + 1] - word_bounds[unique_misses]
        new_spans = self._learn(
            data[concat_ranges(word_bounds[unique_misses], lengths)],
            lengths_to_bounds(lengths),
        )
        id_spans[misses] = new_spans[inverse]
        target_slots, to_insert = np.unique(slots[unique_misses], return_index=True)
        self.hashes[target_slots], self.places[target_slots] = (
            hashes[unique_misses[to_insert]],
            new_spans[to_insert],
        )

        starts, counts = id_spans.T
        return (
            self.ids[concat_ranges(starts, counts)],
            lengths_to_bounds(counts)[np.searchsorted(word_bounds, bounds)],
        )

    def _learn(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode words into the id buffer and return each word's start offset and token count."""
        is_split = ~_word_end_mask(data)[bounds]
        is_split[::WORDS_PER_CALL] = True
        raw = data.tobytes()
        ids, _ = self.encode_strings(
            [
                raw[start:end].decode()
                for start, end in pairwise(bounds[is_split].tolist())
            ]
        )
        id_bounds = self.used + np.searchsorted(
            lengths_to_bounds(self.token_bytes[ids]), bounds
        )
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return np.column_stack([id_bounds[:-1], np.diff(id_bounds)])


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, 0 to ``len(data)``, where the byte-level regex is guaranteed to split.

    These are the start of a whitespace run and the boundary between an ASCII letter and a period or comma.
    """
    maybe_space = data <= 32
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (~maybe_space[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & is_punct[1:]
    )
    return is_word_end


def _splits_at_word_ends(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which is lossless and never merges across words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]

    def is_single_word(token: dict) -> bool:
        content = token["content"].encode()
        uses_context = any(
            token.get(flag) for flag in ("lstrip", "rstrip", "single_word")
        )
        is_printable = all(32 < byte < 127 for byte in content)
        return (
            is_printable
            and not uses_context
            and not _word_end_mask(np.frombuffer(content, np.uint8)).any()
        )

    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_single_word, definition.get("added_tokens", ())))
    )
