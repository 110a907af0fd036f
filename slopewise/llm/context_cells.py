"""Compute the table cells for a chunk of text, deduplicating repeated byte windows and words.

The byte contexts depend only on a short window, and the word-prefix context only on the word. There are far fewer
distinct windows and words than bytes, so only the distinct values are hashed and sorted. Only the word-bigram context
is computed for every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from slopewise.llm.context_mixing import (
    ORDERS,
    EncodedBytes,
    EncodedStreams,
    byte_windows,
    hash_windows,
    hash_words,
    window_bytes,
    word_bounds,
)
from slopewise.llm.support.integers import (
    count_values,
    first_occurrence_mask,
    gather,
    factorize,
)
from slopewise.llm.support.spans import as_binaries, text_bytes


class Vocabulary:
    """Dictionary encoding of a stream's words.

    ``symbols`` and ``bounds`` hold the bytes and offsets of the distinct words. ``numbers`` holds the dictionary index
    of each word in the stream.
    """

    def __init__(self, stream: np.ndarray) -> None:
        self.words = word_bounds(stream)
        encoded = as_binaries(stream, self.words).dictionary_encode()
        self.numbers, (self.symbols, self.bounds) = (
            encoded.indices.to_numpy(),
            text_bytes(encoded.dictionary),
        )
        self.so_far, self.passed_on = hash_words(self.symbols, self.bounds)

    def times(self) -> np.ndarray:
        """Return, for each byte in ``symbols``, how often its word occurs in the stream."""
        return np.bincount(self.numbers).astype(np.uint32).repeat(np.diff(self.bounds))

    def sources(self) -> np.ndarray:
        """Return the index into ``symbols`` of each byte in the stream."""
        indices = (
            (gather(self.bounds, self.numbers) - self.words[:-1])
            .astype(np.int32)
            .repeat(np.diff(self.words))
        )
        indices += np.arange(len(indices), dtype=np.int32)
        return indices

    def pair_hashes(self, source_indices: np.ndarray) -> np.ndarray:
        """Return the combined hash of the word prefix and the previous word for each byte in the stream."""
        hashes = gather(self.passed_on, np.roll(self.numbers, 1)).repeat(
            np.diff(self.words)
        )
        hashes += gather(self.so_far, source_indices)
        return hashes


def iter_cells_with_counts(
    streams: EncodedStreams,
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield each context's cells, which may contain duplicates, and their nibble counts (``None`` if all are one)."""
    encoder = streams.speller
    windows, counts = count_values(byte_windows(streams.stream))
    for order in ORDERS:
        # The windows are sorted, so those that differ only in bytes beyond this order are adjacent.
        starts = np.flatnonzero(
            first_occurrence_mask(windows >> 8 * (max(ORDERS) - order))
        )
        encoded = encoder.encode(window_bytes(windows[starts]))
        totals = np.add.reduceat(counts, starts, dtype=np.uint32)
        yield encoder.cells(
            hash_windows(windows[starts], order), encoded
        ), _expand_to_nibbles(totals, encoded)
    del windows, counts, starts, totals

    vocab = Vocabulary(streams.stream)
    encoded = encoder.encode(vocab.symbols)
    yield encoder.cells(vocab.so_far, encoded), _expand_to_nibbles(
        vocab.times(), encoded
    )
    yield encoder.cells(vocab.pair_hashes(vocab.sources()), streams.coded), None


def iter_cells_with_indices(
    streams: EncodedStreams,
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield each context's cells, which may contain duplicates, and each nibble's index into them.

    The indices are ``None`` when the cells already align one-to-one with the nibbles.
    """
    encoder = streams.speller
    windows, source_indices = factorize(byte_windows(streams.stream))
    encoded = encoder.encode(window_bytes(windows))
    source_indices = _nibble_source_indices(source_indices, streams.coded, encoded)
    yield from (
        (encoder.cells(hash_windows(windows, order), encoded), source_indices)
        for order in ORDERS
    )
    del windows

    vocab = Vocabulary(streams.stream)
    encoded, source_indices = encoder.encode(vocab.symbols), vocab.sources()
    yield encoder.cells(vocab.so_far, encoded), _nibble_source_indices(
        source_indices, streams.coded, encoded
    )
    yield encoder.cells(vocab.pair_hashes(source_indices), streams.coded), None


def _expand_to_nibbles(per_byte: np.ndarray, encoded: EncodedBytes) -> np.ndarray:
    return np.append(per_byte, gather(per_byte, encoded.later))


def _nibble_source_indices(
    byte_indices: np.ndarray, encoded: EncodedBytes, deduped: EncodedBytes
) -> np.ndarray:
    """Map each nibble of ``encoded`` to its index in ``deduped``, given the same mapping for their bytes."""
    n_bytes = len(deduped.nibbles) - len(deduped.later)
    continuation_lookup = np.zeros(2 * n_bytes, np.int32)
    continuation_lookup[2 * deduped.later + (deduped.codes >> 8)] = np.arange(
        n_bytes, len(deduped.nibbles)
    )
    continuation_indices = gather(
        continuation_lookup,
        2 * gather(byte_indices, encoded.later) + (encoded.codes >> 8),
    )
    return np.concatenate([byte_indices, continuation_indices], dtype=np.int32)
