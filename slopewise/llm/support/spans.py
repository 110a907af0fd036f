"""Vectorized word splitting and hashing that operates directly on Arrow buffers.

A ragged array is represented as a flat array plus ``bounds`` offsets: segment ``i`` contains the items from
``bounds[i]`` up to, but not including, ``bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the per-text bounds. Texts must not be null."""
    _, offsets, data = texts.buffers()
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, offset_type, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of whitespace-delimited words, and the per-text word bounds."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word after ASCII lowercasing, and the per-text word bounds."""
    data, bounds = text_bytes(texts)
    starts, ends, word_bounds = find_words(data, bounds)
    return hash_spans(lower_ascii(data), starts, ends), word_bounds


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, using the SplitMix64 constants."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunk_hashes = mix64(
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += sums(
        mix64(chunk_hashes + offsets.astype(np.uint64)),
        lengths_to_bounds(n_extra_chunks),
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` items starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros_like(hashes)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def make_range_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes ``[start, end)`` ranges of items in constant time per range."""
    powers, inverses = (
        np.full(
            len(hashes), pow(int(_HASH_MULTIPLIER), sign, 1 << 64), np.uint64
        ).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), (hashes * powers).cumsum())
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty])
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build one Arrow list per segment. Hashes are reinterpreted as signed because Spark has no unsigned integers."""
    values = pa.array(values)
    return pa.ListArray.from_arrays(
        bounds, values.view(pa.int64()) if values.type == pa.uint64() else values
    )


def as_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build one Arrow binary value per segment from its raw bytes."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine the given columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
