"""Utilities for large non-negative integer arrays: compression for shuffles, lookups and deduplication."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Header fields: the number of values and the number of bytes stored per value.
_HEADER_FORMAT = "<IB"
#: Large arrays are processed in blocks of this many values to avoid full-size temporary arrays.
_BLOCK_SIZE = 1 << 15
#: Sorted values are looked up in chunks of this size, searching only the table range that can contain each chunk.
_SEARCH_CHUNK_SIZE = 1 << 9
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def pack_integers(values: np.ndarray) -> bytes:
    """Compress the values as byte planes, least significant first, omitting unused high bytes."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    remaining = values.astype(_unsigned_type(width))
    planes = np.empty((width, len(values)), np.uint8)
    for plane in planes:
        plane[:] = remaining
        remaining >>= 8
    return struct.pack(_HEADER_FORMAT, len(values), width) + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def unpack_integers(packed: bytes, data_type: type = np.int64) -> np.ndarray:
    """Decode the output of :func:`pack_integers`."""
    length, width = struct.unpack_from(_HEADER_FORMAT, packed)
    data = pa.decompress(
        memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :],
        length * width,
        "zstd",
        asbytes=True,
    )
    highest_plane, *lower_planes = np.frombuffer(data, np.uint8).reshape(width, length)[
        ::-1
    ]
    values = highest_plane.astype(_unsigned_type(width))
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values.astype(data_type, copy=False)


def packed_length(packed: bytes) -> int:
    """Return the number of values in a packed buffer."""
    return struct.unpack_from(_HEADER_FORMAT, packed)[0]


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode and pack values that are sorted in ascending order."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    return pack_integers(deltas)


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_sorted`."""
    deltas = unpack_integers(packed)
    return np.cumsum(deltas, out=deltas)


def concatenate_streaming(
    chunks: Iterable[np.ndarray], max_length: int, data_type: type = np.int64
) -> np.ndarray:
    """Concatenate chunks totaling at most ``max_length`` values, holding only one chunk in memory at a time."""
    values, end = np.empty(max_length, data_type), 0
    for chunk in chunks:
        values[end : end + len(chunk)] = chunk
        end += len(chunk)
    return values[:end]


def first_occurrence_mask(sorted_values: np.ndarray, previous: int = -1) -> np.ndarray:
    """Return a mask of the sorted values that differ from their predecessor."""
    return np.concatenate(
        [sorted_values[:1] != previous, sorted_values[1:] != sorted_values[:-1]]
    )


def gather(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``table[places]`` as a read-only array.

    Arrow's unchecked ``take`` accepts narrow index types and keeps more memory reads in flight.
    """
    return pc.take(pa.array(table), pa.array(places), boundscheck=False).to_numpy()


def find_sorted(
    table: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``table`` and their positions in it. Both must be sorted."""
    if not len(table):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    bounds = [
        *table[:-1].searchsorted(queries[::_SEARCH_CHUNK_SIZE]).tolist(),
        len(table) - 1,
    ]
    chunks = zip(
        range(0, len(queries), _SEARCH_CHUNK_SIZE), pairwise(bounds), strict=True
    )
    results = (
        low + table[low:high].searchsorted(queries[start : start + _SEARCH_CHUNK_SIZE])
        for start, (low, high) in chunks
    )
    positions = concatenate_streaming(results, len(queries))
    found = np.flatnonzero(gather(table, positions) == queries)
    return found, gather(positions, found)


def count_values(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts, optionally weighted. Overwrites ``values``."""
    if weights is not None and len(values):
        distinct, inverse = distinct_places(values, overwrite=True)
        return distinct.copy(), np.bincount(inverse, weights).astype(np.uint32)
    values.sort()
    bounds = np.flatnonzero(np.append(first_occurrence_mask(values), True))
    return values[bounds[:-1]], np.diff(bounds.astype(np.uint32))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a non-empty 64-bit integer array, in arbitrary order, and the inverse indices.

    Each value is written to a hash table slot, and frequent values usually win collisions. Only the evicted values
    need to be sorted.
    """
    slot_bits = max(1, len(values).bit_length() - 2)
    blocks = [
        slice(start, start + _BLOCK_SIZE)
        for start in range(0, len(values), _BLOCK_SIZE)
    ]
    hash_table = np.full(1 << slot_bits, -1)
    inverse = np.empty(len(values), np.int32)
    for block in blocks:
        slots = (
            values[block].view(np.uint64) * _HASH_MULTIPLIER >> 64 - slot_bits
        ).view(np.int64)
        hash_table[slots], inverse[block] = values[block], slots
    evicted = np.flatnonzero(gather(hash_table, inverse) != values)
    occupied = hash_table >= 0
    distinct, inverse[:] = hash_table.compress(occupied), gather(
        occupied.cumsum(dtype=np.int32) - 1, inverse
    )
    if len(evicted):
        evicted_distinct, evicted_inverse = distinct_places(
            values[evicted], overwrite=True
        )
        distinct, inverse[evicted] = (
            np.append(distinct, evicted_distinct),
            len(distinct) + evicted_inverse,
        )
    return distinct, inverse


def distinct_places(
    values: np.ndarray, overwrite: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(values, return_inverse=True)`` for a non-empty 64-bit integer array.

    Sorting values with their indices packed into the low bits is several times faster than an argsort. The high
    bits shifted out by the packing are sorted in a second pass. If ``overwrite`` is set, the input is modified.
    """
    index_bits = len(values).bit_length()
    value_bits = 64 - index_bits
    index_mask = (1 << index_bits) - 1
    blocks = [
        slice(start, min(start + _BLOCK_SIZE, len(values)))
        for start in range(0, len(values), _BLOCK_SIZE)
    ]
    if max_high := int(values.max()) >> value_bits:
        high = concatenate_streaming(
            (values[block] >> value_bits for block in blocks),
            len(values),
            np.min_scalar_type(max_high),
        )
    tagged = (values if overwrite else values.copy()).view(np.uint64)
    for block in blocks:
        tagged[block] <<= index_bits
        tagged[block] |= np.arange(block.start, block.stop, dtype=np.uint64)
    tagged.sort()
    if max_high:
        high = concatenate_streaming(
            (high[tagged[block] & index_mask] for block in blocks),
            len(values),
            high.dtype,
        )
        sort_order = np.argsort(high, kind="stable")
        tagged[:], high = tagged.take(sort_order), high.take(sort_order)

    distinct = tagged.view(np.int64)
    inverse = np.empty(len(values), np.int32)
    n_distinct = 0
    previous = -1
    for block in blocks:
        sorted_values = (tagged[block] >> index_bits).view(np.int64)
        if max_high:
            sorted_values |= high[block].astype(np.int64) << value_bits
        is_new = first_occurrence_mask(sorted_values, previous)
        inverse[(tagged[block] & index_mask).view(np.int64)] = is_new.cumsum(
            dtype=np.int32
        ) + (n_distinct - 1)
        new_values = sorted_values.compress(is_new)
        previous = sorted_values[-1]
        distinct[n_distinct : n_distinct + len(new_values)] = new_values
        n_distinct += len(new_values)
    return distinct[:n_distinct], inverse


def _unsigned_type(n_bytes: int) -> np.dtype:
    return np.min_scalar_type((1 << 8 * n_bytes) - 1)
