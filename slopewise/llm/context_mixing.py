"""Logistic context mixing (Mahoney, "Adaptive weighing of context models for lossless data compression", 2005).

Text is encoded as bits. For every bit, each of several hashed contexts predicts log odds from its counts. A gate,
based on the contexts' confidence levels, selects the weights used to sum these predictions. An adaptive probability
map then calibrates the sum against observed outcomes.

Bits are processed four at a time. A context counts whole nibbles in a bucket of 16 cells, and a cell stores the log
odds of its nibble's four bits, so one lookup serves four predictions. All odds refer to the observed bit value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slopewise.llm.support.integers import find_sorted, first_occurrence_mask, gather
from slopewise.llm.support.spans import (
    lengths_to_bounds,
    is_space,
    lower_ascii,
    text_bytes,
)
from slopewise.llm.support.tasks import portions

#: Lengths of the byte contexts. Two word contexts follow: the word prefix, and the prefix plus the previous word.
ORDERS = (2, 3, 5)
N_CONTEXTS = len(ORDERS) + 2
#: Confidence levels per word context. The gate depends on both levels and on whether a nibble is its byte's first.
N_CONFIDENCE_LEVELS = 4
N_GATES = 2 * N_CONFIDENCE_LEVELS**2
#: Log odds are quantized to multiples of 1 / STEPS_PER_NAT and clipped to +/- MOST_STEPS steps.
STEPS_PER_NAT, MOST_STEPS = 10, 127
#: Target size of a mixer mini-batch, in bytes.
BATCH_BYTES = 1 << 15
#: Maximum number of nibbles mixed per block, so that the working set fits in the CPU cache.
BLOCK_NIBBLES = 1 << 13

_BLANK, _END = 32, 10
_BASE = 0xBF58476D1CE4E5B9
_SPREAD = 0x9E3779B97F4A7C15
_CONFIDENCE_THRESHOLDS = (0.9, 3, 20)
_GATES = np.arange(N_GATES + 1, dtype=np.uint8)
#: The probability map has a row per preceding byte and a column per quantization step of the mixed log odds.
_MAP_SHAPE = (256, 2 * MOST_STEPS + 1)
_MAP_CENTERS = np.arange(256, dtype=np.uint64) * _MAP_SHAPE[1] + MOST_STEPS


class Nibbles(NamedTuple):
    """A mini-batch: each nibble's cell per context, text index, previous byte, and whether it starts its byte."""

    cells: np.ndarray
    text: np.ndarray
    previous_byte: np.ndarray
    opens_byte: np.ndarray


class EncodedBytes(NamedTuple):
    """Bytes encoded as ``nibbles``: the first nibble of every byte, followed by the continuation nibbles.

    ``later`` and ``codes`` hold the byte index and code of each continuation nibble. All second nibbles precede all
    third nibbles, whose codes are 256 or more.
    """

    nibbles: np.ndarray
    later: np.ndarray
    codes: np.ndarray


class MixerOutput(NamedTuple):
    """A block of ``nibbles`` sharing a gate, with each bit's ``inputs``, mixed ``odds`` and probability map index."""

    gate: int
    nibbles: np.ndarray
    inputs: np.ndarray
    odds: np.ndarray
    map_cells: np.ndarray


class NibbleEncoder:
    """Encodes texts as nibbles and maps them to table cells. Each context has ``2 ** table_bits`` buckets.

    Text is normalized by lowercasing A to Z, following each word with one space, and appending an end marker. The 14
    most frequent bytes take one nibble, the next 16 an escape plus one nibble, and the rest another escape plus two.
    """

    def __init__(self, byte_counts: np.ndarray, table_bits: int) -> None:
        self.table_bits = table_bits
        self.n_cells = N_CONTEXTS * 16 << table_bits
        self.rank_of = (
            np.argsort(np.argsort(-byte_counts, kind="stable"))
            .astype(np.uint8)
            .tobytes()
        )
        rank = np.arange(256, dtype=np.uint64)
        codes = np.where(rank < 30, 0xE00 + ((rank - 14) << 4), 0xF00 + rank)
        self.later_nibbles = np.append(codes >> 4 & 15, codes & 15).astype(np.uint8)
        self.salts = np.append(codes >> 8, codes >> 4) * 0x94D049BB133111EB

    def spell(self, texts: pa.Array) -> Iterator[Nibbles]:
        """Encode the texts and yield their nibbles in mini-batches."""
        stream = to_byte_stream(texts)
        bounds = _text_bounds(stream)
        for rows in portions(bounds, BATCH_BYTES):
            batch = EncodedStreams(
                self, [stream[bounds[rows.start] : bounds[rows.stop]]]
            )
            cells = [
                self.cells(hashes, batch.coded)
                for hashes in _context_hashes(batch.stream, batch.bounds)
            ]
            yield from batch.nibbles(cells, first_text=rows.start)

    def encode(self, symbols: np.ndarray) -> EncodedBytes:
        """Encode bytes as variable-length nibble sequences."""
        ranks = np.frombuffer(symbols.tobytes().translate(self.rank_of), np.uint8)
        second = np.flatnonzero(ranks >= 14).astype(np.uint32)
        escaped = gather(ranks, second)
        third = np.flatnonzero(escaped >= 30)
        indices = np.append(second, second[third])
        codes = np.append(escaped, escaped[third] + np.uint16(256))
        return EncodedBytes(
            np.append(
                ranks.clip(0, 14) + (ranks >= 30), gather(self.later_nibbles, codes)
            ),
            indices,
            codes,
        )

    def cells(self, hashes: np.ndarray, encoded: EncodedBytes) -> np.ndarray:
        """Return each nibble's cell in one context's table, given the context hash for each byte."""
        cells = np.concatenate(
            [hashes, gather(hashes, encoded.later) ^ gather(self.salts, encoded.codes)]
        )
        for start in range(0, len(cells), BATCH_BYTES):
            block = cells[start : start + BATCH_BYTES]
            block *= _SPREAD
            block >>= 64 - self.table_bits
            block <<= 4
            block += encoded.nibbles[start : start + BATCH_BYTES]
        return cells.view(np.int64)


class EncodedStreams:
    """Concatenated byte streams encoded as nibbles. Mini-batches never cross a stream boundary."""

    def __init__(self, encoder: NibbleEncoder, streams: list[np.ndarray]) -> None:
        self.speller = encoder
        self.stream = np.concatenate(streams)
        self.bounds, self.coded = _text_bounds(self.stream), encoder.encode(self.stream)
        self.batch_bounds = lengths_to_bounds(
            [size for stream in streams for size in _batch_sizes(stream)]
        )

    def nibbles(
        self, cells: list[np.ndarray], first_text: int = 0
    ) -> Iterator[Nibbles]:
        """Yield the mini-batches, given the ``cells`` of all nibbles in every context."""
        continuations = self.coded.later
        n_bytes = len(self.stream)
        second, third = np.split(
            continuations, [np.count_nonzero(self.coded.codes < 256)]
        )
        offsets = [
            self.batch_bounds,
            n_bytes + np.searchsorted(second, self.batch_bounds),
            n_bytes + len(second) + np.searchsorted(third, self.batch_bounds),
        ]
        text_indices = np.arange(len(self.bounds) - 1, dtype=np.int32) + first_text
        per_byte = text_indices.repeat(np.diff(self.bounds)), np.roll(self.stream, 1)
        for starts, stops in pairwise(np.transpose(offsets).tolist()):
            parts = list(map(slice, starts, stops))
            byte_indices = np.concatenate(
                [
                    continuations[part.start - n_bytes : part.stop - n_bytes]
                    for part in parts[1:]
                ]
            )
            text_index, previous_byte = (
                np.append(values[parts[0]], gather(values, byte_indices))
                for values in per_byte
            )
            batch_cells = np.concatenate(
                [context[part] for context in cells for part in parts]
            ).reshape(len(cells), -1)
            is_first_nibble = np.append(
                np.ones(stops[0] - starts[0], bool), np.zeros(len(byte_indices), bool)
            )
            yield Nibbles(batch_cells, text_index, previous_byte, is_first_nibble)


def to_byte_stream(texts: pa.Array) -> np.ndarray:
    """Normalize the texts into a single byte stream, as described in :class:`NibbleEncoder`."""
    data, bounds = text_bytes(texts)
    normalized = np.where(is_space(data), np.uint8(_BLANK), lower_ascii(data))
    terminated = np.insert(
        normalized, np.repeat(bounds[1:], 2), np.tile([_BLANK, _END], len(texts))
    )
    return terminated[(terminated != _BLANK) | ~np.roll(is_space(terminated), 1)]


def word_bounds(stream: np.ndarray) -> np.ndarray:
    """Return the word offsets. Each word includes its trailing space, and an end marker counts as a separate word."""
    return np.append(0, np.flatnonzero(is_space(stream)) + 1)


def byte_windows(stream: np.ndarray) -> np.ndarray:
    """Pack each byte and the preceding ``max(ORDERS)`` bytes into one integer, with earlier bytes in the lower bits."""
    padded = np.append(np.full(7, _END, np.uint8), stream)
    return (
        np.ndarray(len(stream), "<u8", padded, strides=(1,)) >> 8 * (7 - max(ORDERS))
    ).view(np.int64)


def hash_windows(windows: np.ndarray, order: int) -> np.ndarray:
    """Hash the ``order`` bytes before the last byte of each of the :func:`byte_windows`, stopping at text boundaries."""
    hashes = np.zeros(len(windows), np.uint64)
    in_text = np.ones(len(windows), bool)
    for lag in range(1, order + 1):
        lagged_bytes = window_bytes(windows, lag)
        in_text &= lagged_bytes != _END
        hashes += (
            (lagged_bytes + np.uint16(1))
            * in_text
            * np.uint64(pow(_BASE, lag, 1 << 64))
        )
    return hashes


def window_bytes(windows: np.ndarray, lag: int = 0) -> np.ndarray:
    """Extract the byte ``lag`` positions before the last from each of the :func:`byte_windows`."""
    return (windows >> 8 * (max(ORDERS) - lag)).astype(np.uint8)


def hash_words(stream: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's word-prefix hash and each word's contribution to the next word's bigram hashes."""
    lengths = np.diff(bounds)
    powers = np.full(lengths.max(), _BASE, np.uint64).cumprod()
    hashes = np.zeros(len(stream) + 1, np.uint64)
    hashes[1:] = gather(
        powers,
        np.arange(len(stream), dtype=np.int32)
        - bounds[:-1].astype(np.int32).repeat(lengths),
    )
    hashes[1:] *= stream + np.uint16(1)
    boundary_sums = hashes.cumsum(out=hashes).take(bounds)
    hashes[:-1] -= boundary_sums[:-1].repeat(lengths)
    return (
        hashes[:-1],
        np.diff(boundary_sums) * (stream[bounds[1:] - 1] != _END) * _SPREAD,
    )


def _text_bounds(stream: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(stream == _END) + 1)


def _batch_sizes(stream: np.ndarray) -> Iterator[int]:
    """Yield each mini-batch's size in bytes. Texts are split only if a batch would exceed twice the target size."""
    bounds = _text_bounds(stream)
    for rows in portions(bounds, BATCH_BYTES):
        start = bounds[rows.start]
        stop = bounds[rows.stop]
        yield from np.diff([*range(start, stop, 2 * BATCH_BYTES), stop])


def _context_hashes(stream: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each context, a polynomial hash of what precedes each byte within the same text."""
    for order in ORDERS:
        yield _hash_recent_bytes(stream, bounds, order)
    word_offsets = word_bounds(stream)
    prefix_hashes, word_hashes = hash_words(stream, word_offsets)
    yield prefix_hashes
    yield prefix_hashes + np.roll(word_hashes, 1).repeat(np.diff(word_offsets))


def _hash_recent_bytes(
    stream: np.ndarray, bounds: np.ndarray, order: int
) -> np.ndarray:
    hashes = np.zeros(len(stream), np.uint64)
    values = stream[:-1] + np.uint64(1)
    for _ in range(order):
        np.multiply(hashes[:-1] + values, _BASE, out=hashes[1:])
        hashes[bounds[:-1]] = 0
    return hashes


class ContextPredictors:
    """Per-context lookup tables of log odds for the bits of each nibble.

    With ``leave_out``, predictions are leave-one-out: a nibble's own occurrence is subtracted from the counts. The
    mixer trains on these, so it weights each context by how well it predicts unseen text.
    """

    def __init__(
        self, encoder: NibbleEncoder, counts: np.ndarray, leave_out: bool = False
    ) -> None:
        self.speller = encoder
        buckets = counts.reshape(-1, 16)
        parts = np.array_split(buckets, 1 + len(buckets) // 4096)
        odds = np.concatenate([_bit_log_odds(part, leave_out) for part in parts])
        self.odds = odds.view(np.int32).reshape(N_CONTEXTS, -1)

        # A bucket is informative only once its count is well above the noise from hash collisions.
        bucket_totals = np.maximum(buckets.sum(axis=1) - leave_out, 0).reshape(
            N_CONTEXTS, -1
        )
        signal_to_noise = bucket_totals / (
            1 + np.median(bucket_totals, axis=1, keepdims=True)
        )
        self.familiarity = _confidence_level(signal_to_noise)

    def mix(self, nibbles: Nibbles, weights: np.ndarray) -> Iterator[MixerOutput]:
        """Yield weighted sums of the context predictions, in blocks of nibbles that share a gate."""
        context_odds, confidence = self._look_up(nibbles.cells)
        gates = (
            nibbles.opens_byte.view(np.uint8) * N_CONFIDENCE_LEVELS + confidence[0]
        ) * N_CONFIDENCE_LEVELS + confidence[1]
        order = np.argsort(gates, kind="stable")
        context_odds = context_odds.take(order, axis=1, mode="wrap")

        # The multiplication replicates a nibble's 16-bit map offset for each of its four bits.
        centers = (
            _MAP_CENTERS.take(nibbles.previous_byte.take(order)) * 0x0001_0001_0001_0001
        ).view(np.uint16)
        for gate, (gate_start, gate_stop) in enumerate(
            pairwise(np.searchsorted(gates.take(order), _GATES).tolist())
        ):
            for start in range(gate_start, gate_stop, BLOCK_NIBBLES):
                stop = min(gate_stop, start + BLOCK_NIBBLES)
                inputs = context_odds[:, start:stop].view(np.int8).astype(np.float32)
                odds = _quantize_log_odds(weights[gate] @ inputs)
                yield MixerOutput(
                    gate,
                    order[start:stop],
                    inputs,
                    odds,
                    centers[4 * start : 4 * stop] + odds.view(np.uint16),
                )

    def _look_up(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells' log odds in every context and their confidence levels in the two word contexts."""
        odds = map(gather, self.odds, cells)
        confidence = map(gather, self.familiarity[-2:], cells[-2:] >> 4)
        return np.stack(list(odds)), np.stack(list(confidence))


class PrecomputedPredictors(ContextPredictors):
    """Predictors without lookup tables, for nibbles whose ``cells`` already hold :class:`SparseCounts` predictions."""

    def __init__(self, encoder: NibbleEncoder) -> None:
        self.speller = encoder

    def _look_up(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return cells[:N_CONTEXTS], cells[N_CONTEXTS:].astype(np.uint8)


class SparseCounts(NamedTuple):
    """A sparse count table: sorted non-empty ``buckets``, bitmasks of their ``nibbles``, and those cells' ``counts``.

    Most buckets are singletons, with a total count of one. These are stored separately as sorted cells in ``lone``.
    """

    buckets: np.ndarray
    nibbles: np.ndarray
    counts: np.ndarray
    lone: np.ndarray

    @classmethod
    def from_cells(cls, cells: np.ndarray, counts: np.ndarray) -> SparseCounts:
        """Build a table from sorted, distinct cells and their counts."""
        is_first = first_occurrence_mask(cells >> 4)
        is_singleton = is_first & np.roll(is_first, -1) & (counts == 1)
        multi_indices = np.flatnonzero(~is_singleton)
        multi_cells = gather(cells, multi_indices)
        starts = np.flatnonzero(is_first.take(multi_indices))
        bitmasks = np.bitwise_or.reduceat(
            np.uint16(1) << (multi_cells.astype(np.uint16) & 15), starts
        )
        return cls(
            gather(multi_cells, starts) >> 4,
            bitmasks,
            gather(counts, multi_indices),
            cells.compress(is_singleton),
        )

    def predict(
        self, cells: np.ndarray, leave_out: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log odds and confidence levels for sorted cells, as in :class:`ContextPredictors`.

        With ``leave_out``, every cell must have been counted. Singletons then count as unseen, so ``lone`` is not used.
        """
        odds = np.zeros(len(cells), np.int32)
        confidence = np.zeros(len(cells), np.uint8)
        offsets = lengths_to_bounds(np.bitwise_count(self.nibbles))
        prefix_sums = lengths_to_bounds(self.counts)
        buckets = cells >> 4
        nibbles = cells.astype(np.uint16) & 15
        matches, positions = find_sorted(self.buckets, buckets)
        for start in range(0, len(matches), 2 * BLOCK_NIBBLES):
            indices, position = (
                values[start : start + 2 * BLOCK_NIBBLES]
                for values in (matches, positions)
            )
            nibble = gather(nibbles, indices)
            offset = gather(offsets, position)
            bitmask = gather(self.nibbles, position)
            low = gather(prefix_sums, offset)
            bit_odds = np.empty((len(indices), 4), np.int8)
            total = gather(prefix_sums, offset + np.bitwise_count(bitmask)) - low
            confidence[indices] = _confidence_level(total - leave_out)
            # Each bit halves the candidate nibbles. Their counts start at prefix sum ``low`` and add up to ``total``.
            for bit in range(4):
                lower_mask = (np.uint16(1) << ((nibble >> 3 - bit | 1) << 3 - bit)) - 1
                zero_count = (
                    gather(prefix_sums, offset + np.bitwise_count(bitmask & lower_mask))
                    - low
                )
                is_one = nibble >> 3 - bit & 1
                observed_count = zero_count + is_one * (total - 2 * zero_count)
                bit_odds[:, bit] = _log_odds(
                    observed_count, total - observed_count, leave_out
                )
                low = low + is_one * zero_count
                total = observed_count
            odds[indices] = bit_odds.view(np.int32)[:, 0]
        if not leave_out:
            unmatched = np.flatnonzero(confidence == 0)
            matches, positions = find_sorted(self.lone >> 4, gather(buckets, unmatched))
            indices = gather(unmatched, matches)
            singleton_odds = _bit_log_odds(np.eye(16), leave_out).view(np.int32).ravel()
            odds[indices] = gather(
                singleton_odds,
                (gather(self.lone, positions) & 15) << 4 | gather(nibbles, indices),
            )
            confidence[indices] = _confidence_level(np.ones(1))
        return odds, confidence


class Mixer:
    """Learns the gated weights and the probability map online, predicting each mini-batch before training on it.

    The weights are updated with online Newton steps (Hazan, Agarwal and Kale, 2007). A mixer's accumulated curvature
    measures its confidence, so mixers from different tasks can be merged by summing their :meth:`summary` arrays.
    """

    SUMMARY_SIZE = (
        N_GATES * N_CONTEXTS * (N_CONTEXTS + 1) + _MAP_SHAPE[0] * _MAP_SHAPE[1]
    )

    def __init__(self) -> None:
        self.weights = np.full((N_GATES, N_CONTEXTS), 1 / N_CONTEXTS, np.float32)
        self.curvature = np.tile(50 * np.eye(N_CONTEXTS), (N_GATES, 1, 1))
        self.outcomes = np.zeros(_MAP_SHAPE).ravel()

    def learn(self, predictors: ContextPredictors, nibbles: Nibbles) -> None:
        """Take one Newton step. The gradient uses every bit; a strided sample suffices to estimate the curvature."""
        gradients = np.zeros((N_GATES, N_CONTEXTS))
        for gate, _, inputs, odds, map_cells in predictors.mix(nibbles, self.weights):
            np.add.at(self.outcomes, map_cells, 1.0)
            errors = 1 / (1 + np.exp(odds * np.float32(1 / STEPS_PER_NAT)))
            gradients[gate] += inputs @ errors
            stride = len(errors) // 256 | 1
            sample = inputs[:, ::stride] / STEPS_PER_NAT
            errors = errors[::stride]
            self.curvature[gate] += (
                stride * (sample * (errors * np.maximum(errors, 1 - errors))) @ sample.T
            )
        self.weights += np.linalg.solve(
            self.curvature, gradients[:, :, None] / STEPS_PER_NAT
        )[:, :, 0]

    def summary(self) -> np.ndarray:
        """Return the learned state as a flat array that can be summed across mixers."""
        scaled_weights = self.curvature @ self.weights[:, :, None]
        return np.append(
            np.concatenate([self.curvature, scaled_weights], axis=2), self.outcomes
        )


class ContextModel:
    """The trained model. Its parameters are frozen, so identical texts get identical scores on any executor."""

    def __init__(self, predictors: ContextPredictors, summary: np.ndarray) -> None:
        self.predictors = predictors
        systems, outcomes = np.split(
            summary + Mixer().summary(), [N_GATES * N_CONTEXTS * (N_CONTEXTS + 1)]
        )
        systems = systems.reshape(N_GATES, N_CONTEXTS, -1)
        outcomes = outcomes.reshape(_MAP_SHAPE)
        # Round the weights to ten fractional bits so that mixing is exact in float32 and reproducible across machines.
        merged_weights = np.linalg.solve(systems[:, :, :-1], systems[:, :, -1:])[
            :, :, 0
        ]
        self.weights = np.float32(np.rint(1024 * merged_weights) / 1024)

        # Log odds of x for the observed bit imply -x for its complement. With little data, the prior keeps the map
        # close to the uncalibrated odds.
        smoothed = outcomes + 50 / (
            1 + np.exp(-np.arange(-MOST_STEPS, MOST_STEPS + 1) / STEPS_PER_NAT)
        )
        self.costs = -np.log2(smoothed / (smoothed + smoothed[:, ::-1])).ravel()

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalized length in bytes."""
        return self.measure_spelled(self.predictors.speller.spell(texts), len(texts))

    def measure_spelled(
        self, batches: Iterable[Nibbles], n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`measure`, for texts that are already encoded as nibbles."""
        bits = np.zeros(n_texts)
        n_bytes = np.zeros(n_texts, np.int64)
        for nibbles in batches:
            blocks = [
                (mixed.nibbles, mixed.map_cells)
                for mixed in self.predictors.mix(nibbles, self.weights)
            ]
            order, map_cells = map(np.concatenate, zip(*blocks, strict=True))
            costs = gather(self.costs, map_cells).reshape(-1, 4) @ np.ones(4)
            bits += np.bincount(gather(nibbles.text, order), costs, n_texts)
            n_bytes += np.diff(
                np.searchsorted(
                    nibbles.text[nibbles.opens_byte], np.arange(n_texts + 1)
                )
            )
        return bits, n_bytes


def _bit_log_odds(buckets: np.ndarray, leave_out: bool) -> np.ndarray:
    """Return quantized log odds for each bucket, nibble and bit, conditioned on the nibble's preceding bits."""
    odds = np.empty((len(buckets), 16, 4), np.int8)
    for bit in range(4):
        group_size = 8 >> bit
        bit_counts = (buckets.reshape(-1, group_size) @ np.ones(group_size)).reshape(
            -1, 2
        )
        odds[:, :, bit] = np.repeat(
            _log_odds(bit_counts, bit_counts[:, ::-1], leave_out), group_size
        ).reshape(-1, 16)
    return odds


def _log_odds(count: np.ndarray, other_count: np.ndarray, leave_out: int) -> np.ndarray:
    return _quantize_log_odds(
        STEPS_PER_NAT
        * np.log((np.maximum(count - leave_out, 0) + 0.4) / (other_count + 0.4))
    )


def _quantize_log_odds(steps: np.ndarray) -> np.ndarray:
    return (
        np.rint(steps)
        .astype(np.int16)
        .clip(np.int16(-MOST_STEPS), np.int16(MOST_STEPS))
    )


def _confidence_level(counts: np.ndarray) -> np.ndarray:
    return sum(
        (counts > threshold).view(np.uint8) for threshold in _CONFIDENCE_THRESHOLDS
    )
