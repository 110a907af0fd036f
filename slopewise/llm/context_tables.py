"""Sharded context tables that scale with the training text and need not fit on a single machine.

Only non-empty cells are stored. They are range-partitioned into shards by bucket and written once. Texts are grouped
into chunks. A chunk sends each distinct cell to the shard that owns it, which responds with the log odds. A frequent
context is therefore shuffled only once per chunk, and chunks and shards grow in number rather than in size.

Even when packed, the requests and responses for a text are several times its size. They are therefore shuffled in
sequential rounds (waves), each of which finishes and is cleaned up from disk before the next one starts.

Unpacked, they are about fifty times its size. A task therefore processes one context of one chunk at a time, and
sorts cells in place. Repeated contexts within a chunk are computed only once: see ``context_cells``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.context_cells import iter_cells_with_indices, iter_cells_with_counts
from slopewise.llm.context_mixing import (
    N_CONTEXTS,
    ORDERS,
    Nibbles,
    SparseCounts,
    NibbleEncoder,
    EncodedStreams,
    to_byte_stream,
)
from slopewise.llm.support.integers import (
    count_values,
    distinct_places,
    gather,
    concatenate_streaming,
    pack_integers,
    pack_sorted,
    packed_length,
    unpack_integers,
    unpack_sorted,
)
from slopewise.llm.support.spans import lengths_to_bounds
from slopewise.llm.support.tasks import rebatch_by_text_size
from slopewise.storage.folders import bucketed_table

#: Each context has over 2 ** SPARE_BITS buckets per training byte, so collisions are rare. Empty ones use no storage.
SPARE_BITS = 8
#: Target chunk size, in bytes of text.
CHUNK_BYTES = 1 << 21
#: Maximum number of training chunks per shard.
CHUNKS_PER_SHARD = 4
#: Maximum number of waves for counting cells and for looking them up.
COUNTING_WAVES, LOOKUP_WAVES = 3, 8
#: Target number of chunks per wave, which limits the number of waves for a small corpus.
CHUNKS_PER_WAVE = 8

_STREAM_BITS = 31
_CHUNK_KEY_SCHEMA = "stream int, chunk long"
_SHARD_SCHEMA = "shard long, buckets binary, nibbles binary, counts binary, lone binary"


class ShardLayout(NamedTuple):
    """Range partitioning of an encoder's cells into ``2 ** shard_bits`` shards."""

    speller: NibbleEncoder
    shard_bits: int

    @classmethod
    def for_text(
        cls,
        encoder: NibbleEncoder,
        n_bytes: int,
        n_cores: int,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> ShardLayout:
        """Create a layout with enough shards for ``n_bytes`` of training text, and at least one per core."""
        n_shards = max(n_cores, n_bytes // (CHUNKS_PER_SHARD * chunk_bytes) + 1)
        return cls(encoder, min((n_shards - 1).bit_length(), encoder.table_bits))

    @property
    def n_shards(self) -> int:
        """The number of shards."""
        return 1 << self.shard_bits

    @property
    def cell_bits(self) -> int:
        """The bit width of a shard-local cell index. Each shard has ``2 ** cell_bits`` cells per context."""
        return self.speller.table_bits + 4 - self.shard_bits

    def deal(self, cells: np.ndarray) -> np.ndarray:
        """Return the offsets that partition a context's sorted cells by shard."""
        return np.searchsorted(cells, np.arange(self.n_shards + 1) << self.cell_bits)

    def turn_into_keys(self, cells: np.ndarray, context: int) -> None:
        """Convert cells in place to shard-local keys, which sort by context and then by cell."""
        cells &= (1 << self.cell_bits) - 1
        cells |= context << self.cell_bits

    def first_cell(self, shard: int) -> int:
        """Return the index of the shard's first cell in each context's table."""
        return shard << self.cell_bits


def table_bits_for(n_bytes: int) -> int:
    """Return log2 of the number of buckets per context for ``n_bytes`` of training text."""
    return n_bytes.bit_length() + SPARE_BITS


def build_chunks(rows: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Serialize each partition into a ``stream`` of chunks. The result must be materialized to keep chunk ids stable.

    The ``chunk`` id is unique and sorts by position within the stream, then by stream.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_iter = rebatch_by_text_size(batches)
        partition_id = TaskContext.get().partitionId()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for chunk_index, batch in enumerate(batch_iter):
            sink, size = pa.BufferOutputStream(), 0
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                while batch is not None:
                    writer.write_batch(batch)
                    size += batch.nbytes
                    batch = next(batch_iter, None) if size < chunk_bytes else None
            chunk_key = {
                "stream": np.int32(partition_id),
                "chunk": chunk_index << _STREAM_BITS | partition_id,
            }
            yield pa.RecordBatch.from_pylist(
                [{**chunk_key, "size": size, "rows": sink.getvalue().to_pybytes()}]
            )

    return rows.mapInArrow(
        serialize_partition, f"{_CHUNK_KEY_SCHEMA}, size long, rows binary"
    )


def split_into_rounds(
    chunks: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> list[DataFrame]:
    """Split materialized chunks into waves of roughly equal size, preserving the order within each stream."""
    n_bytes = chunks.agg(F.sum("size")).first()[0] or 0
    n_waves = min(LOOKUP_WAVES, 1 + n_bytes // (CHUNKS_PER_WAVE * chunk_bytes))
    quantiles = [wave / n_waves for wave in range(1, n_waves)]
    split_points = (
        chunks.agg(F.percentile("chunk", quantiles, F.col("size"))).first()[0]
        if quantiles
        else []
    )
    bounds = [-1, *sorted(set(split_points)), math.inf]
    return [
        chunks.where((F.col("chunk") > low) & (F.col("chunk") <= high))
        for low, high in pairwise(bounds)
    ]


@contextmanager
def counted_tables(
    chunks: DataFrame, layout: ShardLayout, n_waves: int
) -> Iterator[DataFrame]:
    """Yield a temporary table of cell counts with one row per ``shard``. Each wave counts a range of shards."""
    n_waves = min(n_waves, COUNTING_WAVES, layout.n_shards)
    bounds = [layout.n_shards * wave // n_waves for wave in range(n_waves + 1)]
    wave_dfs = (
        _count_shards(chunks, layout, range(start, stop))
        for start, stop in pairwise(bounds)
    )
    with bucketed_table(
        chunks.sparkSession, wave_dfs, "shard", layout.n_shards
    ) as tables:
        yield tables


def look_up(
    chunks: DataFrame, tables: DataFrame, layout: ShardLayout, leave_out: bool = False
) -> DataFrame:
    """Return cell predictions with one row per chunk and shard. For ``leave_out``, see ``ContextPredictors``."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            requests = _build_lookup_requests(chunk["rows"][0], layout)
            chunk_key = chunk.select(["stream", "chunk"]).take(
                np.zeros(len(requests), np.intp)
            )
            yield chunk_key.append_column("shard", requests["shard"]).append_column(
                "keys", requests["keys"]
            )

    def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        odds, confidence = [], []
        if len(requests):
            cells, request_indices = _merge_keys(requests["keys"])
            all_odds, all_confidence = _deserialize_shard(shard).predict(
                cells, leave_out
            )
            for indices in request_indices:
                odds.append(pack_integers(gather(all_odds.view(np.uint32), indices)))
                confidence.append(pack_integers(gather(all_confidence, indices)))
        return (
            requests.drop_columns("keys")
            .append_column("odds", pa.array(odds, pa.binary()))
            .append_column("familiarity", pa.array(confidence, pa.binary()))
        )

    requests_df = chunks.mapInArrow(
        build_requests, f"{_CHUNK_KEY_SCHEMA}, shard long, keys binary"
    )
    shards_df = (
        tables.withColumn("lone", F.lit(pack_sorted(np.empty(0, np.int64))))
        if leave_out
        else tables
    )
    by_shard = requests_df.groupBy("shard").cogroup(shards_df.groupBy("shard"))
    return by_shard.applyInArrow(
        serve_requests,
        f"{_CHUNK_KEY_SCHEMA}, shard long, odds binary, familiarity binary",
    )


def unpack_chunk(
    rows: pa.Scalar, responses: pa.Table, layout: ShardLayout
) -> tuple[Iterator[Nibbles], int]:
    """Return a chunk's mini-batches and its number of texts.

    The mini-batches hold the lookup ``responses`` in the format that ``PrecomputedPredictors`` expects.
    """
    streams, responses = _encode_chunk(rows, layout.speller), responses.sort_by("shard")
    bounds, index_chains = [], []
    for cells, source_indices in iter_cells_with_indices(streams):
        cells, inverse = distinct_places(cells, overwrite=True)
        bounds.append(layout.deal(cells))
        index_chains.append(
            [inverse] if source_indices is None else [inverse, source_indices]
        )
        del cells, inverse, source_indices

    # Responses are ordered by shard, then by context.
    offsets = lengths_to_bounds(np.diff(bounds).T.ravel())

    def unpack_by_context(column: str, dtype: type) -> list[np.ndarray]:
        values = concatenate_streaming(
            (unpack_integers(blob.as_buffer(), dtype) for blob in responses[column]),
            offsets[-1],
            dtype,
        )
        parts = np.split(values, offsets[1:-1])
        return [
            np.concatenate(parts[context::N_CONTEXTS]) for context in range(N_CONTEXTS)
        ]

    odds = unpack_by_context("odds", np.int32)
    confidence = unpack_by_context("familiarity", np.uint8)
    per_nibble = [
        reduce(gather, index_chains[context], confidence[context])
        for context in range(len(ORDERS), N_CONTEXTS)
    ]
    while index_chains:
        per_nibble.insert(0, reduce(gather, index_chains.pop(), odds.pop()))
    return streams.nibbles(per_nibble), len(streams.bounds) - 1


def _count_shards(chunks: DataFrame, layout: ShardLayout, shards: range) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_chunk(rows, layout, shards)
            for batch in batches
            for rows in batch["rows"]
        )

    def aggregate_shard(partials: pa.Table) -> pa.Table:
        return _serialize_shard(
            SparseCounts.from_cells(*_merge_counts(partials))
        ).add_column(0, "shard", partials["shard"][:1])

    partial_counts_df = chunks.mapInArrow(
        count_partition, "shard long, keys binary, counts binary"
    )
    return partial_counts_df.groupBy("shard").applyInArrow(
        aggregate_shard, _SHARD_SCHEMA
    )


def _count_chunk(rows: pa.Scalar, layout: ShardLayout, shards: range) -> pa.RecordBatch:
    """Count a chunk's cells in the given shards, returning packed ``keys`` and ``counts`` per ``shard``."""
    start = layout.first_cell(shards.start)
    stop = layout.first_cell(shards.stop)

    def count_cells(
        cells: np.ndarray, weights: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(shards) < layout.n_shards:
            in_range = np.flatnonzero((start <= cells) & (cells < stop))
            cells = cells[in_range]
            weights = None if weights is None else weights[in_range]
        return count_values(cells, weights)

    keys, counts = zip(
        *starmap(
            count_cells, iter_cells_with_counts(_encode_chunk(rows, layout.speller))
        ),
        strict=True,
    )
    bounds = _convert_to_shard_keys(keys, layout)
    shard_ids, packed_keys = _pack_by_shard(keys, bounds, pack_sorted)
    _, packed_counts = _pack_by_shard(counts, bounds, pack_integers)
    return pa.record_batch(
        {"shard": shard_ids, "keys": packed_keys, "counts": packed_counts}
    )


def _build_lookup_requests(rows: pa.Scalar, layout: ShardLayout) -> pa.RecordBatch:
    """Return the packed ``keys`` of a chunk's distinct cells, grouped by ``shard``."""
    keys = [
        count_values(cells)[0]
        for cells, _ in iter_cells_with_counts(_encode_chunk(rows, layout.speller))
    ]
    shard_ids, packed_keys = _pack_by_shard(
        keys, _convert_to_shard_keys(keys, layout), pack_sorted
    )
    return pa.record_batch({"shard": shard_ids, "keys": packed_keys})


def _convert_to_shard_keys(
    cells_by_context: Sequence[np.ndarray], layout: ShardLayout
) -> list[np.ndarray]:
    """Convert each context's sorted cells to shard-local keys in place, and return its shard offsets."""
    bounds = [layout.deal(cells) for cells in cells_by_context]
    for context, cells in enumerate(cells_by_context):
        layout.turn_into_keys(cells, context)
    return bounds


def _pack_by_shard(
    values: Sequence[np.ndarray],
    bounds: Sequence[np.ndarray],
    pack: Callable[[np.ndarray], bytes],
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids of the non-empty shards and each shard's packed values from all contexts."""
    shard_ids = np.flatnonzero(np.diff(bounds).any(axis=0))
    contexts = list(zip(values, bounds, strict=True))
    parts = (
        [array[offsets[shard] : offsets[shard + 1]] for array, offsets in contexts]
        for shard in shard_ids
    )
    return shard_ids, pa.array(
        [pack(np.concatenate(part)) for part in parts], pa.binary()
    )


def _merge_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's per-chunk counts, returning the distinct keys and their totals."""
    keys, indices_by_chunk = _merge_keys(partials["keys"])
    totals = np.zeros(len(keys), np.int64)
    for indices, counts in zip(indices_by_chunk, partials["counts"], strict=True):
        np.add.at(totals, indices, unpack_integers(counts.as_buffer()))
    return keys, totals


def _merge_keys(packed: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Deduplicate keys across packed lists, returning the distinct keys and each list's indices into them."""
    bounds = lengths_to_bounds([packed_length(blob.as_buffer()) for blob in packed])
    keys = concatenate_streaming(
        (unpack_sorted(blob.as_buffer()) for blob in packed), bounds[-1]
    )
    distinct_keys, inverse = distinct_places(keys, overwrite=True)
    return distinct_keys.copy(), np.split(inverse, bounds[1:-1])


def _serialize_shard(table: SparseCounts) -> pa.Table:
    """Serialize a shard's counts into a single row."""
    packers = pack_sorted, pack_integers, pack_integers, pack_sorted
    return pa.table(
        [[pack(values)] for pack, values in zip(packers, table, strict=True)],
        SparseCounts._fields,
    )


def _deserialize_shard(shard: pa.Table) -> SparseCounts:
    """Deserialize a shard's counts from its row. An empty shard has no row."""
    if not len(shard):
        return SparseCounts.from_cells(np.empty(0, np.int64), np.empty(0, np.int64))
    buckets, nibbles, counts, singletons = (
        shard[name][0].as_buffer() for name in SparseCounts._fields
    )
    return SparseCounts(
        unpack_sorted(buckets),
        unpack_integers(nibbles, np.uint16),
        unpack_integers(counts),
        unpack_sorted(singletons),
    )


def _encode_chunk(rows: pa.Scalar, encoder: NibbleEncoder) -> EncodedStreams:
    return EncodedStreams(
        encoder,
        [to_byte_stream(batch["text"]) for batch in pa.ipc.open_stream(rows.as_py())],
    )
