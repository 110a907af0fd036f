"""Score documents with a context-mixing language model trained on the corpus (see ``context_mixing``).

Every part of the model uses the full training text. Context counts are summed exactly across tasks, in tables that
scale with the text size (see ``context_tables``). Mixers are then trained online, in parallel, on streams of shuffled
documents, and the per-stream mixers are merged.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from slopewise.llm.context_mixing import (
    N_CONTEXTS,
    PrecomputedPredictors,
    ContextModel,
    Mixer,
    Nibbles,
    ContextPredictors,
    NibbleEncoder,
    to_byte_stream,
)
from slopewise.llm.context_tables import (
    CHUNK_BYTES,
    ShardLayout,
    build_chunks,
    counted_tables,
    split_into_rounds,
    look_up,
    table_bits_for,
    unpack_chunk,
)
from slopewise.llm.corpus import doc_id, record, sanitized_text
from slopewise.llm.support.spans import as_structs
from slopewise.llm.support.tasks import broadcast, apply_text_udf, rebatch_by_text_size
from slopewise.llm.support.totals import sum_over_partitions
from slopewise.llm.word_counts import unigram_scores
from slopewise.plans.execution import create_small_df, union_all
from slopewise.storage.folders import Materializer, scratch_tables

#: Approximate number of training bytes per mixer.
STREAM_BYTES = 1 << 24

_SCORES_SCHEMA = "struct<score: double, bits_per_byte: double>"
_MIXER_SCHEMA = "stream int, mixer binary"


def score_with_language_model(
    docs: DataFrame, train_docs: DataFrame, table_bits: int | None = None
) -> DataFrame:
    """Train a language model on ``train_docs`` and score every row of ``docs``.

    ``score`` is the log10 probability of the whole text, encoded as lowercase words plus an end-of-text marker, and
    ``bits_per_byte`` is the corresponding cross-entropy. The output also includes ``doc_id`` and the unigram baseline
    from ``word_counts.unigram_scores``.

    A null or empty text is just the end-of-text marker. Every row is trained on or scored separately, whether its id
    is unique, duplicated or null, and identical texts get the same score. Other columns are ignored. Empty ``docs``
    returns no rows, and with empty ``train_docs`` every input bit costs one bit.

    By default, the context tables are sized from ``train_docs`` and stay distributed. Set ``table_bits`` to use the
    compact in-memory model from :func:`train_context_model` instead.
    """
    with scratch_tables(docs.sparkSession) as materialize_temp:
        if table_bits is None:
            # Materialize here, because two Python steps in one task double the workers that an executor keeps alive.
            docs, model_scores = materialize_temp(
                _score_distributed(docs, train_docs, materialize_temp)
            ), F.col("mixed")
        else:
            model = broadcast(
                docs.sparkSession, train_context_model(train_docs, table_bits)
            )
            model_scores = apply_text_udf(
                lambda texts: _bits_to_scores(*model.value.measure(texts)),
                _SCORES_SCHEMA,
            ).alias("mixed")
        return (
            unigram_scores(docs, train_docs, doc_id(), model_scores)
            .select("*", "mixed.*")
            .drop("mixed")
        )


def train_context_model(
    train_docs: DataFrame, table_bits: int, stream_bytes: int = STREAM_BYTES
) -> ContextModel:
    """Count bytes and contexts, then train the mixer. The result does not depend on the input partitioning.

    The model is held in memory, with ``2 ** table_bits`` 64-byte buckets per context, regardless of hash collisions.
    """
    texts = train_docs.select(sanitized_text())
    byte_counts = sum_over_partitions(texts, _count_bytes, 256)
    encoder = NibbleEncoder(byte_counts, table_bits)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Nibbles]:
        return (
            nibbles
            for batch in rebatch_by_text_size(batches)
            for nibbles in encoder.spell(batch["text"])
        )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(encoder.n_cells, np.uint32)
        for nibbles in encode_batches(batches):
            for table, cells in zip(
                counts.reshape(N_CONTEXTS, -1), nibbles.cells, strict=True
            ):
                np.add.at(table, cells.astype(np.intp), np.uint32(1))
        return counts

    counts = sum_over_partitions(texts, count_contexts, encoder.n_cells)
    leave_out_predictors = broadcast(
        train_docs.sparkSession, ContextPredictors(encoder, counts, leave_out=True)
    )

    def train_mixer(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        mixer = Mixer()
        for nibbles in encode_batches(batches):
            mixer.learn(leave_out_predictors.value, nibbles)
        return mixer.summary()

    summary = sum_over_partitions(
        _partition_into_streams(train_docs, byte_counts, stream_bytes),
        train_mixer,
        Mixer.SUMMARY_SIZE,
    )
    leave_out_predictors.destroy()
    return ContextModel(ContextPredictors(encoder, counts), summary)


def _score_distributed(
    docs: DataFrame,
    train_docs: DataFrame,
    materialize_temp: Materializer,
    stream_bytes: int = STREAM_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``mixed`` scores for each row of ``docs``, using distributed context tables."""
    byte_counts = sum_over_partitions(
        train_docs.select(sanitized_text()), _count_bytes, 256
    )
    spark = docs.sparkSession
    n_bytes = int(byte_counts.sum())
    encoder = NibbleEncoder(byte_counts, table_bits_for(n_bytes))
    layout = ShardLayout.for_text(
        encoder, n_bytes, spark.sparkContext.defaultParallelism, chunk_bytes
    )

    with ExitStack() as stack:
        with scratch_tables(spark) as materialize_for_training:
            train_chunks = materialize_for_training(
                build_chunks(
                    _partition_into_streams(train_docs, byte_counts, stream_bytes),
                    chunk_bytes,
                )
            )
            rounds = split_into_rounds(train_chunks, chunk_bytes)
            tables = stack.enter_context(
                counted_tables(train_chunks, layout, len(rounds))
            )
            summary = _train_mixers(
                rounds,
                _n_streams(n_bytes, stream_bytes),
                tables,
                layout,
                materialize_for_training,
            )
        chunks = materialize_temp(
            build_chunks(docs.select(doc_id(), sanitized_text()), chunk_bytes)
        )
        costs = [
            materialize_temp(_score_chunks(round_chunks, tables, layout, summary))
            for round_chunks in split_into_rounds(chunks, chunk_bytes)
        ]

    def with_scores(chunk: pa.Table, cost: pa.Table) -> pa.Table:
        scores = _bits_to_scores(
            *(cost[name][0].values.to_numpy() for name in ("bits", "n_bytes"))
        )
        return (
            pa.ipc.open_stream(chunk["rows"][0].as_py())
            .read_all()
            .append_column("mixed", scores)
        )

    by_chunk = chunks.groupBy("chunk").cogroup(union_all(costs).groupBy("chunk"))
    return by_chunk.applyInArrow(
        with_scores, f"doc_id long, text string, mixed {_SCORES_SCHEMA}"
    )


def _train_mixers(
    rounds: list[DataFrame],
    n_streams: int,
    tables: DataFrame,
    layout: ShardLayout,
    materialize_temp: Materializer,
) -> np.ndarray:
    """Train one mixer per stream and return their merged summary. Each round resumes from the previous round's state."""

    def train_stream(stream: pa.Table, lookup_results: pa.Table) -> pa.Table:
        mixer = Mixer()
        for state in stream["mixer"].drop_null():
            mixer = _restore_mixer(state)
        chunks = stream.filter(stream["chunk"].is_valid()).sort_by("chunk")
        for chunk_id, rows in zip(chunks["chunk"], chunks["rows"], strict=True):
            _train_on_chunk(
                mixer,
                rows,
                lookup_results.filter(pc.equal(lookup_results["chunk"], chunk_id)),
                layout,
            )
        return pa.table(
            {"stream": stream["stream"][:1], "mixer": [pickle.dumps(vars(mixer))]}
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            _restore_mixer(state).summary()
            for batch in batches
            for state in batch["mixer"]
        )

    def group_by_stream(df: DataFrame) -> GroupedData:
        # A round waits for its slowest task, so give each stream its own partition.
        return df.repartitionById(n_streams, "stream").groupBy("stream")

    mixers = create_small_df(tables.sparkSession, [], _MIXER_SCHEMA)
    for round_chunks in rounds:
        lookups_by_stream = group_by_stream(
            look_up(round_chunks, tables, layout, leave_out=True)
        )
        mixers = materialize_temp(
            group_by_stream(union_all([round_chunks, mixers]))
            .cogroup(lookups_by_stream)
            .applyInArrow(train_stream, _MIXER_SCHEMA)
        )
    return sum_over_partitions(mixers, merge_summaries, Mixer.SUMMARY_SIZE)


def _train_on_chunk(
    mixer: Mixer, rows: pa.Scalar, lookup_results: pa.Table, layout: ShardLayout
) -> None:
    nibble_batches, _ = unpack_chunk(rows, lookup_results, layout)
    for nibbles in nibble_batches:
        mixer.learn(PrecomputedPredictors(layout.speller), nibbles)


def _restore_mixer(state: pa.Scalar) -> Mixer:
    mixer = Mixer()
    # Copy into fresh arrays, because ``np.add.at`` is many times slower on unpickled arrays.
    for name, values in pickle.loads(state.as_py()).items():
        getattr(mixer, name)[:] = values
    return mixer


def _score_chunks(
    chunks: DataFrame, tables: DataFrame, layout: ShardLayout, summary: np.ndarray
) -> DataFrame:
    """Return one row per ``chunk`` with the ``bits`` and ``n_bytes`` of each of its texts."""

    def score_chunk(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        model = ContextModel(PrecomputedPredictors(layout.speller), summary)
        bits, n_bytes = model.measure_spelled(
            *unpack_chunk(chunk["rows"][0], lookup_results, layout)
        )
        return pa.table({"chunk": chunk["chunk"], "bits": [bits], "n_bytes": [n_bytes]})

    by_chunk = chunks.groupBy("chunk").cogroup(
        look_up(chunks, tables, layout).groupBy("chunk")
    )
    return by_chunk.applyInArrow(
        score_chunk, "chunk long, bits array<double>, n_bytes array<long>"
    )


def _partition_into_streams(
    train_docs: DataFrame, byte_counts: np.ndarray, stream_bytes: int
) -> DataFrame:
    keyed_texts = train_docs.select(
        F.xxhash64(record()).alias("draw"), sanitized_text()
    )
    return keyed_texts.repartition(
        _n_streams(int(byte_counts.sum()), stream_bytes), "draw"
    ).sortWithinPartitions("draw")


def _n_streams(n_bytes: int, stream_bytes: int) -> int:
    return 1 + n_bytes // stream_bytes


def _bits_to_scores(bits: np.ndarray, n_bytes: np.ndarray) -> pa.Array:
    return as_structs(score=-bits * math.log10(2), bits_per_byte=bits / n_bytes)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    return sum(
        np.bincount(to_byte_stream(batch["text"]), minlength=256)
        for batch in rebatch_by_text_size(batches)
    )
