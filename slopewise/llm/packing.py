"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Best-fit decreasing can
therefore run on counts, in time that depends on the capacity rather than the corpus size (Krell et al., 2021; Ding et
al., 2024). The plan allocates rank ranges within each length, and pieces are joined to it to get their positions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.corpus import doc_id, sanitized_text
from slopewise.llm.support.ranks import hash_range_bucket, with_exclusive_prefix_sum
from slopewise.llm.support.spans import as_binaries, lengths_to_bounds, parent_indices
from slopewise.llm.support.tasks import broadcast, rebatch_by_text_size
from slopewise.llm.tokenization import Encoder
from slopewise.plans.execution import create_small_df
from slopewise.storage.folders import materialize

SEQUENCE_LENGTH = 2048


class Placement(NamedTuple):
    """Assigns ``n_pieces`` of one length to consecutive sequences, ``per_sequence`` each, from ``first_offset``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack documents, returning the columns of :func:`split_into_pieces` and :func:`pack_pieces`."""
    return pack_pieces(
        split_into_pieces(docs, capacity, tokenizer_file, eos_id), capacity
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (binary, little-endian uint32). Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the others are full.
    Null or empty text yields only the EOS token. Every input row produces its own pieces, whether its id is unique,
    duplicated or null. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    encoder = broadcast(docs.sparkSession, Encoder(tokenizer_file, eos_id))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            token_ids, doc_bounds = encoder.value.encode(batch["text"])
            doc_lengths = np.diff(doc_bounds)
            piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
            doc_idx = parent_indices(piece_bounds)
            piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
            piece_lengths = np.where(
                piece_idx == 0, (doc_lengths[doc_idx] - 1) % capacity + 1, capacity
            )
            token_bounds = lengths_to_bounds(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": token_bounds[:-1] - doc_bounds[doc_idx],
                    "length": piece_lengths,
                    "token_ids": as_binaries(token_ids, token_bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Pieces of equal length are ranked by a hash of their columns, so the result does not depend on partitioning and
    duplicate rows each get their own position. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    hashed = materialize(
        pieces.select(
            "length", F.xxhash64("*").alias("draw"), F.struct("*").alias("row")
        )
    )
    histogram = dict(
        hashed.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length between 1 and {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_small_df(spark, plan_best_fit(histogram, capacity), schema)

    ranked = with_exclusive_prefix_sum(
        hashed, "rank", F.lit(1), ["length"], hash_range_bucket(spark, "draw"), ["draw"]
    )
    candidates = ranked.join(F.broadcast(plan), "length").withColumn(
        "turn", F.col("rank") - F.col("first_rank")
    )
    sequence_id = F.expr("first_sequence + turn div per_sequence")
    offset = F.expr("first_offset + turn % per_sequence * length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        candidates.where("turn >= 0 and turn < n_pieces")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same placement history are tracked as one range. Each length splits or opens at most three
    ranges, so the plan size is bounded by the capacity, regardless of the counts.
    """
    open_ranges: list[tuple[int, int, int]] = []
    plan, n_sequences = [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        remaining = total
        while remaining:
            best_fit_idx = bisect_left(open_ranges, (length,))
            if best_fit_idx < len(open_ranges):
                free_space, first_seq, count = open_ranges.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq = n_sequences
                count = -(-remaining // (capacity // length))
                n_sequences += count
            per_seq = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_seq)
            plan.append(
                Placement(
                    length,
                    total - remaining,
                    n_filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            remaining -= n_filled * per_seq
            insort(open_ranges, (free_space - per_seq * length, first_seq, n_filled))
            if n_filled < count:
                insort(
                    open_ranges, (free_space, first_seq + n_filled, count - n_filled)
                )
    return plan


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
            F.aggregate(
                "members.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )
