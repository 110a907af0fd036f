"""Predefined jobs that each apply one corpus operator to the ``documents`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.corpus import (
    doc_id,
    in_fold,
    read_benchmark,
    read_documents,
    read_labels,
    sanitized_text,
)
from slopewise.llm.decontamination import flag_contamination
from slopewise.llm.line_dedup import deduplicate_lines
from slopewise.llm.lm_scoring import score_with_language_model
from slopewise.llm.minhash import MinHashConfig
from slopewise.llm.near_dedup import near_duplicate_groups
from slopewise.llm.packing import SEQUENCE_LENGTH, split_into_pieces, pack_pieces
from slopewise.llm.quality import fit_classifier, score_documents
from slopewise.llm.sharding import assign_shards, compute_shard_id
from slopewise.llm.token_counts import LongestMatchAutomaton, count_tokens, read_pieces
from slopewise.llm.token_files import read_token_files, write_token_files
from slopewise.storage.folders import unique_folder_path


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents by word shingle similarity and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(shingle_words, percent)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out the labels of a third of the ids for evaluation."""
    docs = read_documents(spark, data_dir)
    model = fit_classifier(docs, read_labels(spark, data_dir).where(~in_fold(3)))
    return _with_fold(score_documents(docs, model), 3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with substituted values."""
    return flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, and report the shard it would get if one more were added.

    ``size`` is the stored size of a record including its 8-byte id, and ``text_crc32`` is a checksum for shard
    readers to verify. ``law`` names the layout guarantee: assignment depends only on the key.
    """
    records = read_documents(spark, data_dir).select(
        doc_id(),
        (F.octet_length(sanitized_text()).cast("long") + 8).alias("size"),
        F.crc32(sanitized_text()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, shards).withColumn(
        "grown_shard", compute_shard_id("doc_id", shards + 1)
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count the words and greedy longest-match word pieces in each document."""
    return count_tokens(
        read_documents(spark, data_dir),
        LongestMatchAutomaton(read_pieces(vocabulary_file)),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and return each document's location and checksum."""
    output_path = output_dir or unique_folder_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), output_path, tokenizer_file)
    return _with_checksum(read_token_files(spark, output_path))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and return each document's text and removed runs."""
    return deduplicate_lines(read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack the corpus into training sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), capacity, tokenizer_file
    )
    return pack_pieces(_with_checksum(pieces), capacity)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus, holding out a fifth of the ids."""
    docs = read_documents(spark, data_dir)
    return _with_fold(score_with_language_model(docs, docs.where(~in_fold(5))), 5)


def _with_fold(scores: DataFrame, n_folds: int) -> DataFrame:
    return scores.select(
        "doc_id", in_fold(n_folds).alias("held_out"), *scores.drop("doc_id").columns
    )


def _with_checksum(tokenized: DataFrame) -> DataFrame:
    return tokenized.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
