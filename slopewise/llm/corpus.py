"""Readers for the corpus tables, and column expressions that operators use to identify documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and 0/1 label columns, including ``quality``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def digest(text: Column) -> Column:
    """Return a 128-bit hash of a string, wide enough to make collisions negligible across trillions of values."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def record() -> Column:
    """Return a non-null record key that matches only rows with the same id and text, and sorts in corpus order."""
    key_fields = (
        F.isnull("doc_id").alias("unnamed"),
        doc_id(),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*key_fields).alias("record")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Key each document by ``record``, nesting its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(record(), F.struct("*").alias("row"))


def in_fold(n_folds: int, fold: int = 1) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
