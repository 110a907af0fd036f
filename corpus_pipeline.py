"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. ``sf_dir`` is the directory
containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves all input
columns. See each stage's operator for how it handles nulls, ties and duplicate rows. All stages accept empty input and
start by releasing idle memory left over from earlier jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.corpus import in_fold, read_benchmark, read_documents, read_labels
from slopewise.llm.decontamination import drop_contaminated
from slopewise.llm.line_dedup import drop_repeated_lines
from slopewise.llm.near_dedup import drop_near_duplicates
from slopewise.llm.packing import pack_documents
from slopewise.llm.quality import drop_low_quality, fit_classifier
from slopewise.llm.support.memory import release_idle_memory
from slopewise.storage.folders import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. A third of the labels are held out for evaluation."""
    release_idle_memory(spark)
    return drop_low_quality(
        docs, fit_classifier(docs, read_labels(spark, sf_dir).where(~in_fold(3)))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents that contain only duplicates."""
    release_idle_memory(spark)
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    release_idle_memory(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    release_idle_memory(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2048-token sequences, returning one row per chunk with its token IDs and their checksum."""
    release_idle_memory(spark)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, options.data).write.parquet(options.output)
