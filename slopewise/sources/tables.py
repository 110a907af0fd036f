"""Input tables and their fixed schemas. Each is a file or folder named ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.storage.folders import is_folder

_EXAMPLES_SCHEMA = "row_id bigint, features array<double>, label double"
_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "observations": (
        "row_id bigint, source_id bigint, v1 double, v2 double, w double, "
        "observed_at timestamp, arrived_at timestamp"
    ),
    "label_updates": "update_id bigint, row_id bigint, w double, arrived_at timestamp",
    "start_weights": (
        "state_id bigint, source_id bigint, valid_from timestamp, weights array<double>, velocity array<double>"
    ),
    "examples": _EXAMPLES_SCHEMA,
    "wide_examples": _EXAMPLES_SCHEMA,
    "vector_pairs": "pair_id bigint, left_vec array<double>, right_vec array<double>, factor double",
    "flat_lines": _LINES_SCHEMA,
    "vector_lines": _LINES_SCHEMA,
    "run_settings": (
        "run_id bigint, optimizer string, learning_rate double, momentum double, epochs int, blocks int"
    ),
    "lineitem": "l_orderkey bigint, l_quantity double, l_extendedprice double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema. A type mismatch fails the job instead of being misinterpreted."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # With the default maxFileAge, Spark would skip a new file last modified over a week before the newest one.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    if is_folder(spark, f"{data_dir}/{name}.parquet"):
        return reader.parquet(f"{data_dir}/{name}.parquet")
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
