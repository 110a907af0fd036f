"""Ingestion jobs that prepare training data. Output tables are partitioned into accepted and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.operators.blocks import assign_blocks
from slopewise.operators.preparation import (
    OK,
    OUTCOME_COLUMN,
    accepted,
    assemble,
    check_examples,
    find_first_non_finite,
    mitigate_duplicate_skew,
    with_outcome,
)
from slopewise.plans.execution import union_all
from slopewise.sources.line import line
from slopewise.sources.tables import read_table
from slopewise.sources.training_sets import (
    FLAT_FEATURES,
    FLAT_LABEL,
    FLAT_WIDTH,
    VECTOR_WIDTH,
    to_flat_examples,
    load_order_value_set,
)
from slopewise.sources.uploads import parse_csv_lines, parse_json_lines
from slopewise.storage.tables import Workspace


def linear_source(
    spark: SparkSession, data_dir: str, offsets: Sequence[int] = (1, 5)
) -> DataFrame:
    """Generate a noise-free linear dataset per feature offset, each with the row count of ``observations``."""
    n_rows = read_table(spark, data_dir, "observations").count()
    return union_all(
        line(spark, n_rows, k).select(F.lit(k).alias("feature_offset"), "*")
        for k in offsets
    )


def typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``embeddings`` to the examples schema by renaming its columns and widening their types."""
    return assemble(
        read_table(spark, data_dir, "embeddings"), "embedding", "label", "vec_id"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into one example per order, with a constant feature for the intercept."""
    return load_order_value_set(spark, data_dir).rows


def load_flat_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV uploads into the ``flat_uploads`` table and return each line's status and parsed values."""
    columns = [*FLAT_FEATURES, FLAT_LABEL]
    parsed = parse_csv_lines(read_table(spark, data_dir, "flat_lines"), columns)
    return _overwrite_uploads(
        parsed, columns, Workspace(spark, output_dir), "flat_uploads"
    )


def load_vector_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON Lines uploads into the ``vector_uploads`` table and return each line's status and parsed values."""
    parsed = parse_json_lines(read_table(spark, data_dir, "vector_lines"), VECTOR_WIDTH)
    return _overwrite_uploads(
        parsed, ["features", "label"], Workspace(spark, output_dir), "vector_uploads"
    )


def validate_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the examples, write them to ``checked_examples``, and return each row's validation result."""
    validated = check_examples(
        read_table(spark, data_dir, "examples"), VECTOR_WIDTH
    ).withColumns(
        {
            "n_features": F.array_size("features"),
            "first_bad": F.when(
                F.col("status") != OK, find_first_non_finite("features")
            ),
        }
    )
    table = Workspace(spark, output_dir).table(
        "checked_examples", partition_by=[OUTCOME_COLUMN]
    )
    return table.replace(with_outcome(validated)).select(
        "row_id", "status", "n_features", "first_bad"
    )


def build_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated observations to the ``training`` table and read back the accepted rows.

    Each block has its own partition directory, whose files are sorted by id and cover consecutive ranges, so a block
    can be read independently. Invalid rows are quarantined with the rejection reason. A rerun overwrites the table.
    """
    examples = assign_blocks(
        to_flat_examples(
            mitigate_duplicate_skew(read_table(spark, data_dir, "observations"))
        )
    )
    validated = with_outcome(check_examples(examples, FLAT_WIDTH))
    table = Workspace(spark, output_dir).table(
        "training", partition_by=[OUTCOME_COLUMN, "block_id"]
    )
    keys = [OUTCOME_COLUMN, "block_id", "row_id"]
    stored = table.replace(
        validated.repartitionByRange(*keys)
        .dropDuplicates(keys)
        .sortWithinPartitions(*keys)
    )
    return accepted(stored).select("row_id", "block_id", "features", "label")


def _overwrite_uploads(
    df: DataFrame, value_columns: Sequence[str], workspace: Workspace, table_name: str
) -> DataFrame:
    """Overwrite an uploads table so that reruns are idempotent. Raw text is retained only for invalid lines."""
    lines = with_outcome(
        df.withColumn("line_text", F.when(F.col("status") != OK, F.col("line_text")))
    )
    stored = workspace.table(table_name, partition_by=[OUTCOME_COLUMN]).replace(lines)
    return stored.select("line_id", "file_name", "status", *value_columns)
