"""Prepare examples from raw tables: assemble features, validate them and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.numbers import (
    ColumnOrName,
    as_column,
    is_finite,
    is_finite_vector,
)
from slopewise.training_set import SourceTable, TrainingSet

OK = "ok"

#: Partition column that separates accepted and quarantined rows in a stored table. A single write produces
#: both partitions, so the input is read once and the two are always consistent.
OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def assemble(
    df: DataFrame,
    features: str | Sequence[ColumnOrName],
    label: ColumnOrName = "label",
    row_id: ColumnOrName | None = "row_id",
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Project a table to ``row_id bigint, features array<double>, label double`` and the ``keep`` columns.

    ``features`` is the name of a list column, or a sequence of numeric columns to pack into one.
    """
    vector = F.col(features) if isinstance(features, str) else F.array(*features)
    return df.select(
        *([] if row_id is None else [as_column(row_id).cast("bigint").alias("row_id")]),
        vector.cast("array<double>").alias("features"),
        as_column(label).cast("double").alias("label"),
        *keep,
    )


def all_finite(*columns: ColumnOrName) -> Column:
    """Return a predicate that is true if none of the columns is null, NaN or infinite."""
    return reduce(and_, map(is_finite, columns))


def from_columns(
    df: DataFrame,
    features: Sequence[ColumnOrName],
    label: ColumnOrName,
    row_id: str | None = "row_id",
    keep: Sequence[ColumnOrName] = (),
    has_repeats: bool = False,
) -> TrainingSet:
    """Build a training set from the rows whose feature columns and label are all finite.

    Set ``has_repeats`` if the input may contain duplicates, so that each row is counted once.
    """
    valid_df = assemble(
        df.where(all_finite(*features, label)), features, label, row_id, keep
    )
    ids = (
        df.select(F.col(row_id).cast("bigint").alias("row_id")).dropna()
        if row_id
        else None
    )
    return TrainingSet(
        valid_df, len(features), SourceTable(df, row_id if has_repeats else None), ids
    )


def from_vectors(
    examples: DataFrame, width: int, has_repeats: bool = False
) -> TrainingSet:
    """Build a training set from the examples with exactly ``width`` finite features and a finite label."""
    valid_df = examples.where(is_finite("label") & is_finite_vector("features", width))
    source = SourceTable(examples, "row_id" if has_repeats else None)
    return TrainingSet(valid_df, width, source, ids=examples.select("row_id").dropna())


def mitigate_duplicate_skew(df: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id`` up front if heavy duplication would skew a later step that colocates duplicates."""
    return (
        df.dropDuplicates(["row_id"]) if SourceTable(df, "row_id").is_crowded() else df
    )


def check_examples(examples: DataFrame, width: int) -> DataFrame:
    """Add a ``status`` column containing ``ok`` or the example's first validation failure."""
    status = (
        F.when(F.isnull("features"), "no_features")
        .when(F.array_size("features") != width, "bad_length")
        .when(~is_finite_vector("features", width), "bad_element")
        .when(F.isnull("label"), "no_label")
        .when(~is_finite("label"), "bad_label")
        .otherwise(OK)
    )
    return examples.withColumn("status", status)


def find_first_non_finite(vector: ColumnOrName) -> Column:
    """Return the 1-based index of the first null, NaN or infinite element, or null if there is none."""
    return F.nullifzero(F.array_position(F.transform(vector, is_finite), False)).cast(
        "int"
    )


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Add the outcome partition column, routing rows whose ``status`` is not ``ok`` to quarantine."""
    return validated_df.withColumn(
        OUTCOME_COLUMN, F.when(F.col("status") == OK, ACCEPTED).otherwise(QUARANTINE)
    )


def accepted(stored: DataFrame) -> DataFrame:
    """Return the valid rows of a table partitioned by outcome."""
    return stored.where(F.col(OUTCOME_COLUMN) == ACCEPTED).drop(
        OUTCOME_COLUMN, "status"
    )


def quarantined(stored: DataFrame) -> DataFrame:
    """Return the rejected rows of a table partitioned by outcome, with the reason in ``status``."""
    return stored.where(F.col(OUTCOME_COLUMN) == QUARANTINE).drop(OUTCOME_COLUMN)
