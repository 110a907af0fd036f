"""Arithmetic on ``array<double>`` columns.

Vectors are never padded or truncated. A length mismatch returns null, or fails the query if ``strict`` is set.
Nulls propagate, and NaN and infinite values follow IEEE arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.functions.numbers import ColumnOrName, as_column


def length_mismatch(left: ColumnOrName, right: ColumnOrName) -> Column:
    """True if both vectors are present and differ in length."""
    return F.coalesce(F.array_size(left) != F.array_size(right), F.lit(False))


def add(left: ColumnOrName, right: ColumnOrName, strict: bool = False) -> Column:
    """Compute ``left + right`` element-wise."""
    return _guard_length_mismatch(
        left, right, F.zip_with(left, right, lambda a, b: a + b), strict
    )


def subtract(left: ColumnOrName, right: ColumnOrName, strict: bool = False) -> Column:
    """Compute ``left - right`` element-wise."""
    return _guard_length_mismatch(
        left, right, F.zip_with(left, right, lambda a, b: a - b), strict
    )


def dot(left: ColumnOrName, right: ColumnOrName, strict: bool = False) -> Column:
    """Compute the dot product, summing left to right from zero."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    total = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return _guard_length_mismatch(left, right, total, strict)


def squared_norm(vector: ColumnOrName) -> Column:
    """Compute the squared L2 norm of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def scale(vector: ColumnOrName, factor: ColumnOrName | float) -> Column:
    """Multiply each element by ``factor``. Return null if ``factor`` is null."""
    factor = F.lit(as_column(factor))
    return F.when(factor.isNotNull(), F.transform(vector, lambda x: x * factor))


def fill_like(vector: ColumnOrName, value: ColumnOrName | float = 0.0) -> Column:
    """Return a vector of the same length as ``vector`` filled with ``value``, or null if ``value`` is null."""
    value = F.lit(as_column(value)).cast("double")
    return F.when(value.isNotNull(), F.array_repeat(value, F.array_size(vector)))


def _guard_length_mismatch(
    left: ColumnOrName, right: ColumnOrName, result: Column, strict: bool
) -> Column:
    on_mismatch = F.raise_error("vectors differ in length") if strict else None
    return F.when(length_mismatch(left, right), on_mismatch).otherwise(result)
