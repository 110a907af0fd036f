"""Finite-value checks and vector literals."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. Other values are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def is_finite_vector(vector: ColumnOrName, length: int) -> Column:
    """Check that an array consists of exactly ``length`` finite numbers. Never returns null.

    NaN sorts above infinity, and ``array_contains`` returns null if there is no match and the array contains
    a null. Together, the two checks catch every invalid element and, unlike ``forall``, support code generation.
    """
    all_finite = ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce((F.array_size(vector) == length) & all_finite, F.lit(False))


def vector_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal in a single JVM call, regardless of its length."""
    elements = ", ".join(f"'{float(value)!r}'" for value in values)
    return F.expr(f"CAST(array({elements}) AS ARRAY<DOUBLE>)")
