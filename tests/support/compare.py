"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from slopewise.jobs.sql import statements
from slopewise.sources.tables import SCHEMAS
from tests.support.tables import Tables


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_reference_sql(job: str, t: Tables) -> list[dict]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = t.folder / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        relation = conn.sql(statements()[job])
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-9):
    """Assert that rows (dicts or tuples) match within tolerance, pairing them by their non-float, non-list values."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_row_key) for rows in (actual, expected)
    )
    assert [_row_key(row) for row in actual] == [_row_key(row) for row in expected]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, rel, absolute
        ), f"{actual_row} != {expected_row}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, datetime):
        return str(value.replace(tzinfo=value.tzinfo or UTC).timestamp())
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _row_key(row):
    return [str(value) for value in row if not isinstance(value, float | list | None)]


def _is_close(actual, expected, rel, absolute):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    return actual == expected
