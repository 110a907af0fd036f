"""Parsers that validate uploaded text, one line per row in ``line_text``, against a fixed schema.

Both parsers keep every line and add a ``status`` column. The parsed columns are null unless the status is ``ok``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.numbers import is_finite, is_finite_vector
from slopewise.operators.preparation import OK, all_finite

#: Matches a plain decimal number. A cast alone would also accept words, hexadecimal, type suffixes and tabs.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
#: Matches the variant types of a JSON number. A cast alone would also accept strings and booleans.
_NUMBER_TYPE_PATTERN = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"


def parse_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse comma-separated lines, adding ``status`` and one double column per name in ``columns``.

    Fields are trimmed of spaces and quoting is not supported. The status is the first match among
    ``blank``, ``header`` (the column names, case-insensitive), ``bad_width``, ``bad_number`` and ``ok``.
    """
    fields = {name: F.trim(F.get("_fields", i)) for i, name in enumerate(columns)}
    parsed_cols = {
        name: F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        for name, text in fields.items()
    }
    header_pattern = r"(?i)\A *+" + " *+, *+".join(map(re.escape, columns)) + r" *+\z"
    status = (
        F.when(_is_blank(), "blank")
        .when(F.col("line_text").rlike(header_pattern), "header")
        .when(F.array_size("_fields") != len(columns), "bad_width")
        .when(~all_finite(*columns), "bad_number")
        .otherwise(OK)
    )
    parsed_df = lines_df.withColumn("_fields", F.split("line_text", ",")).withColumns(
        parsed_cols
    )
    parsed_df = parsed_df.withColumn("status", status).drop("_fields")
    return parsed_df.withColumns(
        {name: F.when(F.col("status") == OK, F.col(name)) for name in columns}
    )


def parse_json_lines(lines_df: DataFrame, width: int) -> DataFrame:
    """Add ``status``, ``features`` and ``label`` to lines like ``{"features": [...], "label": ...}``.

    The status is the first that applies of ``blank``, ``bad_json`` (not exactly one standard object),
    ``bad_features`` (not ``width`` finite numbers), ``bad_label`` and ``ok``. Of repeated members the last
    counts, for which this turns on the session's ``spark.sql.variant.allowDuplicateKeys``.
    """
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parsers ignore trailing content after the first value, so wrap each line in an array with its own hash as
    # a sentinel, which the line cannot contain. The hash is the second element only if the line is exactly one value.
    sentinel = F.md5("line_text")
    wrapped = F.concat(
        F.lit("["),
        _truncate_long_numbers(F.try_validate_utf8("line_text")),
        F.lit(',"'),
        sentinel,
        F.lit('"]'),
    )
    is_object = F.try_variant_get("_list", "$[1]", "string").eqNullSafe(
        sentinel
    ) & F.col("line_text").rlike(r"\A\s*+\{")

    def extract_field(name: str, type_pattern: str, data_type: str) -> Column:
        actual_type = F.schema_of_variant(
            F.try_variant_get("_list", f"$[0].{name}", "variant")
        )
        return F.when(
            actual_type.rlike(f"^{type_pattern}$"),
            F.try_variant_get("_list", f"$[0].{name}", data_type),
        )

    parsed_cols = {
        "features": extract_field(
            "features", f"ARRAY<{_NUMBER_TYPE_PATTERN}>", "array<double>"
        ),
        "label": extract_field("label", _NUMBER_TYPE_PATTERN, "double"),
    }
    status = (
        F.when(_is_blank(), "blank")
        .when(~is_object, "bad_json")
        .when(~is_finite_vector("features", width), "bad_features")
        .when(~is_finite("label"), "bad_label")
        .otherwise(OK)
    )
    parsed_df = (
        lines_df.withColumn("_list", F.try_parse_json(wrapped))
        .withColumns(parsed_cols)
        .withColumn("status", status)
    )
    return parsed_df.withColumns(
        {name: F.when(F.col("status") == OK, F.col(name)) for name in parsed_cols}
    ).drop("_list")


def _truncate_long_numbers(text: Column) -> Column:
    """Truncate digit sequences in long lines to 400 digits, which exceeds a double's range and precision.

    Spark's parser rejects numbers longer than 1,000 characters.
    """
    return F.when(
        F.octet_length(text) > 1000,
        F.regexp_replace(text, r"(?<!\d)(\d{400})\d++", "$1"),
    ).otherwise(text)


def _is_blank() -> Column:
    return F.expr("coalesce(trim(line_text), '') = ''")
