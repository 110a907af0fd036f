"""Range partitioning with boundaries computed from a sample of the key columns only.

Spark's built-in range partitioning samples entire rows, which costs an extra scan of all the features.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Column holding each row's range index, which is also its partition ID.
RANGE_COLUMN = "range_no"


def partition_by_range(
    df: DataFrame,
    keys: Sequence[str],
    sample: Sequence[tuple[int, ...]],
    n_partitions: int,
) -> DataFrame:
    """Range-partition rows by the integer ``keys``, using the quantiles of ``sample`` as boundaries.

    Each row's range is found by binary search. Every step is a separate projection so that it stays in generated code.
    """
    sorted_sample = sorted(sample)
    bounds = [
        sorted_sample[len(sorted_sample) * i // n_partitions]
        for i in range(1, n_partitions)
        if sorted_sample
    ]
    fields = ", ".join(f"`{key}`: bigint" for key in keys)
    bounds_json = json.dumps([dict(zip(keys, bound, strict=True)) for bound in bounds])
    bounds_array = F.from_json(F.lit(bounds_json), f"array<struct<{fields}>>")
    sort_key = F.struct(*(F.col(key).cast("bigint").alias(key) for key in keys))

    df = df.withColumn(RANGE_COLUMN, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = F.col(RANGE_COLUMN) + (1 << bit)
        df = df.withColumn(
            RANGE_COLUMN,
            F.when(F.get(bounds_array, candidate - 1) <= sort_key, candidate).otherwise(
                F.col(RANGE_COLUMN)
            ),
        )
    return df.repartitionById(n_partitions, RANGE_COLUMN)
