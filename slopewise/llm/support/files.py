"""Output file sizing to avoid the small files problem in narrow intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slopewise.plans.execution import get_shuffle_partitions
from slopewise.storage.folders import Materializer

#: Target number of rows per file for narrow tables.
ROWS_PER_FILE = 200_000


def with_sized_output(materialize: Materializer, n_rows: int) -> Materializer:
    """Wrap a materializer to limit the number of files written for tables of up to about ``n_rows`` rows.

    Creating and committing a file costs far more than shuffling a few rows.
    """
    n_files = 1 + n_rows // ROWS_PER_FILE

    def compact_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(
            df.repartition(n_files)
            if 16 * n_files < get_shuffle_partitions(df.sparkSession)
            else df
        )

    return compact_and_materialize
