from __future__ import annotations

import pytest

from slopewise.llm.support.files import ROWS_PER_FILE, with_sized_output
from slopewise.storage.folders import scratch_tables


@pytest.mark.parametrize(
    ("n_rows", "n_files"),
    [(1_000, 1), (ROWS_PER_FILE + 1, 2), (10 * ROWS_PER_FILE, 40)],
)
def test_only_small_tables_are_compacted_into_fewer_files(
    spark, settings, fragmented, n_rows, n_files
):
    settings("spark.sql.shuffle.partitions", "40")
    with scratch_tables(spark) as store:
        stored = with_sized_output(store, n_rows)(
            spark.range(2_000).selectExpr("id div 2 as key").distinct()
        )
        assert (stored.count(), len(stored.inputFiles())) == (1_000, n_files)
