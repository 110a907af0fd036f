"""Row-to-block assignment.

Blocks are logical: they are derived from ``row_id`` rather than Spark partitions, so results are
independent of file layout and cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.optimizers import DEFAULT_BLOCKS, require_positive


def compute_block_id(blocks: int = DEFAULT_BLOCKS) -> Column:
    """Return the non-negative ``row_id mod blocks`` as an ``int``, or a ``bigint`` if it could overflow."""
    require_positive("blocks", blocks)
    return F.expr(
        f"CAST(pmod(row_id, {blocks}L) AS {'INT' if blocks <= 2**31 else 'BIGINT'})"
    )
