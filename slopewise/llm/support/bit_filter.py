"""A Bloom filter built with Spark and probed with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Maximum number of 64-bit blocks per filter (16 MB). Larger sets only increase the false positive rate.
MAX_BLOCKS = 1 << 21

#: Each hash sets three bits in one block, indexed by the 6-bit fields of the hash at these offsets.
_SHIFTS = (40, 46, 52)


class BloomFilter:
    """A size-bounded blocked Bloom filter over 64-bit hashes. It allows false positives but no false negatives."""

    def __init__(self, hashes: DataFrame) -> None:
        """Build the filter from a single-column DataFrame. It is read twice, and only the blocks are collected."""
        hashes = hashes.toDF("hash")
        n_blocks = min(MAX_BLOCKS, 1 << (4 * hashes.count()).bit_length())
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
        )
        block_masks = (
            hashes.groupBy(F.expr(f"hash & {n_blocks - 1}"))
            .agg(F.bit_or(F.expr(mask_expr)))
            .toArrow()
        )
        self.blocks = np.zeros(n_blocks, np.int64)
        self.blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        hashes = hashes.view(np.int64)
        blocks = self.blocks[hashes & (len(self.blocks) - 1)]
        maybe_present = np.ones_like(blocks)
        for shift in _SHIFTS:
            maybe_present &= blocks >> (hashes >> shift & 63)
        return maybe_present.astype(bool)
