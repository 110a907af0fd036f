"""Distributed suffix array and longest common prefix (LCP) construction, used to find repeated substrings.

The input DataFrame has ``sequence``, ``place`` (position) and ``symbol`` columns. Positions are consecutive within a
sequence, with a gap between sequences. A symbol that occurs only once cannot be part of a repeat, so it acts as a
terminator and is not sorted.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.llm.support.files import with_sized_output
from slopewise.llm.support.ranks import hash_range_bucket, with_exclusive_prefix_sum
from slopewise.plans.execution import get_shuffle_partitions, union_all
from slopewise.storage.folders import Materializer

#: Number of consecutive suffix array entries that a task ranks or scans at a time.
BLOCK_SIZE = 1 << 16

_SCAN_SCHEMA = "rank long, place long, lcp long, length long, at_edge boolean"


class SuffixArray(NamedTuple):
    """Sorted suffixes and their ranks at each doubling level.

    ``suffixes`` maps each ``place`` to its ``rank``, the number of smaller suffixes. Identical suffixes share a rank,
    in which case ``length`` is their length. ``levels[k]`` holds the ``place`` of each suffix that shares its first
    2**k symbols with another, and its ``rank`` by that prefix.
    """

    suffixes: DataFrame
    levels: list[DataFrame]


def build_suffix_array(
    symbols: DataFrame, materialize: Materializer, block: int = BLOCK_SIZE
) -> SuffixArray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al., 2008).

    Each round orders suffixes that tie on their first ``prefix_length`` symbols by the rank of the suffix that many
    positions ahead. The number of rounds is logarithmic in the longest repeat, and each reads only sequences with ties.
    """
    alphabet = symbols.groupBy("symbol").count().where("count > 1")
    bucket = hash_range_bucket(symbols.sparkSession, F.xxhash64("symbol"))
    ranked = with_exclusive_prefix_sum(
        alphabet, "rank", F.col("count"), [], bucket, ["symbol"]
    )
    repeated = symbols.join(ranked, "symbol").selectExpr(
        "sequence", "place", "rank", "1L as length", "count as ties"
    )
    current = with_sized_output(materialize, symbols.count())(repeated)

    finished = [current.limit(0)]
    levels = []
    prefix_length = 1
    while True:
        n_tied, max_group_size = current.agg(
            F.count_if(F.col("ties") > 1), F.max("ties")
        ).first()
        if not n_tied:
            return SuffixArray(
                union_all(finished).select("place", "rank", "length"), levels
            )
        levels.append(current.where("ties > 1").select("place", "rank"))
        rows_per_task = max(
            block // 16, n_tied // get_shuffle_partitions(symbols.sparkSession)
        )
        skew_threshold = rows_per_task if max_group_size > rows_per_task else None
        current = with_sized_output(materialize, n_tied)(
            _run_doubling_round(current, prefix_length, skew_threshold, block)
        )
        finished.append(current.where("ties = 1"))
        prefix_length *= 2


def _run_doubling_round(
    current: DataFrame, prefix_length: int, skew_threshold: int | None, block: int
) -> DataFrame:
    """Run one round of prefix doubling.

    ``ties`` is the size of a suffix's group: 1 in the round its rank becomes final, and 0 afterwards. Groups larger
    than ``skew_threshold`` are ranked from counts of their distinct rank pairs, to avoid shuffling them to one task.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("place")
    lookahead_window = sequence_window.rangeBetween(prefix_length, prefix_length)
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active = current.select(
        "*",
        F.coalesce(F.max("rank").over(lookahead_window), F.lit(-1)).alias("next"),
        F.coalesce(F.max("length").over(lookahead_window), F.lit(0)).alias("more"),
        F.max("ties").over(full_window).alias("most_ties"),
    ).where("most_ties > 1")

    group_window = Window.partitionBy("rank", F.expr("if(ties > 1, 0, place)")).orderBy(
        "next"
    )
    unskewed = (
        active
        if skew_threshold is None
        else active.where(F.col("ties") <= skew_threshold)
    )
    tie_count = F.count("*").over(group_window.rangeBetween(0, 0))
    ranked = unskewed.withColumns(
        {"shift": F.rank().over(group_window) - 1, "count": tie_count}
    )
    if skew_threshold is not None:
        skewed = active.where(F.col("ties") > skew_threshold)
        counts = skewed.groupBy("rank", "next").count()
        rank_offsets = with_exclusive_prefix_sum(
            counts,
            "shift",
            F.col("count"),
            ["rank"],
            F.expr(f"next div {block}"),
            ["next"],
        )
        ranked = ranked.unionByName(skewed.join(rank_offsets, ["rank", "next"]))
    return ranked.selectExpr(
        "sequence",
        "place",
        "rank + shift as rank",
        f"if(ties > 1, {prefix_length} + more, length) as length",
        f"case when ties < 2 then 0 when more = {prefix_length} then count else 1 end as ties",
    )


def compute_lcp(suffix_array: SuffixArray, materialize: Materializer) -> DataFrame:
    """Return each distinct suffix's ``rank``, first ``place`` and ``lcp`` with the preceding suffix.

    The LCP is accumulated from the largest power of two to the smallest, by comparing ranks at each level.
    """
    entries = materialize(
        suffix_array.suffixes.groupBy("rank").agg(
            F.min("place").alias("place"), F.count("*").alias("copies")
        )
    )
    previous = entries.selectExpr("rank + copies as rank", "place as previous")
    pairs = entries.join(previous, "rank", "left").selectExpr(
        "rank", "place", "previous", "0L as lcp"
    )
    for power, level in reversed(list(enumerate(suffix_array.levels))):
        for side in ("place", "previous"):
            ranks = level.toDF("at", f"{side}_rank")
            pairs = pairs.withColumn("at", F.col(side) + F.col("lcp")).join(
                ranks, "at", "left"
            )
        lcp_expr = f"lcp + if(place_rank = previous_rank, {2**power}, 0) as lcp"
        pairs = pairs.selectExpr("rank", "place", "previous", lcp_expr)
    return materialize(pairs.drop("previous"))


def find_longest_previous_matches(
    symbols: DataFrame, materialize: Materializer, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ``place`` that starts a previously seen substring, with the ``length`` of the longest such match.

    Suffixes that share a prefix form an interval of the array, in which every position but the earliest is a repeat.
    Intervals are scanned in blocks. Only the earliest position of an interval that reaches a block boundary can still
    have an earlier occurrence, and these few entries are rescanned in progressively larger blocks.
    """
    if block < 2:
        raise ValueError("a block needs two entries at least")
    suffix_array = build_suffix_array(symbols, materialize, block)
    n_suffixes = suffix_array.suffixes.count()
    materialize = with_sized_output(materialize, n_suffixes)
    entries = compute_lcp(suffix_array, materialize)
    duplicates = suffix_array.suffixes.join(entries, "place", "anti")
    resolved = [duplicates]
    unresolved = entries.withColumn("length", F.lit(0).cast("long"))

    scan_width = block
    while True:
        blocks = unresolved.withColumn(
            "block", F.expr(f"rank div {scan_width}")
        ).groupBy("block")
        scanned = materialize(blocks.applyInArrow(_scan_block, _SCAN_SCHEMA))
        if scan_width >= n_suffixes:
            return (
                union_all([*resolved, scanned])
                .where("length > 0")
                .select("place", "length")
            )
        resolved.append(scanned.where("not at_edge"))
        unresolved = scanned.where("at_edge")
        scan_width = scan_width * max(2, math.isqrt(block))


def _scan_block(entries: pa.Table) -> pa.Table:
    """Extend each entry's match using earlier positions in its block, and flag entries the block cannot resolve.

    The last entry is always flagged. Each flagged entry's ``lcp`` is recomputed against the previous flagged entry.
    """
    entries = entries.sort_by("rank")
    positions = entries["place"].to_numpy()
    prev_lcp = entries["lcp"].to_numpy()
    next_lcp = np.append(prev_lcp[1:], np.iinfo(np.int64).max)
    left_matches = _lcp_with_previous_smaller(positions, prev_lcp)
    right_matches = _lcp_with_previous_smaller(positions[::-1], next_lcp[::-1])
    lengths = np.maximum.reduce(
        [entries["length"].to_numpy(), left_matches, right_matches[::-1]]
    )

    boundary_lcp = np.maximum(
        np.minimum.accumulate(prev_lcp), np.minimum.accumulate(next_lcp[::-1])[::-1]
    )
    unresolved = np.flatnonzero(boundary_lcp > lengths)
    lcp = prev_lcp.copy()
    lcp[unresolved] = np.minimum.reduceat(prev_lcp, np.append(0, unresolved[:-1] + 1))
    columns = {
        "rank": entries["rank"],
        "place": positions,
        "lcp": lcp,
        "length": lengths,
    }
    return pa.table({**columns, "at_edge": boundary_lcp > lengths})


def _lcp_with_previous_smaller(
    positions: np.ndarray, prev_lcp: np.ndarray
) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry at a smaller position (Crochemore and Ilie, 2008)."""
    stack, match_lengths = [], []
    for position, lcp in zip(positions.tolist(), prev_lcp.tolist(), strict=True):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        match_lengths.append(lcp if stack else 0)
        stack.append((position, match_lengths[-1]))
    return np.array(match_lengths, np.int64)
