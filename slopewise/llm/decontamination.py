"""Detect benchmark contamination in documents, including items with altered numbers, names and units.

Items and documents are canonicalized to templates (see ``templates``), and their token windows are joined on a hash
key. A Bloom filter of the item windows drops unlikely matches before the shuffle, so the corpus is only scanned and
the benchmark can be any size. Windows that match at the same offset align an item with a passage. An alignment counts
if its slot values are consistent: values repeated in the item repeat in the passage, and distinct names stay distinct.
Where an item is mostly slots, its windows are widened until they have enough words to distinguish it from other text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.corpus import to_keyed_rows, record, sanitized_text
from slopewise.llm.support.bit_filter import BloomFilter
from slopewise.llm.support.spans import (
    as_lists,
    as_structs,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    make_range_hasher,
)
from slopewise.llm.support.tasks import broadcast, apply_text_udf, rebatch_by_text_size
from slopewise.llm.templates import LITERAL, NAME, Canonicalizer, Tokens
from slopewise.storage.folders import Materializer, materialize, scratch_tables

#: A word is treated as a name if at least this fraction of its benchmark occurrences are capitalized.
NAME_RATIO_THRESHOLD = 0.8

#: Window starts, ends, hash keys and prefix keys (hashes of the first few tokens, set only for widened windows).
_SelectedWindows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]


@dataclass(frozen=True)
class OverlapConfig:
    """Token overlap thresholds for matching a document to a benchmark item.

    Matches consist of windows of ``window`` tokens. A shorter item forms a single window, and items with fewer than
    ``shortest_item`` tokens are ignored as too common. Matches must cover the fraction ``share`` of the item's tokens
    or ``tokens`` tokens, whichever is smaller.
    """

    window: int = 8
    shortest_item: int = 5
    share: float = 0.5
    tokens: int = 13


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and matching item: ``doc_id``, ``item_id``, ``coverage`` and ``reparameterized``.

    ``coverage`` is the fraction of the item's tokens that match. ``reparameterized`` is true if some match only with
    different slot values. Edge cases follow :func:`flag_contamination`, except that duplicate rows are listed once.
    """
    return _compute_matches(docs, benchmark, config).select(
        "record.doc_id", "item_id", "coverage", "reparameterized"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best benchmark match for each input row.

    The best match (see :func:`find_benchmark_matches`) has the highest coverage, then the smallest ``item_id``, and is
    null for a clean document. Texts are searched in full, and null or empty texts on either side never match. Null and
    duplicate ids are passed through. Duplicate rows get the same result, and duplicate items count once. Other columns
    are ignored. Empty ``docs`` returns no rows, and an empty ``benchmark`` marks every document as clean.
    """
    match = F.struct(
        (-F.col("coverage")).alias("order"), "item_id", "coverage", "reparameterized"
    )
    by_record = _compute_matches(docs, benchmark, config).groupBy("record")
    best_matches = by_record.agg(F.count("*").alias("n"), F.min(match).alias("best"))
    return (
        docs.select(record())
        .join(best_matches, "record", "left")
        .selectExpr(
            "record.doc_id",
            "n is not null as contaminated",
            "coalesce(n, 0) as n_items",
            "best.*",
        )
        .drop("order")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` marks as clean, preserving all columns."""
    return (
        to_keyed_rows(docs)
        .join(_compute_matches(docs, benchmark, config), "record", "anti")
        .select("row.*")
    )


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    spark = docs.sparkSession
    items = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("owner"),
        sanitized_text(),
    )
    with scratch_tables(spark) as materialize_temp:
        canonicalizer = broadcast(spark, _fit_canonicalizer(items, materialize_temp))
        min_width = min(config.shortest_item, config.window)

        def select_item_windows(tokens: Tokens) -> Iterator[_SelectedWindows]:
            max_widths = np.minimum(np.diff(tokens.bounds), config.window)[
                parent_indices(tokens.bounds)
            ]
            for width in range(min_width, config.window + 1):
                starts = np.flatnonzero(max_widths == width)
                yield starts, starts + width, tokens.window_keys(width)[starts], None
            (starts, ends), hash_ranges = tokens.widened(
                config.window
            ), make_range_hasher(tokens.template())
            starts, ends = (
                starts[ends - starts >= min_width],
                ends[ends - starts >= min_width],
            )
            yield starts, ends, hash_ranges(starts, ends), hash_ranges(
                starts, starts + min_width
            )

        item_windows = materialize_temp(
            _extract_windows(items, canonicalizer, select_item_windows)
        )
        window_shapes = (
            item_windows.select(F.size("words"), F.isnotnull("opening"))
            .distinct()
            .collect()
        )
        base_widths, widened_widths = (
            [width for width, is_widened in window_shapes if is_widened == flag]
            for flag in (False, True)
        )
        bloom_filter = broadcast(
            spark,
            BloomFilter(
                item_windows.select("key").union(
                    item_windows.select("opening").dropna()
                )
            ),
        )

        def select_doc_windows(tokens: Tokens) -> Iterator[_SelectedWindows]:
            for width in base_widths:
                keys = tokens.window_keys(width)
                starts = np.flatnonzero(bloom_filter.value.holds(keys))
                yield starts, starts + width, keys[starts], None
            if widened_widths:
                hash_ranges = make_range_hasher(tokens.template())
                candidate_starts = np.arange(len(tokens.words) - min_width + 1)
                candidate_starts = candidate_starts[
                    bloom_filter.value.holds(
                        hash_ranges(candidate_starts, candidate_starts + min_width)
                    )
                ]
                for width in widened_widths:
                    starts = candidate_starts[
                        candidate_starts + width <= len(tokens.words)
                    ]
                    starts = starts[
                        bloom_filter.value.holds(hash_ranges(starts, starts + width))
                    ]
                    yield starts, starts + width, hash_ranges(
                        starts, starts + width
                    ), hash_ranges(starts, starts + min_width)

        doc_windows = _extract_windows(
            docs.select(record().alias("owner"), sanitized_text()),
            canonicalizer,
            select_doc_windows,
        )
        return materialize(_find_consistent_overlaps(item_windows, doc_windows, config))


def _fit_canonicalizer(
    items: DataFrame, materialize_temp: Materializer
) -> Canonicalizer:
    """Fit a canonicalizer that recognizes which words the benchmark items use as names."""
    base_canonicalizer = Canonicalizer()

    def tag_capitalized_words(texts: pa.Array) -> pa.Array:
        words, kinds, bounds = base_canonicalizer.tokens(texts)
        return as_lists(
            as_structs(word=words.view(np.int64), capitalized=kinds == NAME), bounds
        )

    tokens = items.select(
        F.inline(
            apply_text_udf(
                tag_capitalized_words, "array<struct<word: long, capitalized: boolean>>"
            )
        )
    )
    words = materialize_temp(
        tokens.groupBy("word").agg(
            F.expr(f"avg(int(capitalized)) >= {NAME_RATIO_THRESHOLD}").alias("is_name")
        )
    )
    return Canonicalizer(
        *(
            BloomFilter(words.where(condition).select("word"))
            for condition in ("not is_name", "is_name")
        )
    )


def _extract_windows(
    texts: DataFrame,
    canonicalizer: Broadcast[Canonicalizer],
    select_windows: Callable[[Tokens], Iterator[_SelectedWindows]],
) -> DataFrame:
    """Extract the windows chosen by ``select_windows``, dropping any that extend past their ``owner``'s text."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            tokens = canonicalizer.value.tokens(batch["text"])
            row_indices = parent_indices(tokens.bounds)
            for starts, ends, keys, prefix_keys in select_windows(tokens):
                in_bounds = ends <= tokens.bounds[row_indices[starts] + 1]
                valid_starts = starts[in_bounds]
                widths = (ends - starts)[in_bounds]
                token_indices = concat_ranges(valid_starts, widths)
                bounds = lengths_to_bounds(widths)
                yield pa.record_batch(
                    {
                        "owner": batch["owner"].take(row_indices[valid_starts]),
                        "n_tokens": np.diff(tokens.bounds)[row_indices[valid_starts]],
                        "start": valid_starts
                        - tokens.bounds[row_indices[valid_starts]],
                        "key": keys[in_bounds].view(np.int64),
                        "opening": (
                            pa.nulls(len(valid_starts), pa.int64())
                            if prefix_keys is None
                            else prefix_keys[in_bounds].view(np.int64)
                        ),
                        "words": as_lists(tokens.words[token_indices], bounds),
                        "kinds": as_lists(tokens.kinds[token_indices], bounds),
                    }
                )

    window_schema = "n_tokens long, start long, key long, opening long, words array<long>, kinds array<byte>"
    return texts.mapInArrow(
        extract_from_batches,
        f"owner {texts.schema['owner'].dataType.simpleString()}, {window_schema}",
    )


def _find_consistent_overlaps(
    item_windows: DataFrame, doc_windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the document-item pairs that meet the overlap threshold.

    If slot values conflict, only verbatim windows count. A conflict that appears only with widened windows affects
    only those windows. If an item has few literals and more names, the names identify it and must match exactly.
    """
    windows = item_windows.join(
        doc_windows.selectExpr(
            "key", "owner as record", "start as found_at", "words as found"
        ),
        "key",
    )
    n_literals, n_names = (
        f"size(filter(kinds, kind -> kind = {kind}))" for kind in (LITERAL, NAME)
    )
    has_enough_literals = (
        f"opening is null or {n_literals} >= least({n_names}, {config.window} / 2)"
    )
    names_match = f"forall(arrays_zip(kinds, words, found), token -> token.kinds != {NAME} or token.words = token.found)"
    tokens = windows.where(f"{has_enough_literals} or {names_match}").selectExpr(
        "record",
        "owner as item",
        "n_tokens",
        "found_at - start as shift",
        "words = found as verbatim",
        "opening is not null as widened",
        "inline(arrays_zip(sequence(start, start + size(words) - 1), kinds, words, found)) as (at, kind, old, new)",
    )

    def is_consistent(condition: str) -> Column:
        slot_filter, name_filter = (
            f"filter (where {condition} and {kind_condition})"
            for kind_condition in (f"kind != {LITERAL}", f"kind = {NAME}")
        )
        repeats_match = F.expr(
            f"size(collect_set(struct(old, new)) {slot_filter}) = size(collect_set(old) {slot_filter})"
        )
        names_distinct = F.expr(
            f"size(collect_set(new) {name_filter}) = size(collect_set(old) {name_filter})"
        )
        return repeats_match & names_distinct

    alignments = tokens.groupBy("record", "item", "n_tokens", "shift").agg(
        F.expr("collect_set(struct(at, verbatim, widened)) as covered"),
        is_consistent("true").alias("all_agree"),
        is_consistent("not widened").alias("plain_agree"),
    )
    matched_tokens = alignments.select("*", F.inline("covered")).where(
        "verbatim or if(widened, all_agree, plain_agree)"
    )
    totals = matched_tokens.groupBy("record", "item", "n_tokens").agg(
        F.expr("size(collect_set(at)) as n_covered"),
        F.expr("size(collect_set(at) filter (where verbatim)) as n_verbatim"),
    )
    meets_threshold = F.col("n_covered") >= F.least(
        F.col("n_tokens") * config.share, F.lit(config.tokens)
    )
    return totals.where(meets_threshold).selectExpr(
        "record",
        "item.item_id",
        "n_covered / n_tokens as coverage",
        "n_verbatim < n_covered as reparameterized",
    )
