"""Exact corpus word counts and a baseline unigram score with additive smoothing (alpha = 0.5).

Text is split on ASCII whitespace, A to Z are lowercased, and each word is identified by its 64-bit hash. A document's
tokens are its words followed by an end-of-document token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.corpus import sanitized_text
from slopewise.llm.support.spans import (
    as_lists,
    as_structs,
    lengths_to_bounds,
    sums,
    word_hashes,
)
from slopewise.llm.support.tasks import broadcast, apply_text_udf, rebatch_by_text_size
from slopewise.storage.folders import materialize, scratch_tables

#: Maximum number of frequent tokens whose counts are broadcast. The rest are looked up with a join.
MAX_FREQUENT_TOKENS = 500_000

_END_TOKEN = 0


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the documents with its ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate(
                [
                    _hash_tokens(chunk["text"])[0]
                    for chunk in rebatch_by_text_size([batch])
                ]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_batches, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame,
    training: DataFrame,
    *passthrough_cols: Column,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Score each row of ``docs`` with a smoothed unigram model fitted on ``training``.

    Returns ``passthrough_cols``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. The score is the sum
    of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens, where ``c`` is the token's count in ``training``,
    ``N`` is the total token count and ``V`` is the vocabulary size. Only rare tokens are shuffled, to avoid skew.
    """
    with scratch_tables(docs.sparkSession) as store:
        counts = store(count_words(training))
        vocab_size, total_tokens, count_threshold = 0, 0, math.inf
        log2_buckets = counts.groupBy(F.length(F.bin("count"))).agg(
            F.min("count"), F.count("*"), F.sum("count")
        )
        for _, min_count, n_distinct, bucket_total in sorted(
            log2_buckets.collect(), reverse=True
        ):
            vocab_size, total_tokens = (
                vocab_size + n_distinct,
                total_tokens + bucket_total,
            )
            if vocab_size <= frequent_tokens:
                count_threshold = min_count

        frequent_scores = _score_frequent_tokens(
            counts.where(F.col("count") >= count_threshold)
        )
        scored = docs.select(
            F.struct(*passthrough_cols).alias("carried"), frequent_scores.alias("part")
        )
        scored = store(
            scored.select(
                "carried", "part.*", F.monotonically_increasing_id().alias("number")
            )
        )
        rare_scores = (
            scored.select("number", F.inline("others"))
            .join(counts, "token")
            .groupBy("number")
            .agg(
                F.sum("times").alias("n_rare"),
                F.expr("sum(times * log10(2 * count + 1))").alias("rare_gain"),
            )
        )
        unseen_log_prob = math.log10(0.5 / (total_tokens + 0.5 * (vocab_size + 1)))
        return materialize(
            scored.join(rare_scores, "number", "left").select(
                "carried.*",
                "n_tokens",
                (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
                F.lit(total_tokens).cast("long").alias("train_tokens"),
                (
                    F.col("n_tokens") * unseen_log_prob
                    + F.col("gain")
                    + F.zeroifnull("rare_gain")
                ).alias("base_score"),
            )
        )


def _score_frequent_tokens(frequent_counts: DataFrame) -> Column:
    """Return a struct column that scores each text against the broadcast frequent tokens.

    ``gain`` is their total log-probability gain over unseen tokens. ``others`` lists each remaining token with its
    count in the text (``times``).
    """
    table = frequent_counts.toArrow()
    gains = np.append(np.log10(2.0 * table["count"].to_numpy() + 1), 0)
    broadcast_lookup = broadcast(
        frequent_counts.sparkSession, (pd.Index(table["token"].to_numpy()), gains)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        (tokens, bounds), (index, gains) = _hash_tokens(texts), broadcast_lookup.value
        positions = index.get_indexer(tokens)
        missing = np.flatnonzero(positions < 0)
        pairs = pd.DataFrame(
            {
                "text": np.searchsorted(bounds, missing, "right") - 1,
                "token": tokens[missing],
            }
        )
        rare_counts = pairs.groupby(
            ["text", "token"], sort=False, as_index=False
        ).size()
        rare_structs = as_structs(
            token=rare_counts["token"].to_numpy(), times=rare_counts["size"].to_numpy()
        )
        return as_structs(
            n_tokens=np.diff(bounds),
            n_frequent=sums(positions >= 0, bounds),
            gain=sums(gains[positions], bounds),
            others=as_lists(
                rare_structs,
                lengths_to_bounds(
                    np.bincount(rare_counts["text"], minlength=len(texts))
                ),
            ),
        )

    others_field = "others array<struct<token: long, times: long>>"
    return apply_text_udf(
        score_texts, f"n_tokens long, n_frequent long, gain double, {others_field}"
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes.view(np.int64), bounds[1:], _END_TOKEN), bounds + np.arange(
        len(bounds)
    )
