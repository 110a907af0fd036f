"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008), in pure Spark SQL.

A spot signature is an anchor word, such as an article, plus the chain of content words that follows it. Anchors are
frequent in prose and rare in menus and lists, so the signature set represents a document's main content. Similar sets
must have similar lengths, so they are partitioned by length and compared only within the same or adjacent partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.llm.corpus import digest, doc_id
from slopewise.storage.folders import materialize

#: Articles and forms of "to be" in English, German, French and Spanish.
ANCHOR_WORDS = """
    the a an is are was were be
    der die das den dem des ein eine ist sind
    le la les l un une du est sont
    el los las una es son
""".split()

#: Additional stop words in the same languages. Chains skip both these and the anchors.
STOP_WORDS = """
    of and to in that it for with as on by this from at or not
    und zu von mit im auf für sich nicht als auch
    de d et à en que qui dans pour pas par sur au
    y del al por con para se su no lo
""".split()

#: Minimum similarity for two fingerprints to match, as recommended in the paper.
THRESHOLD = 0.44


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: after each anchor, take ``chain`` words, using every ``distance``-th content word.

    A span without anchors is long if it has at least ``stretch`` content words, or half of the text's content words.
    In long spans, a fraction ``share`` of the chains is sampled by hash as signatures, so that lists get about the same
    weight as prose. The sampling rate is higher for texts with few distinct content words, and reaches 100% for
    ``stretch`` words or fewer.
    """

    anchors: Sequence[str] = tuple(ANCHOR_WORDS)
    skipped: Sequence[str] = tuple(STOP_WORDS)
    chain: int = 2
    distance: int = 1
    stretch: int = 24
    share: float = 0.25


class MatchResult(NamedTuple):
    """``members`` maps ``doc_id`` to ``class_id``. ``pairs`` has ``class_id``, ``other_id`` and ``likeness``."""

    members: DataFrame
    pairs: DataFrame


def fingerprint(
    text: Column | str, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the distinct spot signatures of the full text as sorted, space-separated hexadecimal hashes.

    Words are lowercased runs of letters and digits. The start of the text also counts as an anchor. Long spans without
    anchors get their own signatures, regardless of anchors elsewhere (see :class:`SpotSignatureConfig`). A text with
    no content words yields a single signature. Null or empty text yields the empty string.
    """
    text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    stop_words = sorted({*config.anchors, *config.skipped})

    def extract_from_words(words: Column) -> Column:
        def extract_from_content(content: Column) -> Column:
            def get_chain(start: Column) -> list[Column]:
                return [
                    F.get(content, start + offset)
                    for offset in range(
                        0, config.chain * config.distance, config.distance
                    )
                ]

            def hash_signature(anchor: Column, start: Column) -> Column:
                return F.xxhash64(anchor, *get_chain(start))

            def to_anchor(pos: Column, n_stop_words_before: Column) -> Column:
                anchor = F.struct(
                    words[pos].alias("word"), (pos - n_stop_words_before).alias("next")
                )
                return F.when(words[pos].isin(*config.anchors), anchor)

            def hash_anchored_chain(anchor: Column) -> Column:
                start = anchor["next"] + (config.distance - 1)
                return F.when(
                    start < F.size(content), hash_signature(anchor["word"], start)
                )

            def get_long_span_positions(start: Column, end: Column) -> Column:
                is_long = end - start >= F.least(
                    F.lit(config.stretch), F.size(content) / 2
                )
                return F.when(is_long, F.sequence(start, end - 1))

            def sample_unanchored_signatures(bounds: Column) -> Column:
                spans = F.zip_with(
                    F.array_prepend(bounds, 0),
                    F.array_append(bounds, F.size(content)),
                    get_long_span_positions,
                )
                starts = F.flatten(F.array_compact(spans))
                sample_rate = F.greatest(
                    F.lit(config.share),
                    config.stretch / F.size(F.array_distinct(content)),
                )
                sampled_starts = _let(
                    sample_rate * 2**32,
                    lambda cutoff: F.filter(
                        starts,
                        lambda start: F.crc32(F.concat_ws(" ", *get_chain(start)))
                        < cutoff,
                    ),
                )
                return F.transform(
                    F.array_append(sampled_starts, 0),
                    lambda start: hash_signature(F.lit(""), start),
                )

            def extract_from_anchors(anchors: Column) -> Column:
                return F.concat(
                    F.array_compact(F.transform(anchors, hash_anchored_chain)),
                    sample_unanchored_signatures(anchors["next"]),
                )

            stop_word_positions = F.array_compact(
                F.transform(words, lambda word, pos: F.when(word.isin(stop_words), pos))
            )
            signatures = _let(
                F.array_compact(F.transform(stop_word_positions, to_anchor)),
                extract_from_anchors,
            )
            return F.when(F.size(content) > 0, signatures).otherwise(
                F.array(F.xxhash64(text))
            )

        return _let(
            F.filter(words, lambda word: ~word.isin(stop_words)), extract_from_content
        )

    hashes = _let(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        extract_from_words,
    )
    hex_hashes = F.transform(
        F.sort_array(F.array_distinct(hashes)), lambda value: F.hex(value)
    )
    return F.when(text == "", "").otherwise(F.array_join(hex_hashes, " "))


def likeness(left: Column | str, right: Column | str, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, which is 1 when they are equal.

    Pairs whose lengths differ too much to reach ``threshold`` are pruned: they get 0 without comparing signatures.
    """
    sizes = n_spots(left), n_spots(right)
    intersection_size = F.size(
        F.array_intersect(F.split(left, " "), F.split(right, " "))
    )
    return (
        F.when(F.equal_null(left, right), 1.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < threshold, 0.0)
        .otherwise(
            _let(intersection_size, lambda count: count / (sizes[0] + sizes[1] - count))
        )
    )


def is_match(
    left: Column | str, right: Column | str, threshold: float = THRESHOLD
) -> Column:
    """Check whether two fingerprints are at most one length partition apart and meet the similarity ``threshold``."""
    left_partition, right_partition = (
        length_partition(n_spots(col), threshold) for col in (left, right)
    )
    return F.when(
        F.abs(left_partition - right_partition) <= 1,
        likeness(left, right, threshold) >= threshold,
    ).otherwise(False)


def n_spots(fingerprint_col: Column | str) -> Column:
    """Count the spot signatures in a fingerprint."""
    n_spaces = F.octet_length(fingerprint_col) - F.octet_length(
        F.replace(fingerprint_col, F.lit(" "))
    )
    return F.when(F.octet_length(fingerprint_col) > 0, n_spaces + 1).otherwise(0)


def length_partition(length: Column, threshold: float = THRESHOLD) -> Column:
    """Return the partition for a signature set of the given length.

    Partition bounds grow by a factor just over 1 / threshold, so matches are at most one partition apart.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return F.floor(
        F.log(F.greatest(length, F.lit(1))) / math.log(1.001 / threshold)
    ).cast("int")


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    config: SpotSignatureConfig = SpotSignatureConfig(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``fingerprint``, ``n_spots`` and ``length_partition``, and compare each row's text with other text columns.

    Each column ``c`` in ``compare_with`` adds ``c_fingerprint``, the exact similarity ``near_c``, and ``matches_c``.
    Texts may have any length, and null is treated as empty. Rows are processed independently, so null or duplicate ids
    and duplicate rows need no special handling. Existing columns with the output names are replaced, and empty input
    produces empty output.
    """
    comparison_cols = {name: f"{name}_fingerprint" for name in compare_with}
    output_cols = {"text": "fingerprint", **comparison_cols}
    fingerprinted = docs.withColumns(
        {
            output_col: fingerprint(name, config)
            for name, output_col in output_cols.items()
        }
    )
    return (
        fingerprinted.withColumn("n_spots", n_spots("fingerprint"))
        .withColumn("length_partition", length_partition(F.col("n_spots"), threshold))
        .withColumns(
            {
                f"near_{name}": likeness("fingerprint", col)
                for name, col in comparison_cols.items()
            }
        )
        .withColumns(
            {
                f"matches_{name}": is_match("fingerprint", col, threshold)
                for name, col in comparison_cols.items()
            }
        )
    )


def match_documents(
    docs: DataFrame,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    threshold: float = THRESHOLD,
) -> MatchResult:
    """Group documents with equal fingerprints into classes, identified by their minimum id, and find similar classes.

    Candidates come from prefix filtering: each class is indexed by its length partition and just enough of its rarest
    signatures that any match must share one. It then probes that partition and the next for longer fingerprints. Rows
    with a null id cannot be identified or paired and are dropped. Other edge cases follow :func:`fingerprint_documents`.
    """
    fingerprinted = docs.where("doc_id is not null").select(
        doc_id(), fingerprint("text", config).alias("fingerprint")
    )
    keyed = materialize(fingerprinted.withColumn("key", digest(F.col("fingerprint"))))
    deduplicated = keyed.groupBy("key").agg(
        F.min("doc_id").alias("class_id"), F.first("fingerprint").alias("fingerprint")
    )
    classes = materialize(deduplicated.withColumn("length", n_spots("fingerprint")))

    postings = classes.where("length > 0").select(
        "key", "length", F.explode(F.split("fingerprint", " ")).alias("spot")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("key").orderBy("count", "spot")
    )
    index = (
        postings.join(postings.groupBy("spot").count(), "spot")
        .withColumn("rarity", rarity_rank)
        .where(
            (F.col("count") > 1)
            & (F.expr("(length - rarity + 1) / length") >= threshold)
        )
        .withColumn("part", length_partition(F.col("length"), threshold))
        .select("spot", "part", F.struct("length", "key").alias("long"))
    )
    probes = index.selectExpr(
        "spot", "explode(array(part, part + 1)) as part", "long as short"
    )
    candidates = (
        probes.join(index, ["spot", "part"])
        .where(
            F.expr("short < long") & (F.expr("short.length / long.length") >= threshold)
        )
        .selectExpr("short.key as one", "long.key as other")
        .distinct()
    )
    for side in ("one", "other"):
        class_lookup = classes.selectExpr(
            f"key as {side}", f"class_id as {side}_id", f"fingerprint as {side}_print"
        )
        candidates = candidates.join(class_lookup, side)
    pairs = candidates.select(
        F.least("one_id", "other_id").alias("class_id"),
        F.greatest("one_id", "other_id").alias("other_id"),
        likeness("one_print", "other_print", threshold).alias("likeness"),
    )
    members = (
        keyed.select("doc_id", "key")
        .join(classes.select("key", "class_id"), "key")
        .drop("key")
    )
    return MatchResult(members, pairs.where(F.col("likeness") >= threshold))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
