"""Deleting the later copies of repeated runs of lines, within and across documents.

Every document becomes a sequence of line ids, and a suffix array over all of them gives, for each line, the longest
run from there on that has occurred before. Texts are touched only to cut those runs out.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.corpus import digest, record, sanitized_text
from slopewise.llm.suffix_array import BLOCK_SIZE, find_longest_previous_matches
from slopewise.llm.support.files import with_sized_output
from slopewise.storage.folders import materialize, scratch_tables

#: A repeated run is deleted from this many characters on, so that a lone "Yes." or "}" stays.
MIN_CHARS = 20
#: Lines are compared and measured without these characters at their ends.
PADDING_CHARS = " \t\r"

_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "runs": pa.list_(pa.struct({"first_line": pa.int32(), "n_lines": pa.int32()})),
    }
)


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, block: int = BLOCK_SIZE
) -> DataFrame:
    """One row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` before, and the ``removed_runs``.

    Lines end at line feeds. A run of them is removed if it has ``min_chars`` characters and the same run starts at an
    earlier line of the corpus, so the first copy of every line stays. ``removed_runs`` lists the gaps as
    ``first_line`` (from 0) and ``n_lines``. A copy of a whole document is left with an empty text.

    Null and empty texts stay as they are, and neither texts nor runs have a length limit. Documents go by id, those
    without one last and ties by a hash of the text. Rows with the same id and text are one document and all get its
    result. Other columns are ignored, and an empty table gives no rows.
    """
    return _apply_line_dedup(docs, min_chars, block).select(
        "record.doc_id", "text", "n_lines", "removed_runs"
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, block: int = BLOCK_SIZE
) -> DataFrame:
    """The documents with all their columns and the texts of :func:`deduplicate_lines`.

    Those that lose everything but white space are left out. ``n_chars``, if present, follows an edited text.
    """
    was_cut = F.size("removed_runs") > 0
    edited = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        edited = edited.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    remaining = _apply_line_dedup(docs, min_chars, block).where(
        ~was_cut | F.col("text").rlike(r"\S")
    )
    return remaining.select(
        F.when(was_cut, edited).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def _apply_line_dedup(docs: DataFrame, min_chars: int, block: int) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_assign_line_ids(docs))
        starts = lines.join(find_longest_previous_matches(lines, store, block), "place")
        match = F.struct("line", F.col("length").cast("int").alias("length"))
        by_record = starts.groupBy("record").agg(
            F.sort_array(F.collect_list(match)).alias("matches")
        )
        repeats = with_sized_output(materialize, lines.count())(by_record)

    @F.arrow_udf("text string, runs array<struct<first_line: int, n_lines: int>>")
    def cut(texts: pa.Array, matches: pa.Array) -> pa.Array:
        rows = zip(texts, matches, strict=True)
        return pa.array(
            (
                _remove_matched_runs(text.as_py(), found.as_py(), min_chars)
                for text, found in rows
            ),
            _REMOVAL_RESULT_TYPE,
        )

    rows = docs.select(record(), "text", F.struct("*").alias("row")).join(
        repeats, "record", "left"
    )
    # Marked as nondeterministic, the function is not repeated for a filter on its result.
    result = cut.asNondeterministic()(
        F.when(F.col("matches").isNotNull(), sanitized_text()), "matches"
    )
    return rows.withColumn("cut", result).select(
        "record",
        "row",
        F.coalesce("cut.text", "text").alias("text"),
        F.size(_lines()).alias("n_lines"),
        F.coalesce("cut.runs", F.array()).alias("removed_runs"),
    )


def _lines() -> Column:
    return F.split(sanitized_text(), "\n")


def _assign_line_ids(docs: DataFrame) -> DataFrame:
    """Every ``line`` of every ``record`` as a ``symbol`` of a ``sequence``, with its ``place`` in the corpus."""
    symbols = F.transform(
        F.transform(_lines(), lambda line: F.btrim(line, F.lit(PADDING_CHARS))), digest
    )
    distinct = docs.select(record(), symbols.alias("symbols")).dropDuplicates(
        ["record"]
    )
    ordered = distinct.repartitionByRange("record").sortWithinPartitions("record")
    lines = ordered.select(
        "record", F.monotonically_increasing_id().alias("sequence"), "symbols"
    )
    lines = lines.select(
        "record", "sequence", F.posexplode("symbols").alias("line", "symbol")
    )
    # Both numbers rise through the corpus. Their sum rises by one within a document and by more between documents.
    return lines.withColumn(
        "place", F.monotonically_increasing_id() + F.col("sequence")
    )


def _remove_matched_runs(
    text: str | None, matches: list[dict] | None, min_chars: int
) -> dict | None:
    """A text without its long enough matches, and these joined into runs. None if it has no matches."""
    if matches is None:
        return None
    lines, edges = text.split("\n"), [0]
    chars_before = [0, *accumulate(len(line.strip(PADDING_CHARS)) for line in lines)]
    for match in matches:
        first, end = match["line"], match["line"] + match["length"]
        if chars_before[end] - chars_before[first] < max(min_chars, 1):
            continue
        if len(edges) > 1 and first <= edges[-1]:
            edges[-1] = max(end, edges[-1])
        else:
            edges += [first, end]
    stretches = list(pairwise([*edges, len(lines)]))
    return {
        "text": "\n".join(
            line for first, end in stretches[::2] for line in lines[first:end]
        ),
        "runs": [(first, end - first) for first, end in stretches[1::2]],
    }
