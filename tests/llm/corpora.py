"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.plans.execution import create_small_df

Document = tuple[int | None, str | None]

COMMON_WORDS = "the of and a to is in that was for".split()
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()

#: Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row record digest node score kept lines runs length rank start sequence_id fingerprint item_id a.b".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences that mix common English words with nonsense words."""
    words, at_sentence_boundary = [], True
    for _ in range(n_words):
        word = (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = rng.random() < 0.1
        words.append(word + "." * at_sentence_boundary)
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def awkward() -> list[Document]:
    """Return edge-case documents: nulls, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    rng = random.Random(7)
    duplicate_text = generate_prose(rng, 40)
    shared_text = generate_prose(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (4, "word"),
        (5, "\n".join(generate_prose(rng, 100) for _ in range(300))),
        (6, "x" * 20_000),
        (
            7,
            "Ünï\u00a0 cödé\u2003\n 東京は\u3000 晴れ 🙂🙂\x00\x1c \x85 it's  12,5.  <|endoftext|> end.\n\n",
        ),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, generate_prose(rng, 30)),
        (9, generate_prose(rng, 35)),
        (None, shared_text),
        (None, generate_prose(rng, 20)),
        (None, None),
        (-(2**63), generate_prose(rng, 25)),
        (2**63 - 1, shared_text),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a documents DataFrame with a few partitions and extra columns that are null or clash with internal ones."""
    base_df = create_small_df(spark, documents, "doc_id long, text string").coalesce(3)
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return base_df.selectExpr(
        "*", "bigint(length(text)) as n_chars", "string(null) as lang"
    ).select("*", *extra_cols)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(df.select(*columns).collect())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
