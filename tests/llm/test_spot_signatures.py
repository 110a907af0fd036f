from __future__ import annotations

import random
import zlib
from itertools import combinations, pairwise

import pytest
import regex

from slopewise.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_documents,
    match_documents,
)
from slopewise.plans.execution import create_small_df
from tests.llm.corpora import awkward, create_documents_df, sort_rows, generate_prose
from tests.support.compare import assert_same_rows


def spots_of(text, spots=SpotSignatureConfig()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stopwords = {*spots.anchors, *spots.skipped}

    def build_chain(window, offset):
        return tuple(
            [word for word in window if word not in stopwords][
                offset :: spots.distance
            ][: spots.chain]
        )

    anchors = [(pos, word) for pos, word in enumerate(words) if word in spots.anchors]
    anchored_spots = {
        (word, build_chain(words[pos : pos + 60], spots.distance - 1))
        for pos, word in anchors
    }
    content_words = [word for word in words if word not in stopwords]
    if not content_words:
        return frozenset(filter(None, [text]))
    signatures = {spot for spot in anchored_spots if spot[1]} | {
        ("", build_chain(words, 0))
    }
    sample_rate = max(spots.share, spots.stretch / len(set(content_words)))
    for start, end in pairwise([0, *(pos for pos, _ in anchors), len(words)]):
        chains = [
            build_chain(words[pos : pos + 60], 0)
            for pos in range(start, end)
            if words[pos] not in stopwords
        ]
        if len(chains) >= min(spots.stretch, len(content_words) / 2):
            signatures |= {
                ("", chain)
                for chain in chains
                if zlib.crc32(" ".join(chain).encode()) < sample_rate * 2**32
            }
    return frozenset(signatures)


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(
            anchors=["the", "of"], skipped=["and"], chain=3, distance=2
        ),
    ],
)
def test_signature_counts_and_similarities_match_reference(spark, spots):
    rng = random.Random(16)
    texts = [text for _, text in awkward()] + [
        "!!!",
        "???",
        "the the",
        "red green blue red green",
        "bees of the",
    ]
    pairs = [
        (text, other)
        for text in texts
        for other in (
            text,
            (text or "")[:150] + generate_prose(rng, 9),
            rng.choice(texts),
        )
    ]
    df = create_small_df(spark, pairs, "text string, other string")
    rows = fingerprint_documents(df, ["other"], spots).collect()
    assert [row.n_spots for row in rows] == [
        len(spots_of(text, spots)) for text, _ in pairs
    ]
    assert [row.near_other for row in rows] == [
        jaccard(*(spots_of(text, spots) for text in pair)) for pair in pairs
    ]


def test_adding_anchor_preserves_signatures_of_unanchored_spans(spark):
    # Pairs of synthetic keyword lists. The second list adds one anchor word near the end or two in the middle.
    keyword_lists = [
        " ".join(f"item{i}" for i in range(length)) for length in (6, 30, 300)
    ]
    pairs = [(text, f"{text} the end") for text in keyword_lists]
    pairs.append(
        (
            keyword_lists[-1],
            keyword_lists[-1]
            .replace("item100", "the item100")
            .replace("item200", "a item200"),
        )
    )
    rows = fingerprint_documents(
        create_small_df(spark, pairs, "text string, other string"), ["other"]
    ).collect()
    assert [row.near_other for row in rows] == [
        jaccard(*map(spots_of, pair)) for pair in pairs
    ]
    assert all(row.matches_other for row in rows)
    assert all(row.near_other > 0.85 for row in rows[1:])


def test_signatures_are_robust_to_case_punctuation_and_boilerplate(spark):
    article = generate_prose(random.Random(17), 400)
    versions = [
        (
            article,
            article.upper().replace(".", " --"),
            f"Home | News | Login\n{article}\nContact | Imprint",
        )
    ]
    df = create_small_df(spark, versions, "text string, restyled string, framed string")
    (row,) = fingerprint_documents(df, ["restyled", "framed"]).collect()
    assert row.fingerprint == row.restyled_fingerprint
    assert row.near_framed > 0.85 and row.matches_framed


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_similar_pairs_match_brute_force(spark, threshold):
    rng = random.Random(18)
    sources = [generate_prose(rng, 500).split() for _ in range(5)]
    excerpts = [
        " ".join(rng.choice(sources)[rng.choice([0, 20]) : rng.randrange(30, 500, 10)])
        for _ in range(120)
    ]
    documents = [(doc_id, text) for doc_id, text in awkward() if doc_id != 9] + list(
        enumerate(excerpts, 100)
    )
    members_df, pairs_df = match_documents(
        create_documents_df(spark, documents), threshold=threshold
    )

    doc_spots = [
        (doc_id, spots_of(text)) for doc_id, text in documents if doc_id is not None
    ]
    canonical_ids = {
        spot_set: min(doc_id for doc_id, other in doc_spots if other == spot_set)
        for _, spot_set in doc_spots
    }
    assert sort_rows(members_df.collect()) == sort_rows(
        (doc_id, canonical_ids[spot_set]) for doc_id, spot_set in doc_spots
    )
    scored_pairs = [
        (*sorted([canonical_ids[a], canonical_ids[b]]), jaccard(a, b))
        for a, b in combinations(canonical_ids, 2)
    ]
    expected_pairs = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert len(expected_pairs) > 50
    assert_same_rows(pairs_df.collect(), expected_pairs)


def test_fingerprinting_preserves_columns_and_uses_no_python_udfs(spark):
    docs_df = create_documents_df(spark, awkward())
    result_df = fingerprint_documents(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_spots", "length_partition"]
    assert [(row.doc_id, not row.fingerprint) for row in result_df.collect()] == [
        (doc_id, not text) for doc_id, text in awkward()
    ]
    empty_df = create_documents_df(spark, [])
    assert (
        fingerprint_documents(empty_df).collect()
        == match_documents(empty_df).pairs.collect()
        == []
    )
    assert not regex.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
