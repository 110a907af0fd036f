from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slopewise.llm.minhash import MinHashConfig
from slopewise.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from slopewise.llm.support.components import merge_connected_components
from slopewise.plans.execution import create_small_df
from slopewise.storage.folders import scratch_tables
from tests.llm.corpora import (
    awkward,
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_tuples,
    split_words,
)


def make_shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(documents, shingle_size):
    """Return each document's ID, shingle count and the minimum ID in its connected component."""
    shingle_sets, labels = [
        make_shingles(text, shingle_size) for _, text in documents
    ], list(range(len(documents)))
    for i, j in combinations(range(len(documents)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = sorted(
        (doc_id, label)
        for (doc_id, _), label in zip(documents, labels)
        if doc_id is not None
    )
    min_ids = {label: doc_id for doc_id, label in reversed(labeled_ids)}
    return sort_rows(
        (doc_id, len(shingles), min_ids.get(label))
        for (doc_id, _), shingles, label in zip(documents, shingle_sets, labels)
    )


def mutate_text(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicates():
    """Generate variants above and below the similarity threshold, a chain of successive edits, and short texts."""
    rng = random.Random(4)
    texts = ["Yes", "yes", " YES\n", "yes no", "É", "é", "a b c d", "a b c d e"]
    for size in (2, 2, 3, 8, 70):
        base = generate_prose(rng, 120)
        texts += [
            mutate_text(rng, base, rng.randint(0 if size < 70 else 1, 4))
            for _ in range(size)
        ]
    texts.append(generate_prose(rng, 120))
    for _ in range(25):
        texts.append(mutate_text(rng, texts[-1], 2))
    exactly_at_threshold = [f"w{i}" for i in range(13)]
    texts += [" ".join(exactly_at_threshold[:size]) for size in (13, 11, 9)] + [
        generate_prose(rng, 60) for _ in range(40)
    ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


@pytest.mark.parametrize("cell_size", [250_000, 1_500])
def test_near_duplicate_groups_match_brute_force(spark, cell_size):
    documents = make_near_duplicates() + awkward()
    rows = near_duplicate_groups(
        create_documents_df(spark, documents), MinHashConfig(4), cell_size
    ).collect()
    assert sort_rows(row[:3] for row in rows) == brute_force_clusters(documents, 4)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(5)
    base = generate_prose(rng, 300)
    duplicates = [
        (1000 + i, base if i % 2 else mutate_text(rng, base, 1)) for i in range(600)
    ]
    docs_df = create_documents_df(spark, awkward() + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df, cell_size=20_000)
    assert deduplicated_df.dtypes == docs_df.dtypes
    null_id_duplicate = (None, dict(awkward())[2**63 - 1])
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        {*awkward(), duplicates[0]} - {null_id_duplicate}
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_minhash_collisions_follow_binomial_distribution():
    minhash = MinHashConfig(1)
    words = [f"w{i}" for i in range(100_000)]
    texts = [
        " ".join(words[start + shift : start + shift + 45])
        for start in range(0, 100_000, 50)
        for shift in (0, 5)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx(
        (128 * 0.8, np.sqrt(128 * 0.8 * 0.2)), abs=0.35
    )
    assert collisions.min() > minhash.min_collisions == 77


def test_connected_components_merges_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (200, leaf) for leaf in range(100, 130)
    ]
    nodes_df = spark.range(202).selectExpr("id", "id as label")
    with scratch_tables(spark) as store:
        merged_df = merge_connected_components(
            nodes_df,
            "label",
            create_small_df(spark, edges, "one long, other long"),
            store,
        )
        labels = dict(merged_df.select("id", "label").collect())
    assert (
        len({labels[node] for node in range(61)})
        == len({labels[node] for node in (200, *range(100, 130))})
        == 1
    )
    assert len(set(labels.values())) == 202 - 60 - 30
