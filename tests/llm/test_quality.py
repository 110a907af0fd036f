from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from slopewise.llm.attention import GatedAttention
from slopewise.llm.passages import PASSAGE_WORDS, extract_passage_features
from slopewise.llm.quality import (
    _sample_labeled_texts,
    drop_low_quality,
    fit_classifier,
    score_documents,
)
from slopewise.plans.execution import create_small_df
from tests.llm.corpora import (
    awkward,
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_tuples,
)

# Synthetic spam that differs from normal prose only in its vocabulary.
SPAM_WORDS = "casino jackpot winner bonus".split()


def make_labelled_corpus(n_docs):
    """Return documents made of full passages and a map of doc ID to its corrupted passage index (None if clean)."""
    rng = random.Random(9)
    documents = []
    corrupted_indices = {}
    for doc_id in range(n_docs):
        passages = [
            generate_prose(rng, PASSAGE_WORDS).split() for _ in range(rng.randint(2, 9))
        ]
        corrupted_indices[doc_id] = index = (
            rng.randrange(len(passages)) if doc_id % 2 else None
        )
        if doc_id % 4 == 1:
            passages[index] = [f"{word.upper()}!!" for word in passages[index]]
        elif doc_id % 4 == 3:
            passages[index][::6] = rng.choices(SPAM_WORDS, k=PASSAGE_WORDS // 6)
        documents.append(
            (doc_id, " ".join(word for passage in passages for word in passage))
        )
    return documents, corrupted_indices


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    documents, corrupted_indices = make_labelled_corpus(400)
    labels_df = create_labels_df(
        spark,
        [(doc_id, int(index is None)) for doc_id, index in corrupted_indices.items()],
    )
    return fit_classifier(create_documents_df(spark, documents), labels_df)


def test_classifies_held_out_documents_and_attends_to_corrupted_passage(spark, model):
    documents, corrupted_indices = make_labelled_corpus(600)
    rows = score_documents(create_documents_df(spark, documents[400:]), model).collect()
    assert (
        np.mean(
            [row.predicted == (corrupted_indices[row.doc_id] is None) for row in rows]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                row.top_passage == corrupted_indices[row.doc_id]
                for row in rows
                if row.doc_id % 2
            ]
        )
        > 0.95
    )


def test_detects_spam_at_end_of_long_document(spark, model):
    long_text = generate_prose(random.Random(1), 40 * PASSAGE_WORDS)
    docs_df = create_documents_df(
        spark, [(0, long_text), (1, long_text + " BUY!!" * 96)]
    )
    scores = dict(collect_tuples(score_documents(docs_df, model), "doc_id", "score"))
    assert scores[0] > 0.5 > scores[1]


def test_gradients_match_finite_differences():
    rng = random.Random(2)
    passages = extract_passage_features(
        pa.array([generate_prose(rng, size) for size in (0, 30, 130)])
    )
    labels = np.array([0, 1, 0.5])
    network = GatedAttention(passages.statistics)
    network.train([(passages, labels)], 5)

    def compute_loss():
        scores = network.forward(passages).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(passages, labels)[0].items():
        direction = np.random.default_rng(0).normal(size=gradient.shape)
        loss_before = compute_loss()
        network.layers[name] += 1e-7 * direction
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-7
        ), name


def test_batch_scores_match_individual_scores_for_edge_cases(spark, model):
    docs_df = create_documents_df(spark, awkward())
    expected = [
        (
            doc_id,
            text,
            model.forward(extract_passage_features(pa.array([text or ""]))).scores[0],
        )
        for doc_id, text in awkward()
    ]
    rows = score_documents(docs_df, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _, _ in expected]
    assert [row.score for row in rows] == pytest.approx(
        [score for _, _, score in expected]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df, "doc_id", "text") == sort_rows(
        (doc_id, text) for doc_id, text, score in expected if score >= 0.5
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = create_documents_df(spark, awkward())
    labels_df = create_labels_df(
        spark, [(1, 0), (4, None), (5, 1), (8, 1), (8, 0), (None, 1), (77, 1)]
    )
    sample = _sample_labeled_texts(docs_df, labels_df, "quality", 10, 1000).collect()
    assert sorted((row["doc_id"], row["label"]) for row in sample) == [
        (1, 0.0),
        (8, 0.5),
    ]
    assert _sample_labeled_texts(docs_df, labels_df, "quality", 2, 10**9).count() == 2


def test_untrained_classifier_accepts_all_documents(spark):
    untrained_model = fit_classifier(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert set(
        collect_tuples(
            score_documents(create_documents_df(spark, awkward()), untrained_model),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}
    assert (
        score_documents(create_documents_df(spark, []), untrained_model).collect() == []
    )
