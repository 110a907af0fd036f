"""A document quality classifier that weights passages by learned attention. See ``passages`` and ``attention``.

The network has a fixed size and is trained in a single task on a bounded sample of the labeled documents. Scoring
reads every passage of every document and needs no shuffle. A document's score depends only on its text.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.attention import GatedAttention
from slopewise.llm.corpus import doc_id, record, sanitized_text
from slopewise.llm.passages import extract_passage_features
from slopewise.llm.support.spans import as_structs, parent_indices
from slopewise.llm.support.tasks import broadcast, apply_text_udf
from slopewise.plans.execution import create_small_df, top_n

THRESHOLD = 0.5
BATCH_DOCUMENTS = 48


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 6_000,
    max_bytes: int = 24_000_000,
    steps: int = 600,
) -> GatedAttention:
    """Train a classifier on the 0/1 column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    The training sample is selected by a hash of id and text, and holds at most ``max_documents`` documents and
    ``max_bytes`` of text, without truncating any. Null labels and labels with no matching document are ignored,
    multiple labels for one id are averaged, and duplicate rows count once. With no training data, every score is 0.5.
    """

    def fit(sample: pa.Table) -> pa.Table:
        record_batches = (
            sample.sort_by("draw").combine_chunks().to_batches(BATCH_DOCUMENTS)
        )
        batches = [
            (extract_passage_features(batch["text"]), batch["label"].to_numpy())
            for batch in record_batches
        ]
        network = GatedAttention(
            np.concatenate([passages.statistics for passages, _ in batches])
        )
        network.train(batches, steps)
        return pa.table({"weights": [pickle.dumps(vars(network))]})

    model = GatedAttention(extract_passage_features(pa.array([""])).statistics)
    grouped_sample = _sample_labeled_texts(
        docs, labels, label_col, max_documents, max_bytes
    ).groupBy()
    for (weights,) in grouped_sample.applyInArrow(fit, "weights binary").collect():
        vars(model).update(pickle.loads(weights))
    return model


def score_documents(
    docs: DataFrame, model: GatedAttention, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document, producing one output row per input row.

    Returns ``doc_id``, ``score``, ``n_passages``, ``top_passage``, ``top_attention`` and ``predicted``. ``score``
    estimates the probability of label 1, and ``predicted`` is 1 when it is at least ``threshold``. ``top_passage`` is
    the zero-based index of the passage with the highest attention, with ties going to the first.

    Null or empty text counts as one empty passage, and long texts are not truncated. Null and duplicate ids are
    passed through. Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select(
        doc_id(), _quality_score_column(docs, model).alias("assessment")
    ).select("doc_id", "assessment.*")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: GatedAttention, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which :func:`score_documents` predicts 1, preserving all columns."""
    return docs.where(_quality_score_column(docs, model)["score"] >= threshold)


def _quality_score_column(docs: DataFrame, model: GatedAttention) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        passages = extract_passage_features(texts)
        result = broadcast_model.value.forward(passages)
        doc_starts = passages.bounds[:-1]
        top_indices = np.lexsort((-result.attention, parent_indices(passages.bounds)))[
            doc_starts
        ]
        return as_structs(
            score=result.scores,
            n_passages=np.diff(passages.bounds),
            top_passage=top_indices - doc_starts,
            top_attention=result.attention[top_indices],
        )

    return apply_text_udf(
        score_batch,
        "score double, n_passages long, top_passage long, top_attention double",
    )


def _sample_labeled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> DataFrame:
    """Sample labeled texts, with their hash in ``draw``.

    Selection runs on hashes and sizes first, so unselected texts are never shuffled.
    """
    mean_labels = labels.groupBy(doc_id()).agg(
        F.avg(F.col(label_col).cast("double")).alias("label")
    )
    valid_labels = mean_labels.where("label between 0 and 1")
    texts = docs.select(doc_id(), F.xxhash64(record()).alias("draw"), sanitized_text())
    candidates = (
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .join(valid_labels, "doc_id")
        .distinct()
    )
    sampled_rows, remaining_bytes = [], max_bytes
    for row in top_n(candidates, max_documents, "draw").toArrow().to_pylist():
        if row["size"] <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row["size"]
    sampled_labels = F.broadcast(
        create_small_df(
            docs.sparkSession, sampled_rows, "doc_id long, draw long, label double"
        )
    )
    return texts.join(sampled_labels, ["doc_id", "draw"]).dropDuplicates(
        ["doc_id", "draw"]
    )
