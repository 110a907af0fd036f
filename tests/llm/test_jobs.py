"""End-to-end tests for the built-in corpus jobs on the bundled tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slopewise.llm import jobs, sql
from tests.llm.corpora import sort_rows, collect_tuples, split_words
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder(request, data_root):
    return data_root / request.config.getoption("--scale")


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda job: job(spark, str(folder))


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


@pytest.fixture
def database(folder):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(folder / "documents.parquet"))
        yield connection


def hash_fold(key, n_folds):
    return zlib.crc32(str(key).encode()) % n_folds


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_near_duplicates(run, database):
    assert_same_rows(
        run(jobs.near_duplicates).collect(),
        database.sql(sql.NEAR_DUPLICATE_GROUPS).fetchall(),
    )


def test_quality_scores(run, folder, texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
    }
    rows = run(jobs.quality_scores).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, hash_fold(doc_id, 3) == 1) for doc_id in sorted(texts)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    eval_rows = [
        row
        for row in rows
        if row.held_out and labels.get(row.doc_id) is not None and texts[row.doc_id]
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97


def test_benchmark_leaks(run, folder, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").casefold()))

    items = [
        normalize(text)
        for text in pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
        if text
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, items))
    }
    assert contaminated_ids
    assert collect_tuples(
        run(jobs.benchmark_leaks), "doc_id", "contaminated"
    ) == sort_rows((doc_id, doc_id in contaminated_ids) for doc_id in texts)


def test_shard_assignment(run, texts):
    rows = run(jobs.shard_assignment).collect()
    expected = (
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    )
    assert sorted(row[:4] for row in rows) == sorted(expected)
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    }
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}


def test_token_counts(run, texts, token_ids):
    rows = run(jobs.token_counts).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    )
    reference_total = sum(len(token_ids(text)) for text in texts.values())
    assert sum(row.n_tokens for row in rows) == pytest.approx(reference_total, rel=0.1)


def test_token_files(run, texts, token_ids):
    encoded = {doc_id: token_ids(texts[doc_id]) for doc_id in sorted(texts)}
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]
    assert sorted(run(jobs.token_files).collect()) == expected


def test_repeated_lines(run, texts):
    deduplicated = dict(collect_tuples(run(jobs.repeated_lines), "doc_id", "text"))

    def get_long_lines(corpus):
        lines = (
            (doc_id, line.strip(" \t\r"))
            for doc_id in sorted(corpus)
            for line in (corpus[doc_id] or "").split("\n")
        )
        return [(doc_id, line) for doc_id, line in lines if len(line) >= 20]

    first_doc_by_line = {
        line: doc_id for doc_id, line in reversed(get_long_lines(texts))
    }
    assert deduplicated.keys() == texts.keys()
    assert sorted(get_long_lines(deduplicated)) == sorted(
        (doc_id, line) for line, doc_id in first_doc_by_line.items()
    )


def test_packed_sequences(run, texts, token_ids):
    rows = run(jobs.packed_sequences).collect()
    encoded = {doc_id: token_ids(text) for doc_id, text in texts.items()}
    assert all(
        row.ids_crc32 == checksum(encoded[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    n_tokens = sum(map(len, encoded.values()))
    assert sum(row.length for row in rows) == n_tokens
    assert max(row.offset + row.length for row in rows) == 2048
    assert len({row.sequence_id for row in rows}) <= 1.01 * n_tokens / 2048 + 2


def test_language_model_scores(run, texts, database):
    held_out_ids = sorted(doc_id for doc_id in texts if hash_fold(doc_id, 5) == 1)
    database.register("held_out", pa.table({"doc_id": held_out_ids}))
    scores = run(jobs.language_model_scores)
    baseline = scores.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(baseline.collect(), database.sql(sql.UNIGRAM_SCORES).fetchall())
    eval_rows = scores.where("held_out").collect()
    assert sorted(row.doc_id for row in eval_rows) == held_out_ids
    assert np.median([row.bits_per_byte for row in eval_rows]) < 3
