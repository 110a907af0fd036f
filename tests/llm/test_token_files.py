from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from slopewise.llm.token_files import open_part, read_token_files, write_token_files
from tests.llm.corpora import awkward, create_documents_df, sort_rows, generate_prose


def read_token_ids(spark, path):
    rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows]


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path, token_ids):
    output_dir = tmp_path / "with space"
    write_token_files(create_documents_df(spark, awkward()), str(output_dir))
    actual = read_token_ids(spark, output_dir)
    assert sort_rows(actual) == sort_rows(
        (doc_id, token_ids(text)) for doc_id, text in awkward()
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        (doc_id for doc_id, _ in awkward()),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )


def test_part_files_concatenate_into_contiguous_token_stream(
    spark, tmp_path, token_ids, fragmented
):
    rng = random.Random(1)
    documents = [
        (doc_id, generate_prose(rng, rng.randrange(30)))
        for doc_id in rng.sample(range(-5000, 5000), 900)
    ]
    manifest_df = write_token_files(
        create_documents_df(spark, documents), str(tmp_path), part_tokens=1000
    )
    parts = sorted(manifest_df.collect(), key=lambda part: part.first_token)
    expected = [(doc_id, token_ids(text)) for doc_id, text in sorted(documents)]
    assert len(parts) > 8
    all_tokens = np.concatenate(
        [np.memmap(tmp_path / f"{part.part}.tokens", "<u2", "r") for part in parts]
    )
    assert all_tokens.tolist() == [token for _, ids in expected for token in ids]
    for part in parts:
        tokens, offsets, doc_ids = open_part(str(tmp_path), part.part, part.token_type)
        assert (offsets.dtype, len(offsets), offsets[-1]) == (
            np.uint64,
            part.n_documents + 1,
            part.n_tokens,
        )
        assert (doc_ids[0], tokens[: offsets[1]].tolist()) == expected[
            part.first_document
        ]
    assert read_token_ids(spark, tmp_path) == expected


def test_large_token_ids_use_uint32_and_orphan_files_are_ignored(
    spark, tmp_path, token_ids
):
    (tmp_path / "failed-attempt.tokens").write_bytes(b"\x01")
    manifest_df = write_token_files(
        create_documents_df(spark, [(1, "one two")]), str(tmp_path), end_id=70_000
    )
    assert manifest_df.first().token_type == "<u4"
    assert read_token_ids(spark, tmp_path) == [
        (1, [*token_ids("one two")[:-1], 70_000])
    ]


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path))
    assert read_token_ids(spark, tmp_path) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(create_documents_df(spark, [(1, "late")]), str(tmp_path))
