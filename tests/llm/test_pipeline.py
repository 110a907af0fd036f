from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from slopewise.llm.corpus import read_documents
from slopewise.plans.execution import create_small_df
from tests.llm.corpora import awkward, create_documents_df, generate_prose

# Synthetic benchmark question written for these tests.
QUESTION_TEMPLATE = "{} buys {} bags of rice and carries them {} {} to the village. How many bags does {} have left at the end?"


def write_data_folder(spark, path, documents, labels):
    create_documents_df(spark, documents).write.parquet(f"{path}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_items = [(1, QUESTION_TEMPLATE.format("Ida", 3, 2, "km", "Ida"))]
    create_small_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, token_ids
):
    rng = random.Random(19)
    footer = "Thank you for reading this made-up page."
    clean = {
        doc_id: generate_prose(rng, rng.randint(60, 300)) for doc_id in range(100, 160)
    }
    clean[100] += f"\n{footer}"
    clean[101] = generate_prose(rng, 2_000)
    low_quality = {
        doc_id: " ".join(
            f"{word.upper()}!!" for word in generate_prose(rng, 80).split()
        )
        for doc_id in range(200, 230)
    }
    article = generate_prose(rng, 90)
    duplicated_or_contaminated = {
        300: clean[102],
        301: f"{article}\n{footer}",
        302: clean[101].replace(" ", " also ", 3),
        303: f"{generate_prose(rng, 150)} {QUESTION_TEMPLATE.format('Omar', 17, 5, 'miles', 'Omar')} {generate_prose(rng, 50)}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        (clean | low_quality | duplicated_or_contaminated).items(),
        labels,
    )

    tokens_by_doc = defaultdict(list)
    for row in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: token_ids(text) for doc_id, text in (clean | {301: article}).items()
    }


@pytest.mark.parametrize("documents", [awkward(), []], ids=["awkward", "empty"])
def test_intermediate_stages_preserve_schema(spark, tmp_path, documents):
    data_dir = write_data_folder(spark, tmp_path, documents, [(None, 1), (4, None)])
    docs_df = input_df = read_documents(spark, data_dir)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
    # Two edge-case rows are dropped: a repeated row and a duplicate with a null ID.
    assert docs_df.where("piece = 0").count() == max(0, len(documents) - 2)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_triggers_jvm_gc_and_reads_through_hadoop_filesystem(
    spark, tmp_path, settings, name
):
    write_data_folder(spark, tmp_path, [(1, generate_prose(random.Random(20), 80))], [])
    mount_table = name.replace("_", "-")
    settings(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    data_dir = f"viewfs://{mount_table}/data"
    jvm = spark._jvm

    # Surviving a full GC promotes this object to the old generation, where minor GCs cannot collect it.
    tenured_object = jvm.java.lang.Object()
    weak_ref = jvm.java.lang.ref.WeakReference(tenured_object)
    jvm.java.lang.System.gc()
    # Release synchronously: detached objects are queued for cleanup and may still be referenced when the stage starts.
    tenured_object._gateway_client.garbage_collect_object(
        tenured_object._target_id, enqueue=False
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_documents(spark, data_dir), data_dir
    )
    assert weak_ref.refersTo(None)
    assert [row.doc_id for row in result_df.collect()] == [1]
