from __future__ import annotations

import math
import pickle
import random
import string
import time
import timeit
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slopewise.llm import context_tables, lm_scoring
from slopewise.llm.context_mixing import (
    ORDERS,
    ContextModel,
    Mixer,
    Nibbles,
    SparseCounts,
    NibbleEncoder,
    _context_hashes,
    to_byte_stream,
)
from slopewise.llm.context_tables import (
    ShardLayout,
    build_chunks,
    counted_tables,
    look_up,
    unpack_chunk,
)
from slopewise.llm.lm_scoring import score_with_language_model, train_context_model
from slopewise.llm.support.integers import distinct_places, pack_sorted, unpack_sorted
from slopewise.llm.word_counts import unigram_scores
from slopewise.storage.folders import scratch_tables, get_shared_folder
from tests.llm.corpora import awkward, create_documents_df, generate_prose, split_words
from tests.support.compare import assert_same_rows


def reference_unigram_scores(documents, training):
    counts = Counter(
        token for _, text in training for token in (*split_words(text), None)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in (*split_words(text), None)])
        for doc_id, text in documents
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            sum(math.log10((freq + 0.5) / smoothed_total) for freq in freqs),
        )
        for doc_id, freqs in counts_by_doc
    ]


def generate_markov_text(rng, n_words):
    """Generate text from a 60-word Markov chain with two successors per word (one bit of entropy per word)."""
    vocabulary = sorted(set(generate_prose(random.Random(0), 200).lower().split()))[:60]
    state = 0
    words = []
    for _ in range(n_words):
        state = (7 * state + rng.choice([1, 24])) % 60
        words.append(vocabulary[state])
    return " ".join(words)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(10)
    return create_documents_df(
        spark, [(doc_id, generate_markov_text(rng, 200)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_context_model(training, table_bits=13, stream_bytes=150_000)


def test_cross_entropy_is_near_optimal_on_held_out_text_and_high_on_shuffled_text(
    model,
):
    rng = random.Random(11)
    words = generate_markov_text(rng, 2000).split()
    (original_bits, shuffled_bits), _ = model.measure(
        pa.array([" ".join(words), " ".join(rng.sample(words, len(words)))])
    )
    assert 1.0 < original_bits / len(words) < 1.2
    assert shuffled_bits > 5 * original_bits


def test_learned_mixing_outperforms_uniform_weights(model):
    text = pa.array([generate_markov_text(random.Random(12), 2000)])
    uniform_model = ContextModel(model.predictors, np.zeros(Mixer.SUMMARY_SIZE))
    assert model.measure(text)[0] < 0.9 * uniform_model.measure(text)[0]


def test_nibble_probabilities_sum_to_one(model, monkeypatch):
    (encoded,) = model.predictors.speller.spell(
        pa.array([generate_markov_text(random.Random(13), 9) + " Ünseen"])
    )
    cells = ((encoded.cells >> 4 << 4)[:, :, None] + np.arange(16)).reshape(
        len(encoded.cells), -1
    )
    variants = Nibbles(
        cells, np.arange(cells.shape[1]), *(field.repeat(16) for field in encoded[2:])
    )
    monkeypatch.setattr(model.predictors.speller, "spell", lambda texts: [variants])
    bits, _ = model.measure(pa.nulls(cells.shape[1]))
    assert (2**-bits).reshape(-1, 16).sum(axis=1) == pytest.approx(1.0)


def test_context_hashes_map_one_to_one_to_contexts():
    rng = random.Random(14)
    texts = ["".join(rng.choices("aB \n", k=rng.randrange(25))) for _ in range(60)]
    encoded = [
        b"".join(word + b" " for word in split_words(text)) + b"\n" for text in texts
    ]
    stream = to_byte_stream(pa.array(texts))
    assert stream.tobytes() == b"".join(encoded)
    prefixes = [text[:pos] for text in encoded for pos in range(len(text))]
    contexts = [[prefix[-order:] for prefix in prefixes] for order in ORDERS]
    contexts += [
        [b" ".join(prefix.split(b" ")[-n_words:]) for prefix in prefixes]
        for n_words in (1, 2)
    ]
    for hashes, context in zip(
        _context_hashes(stream, np.cumsum([0, *map(len, encoded)])),
        contexts,
        strict=True,
    ):
        assert len(set(hashes)) == len(set(context)) == len(set(zip(hashes, context)))


def test_training_is_independent_of_input_partitioning(training, model):
    text = pa.array([generate_markov_text(random.Random(15), 300)])
    repartitioned_model = train_context_model(
        training.repartition(7), table_bits=13, stream_bytes=150_000
    )
    assert repartitioned_model.measure(text)[0] == pytest.approx(
        model.measure(text)[0], rel=1e-9
    )


@pytest.mark.parametrize("frequent_tokens", [0, 50])
def test_unigram_scores_match_reference_regardless_of_broadcast_size(
    spark, frequent_tokens
):
    documents = awkward() + [(20, "never never seen the the")]
    docs_df = create_documents_df(spark, documents)
    training_df = create_documents_df(spark, documents[:10])
    scores_df = unigram_scores(
        docs_df, training_df, F.col("doc_id"), frequent_tokens=frequent_tokens
    )
    assert_same_rows(
        scores_df.collect(), reference_unigram_scores(documents, documents[:10])
    )


def test_batch_scores_match_individual_scores_for_edge_cases(spark):
    docs_df = create_documents_df(spark, awkward())
    model = train_context_model(docs_df, table_bits=10)
    expected = []
    for (_, text), baseline in zip(
        awkward(), reference_unigram_scores(awkward(), awkward())
    ):
        (bits,), (n_bytes,) = model.measure(pa.array([text or ""]))
        expected.append((*baseline, math.log10(0.5) * bits, bits / n_bytes))
    assert_same_rows(
        score_with_language_model(docs_df, docs_df, table_bits=10).collect(), expected
    )


def test_model_memorizes_a_million_contexts(spark):
    # Random letters make nearly every long context unique. Each text appears twice in the training data.
    rng = random.Random(19)
    texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(200))
        for _ in range(500)
    ]
    scores_df = score_with_language_model(
        create_documents_df(spark, [(1, texts[0])]),
        create_documents_df(spark, list(enumerate(2 * texts))),
    )
    assert scores_df.first().bits_per_byte < 0.1


def test_distributed_scores_match_in_memory_scores_at_same_table_size(
    spark, training, monkeypatch, fragmented
):
    monkeypatch.setattr(lm_scoring, "table_bits_for", lambda n_bytes: 17)
    documents = awkward() + [
        (doc_id, generate_markov_text(random.Random(doc_id), 200) + " Ünseen")
        for doc_id in range(100, 200)
    ]
    model = train_context_model(training, table_bits=17, stream_bytes=150_000)
    costs = zip(
        documents,
        *model.measure(pa.array([text or "" for _, text in documents])),
        strict=True,
    )
    expected = [
        (doc_id, math.log10(0.5) * bits, bits / n_bytes)
        for (doc_id, _), bits, n_bytes in costs
    ]
    with scratch_tables(spark) as store:
        docs_df = create_documents_df(spark, documents)
        scores_df = lm_scoring._score_distributed(
            docs_df, training.repartition(7), store, 150_000, chunk_bytes=20_000
        )
        assert_same_rows(scores_df.select("doc_id", "mixed.*").collect(), expected)


def test_lookups_run_in_batches_and_results_are_not_retained(spark, monkeypatch):
    rng = random.Random(20)
    original_look_up = lm_scoring.look_up
    documents = [(doc_id, generate_prose(rng, 400)) for doc_id in range(240)]
    docs_df = create_documents_df(spark, documents).repartition(24)
    n_bytes = sum(len(text) for _, text in documents)
    batch_sizes = []
    tables_before = spark.catalog.listTables()

    def look_up_spy(chunks_df, *args, **kwargs):
        batch_sizes.append(chunks_df.agg(F.sum("size")).first()[0])
        return original_look_up(chunks_df, *args, **kwargs)

    def get_stored_bytes():
        return sum(
            file.stat().st_size
            for file in Path(get_shared_folder(spark)).rglob("*.parquet")
        )

    monkeypatch.setattr(lm_scoring, "look_up", look_up_spy)
    with scratch_tables(spark) as store:
        bytes_before = get_stored_bytes()
        scores_df = lm_scoring._score_distributed(
            docs_df, docs_df.where("doc_id < 40"), store, chunk_bytes=n_bytes // 20
        )
        assert max(batch_sizes) < 0.4 * n_bytes
        assert get_stored_bytes() - bytes_before < n_bytes
        assert scores_df.where("mixed.score < 0").count() == len(documents)
    assert spark.catalog.listTables() == tables_before


def test_peak_memory_per_step_stays_below_size_of_all_context_cells(spark, monkeypatch):
    rng = random.Random(21)
    texts = [generate_prose(rng, 400) for _ in range(500)]
    stream = to_byte_stream(pa.array(texts))
    layout = ShardLayout(
        NibbleEncoder(np.bincount(stream, minlength=256), table_bits=36), shard_bits=3
    )
    total_cell_bytes = sum(
        nibbles.cells.nbytes for nibbles in layout.speller.spell(pa.array(texts))
    )
    docs_df = (
        create_documents_df(spark, list(enumerate(texts))).select("text").repartition(1)
    )
    original_map_in_arrow = type(docs_df).mapInArrow

    def map_with_memory_check(df, func, schema):
        def run_traced(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                assert tracemalloc.get_traced_memory()[1] < total_cell_bytes
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, run_traced, schema)

    with scratch_tables(spark) as store:
        chunks_df = store(build_chunks(docs_df))
        (rows,) = chunks_df.toArrow()["rows"]
        monkeypatch.setattr(type(docs_df), "mapInArrow", map_with_memory_check)
        with counted_tables(chunks_df, layout, n_waves=1) as tables:
            lookup_results = look_up(chunks_df, tables, layout).toArrow()
    assert (
        measure_peak_memory(lambda: unpack_chunk(rows, lookup_results, layout))[1]
        < total_cell_bytes
    )


def test_unigram_lookup_does_not_share_task_with_other_python_udfs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(lm_scoring, "unigram_scores", lambda df, *_: df.explain() or df)
    docs_df = create_documents_df(spark, [(1, "one short text")])
    score_with_language_model(docs_df, docs_df)
    plan = capsys.readouterr().out
    assert "FileScan" in plan
    assert "InArrow" not in plan


def test_restored_mixer_trains_as_fast_as_fresh_mixer(model):
    (nibbles,) = model.predictors.speller.spell(
        pa.array([generate_markov_text(random.Random(23), 5000)])
    )
    fresh = Mixer()
    fresh.learn(model.predictors, nibbles)
    restored = lm_scoring._restore_mixer(pa.scalar(pickle.dumps(vars(fresh))))

    def time_training(mixer):
        return timeit.timeit(
            lambda: mixer.learn(model.predictors, nibbles),
            timer=time.thread_time,
            number=1,
        )

    min_restored_time, min_fresh_time = np.min(
        [(time_training(restored), time_training(fresh)) for _ in range(20)], axis=0
    )
    assert min_restored_time < 2 * min_fresh_time
    np.testing.assert_equal(restored.summary(), fresh.summary())


def test_repetitive_chunk_sorts_only_bigram_contexts_per_nibble(
    spark, training, model, monkeypatch
):
    layout = ShardLayout(model.predictors.speller, shard_bits=2)
    sort_sizes = []
    encoded = layout.speller.spell(training.toArrow()["text"].combine_chunks())
    with scratch_tables(spark) as store:
        chunks_df = store(build_chunks(training.select("text").repartition(1)))
        (rows,) = chunks_df.toArrow()["rows"]
        with counted_tables(chunks_df, layout, n_waves=1) as tables:
            lookup_results = look_up(chunks_df, tables, layout).toArrow()

    def distinct_places_spy(values, **kwargs):
        sort_sizes.append(len(values))
        return distinct_places(values, **kwargs)

    monkeypatch.setattr(context_tables, "distinct_places", distinct_places_spy)
    unpack_chunk(rows, lookup_results, layout)
    assert 0 < sum(sort_sizes) < 1.1 * sum(len(nibbles.text) for nibbles in encoded)


def test_sparse_counts_stores_singleton_buckets_separately():
    table = SparseCounts.from_cells(
        np.array([0x13, 0x25, 0x31, 0x32, 0x4F]), np.array([1, 2, 1, 1, 1])
    )
    assert table.buckets.tolist() == [2, 3]
    assert table.lone.tolist() == [0x13, 0x4F]


def test_integer_dedup_allocates_less_than_twice_input_size():
    values = np.random.default_rng(22).integers(0, 2**40, 1_000_000)
    assert measure_peak_memory(lambda: distinct_places(values))[1] < 2 * values.nbytes


@pytest.mark.parametrize("bits", [1, 20, 52, 63])
def test_in_place_integer_dedup_handles_long_duplicate_runs(bits):
    rng = np.random.default_rng(bits)
    values = rng.choice(rng.integers(0, 2**bits, 300), 200_000)
    actual = distinct_places(values.copy(), overwrite=True)
    np.testing.assert_equal(actual, np.unique(values, return_inverse=True))


@pytest.mark.parametrize("bits", [1, 20, 52, 63])
def test_integer_dedup_and_packing_round_trip_at_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    values = rng.choice(rng.integers(0, 2**bits, 3_000), 10_000)
    distinct, inverse_indices = distinct_places(values)
    assert distinct.tolist() == sorted(set(values.tolist()))
    assert distinct[inverse_indices].tolist() == values.tolist()
    assert unpack_sorted(pack_sorted(distinct)).tolist() == distinct.tolist()


@pytest.mark.parametrize("table_bits", [4, None])
def test_handles_empty_input_and_empty_training_data(spark, table_bits):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "")])
    assert (
        score_with_language_model(empty_df, single_doc_df, table_bits).collect() == []
    )
    (row,) = score_with_language_model(single_doc_df, empty_df, table_bits).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.bits_per_byte,
    ) == (1, 0, 0, 0.0, 4.0)
