"""Tests for tokenization, hashing, sparse products and distributed sums against reference results."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import exchange
from blotter.llm.arrays import mix_hash
from blotter.llm.sparse import SparseRows
from blotter.llm.words import Words, lowercase_texts, sequence_hashes, rebatch_by_size
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\x0b\x1f\x00aAé\xa0\U0001f600", max_size=40)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_and_hashing_are_position_independent(texts):
    tokenized = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words(text) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    all_words_mask = np.ones(len(tokenized.starts), bool)
    assert tokenized.joined(all_words_mask).to_pylist() == list(map(" ".join, expected))
    tokens = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * index + "b" + "a" * (99 - index) for index in range(100)]
    assert len(set(Words.between_spaces(pa.array(variants)).hashes())) == 100


def test_replaces_invalid_utf8_bytes():
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt = pa.array([b"A\xffB", None, "É".encode()]).view(pa.string())
    assert lowercase_texts(corrupt).to_pylist() == ["a\ufffdb", "", "é"]


def test_equal_ngrams_have_equal_hashes():
    tokens = np.random.default_rng(1).choice(["a", "b"], 500)
    word_hashes = Words.between_spaces(pa.array([" ".join(tokens)])).hashes()
    ngrams = [tuple(tokens[start : start + 6]) for start in range(495)]
    ngram_hashes = sequence_hashes(word_hashes, np.arange(495), 6).tolist()
    assert (
        len(set(zip(ngrams, ngram_hashes)))
        == len(set(ngrams))
        == len(set(ngram_hashes))
    )


def test_rebatch_by_size_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 5000, None, "b", "c" * 300, "d" * 900]})
    chunks = list(rebatch_by_size([batch, batch[:0]], limit=500))
    assert (
        len(chunks) > 1
        and pa.Table.from_batches(chunks).to_pylist() == batch.to_pylist()
    )


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(2)
    rows = rng.integers(1, 9, 60)
    columns = rng.integers(0, 13, 60)
    dense = np.zeros((10, 13))
    np.add.at(dense, (rows, columns), 1)
    sparse = SparseRows.count(rows, columns, dense.shape)
    for trailing_dims in ((), (4,)):
        right = rng.random((13, *trailing_dims))
        left = rng.random((10, *trailing_dims))
        total = np.ones((13, *trailing_dims))
        sparse.add_transposed_times(left, total)
        assert np.allclose(sparse.times(right), dense @ right)
        assert np.allclose(total, 1 + dense.T @ left)


@pytest.mark.parametrize("relayed", [False, True])
def test_shuffle_colocates_records_by_key_exactly_once(spark, monkeypatch, relayed):
    monkeypatch.setattr(exchange, "RECORDS_PER_BUCKET", 10)
    buckets = exchange.Buckets(11, relayed)

    def pack_records(batches):
        for batch in batches:
            keys = batch["id"].to_numpy() % 100
            yield buckets.parcel_up(keys, mix_hash(keys))

    def count_by_key(keys):
        yield pa.record_batch(list(np.unique_counts(keys)), ["key", "records"])

    packed_df = spark.range(0, 3000, 1, 7).mapInArrow(
        pack_records, exchange.PACKED_RECORDS_SCHEMA
    )
    counts_df = buckets.deliver(
        packed_df, np.dtype(np.int64), count_by_key, "key long, records long"
    )
    assert sorted(counts_df.collect()) == [(key, 30) for key in range(100)]


def test_sum_over_tasks_aggregates_across_slices_and_task_groups(spark, monkeypatch):
    monkeypatch.setattr(exchange, "TASKS_PER_BUNDLE", 2)
    monkeypatch.setattr(exchange, "SLICE_VALUES", 4)

    def accumulate_counts(batches, counts):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() % 10, 1)

    counts = exchange.sum_over_tasks(spark.range(0, 1000, 1, 7), accumulate_counts, 17)
    assert counts.tolist() == [100] * 10 + [0] * 7


def test_broadcasts_only_tables_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BROADCAST_BYTES", 1000)
    for length, expect_broadcast in ((3, True), (300, False)):
        df = spark.range(2).selectExpr("id", f"sequence(1, {length}) AS numbers")
        plan = (
            exchange.broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
        )
        assert ("broadcast" in plan) == expect_broadcast


def test_workspace_deletes_temp_tables_and_keeps_results(spark):
    with exchange.workspace(spark) as save_temp:
        temp_df = save_temp(spark.range(5))
        temp_files = temp_df.inputFiles()
        result_df = exchange.save_result(temp_df)
    assert temp_files and not any(Path.from_uri(file).exists() for file in temp_files)
    assert result_df.count() == 5
