"""Test substring deduplication against a brute-force comparison of all sliding windows."""

import hashlib

import pyarrow.parquet as pq
import pytest

from blotter.llm.jobs import repeated_passages
from blotter.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows, settings


def brute_force_substring_dedup(texts, length):
    """Yield each document's ID, deduplicated text, original word count and removed word count."""
    seen = set()
    for doc_id, text in sorted(texts.items()):
        tokens = words(text)
        windows = [
            " ".join(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        seen.update(windows)
        kept_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        yield doc_id, " ".join(kept_tokens), len(tokens), len(removed_positions)


@pytest.mark.parametrize(("length", "partitions"), [(50, 1), (50, 24), (7, 24), (1, 3)])
def test_removes_repeated_spans_at_every_alignment(spark, length, partitions):
    generator = TextGenerator(length)
    passages = [
        generator.text(count) for count in (length - 1, length, length + 1, 3 * length)
    ]
    long_text = generator.text(30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        generator.edited(long_text, 400),
        "la " * 300,
        "la\n" * 120,
    ]
    for shift in range(length + 2):
        min_passage = generator.text(length)
        for passage in (
            min_passage,
            min_passage,
            generator.choice(passages),
            generator.edited(passages[-1], 1),
        ):
            prefix_length = generator.choice([shift, generator.randrange(60)])
            texts.append(
                f"{generator.text(prefix_length)}\t{passage}\r\n{generator.text(generator.randrange(4))}"
            )
    texts = dict(zip(generator.sample(range(-500, 500), len(texts)), texts))
    deduped = remove_repeated_spans(documents(spark, texts, partitions), length)
    assert_same_rows(deduped, brute_force_substring_dedup(texts, length))


def test_passage_repeated_in_every_batch_is_deduplicated_within_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr("blotter.llm.postings.POSTING_BATCH_BYTES", 1)
    monkeypatch.setattr("blotter.llm.exchange.RECORDS_PER_BUCKET", 20)
    monkeypatch.setattr("blotter.llm.substrings.BYTES_PER_WORD", 100)
    generator = TextGenerator(15, vocabulary=6)
    texts = {
        doc_id: f"{generator.text(doc_id % 9)} a b c {generator.text(3)}"
        for doc_id in range(400)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        deduped = remove_repeated_spans(documents(spark, texts), 5)
    assert_same_rows(deduped, brute_force_substring_dedup(texts, 5))


def test_spans_are_maximal_and_exclude_first_document(spark):
    texts = {1: "a b c d e f a b c d", 2: "x a b c d e f y c d e f", 3: "A b c d"}
    assert_same_rows(
        find_repeated_spans(documents(spark, texts), 4), [(2, 1, 7), (2, 8, 12)]
    )


def test_large_corpus_paths_handle_edge_case_rows_and_conflicting_columns(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr("blotter.llm.exchange.MAX_DIRECT_BUCKETS", 0)
    monkeypatch.setattr("blotter.llm.exchange.BROADCAST_BYTES", 0)
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c d"),
        (2, "a b c d"),
        (2, "z"),
        (None, "a b c"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduped = remove_repeated_spans(docs, 3)
    assert deduped.columns == docs.columns
    expected = (
        [(1, "a b c", 0, "extra")] * 2
        + [(2, "d", 3, "extra")] * 2
        + [(2, "", 1, "extra")]
    )
    assert_same_rows(deduped.select("doc_id", "text", "n_removed", "starts"), expected)


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, {})).isEmpty()


def test_job_matches_brute_force_on_full_table(spark, medium_dir):
    texts = dict(
        collect_rows(pq.read_table(f"{medium_dir}/documents.parquet").select([0, 1]))
    )
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, deduped_text, n_words, n_removed in brute_force_substring_dedup(
            texts, 50
        )
    ]
    assert_same_rows(repeated_passages(spark, medium_dir), expected)
