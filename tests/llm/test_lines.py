"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from blotter.llm.exchange import save_result
from blotter.llm.jobs import deduplicated_lines
from blotter.llm.lines import (
    _filter_by_bitmap,
    _build_candidate_sets,
    remove_similar_lines,
)
from blotter.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    documents,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_line_dedup(texts, percent=80):
    seen = []
    for doc_id, text in sorted(texts.items()):
        kept_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            tokens = set(words(ascii_lower(line)))
            candidates = (
                other for other in seen if 100 * len(other) >= percent * len(tokens)
            )
            if tokens and any(
                100 * len(tokens & other) >= percent * len(tokens | other)
                for other in candidates
            ):
                n_removed += 1
            else:
                kept_lines.append(line)
            n_lines += bool(tokens)
            seen.append(tokens)
        yield doc_id, n_lines, n_removed, (
            None if text is None else "\n".join(kept_lines)
        )


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(6)
    small_vocab_generator = TextGenerator(7, vocabulary=14)
    lines = [
        "",
        " \r",
        "a b c d",
        "D C B A e",
        "a b c f",
        *(small_vocab_generator.text(9) for _ in range(300)),
    ]
    for count in (1, 3, 5, 10, 20, 40, 150, 600, 20_000):
        line = generator.text(count)
        for _ in range(4 + 400 // count):
            lines.append(generator.edited(line, generator.randint(0, count // 3)))
    generator.shuffle(lines)
    corpus = EDGE_CASE_TEXTS + [
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    ]
    return dict(zip(generator.sample(range(-999, 999), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("percent", "list_length"), [(80, 2048), (80, 4), (55, 16), (100, 2048)]
)
def test_removes_later_duplicates_regardless_of_token_splitting(
    spark, texts, monkeypatch, percent, list_length
):
    monkeypatch.setattr("blotter.llm.prefix_filter.LIST_LENGTH", list_length)
    monkeypatch.setattr("blotter.llm.prefix_filter.PAIRS_AT_A_TIME", 500)
    deduped = remove_similar_lines(documents(spark, texts), percent / 100)
    actual = deduped.select("doc_id", "n_lines", "n_removed", "text")
    assert_same_rows(actual, brute_force_line_dedup(texts, percent))


def test_bitmap_filter_prunes_dissimilar_long_lines_but_keeps_pairs_at_threshold(spark):
    """Each line is followed by its 80% prefix, whose bitmap is sometimes only half as wide."""
    sizes, lines = (5, 65, 130, 600, 700, 700, 1100, 4100, 5000, 5000), []
    for i, size in enumerate(sizes):
        tokens = [f"w{i}x{j}" for j in range(size)]
        lines += [" ".join(tokens), " ".join(tokens[: size * 4 // 5])]
    pair_rows = [
        (later, 0, earlier, 0) for earlier, later in combinations(range(len(lines)), 2)
    ]
    pairs = create_local_df(
        spark, pair_rows, "doc_id long, line int, earlier_doc_id long, earlier_line int"
    )
    candidate_sets = _build_candidate_sets(
        pairs, documents(spark, enumerate(lines)), save_result
    )
    expected = [
        (full_line_id + 1, 0, full_line_id, 0)
        for full_line_id in range(0, len(lines), 2)
    ]
    assert_same_rows(_filter_by_bitmap(pairs, candidate_sets, Fraction(4, 5)), expected)


def test_large_corpus_paths_handle_edge_case_rows_and_conflicting_columns(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr("blotter.llm.exchange.MAX_DIRECT_BUCKETS", 0)
    monkeypatch.setattr("blotter.llm.exchange.BROADCAST_BYTES", 0)
    rows = [(1, "a b\n\nB A")] * 2 + [(2, "b a\nc")] * 2 + [(None, "d")]
    docs = add_conflicting_columns(documents(spark, rows))
    deduped = remove_similar_lines(docs)
    assert deduped.columns == [*docs.columns, "n_lines"]
    expected = [(1, "a b\n", 1, "extra"), (2, "c", 1, "extra")] * 2
    assert_same_rows(deduped.select("doc_id", "text", "n_removed", "lines"), expected)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_empty_or_blank_input(spark, texts):
    deduped = remove_similar_lines(documents(spark, texts))
    assert_same_rows(deduped, [(doc_id, text, 0, 0) for doc_id, text in texts.items()])


def test_job_matches_brute_force_on_full_table(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").select(["doc_id", "text"])
    assert_same_rows(
        deduplicated_lines(spark, small_dir),
        brute_force_line_dedup(dict(collect_rows(table))),
    )
