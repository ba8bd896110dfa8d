"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter.llm import jaccard
from blotter.llm.arrays import mix_hash, lengths_to_offsets
from blotter.llm.jobs import near_duplicate_classes
from blotter.llm.partenum import BAND_UPPER_BOUNDS, PartEnum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    documents,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, find_connected_components, collect_rows


def brute_force_jaccard_groups(texts, percent=80, width=5):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(ascii_lower(text))
        starts = range(max(len(tokens) - width, 0) + 1 if tokens else 0)
        shingles[doc_id] = {" ".join(tokens[start : start + width]) for start in starts}

    def is_similar(a, b):
        return a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))

    neighbors = {
        a: {b for b in shingles if a != b and is_similar(shingles[a], shingles[b])}
        for a in shingles
    }
    components = find_connected_components(shingles, lambda a, b: b in neighbors[a])
    return [
        (a, len(shingles[a]), min(component), len(neighbors[a]))
        for component in components
        for a in component
    ]


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(3)
    unique_words = [f"w{i}" for i in range(104)]
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two\twords", "É", "é"]
    corpus += [" ".join(unique_words[:count]) for count in (104, 84, 83, 9, 8, 7)]
    for count in (6, 12, 30, 60, 200, 700, 20_000):
        variant = generator.text(count)
        for _ in range(5):
            corpus.append(variant := generator.edited(variant, 1 + count // 45))
    base_text = generator.text(120)
    boilerplate = generator.text(80)
    corpus += [generator.edited(base_text, generator.randrange(6)) for _ in range(120)]
    corpus += [
        f"{boilerplate} {generator.text(generator.randrange(60))}" for _ in range(40)
    ]
    return dict(zip(generator.sample(range(-999, 999), len(corpus)), corpus))


@pytest.mark.parametrize(("parts", "spare"), [(3, 1), (5, 2), (1, 0)])
@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_sets_at_threshold_share_guaranteed_signature_count(threshold, parts, spare):
    scheme = PartEnum(threshold, parts, spare)
    rng = np.random.default_rng(4)
    for n_common in (*range(1, 120), 1000, 9999):
        n_different = int(n_common / threshold) - n_common
        n_first_only = rng.choice([0, rng.integers(n_different + 1)])
        elements = mix_hash(rng.integers(1 << 62, size=n_common + n_different))
        first = elements[: n_first_only + n_common]
        second = elements[n_first_only:]
        sizes = np.array([len(first), len(second)])
        rows, bands, keys, min_shared = scheme.signatures(
            np.append(first, second), lengths_to_offsets(sizes)
        )
        band = np.searchsorted(BAND_UPPER_BOUNDS, sizes.min())
        shared_keys = np.intersect1d(
            *(keys[(rows == row) & (bands == band)] for row in (0, 1))
        )
        band_min_shared = min_shared[bands == band]
        assert len(shared_keys) >= band_min_shared.max() and band_min_shared.min() >= 1


@pytest.mark.parametrize(("percent", "width", "partitions"), [(80, 5, 16), (60, 2, 1)])
def test_clusters_and_link_counts_match_brute_force(
    spark, texts, monkeypatch, percent, width, partitions
):
    monkeypatch.setattr(jaccard, "CELL_DOCUMENTS", 32)
    monkeypatch.setattr(jaccard, "MATRIX_CELLS", 2000)
    docs = documents(spark, texts, partitions)
    clusters = jaccard.cluster_near_duplicates(
        docs, percent / 100, width, count_links=True
    )
    assert_same_rows(clusters, brute_force_jaccard_groups(texts, percent, width))


def test_connects_large_clusters_without_link_counts_or_broadcasts(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "CELL_DOCUMENTS", 12)
    monkeypatch.setattr("blotter.llm.exchange.BROADCAST_BYTES", 0)
    clusters = jaccard.cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(clusters, [row[:3] for row in brute_force_jaccard_groups(texts)])


def test_comparison_cost_is_linear_in_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_DOCUMENTS", 50)
    n_compared = spark.sparkContext.accumulator(0)
    original_tile_links = jaccard._tile_links

    def tile_links_spy(sets, threshold):
        n_compared.add(len(sets))
        return original_tile_links(sets, threshold)

    monkeypatch.setattr(jaccard, "_tile_links", tile_links_spy)
    generator = TextGenerator(14)
    base_text = generator.text(150)
    docs = documents(
        spark, {doc_id: generator.edited(base_text, 1) for doc_id in range(6000)}
    )
    assert {
        row.component_id for row in jaccard.cluster_near_duplicates(docs).collect()
    } == {0}
    assert 0 < n_compared.value < 3 * 6000


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = TextGenerator(5).text(50)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (7, "one text"), (7, "or another")])
    )
    deduped = jaccard.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "copies"),
        [(doc_id, "extra") for doc_id in (3, 5, 6, 7)],
    )


def test_empty_input(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, {})).isEmpty()


def test_job_matches_brute_force_on_full_table(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").select(["doc_id", "text"])
    expected = [
        row[:3] for row in brute_force_jaccard_groups(dict(collect_rows(table)))
    ]
    assert_same_rows(near_duplicate_classes(spark, small_dir), expected)
