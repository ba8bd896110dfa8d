"""Test MaxScore top-k retrieval against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter.llm import maxscore
from blotter.llm.jobs import nearest_embeddings
from blotter.sources.local import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        dot_products = {
            vec_id: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        scores = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in dot_products.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def quantize_vectors(rows):
    return {
        vec_id: dict(enumerate(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
    }


@pytest.mark.parametrize(
    ("terms", "weights"),
    [
        (200, (1, 30)),
        (6, (-2, 2)),
        (12, (-50, 50)),
        (6, (-(2**29), 2**29)),
        (6, (-(2**40), 2**40)),
    ],
    ids=["sparse", "ties", "signed", "beyond doubles", "beyond longs"],
)
def test_top_k_matches_brute_force_across_shards_and_windows(
    spark, monkeypatch, terms, weights
):
    monkeypatch.setattr(maxscore, "WINDOW_ROWS", 16)
    monkeypatch.setattr(maxscore, "QUERIES_AT_A_TIME", 7)
    rng = random.Random(terms)
    vectors = {
        vec_id: {
            t: rng.randint(*weights)
            for t in rng.sample(range(terms), rng.randint(0, 6))
        }
        for vec_id in range(-200, 200)
    }
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    df = create_local_df(
        spark, rows, "vec_id long, terms array<long>, weights array<long>"
    )
    matches = maxscore.find_top_matches(df.filter("vec_id % 8 = 0"), df, 5, 4000, 600)
    assert_same_rows(matches, brute_force_top_k(vectors, range(-200, 200, 8), 5))


def test_prunes_rows_with_only_non_essential_terms():
    weights = np.array([[1.0, 10.0]])
    posting_lists = np.array([[5.0, 0, 1, 5], [0, 3, 2, 2]])
    _, rows, scores = maxscore.find_top_k_candidates(
        weights, posting_lists, to_beat=np.array([22.0]), k=9
    )
    assert dict(zip(rows, scores)) == {1: 30, 3: 25}


def test_handles_edge_case_embeddings(spark):
    valid_rows = [
        (0, [0.5, -0.25]),
        (1, [-1 / 128]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (1, [-1 / 128]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    df = create_local_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors = add_conflicting_columns(
        maxscore.quantize(add_conflicting_columns(df), 64)
    )
    matches = maxscore.find_top_matches(vectors, vectors, 20)
    assert_same_rows(
        matches, brute_force_top_k(quantize_vectors(valid_rows), range(4), 20)
    )
    assert maxscore.find_top_matches(vectors.limit(0), vectors, 3).isEmpty()
    assert maxscore.find_top_matches(vectors, vectors.limit(0), 3).isEmpty()


def test_job_matches_brute_force_on_full_table(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").select(
        ["vec_id", "embedding"]
    )
    vectors = quantize_vectors(collect_rows(table))
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert_same_rows(nearest_embeddings(spark, large_dir), expected)
