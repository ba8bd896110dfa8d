"""Test that source mixing meets its targets exactly and each block's text matches its spans."""

from collections import Counter

import numpy as np
import pytest

from blotter.errors import SettingsError
from blotter.llm.jobs import mixed_documents
from blotter.llm.mixing import mix_sources
from blotter.llm.mixing_plan import allocate_capped_targets, draw_counts, permute
from blotter.llm.tables import read_table
from blotter.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, group_by_key, collect_rows

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 2, "small": 5, None: 1, "": 1, "blank": 3}
SETTINGS = {"total_share": 1.2, "max_epochs": 2, "block_words": 50, "shard_blocks": 4}


def reference_capped_allocation(sizes, weights, total_share, max_epochs):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights.get(source)
        ]
        budget = total_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: budget * weights[s] / sum(map(weights.get, uncapped)) for s in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(11)
    sources = ["hot"] * 6 + [None] * 4 + [""] * 3 + ["small", "unweighted"]
    corpus = [
        (generator.choice(sources), generator.text(generator.randrange(150)))
        for _ in range(150)
    ]
    corpus += [
        ("hot", generator.text(5000).replace("a ", "a \n")),
        ("blank", " "),
        ("blank", None),
    ]
    corpus += [(None, text) for text in EDGE_CASE_TEXTS]
    return [(doc_id, *row) for doc_id, row in enumerate(corpus, -20)]


def test_targets_are_capped():
    targets = allocate_capped_targets([10, 100, 90, 0], [5, 2, 1, 5], 1.5, 2)
    assert targets == pytest.approx([20, 560 / 3, 280 / 3, 0])
    assert allocate_capped_targets([10, 30], [1, 0], 1.5, 2) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    indexes = np.arange(size)
    sizes = np.full(size, size)
    permutations = [
        permute(indexes, sizes, np.full(size, key, np.uint64)).tolist()
        for key in (1, 2**63)
    ]
    assert all(sorted(permutation) == indexes.tolist() for permutation in permutations)
    assert size < 16 or indexes.tolist() != permutations[0] != permutations[1]


def test_shard_counts_have_multinomial_variance_and_meet_quotas():
    quotas = np.array([60_000, 30_000, 10_000, 0])
    counts = draw_counts(quotas, 1000, np.random.default_rng(12))
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 100).all()
    assert counts.var(axis=0) == pytest.approx([24, 21, 9, 0], rel=0.2)


def test_blocks_are_fully_packed_and_sources_meet_targets(spark, rows):
    docs = add_conflicting_columns(
        create_local_df(spark, [*rows, *rows[:9], (None, "hot", "x")], SCHEMA)
    )
    mix = mix_sources(docs, WEIGHTS, **SETTINGS)
    blocks = mix.blocks.collect()
    docs_by_id = {row[0]: (row[1], words(row[2])) for row in rows}
    sizes = {
        source: sum(map(len, texts))
        for source, texts in group_by_key(docs_by_id.values()).items()
    }
    targets = reference_capped_allocation(sizes, WEIGHTS, 1.2, 2)
    assert_same_rows(
        mix.sources,
        [(source, sizes[source], float(targets[source])) for source in sizes],
    )

    usage_counts = Counter()
    sampled_word_counts = Counter()
    for block in blocks:
        positions = [
            (doc_id, start + n)
            for doc_id, start, count in block.spans
            for n in range(count)
        ]
        assert words(block.text) == [
            docs_by_id[doc_id][1][offset] for doc_id, offset in positions
        ]
        assert {docs_by_id[doc_id][0] for doc_id, _ in positions} == {block.source}
        assert len(positions) == block.n_words <= 50 and block.epoch < 2
        usage_counts.update((block.epoch, position) for position in positions)
        sampled_word_counts[block.source] += block.n_words
    assert max(usage_counts.values()) == 1
    assert all(
        abs(sampled_word_counts[source] - targets[source]) <= 0.5 for source in sizes
    )
    assert (
        max(Counter((b.source, b.epoch) for b in blocks if b.n_words < 50).values())
        == 1
    )
    shards = group_by_key((block.shard, block.position) for block in blocks)
    assert len(shards) > 64 and all(
        sorted(indexes) == list(range(len(indexes))) for indexes in shards.values()
    )


def test_mix_is_deterministic_for_a_given_seed(spark, rows, spread_out, monkeypatch):
    def collect_blocks(docs, seed):
        return sorted(
            collect_rows(mix_sources(docs, WEIGHTS, **SETTINGS, seed=seed).blocks)
        )

    baseline = collect_blocks(create_local_df(spark, rows, SCHEMA), -1)
    assert baseline != collect_blocks(create_local_df(spark, rows, SCHEMA), 2)
    monkeypatch.setattr("blotter.llm.exchange.BROADCAST_BYTES", 0)
    assert baseline == collect_blocks(
        create_local_df(spark, rows[::-1], SCHEMA).repartition(7), -1
    )


@pytest.mark.parametrize(
    ("rows", "texts"),
    [([], []), ([(1, "hot", None)], []), ([(1, "hot", "a"), (1, "", "b c")], ["b c"])],
)
def test_empty_input_and_duplicate_ids(spark, rows, texts):
    blocks = mix_sources(create_local_df(spark, rows, SCHEMA), WEIGHTS).blocks
    assert [block.text for block in blocks.collect()] == texts


def test_rejects_negative_weights(spark, rows):
    with pytest.raises(SettingsError):
        mix_sources(create_local_df(spark, rows, SCHEMA), {"hot": -1})


def test_job_meets_targets_on_full_table(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    results = mixed_documents(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(results) == docs.count()
    assert all(row.taken <= 2 * row.size == 2 * len(words(row.text)) for row in results)
    sources = dict(sorted(group_by_key((row.source, row) for row in results).items()))
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in sources.items()
    }
    targets = reference_capped_allocation(
        sizes, dict(zip(sources, [5, 2, 1] * len(sources))), 1.5, 2
    )
    for source, source_rows in sources.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
