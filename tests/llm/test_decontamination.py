"""Tests that injected synthetic benchmark items are detected without flagging clean documents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import decontamination
from blotter.llm.decontamination import LeakRule, drop_leaking, find_leaks
from blotter.llm.jobs import benchmark_contamination
from blotter.llm.latent import (
    BENCHMARK_WEIGHT,
    Passages,
    fit_latent_spaces,
    count_segment_frequencies,
)
from blotter.llm.overlap import Item, WordPositionIndex, OverlapBounds
from blotter.llm.tables import SCHEMAS, read_table
from blotter.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_overlap_matches_dynamic_programming_reference(item, text):
    lcs_lengths, run_lengths = np.zeros((2, len(item) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(item), len(text)):
        is_match = item[i] == text[j]
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + is_match, lcs_lengths[i, j + 1], lcs_lengths[i + 1, j]
        )
        run_lengths[i + 1, j + 1] = is_match * (run_lengths[i, j] + 1)
    lcs_share, answer_share, longest_run = Item(item, {0: 3.0, 9: 1.0}).overlap(text)
    assert (round(lcs_share * len(item)), longest_run) == (
        lcs_lengths[-1, -1],
        run_lengths.max(),
    )
    assert answer_share == 0.75 * (0 in text)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=3),
    SEQUENCES,
    st.integers(0, 9),
    st.integers(0, 9),
)
def test_overlap_never_exceeds_upper_bounds(texts, words, start, length):
    def to_hashes(token_ids):
        return [(token_id + 1) << 61 for token_id in token_ids]

    items = [
        Item(to_hashes(text), dict(zip(to_hashes(text), (0.1, 0.7, 3.0))))
        for text in texts
    ]
    item_indices = np.arange(len(items))
    starts = np.full(len(items), start)
    position_index = WordPositionIndex(np.array(to_hashes(words), np.uint64))
    bounds = np.array(
        OverlapBounds(items).at_most(
            position_index, item_indices, starts, starts + length
        )
    )
    exact = np.array(
        [item.overlap(to_hashes(words[start : start + length])) for item in items]
    ).T
    assert (bounds >= exact).all() and np.allclose(bounds[1], exact[1])
    assert ((bounds[0] == 0) == (exact[0] == 0)).all()


def test_randomized_svd_approximates_exact_svd(spark):
    topics = [TextGenerator(seed, vocabulary=40) for seed in range(6)]
    texts = [topic.text(90) for topic in topics for _ in range(12)]
    docs_df = documents(spark, enumerate(texts))
    items = Passages.of(pa.array(texts[::30]))
    frequencies = count_segment_frequencies(docs_df)
    (space,) = fit_latent_spaces(docs_df, frequencies, [items], rank=8, passes=3)

    def to_dense(passages):
        vectors = passages.unit_vectors(space.idf).renumbered(space.rows)
        return vectors.times(np.eye(len(space.basis), dtype=np.float32))

    corpus = to_dense(Passages.of(pa.array(texts)).without_overlap())
    benchmark = to_dense(items)
    weighted_benchmark = benchmark * np.sqrt(BENCHMARK_WEIGHT / len(benchmark))
    matrix = np.vstack([corpus / np.sqrt(frequencies[-1] / 2), weighted_benchmark])
    optimal_energy = np.sum(np.linalg.svdvals(matrix)[:8] ** 2)
    assert np.allclose(space.basis.T @ space.basis, np.eye(8), atol=1e-4)
    assert np.sum((matrix @ space.basis) ** 2) >= 0.99 * optimal_energy


def test_recall_on_copies_paraphrases_and_quotes(spark, large_dir):
    """Inject each leak type into 200 clean documents and check that no others are newly flagged."""
    docs_df, benchmark_df = (
        read_table(spark, large_dir, name) for name in ("documents", "benchmark")
    )
    texts = dict(collect_rows(docs_df[["doc_id", "text"]]))
    items = dict(collect_rows(benchmark_df))
    generator = TextGenerator(1)
    baseline_ids = {
        doc_id for doc_id, *_ in collect_rows(find_leaks(docs_df, benchmark_df))
    }
    transforms = {
        "shouted": lambda words: [word.upper().strip(".,") for word in words],
        "reworded": lambda words: [
            w if n % 4 else generator.text(1) for n, w in enumerate(words, 1)
        ],
        "reordered": lambda words: words[len(words) // 2 :] + words[: len(words) // 2],
        "quoted": lambda words: words[-13:],
        "opening": lambda words: words[:8],
        "middle": lambda words: words[len(words) // 2 - 4 :][:8],
        "ending": lambda words: words[-8:],
    }
    clean_ids = iter(sorted(texts.keys() - baseline_ids))
    injected = {kind: set() for kind in transforms}
    for kind, transform in transforms.items():
        for (item_id, item), target_id in zip(items.items(), clean_ids):
            words = texts[target_id].split()
            words.insert(
                generator.randint(0, len(words)), " ".join(transform(item.split()))
            )
            texts[target_id] = " ".join(words)
            injected[kind].add((target_id, item_id))

    detected = {
        row[:2]
        for row in collect_rows(find_leaks(documents(spark, texts, 8), benchmark_df))
    }
    recall = {
        kind: len(detected & pairs) / len(pairs) for kind, pairs in injected.items()
    }
    assert recall["shouted"] == 1 and min(recall.values()) >= 0.9, recall
    target_ids = {target_id for pairs in injected.values() for target_id, _ in pairs}
    assert {doc_id for doc_id, _ in detected} - target_ids == baseline_ids


def test_sharded_benchmark_uses_one_pass_and_few_verifications(spark, monkeypatch):
    generator = TextGenerator(15, vocabulary=50_000)
    items = [(item_id, generator.text(35)) for item_id in range(1500)]
    texts = {doc_id: generator.text(300) for doc_id in range(600)}
    injected = [(doc_id, 7 * doc_id) for doc_id in range(200)]
    for doc_id, item_id in injected:
        texts[doc_id] += f" {items[item_id][1]}"
    overlap_calls = spark.sparkContext.accumulator(0)
    shards_per_pass = []
    original_search = decontamination._search

    class SpyItem(Item):
        def overlap(self, words):
            overlap_calls.add(1)
            return super().overlap(words)

    def spy_search(texts, shards, *args):
        shards_per_pass.append(len(shards))
        return original_search(texts, shards, *args)

    monkeypatch.setattr(decontamination, "Item", SpyItem)
    monkeypatch.setattr(decontamination, "_search", spy_search)
    leaks_df = find_leaks(
        documents(spark, texts), create_local_df(spark, items, SCHEMAS["benchmark"])
    )
    assert_same_rows(leaks_df[["doc_id", "item_id"]], injected)
    assert len(shards_per_pass) == 1 and shards_per_pass[0] > 1
    assert len(injected) <= overlap_calls.value < 3 * len(injected)


def test_flags_paraphrase_only_when_answer_is_present(spark):
    question = "which river flows through the old town of quellmark in early spring"
    schema = "item_id int, text string, answer string"
    benchmark_df = create_local_df(spark, [(1, question, "The Ombrel")], schema)
    paraphrase = "a river runs through the old centre of quellmark every spring"
    texts = {
        1: f"{paraphrase}: the Ombrel",
        2: f"{paraphrase}, they say",
        3: "the Ombrel",
        4: question,
    }
    assert_same_rows(
        find_leaks(documents(spark, texts), benchmark_df)[["doc_id"]], [(1,), (4,)]
    )


def test_handles_edge_case_rows_and_frequently_quoted_item(spark):
    generator = TextGenerator(2)
    common_item = generator.text(25)
    rare_item = generator.text(20)
    long_item = generator.text(900)
    rows = [
        (1, common_item),
        (1, common_item),
        (2, rare_item),
        (3, long_item),
        (None, "x"),
        (4, None),
        (5, " ?! "),
    ]
    benchmark_df = create_local_df(spark, rows, SCHEMAS["benchmark"])
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (9, generator.text(5000)),
        (None, rare_item),
    ]
    contaminated = [
        (doc_id, f"{generator.text(9)} {common_item}") for doc_id in range(100, 400)
    ]
    contaminated += [
        (10, f"{generator.text(40_000)} {rare_item}"),
        (11, long_item),
        (11, long_item),
    ]
    docs_df = add_conflicting_columns(documents(spark, clean + contaminated))
    decontaminated_df = drop_leaking(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df[["doc_id", "text"]], clean)
    sharded_leaks_df = find_leaks(
        docs_df, benchmark_df, shard_bytes=3000, shards_per_pass=2
    ).filter("doc_id < 100")
    assert_same_rows(sharded_leaks_df[["doc_id", "item_id"]], [(10, 2), (11, 3)])


@pytest.mark.parametrize("around", [0, 20], ids=["copies", "inside"])
@pytest.mark.parametrize("kind", ["quote", "rewording"])
def test_detects_leak_present_in_one_third_of_documents(spark, kind, around):
    generator = TextGenerator(3)
    words = generator.sample(generator.vocabulary[500:], 40)
    reworded = [word if n % 4 else generator.text(1) for n, word in enumerate(words, 1)]
    leak = " ".join(words[10:23] if kind == "quote" else reworded)
    texts = {doc_id: generator.text(60) for doc_id in range(900)}
    texts |= {
        n: f"{generator.text(around)} {leak} {generator.text(around)}"
        for n in range(300)
    }
    benchmark_df = create_local_df(
        spark, [(1, " ".join(words)), (2, generator.text(30))], SCHEMAS["benchmark"]
    )
    detected = collect_rows(
        find_leaks(documents(spark, texts), benchmark_df)[["doc_id", "item_id"]]
    )
    assert len(detected) == 300 and set(detected) == {
        (doc_id, 1) for doc_id in range(300)
    }


def test_candidate_filtering_matches_exhaustive_search(spark):
    generator = TextGenerator(4, vocabulary=300)
    rows = [
        (item_id, generator.text(generator.randint(5, 70))) for item_id in range(30)
    ]
    leaks = (generator.edited(text, generator.randint(0, 50)) for _, text in rows * 8)
    texts = [
        f"{generator.text(generator.randint(0, 99))} {leak} {generator.text(40)}"
        for leak in leaks
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = create_local_df(spark, rows, SCHEMAS["benchmark"])
    exhaustive_matches, filtered_matches = (
        set(
            collect_rows(
                find_leaks(docs_df, benchmark_df, LeakRule(min_similarity))[
                    ["doc_id", "item_id"]
                ]
            )
        )
        for min_similarity in (-np.inf, np.inf)
    )
    assert len(exhaustive_matches) > 100 and filtered_matches == exhaustive_matches


def test_lcs_share_uses_best_matching_passage(spark):
    generator = TextGenerator(5)
    words = generator.sample(generator.vocabulary[500:], 40)
    quote, half_item, full_item = (" ".join(words[:count]) for count in (8, 20, 40))
    filler = f" {TextGenerator(6, 'xyz').text(500)} "
    doc_passages = [
        (quote, full_item),
        (full_item, quote),
        (quote, half_item, quote),
        (quote,),
    ]
    benchmark_df = create_local_df(spark, [(1, full_item)], SCHEMAS["benchmark"])
    leaks_df = find_leaks(
        documents(spark, enumerate(map(filler.join, doc_passages))), benchmark_df
    )
    assert_same_rows(
        leaks_df[["doc_id", "lcs_share"]], [(0, 1.0), (1, 1.0), (2, 0.5), (3, 0.2)]
    )


def test_handles_short_items_and_scripts_without_spaces(spark):
    # These questions and documents are synthetic test data.
    items = [
        "Quellmark Ombrel tributaries",
        "Why not?",
        "春天的时候，哪一条河流经过古老的石桥镇？",
        "はるにふるいまちをながれるのは、このかわではありませんか。",
        "แม่น้ำสายใดไหลผ่านเมืองเก่าในฤดูใบไม้ผลิ",
    ]
    contaminated = [
        (0, f"see “{items[0].upper()}”, page 3"),
        (1, "why not"),
        (2, "请回答春天的时候哪一条河流经过古老的石桥镇谢谢"),
        (2, "他问哪一条河流经过古老的城市"),
        (2, "春天的河流很美，石桥镇很古老。"),
        (3, f"もんだい{items[3]}こたえ"),
        (4, f"คำถาม{items[4]}ครับ"),
    ]
    clean = [
        "tributaries of the Ombrel near Quellmark",
        "Quellmark and Ombrel tributaries",
        "and why not go home",
        "冬天的时候，我们在河边散步。",
        "あしたはあめではありませんか。",
    ]
    docs_df = documents(spark, enumerate([text for _, text in contaminated] + clean))
    leaks_df = find_leaks(
        docs_df, create_local_df(spark, list(enumerate(items)), SCHEMAS["benchmark"])
    )
    assert_same_rows(
        leaks_df[["doc_id", "item_id"]],
        list(enumerate(item_id for item_id, _ in contaminated)),
    )


def test_empty_documents_or_benchmark_yield_no_leaks(spark):
    docs_df = documents(spark, {1: "a"})
    benchmark_df = create_local_df(spark, [(1, "a")], SCHEMAS["benchmark"])
    assert (
        find_leaks(docs_df.limit(0), benchmark_df).isEmpty()
        and find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    )


def test_contamination_job_matches_brute_force_ngram_search(spark, medium_dir):
    def extract_ngrams(text):
        word_hashes = Passages.of(pa.array([text])).hashes.tolist()
        return set(zip(*(word_hashes[offset:] for offset in range(10))))

    benchmark_rows = collect_rows(read_table(spark, medium_dir, "benchmark"))
    item_ngrams = {item_id: extract_ngrams(text) for item_id, text in benchmark_rows}
    expected = []
    for doc_id, text, *_ in collect_rows(read_table(spark, medium_dir, "documents")):
        doc_ngrams = extract_ngrams(text)
        matched_item_ids = sorted(
            item_id for item_id in item_ngrams if item_ngrams[item_id] & doc_ngrams
        )
        expected.append((doc_id, bool(matched_item_ids), matched_item_ids))
    assert any(row[1] for row in expected)
    assert_same_rows(
        benchmark_contamination(spark, medium_dir).drop("lcs_share"), expected
    )
