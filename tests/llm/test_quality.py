"""Test that the quality classifier recovers known parameters and grades held-out documents."""

import numpy as np
import pytest

from blotter.errors import ModelFitError, SettingsError
from blotter.llm.jobs import document_quality, grade_by_labels
from blotter.llm.ordinal import fit_cumulative_link
from blotter.llm.quality import fit_quality_model, grade_documents
from blotter.llm.sparse import SparseRows
from blotter.llm.tables import read_table
from blotter.sources.local import create_local_df
from tests.llm.corpus import TextGenerator, documents, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def ratings(spark, rows):
    return create_local_df(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def graded():
    """Return synthetic texts: toxic (grade 1), all-caps or repetitive (3), and clean (5)."""
    generator, examples = TextGenerator(8), []
    for _ in range(300):
        texts = (generator.words(generator.randint(20, 400)) for _ in range(5))
        toxic, all_caps, repetitive, *clean = texts
        toxic[::40] = [f"zorf{generator.choice('aeiou')}x" for _ in toxic[::40]]
        examples += [(toxic, 1), ([f"{word.upper()}!!" for word in all_caps], 3)]
        examples += [(sorted(repetitive[:30] * 8), 3), *((words, 5) for words in clean)]
    return [
        (doc_id, " ".join(words), grade)
        for doc_id, (words, grade) in enumerate(examples)
    ]


@pytest.fixture(scope="module")
def model(spark, graded):
    docs = documents(
        spark, [row[:2] for row in graded] + [(-1, None), (None, "x"), graded[0][:2]]
    )
    train_labels = [(doc_id, grade) for doc_id, _, grade in graded[:1000]]
    edge_case_labels = [(0, 5), (3, None), (None, 1), (-1, 1), (77_777, 9)]
    return fit_quality_model(
        add_conflicting_columns(docs),
        ratings(spark, train_labels + edge_case_labels),
        800,
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(9)
    weights = [2, -1, 0]
    thresholds = [-1.5, 0, 0.5]
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.arange(0, features.size + 1, 3),
        np.arange(features.size) % 3,
        features.ravel(),
    )
    fitted = fit_cumulative_link([rows], grades, 3, penalty=0.1)
    assert np.allclose(fitted, (weights, thresholds), atol=0.07)


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("blotter.llm.ordinal.MAX_STEPS", 2)
    rows = SparseRows(np.arange(5), np.zeros(4, int), np.arange(4.0))
    with pytest.raises(ModelFitError, match="not settled"):
        fit_cumulative_link([rows], np.array([0, 0, 1, 2]), 1, penalty=0.1)


def test_predicts_grades_of_held_out_documents(spark, graded, model):
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    held_out = documents(spark, [row[:2] for row in graded[1000:]])
    rows = grade_documents(held_out, model, least_grade=4).collect()
    assert (
        np.mean([abs(row.expected_grade - graded[row.doc_id][2]) < 1 for row in rows])
        >= 0.95
    )
    assert np.mean([row.keep == (graded[row.doc_id][2] == 5) for row in rows]) >= 0.99


def test_end_of_long_text_affects_grade(spark, model):
    clean_text = TextGenerator(8).text(30_000)
    docs = documents(spark, {1: clean_text, 2: clean_text + " zorfax zorfix" * 500})
    assert_same_rows(
        grade_documents(docs, model, 5)[["doc_id", "keep"]], [(1, True), (2, False)]
    )


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        ([], (None, None, True)),
        ([(1, 2)], (2.0, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
    ],
)
def test_fewer_than_two_grades(spark, known, expected):
    docs = documents(spark, {1: "some words"})
    model = fit_quality_model(docs, ratings(spark, known))
    assert_same_rows(grade_documents(docs, model, 2), [(1, "some words", *expected)])
    assert grade_documents(docs.limit(0), model, 2).isEmpty()


def test_rejects_too_many_grades(spark):
    docs = documents(spark, dict.fromkeys(range(40), "text"))
    with pytest.raises(SettingsError):
        fit_quality_model(docs, ratings(spark, [(i, i) for i in range(40)]))


def test_held_out_keep_rates_on_full_table(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    graded = grade_by_labels(docs, labels.filter("doc_id % 4 > 0"))
    held_out = graded.join(labels.filter("doc_id % 4 = 0"), "doc_id").selectExpr(
        "if(toxic = 1, 'toxic', if(quality = 1, 'good', 'poor')) AS kind",
        "int(keep) AS keep",
    )
    keep_rates = dict(collect_rows(held_out.groupBy("kind").avg("keep")))
    assert (
        keep_rates["good"] >= 0.98
        and keep_rates["toxic"] <= 0.1
        and keep_rates["poor"] <= 0.1
    )


def test_job_grades_every_document(spark, small_dir):
    graded = document_quality(spark, small_dir).dropna()
    assert graded.count() == read_table(spark, small_dir, "documents").count()
