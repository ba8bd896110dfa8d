"""Test language identification against a reference naive Bayes model and held-out documents."""

import math
import zlib
from collections import Counter

import pytest

from blotter.errors import SettingsError
from blotter.llm.jobs import document_languages
from blotter.llm.language import fit_language_model, identify_languages
from blotter.llm.tables import read_table
from blotter.sources.local import create_local_df
from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import assert_same_rows

# Training examples in synthetic languages.
EXAMPLES = [
    ("abba ab", "aa"),
    ("Baba", "aa"),
    ("жаж a", "zh"),
    ("b", "zh"),
    ("\U00020000a", "cc"),
]


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string").repartition(2)


def extract_ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]


def reference_naive_bayes(text):
    vocabulary = {gram for example, _ in EXAMPLES for gram in extract_ngrams(example)}
    joint_scores = {}
    for language, n_examples in Counter(language for _, language in EXAMPLES).items():
        counts = Counter(
            g
            for example, label in EXAMPLES
            if label == language
            for g in extract_ngrams(example)
        )
        total = counts.total() + 0.1 * len(vocabulary)
        likelihoods = (
            (counts[gram] + 0.1) / total
            for gram in extract_ngrams(text)
            if gram in vocabulary
        )
        joint_scores[language] = n_examples * math.prod(likelihoods)
    prediction = max(joint_scores, key=joint_scores.get)
    return prediction, joint_scores[prediction] / sum(joint_scores.values())


@pytest.fixture(scope="module")
def model(spark):
    rows = [*EXAMPLES, (None, "xx"), ("unlabelled", None)]
    return fit_language_model(
        add_conflicting_columns(make_labelled_df(spark, rows)), hash_bits=20
    )


def test_posteriors_match_reference_naive_bayes(spark, model):
    texts = dict(enumerate(["a", "b", "AB", "Ж", "a b", "\U00020000", "q", "b a ж"]))
    expected = [
        (doc_id, text, *reference_naive_bayes(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        identify_languages(documents(spark, texts, 1), model), expected, 1e-5
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    no_letter_rows = [
        (1, None),
        (2, ""),
        (3, "12 !? \U0001f600"),
        (3, "12 !? \U0001f600"),
    ]
    rows = [*no_letter_rows, (None, "abba"), (4, "abba " * 20_000 + "жаж " * 90_000)]
    predictions = identify_languages(
        add_conflicting_columns(documents(spark, rows)), model
    )
    expected = [
        (None, "aa", 1.0),
        (4, "zh", 1.0),
        *((row[0], "und", 0.0) for row in no_letter_rows),
    ]
    assert_same_rows(predictions.select("doc_id", "lang_pred", "score"), expected, 1e-3)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0.0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
)
def test_empty_training_set_and_tied_languages(spark, examples, expected):
    model = fit_language_model(make_labelled_df(spark, examples))
    docs = documents(spark, {1: "same"})
    assert_same_rows(identify_languages(docs, model), [(1, "same", *expected)])
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(SettingsError):
        fit_language_model(make_labelled_df(spark, EXAMPLES), hash_bits=23)


def test_held_out_accuracy_on_full_table(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").drop("text")
    rows = document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
