"""A text quality classifier trained on graded ratings with ordinal regression.

Each text is represented by hashed features: words, stems and word shapes. Shapes capture all-caps
text, markup and repeated words in any language. A feature's value is the square root of its term
frequency (count / number of words), so a model generalizes across text lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from blotter.errors import SettingsError
from blotter.llm import arrays
from blotter.llm.exchange import Batches, broadcast_if_small, sum_over_tasks, workspace
from blotter.llm.ordinal import fit_cumulative_link, tail_probabilities
from blotter.llm.sparse import SparseRows
from blotter.llm.words import Words, rebatch_by_size, select_texts

HASHED_FEATURES = 1 << 20
STEM_BYTES = (4, 5, 7)
MAX_GRADES = 16
BLOCK_EXAMPLES = 512
# Minimum chi-squared statistic, on at least one binary split of the grades, to select a feature.
MIN_EVIDENCE = 15
# Smoothing pseudocount for feature counts, divided between the two sides of a split by their size.
PRIOR_COUNT = 4

# Word shapes collapse digits, uppercase, lowercase and non-ASCII bytes into one class each.
SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    SHAPE_OF_BYTE[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """Selected hashed features, their weights, the grades and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 1024,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model to ``ratings``, which holds an integer ``grade`` by ``doc_id``; higher is better.

    Training uses at most ``max_examples`` rated documents, sampled by id hash. Features are counted
    in Spark and the ``max_features`` most discriminative are selected, so the driver collects at
    most ``max_examples * max_features`` values regardless of text length.

    Ratings with a null id or grade are ignored, and a document with several ratings gets the lowest.
    Null texts are skipped. With fewer than two distinct grades, the model has no features.
    """
    texts = select_texts(docs).filter("text IS NOT NULL")
    min_grades = ratings.groupBy("doc_id").agg(
        F.min(col("grade").cast("long")).alias("grade")
    )
    rated = min_grades.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    with workspace(docs.sparkSession) as save:
        sample = save(_sample(save(rated), max_examples))
        grades = np.sort(
            np.ravel(sample.select("grade").distinct().take(MAX_GRADES + 1))
        )
        if len(grades) > MAX_GRADES:
            raise SettingsError(f"ratings may have at most {MAX_GRADES} grades")
        examples = texts.join(broadcast_if_small(sample), "doc_id")
        features, scales = _select_features(examples, grades, max_features)
        blocks, row_grades = _collect_examples(examples, features, scales)

    grades, ranks = np.unique(row_grades, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(features[:0], np.zeros(0), grades, np.zeros(0))
    weights, thresholds = fit_cumulative_link(blocks, ranks, len(features), penalty)
    return QualityModel(features, weights * scales, grades, thresholds)


def grade_documents(
    docs: DataFrame, model: QualityModel, least_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` and ``keep``, without a shuffle.

    ``tail_probability`` is the probability of ``least_grade`` or higher, and ``keep`` is true if it
    is at least ``min_probability``. Each row is scored independently on its full text, so duplicate
    rows and null ids need no special handling. Null text is treated as empty. If the model was
    trained on no ratings, both scores are null and every document is kept.
    """

    @arrow_udf("expected double, tail double")
    def predict(texts: pa.Array) -> pa.Array:
        feature_index = _build_feature_index(model.features)
        batches = rebatch_by_size([pa.record_batch({"text": texts})])
        scores = [
            _build_feature_matrix(batch["text"], feature_index).times(model.weights)
            for batch in batches
        ]
        tail_probs = tail_probabilities(np.concatenate([[], *scores]), model.thresholds)
        grade_probs = -np.diff(tail_probs, axis=1, append=0)
        pass_probs = grade_probs[:, model.grades >= least_grade].sum(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [grade_probs @ model.grades, pass_probs], ["expected", "tail"]
        )

    null_prediction = lit(None).cast("struct<expected: double, tail: double>")
    # Mark the UDF nondeterministic so Spark does not inline it into filters and evaluate it twice.
    prediction = (
        predict.asNondeterministic()("text") if len(model.grades) else null_prediction
    )
    return docs.withColumn("expected_grade", prediction).withColumns(
        {
            "tail_probability": col("expected_grade.tail"),
            "keep": coalesce(col("expected_grade.tail") >= min_probability, lit(True)),
            "expected_grade": col("expected_grade.expected"),
        }
    )


def _sample(rated: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest id hashes, prefiltering to keep the sort small."""
    scaled_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = rated.filter(scaled_hash * rated.count() <= 2 * size + 100)
    return candidates.orderBy(scaled_hash, "doc_id").limit(size)


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-word feature hashes and per-text offsets for each feature type, shapes first."""
    tokens = Words.between_spaces(texts)
    token_hashes = tokens.hashes()
    shapes = np.zeros(len(token_hashes), np.uint64)
    shapes[1:] = token_hashes[1:] == token_hashes[:-1]
    shapes[tokens.offsets[:-1][tokens.counts > 0]] = 0
    for positions in (
        tokens.starts,
        np.maximum(tokens.ends - 2, tokens.starts),
        tokens.ends - 1,
    ):
        shapes = shapes << 8 | SHAPE_OF_BYTE.take(tokens.data.take(positions))
    yield arrays.hash_to_slot(arrays.mix_hash(shapes), HASHED_FEATURES), tokens.offsets

    words = Words.alphanumeric(texts)
    yield arrays.hash_to_slot(words.hashes(), HASHED_FEATURES), words.offsets
    for length in STEM_BYTES:
        stems = words.stems(length)
        yield arrays.hash_to_slot(~stems.hashes(), HASHED_FEATURES), stems.offsets


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Map every hashed feature to its index in ``features``, or to -1 if it is absent."""
    feature_index = np.full(HASHED_FEATURES, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _build_feature_matrix(texts: pa.Array, feature_index: np.ndarray) -> SparseRows:
    rows, columns, lengths = [], [], []
    for features, offsets in _hash_features(texts):
        column_indices = feature_index.take(features)
        selected = np.flatnonzero(column_indices >= 0)
        rows.append(arrays.offsets_to_row_indices(np.searchsorted(selected, offsets)))
        columns.append(column_indices[selected])
        lengths.append(np.diff(offsets))
    shape = (len(texts), HASHED_FEATURES)
    counts = SparseRows.count(np.concatenate(rows), np.concatenate(columns), shape)
    return counts.with_values(np.sqrt(counts.values / counts.per_cell(lengths[0])))


def _select_features(
    examples: DataFrame, grades: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that best separate low from high grades, and their log-count ratios.

    Scaling by this ratio means a rare but highly predictive feature needs only a small weight (Wang
    and Manning, "Baselines and bigrams", 2012).
    """

    def accumulate_doc_freqs(batches: Batches, doc_freqs: np.ndarray) -> None:
        for batch in rebatch_by_size(batches):
            ranks = np.searchsorted(grades, batch["grade"].to_numpy())
            np.add.at(doc_freqs[:, -1], ranks, 1)
            for features, offsets in _hash_features(batch["text"]):
                shape = (len(batch), HASHED_FEATURES)
                term_counts = SparseRows.count(
                    arrays.offsets_to_row_indices(offsets), features, shape
                )
                flat_indices = (
                    term_counts.per_cell(ranks) * doc_freqs.shape[1]
                    + term_counts.columns
                )
                np.add.at(doc_freqs.reshape(-1), flat_indices, np.int32(1))

    counts = sum_over_tasks(
        examples, accumulate_doc_freqs, (len(grades), HASHED_FEATURES + 1), np.int32
    )
    doc_freqs, n_docs = counts.sum(axis=0)[:-1], counts[:, -1].sum()
    features = np.flatnonzero(doc_freqs)
    doc_freqs = doc_freqs[features]
    chi2, log_ratios = np.zeros((2, len(features)))
    for low_counts in np.cumsum(counts, axis=0)[:-1]:
        if 0 < low_counts[-1] < n_docs:
            low_freqs = low_counts[features]
            p_low = low_counts[-1] / n_docs
            variance = (
                doc_freqs
                * p_low
                * (1 - p_low)
                * np.maximum(1 - doc_freqs / n_docs, 0.1)
            )
            chi2 = np.maximum(chi2, (low_freqs - doc_freqs * p_low) ** 2 / variance)
            ratios = (low_freqs / p_low + PRIOR_COUNT) / (
                (doc_freqs - low_freqs) / (1 - p_low) + PRIOR_COUNT
            )
            log_ratios = np.maximum(log_ratios, np.abs(np.log(ratios)))
    selected = np.argsort(-chi2, kind="stable")[
        : min(max_features, (chi2 >= MIN_EVIDENCE).sum())
    ]
    return features[selected], log_ratios[selected]


def _collect_examples(
    examples: DataFrame, features: np.ndarray, scales: np.ndarray
) -> tuple[list[SparseRows], np.ndarray]:
    """Collect the examples' scaled feature rows and grades, deduplicated and sorted by id."""
    cell_dtype = np.dtype(
        [("column", np.min_scalar_type(len(features))), ("value", np.float32)]
    )

    def featurize(batches: Batches) -> Batches:
        feature_index = _build_feature_index(features)
        for batch in rebatch_by_size(batches):
            matrix = _build_feature_matrix(batch["text"], feature_index)
            cells = np.empty(len(matrix.columns), cell_dtype)
            cells["column"], cells["value"] = (
                matrix.columns,
                matrix.values * scales[matrix.columns],
            )
            packed = arrays.to_binary(cells, matrix.offsets)
            yield batch.drop_columns("text").append_column("cells", packed)

    featurized = examples.mapInArrow(featurize, "doc_id long, grade long, cells binary")
    table = featurized.dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    chunks = table.combine_chunks().to_batches(BLOCK_EXAMPLES)
    unpacked = (arrays.from_binary(chunk["cells"], cell_dtype) for chunk in chunks)
    blocks = [
        SparseRows(offsets, cells["column"], cells["value"])
        for cells, offsets in unpacked
    ]
    return blocks, table["grade"].to_numpy()
