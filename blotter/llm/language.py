"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from blotter.errors import SettingsError
from blotter.llm.arrays import from_binary
from blotter.llm.exchange import Batches, sum_over_tasks
from blotter.llm.sparse import SparseRows
from blotter.llm.words import lowercase_texts, rebatch_by_size

UNDETERMINED = "und"
# The most entries of the matrix that is broadcast: 256 languages at the default number of columns.
MAX_MODEL_CELLS = 1 << 24
# There are several n-grams per byte, so batches are smaller than those of words.
GRAM_BATCH_BYTES = 1 << 16
# The multiplier of Fibonacci hashing in 32 bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A log prior for each language, and a row of log probabilities of the hashed n-grams."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int


def fit_language_model(
    docs: DataFrame, longest_gram: int = 3, hash_bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Count the lower-cased n-grams of 1 to ``longest_gram`` characters by ``lang``, in all texts.

    Rows with a null ``text`` or ``lang`` teach nothing, and a repeated row counts each time. The
    model has ``2 ** hash_bits`` numbers per language, whatever the size of the corpus.
    """
    labelled = docs.select("text", col("lang").cast("string")).dropna()
    most = MAX_MODEL_CELLS >> hash_bits
    sizes = dict(sorted(labelled.groupBy("lang").count().take(most + 1)))
    if len(sizes) > most:
        raise SettingsError(f"{hash_bits} hash bits allow at most {most} languages")
    languages = list(sizes)

    def add(batches: Batches, counts: np.ndarray) -> None:
        for batch in rebatch_by_size(batches, GRAM_BATCH_BYTES):
            rows = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for texts, grams in _hash_ngrams(batch["text"], longest_gram, hash_bits):
                np.add.at(counts.reshape(-1), rows.take(texts) << hash_bits | grams, 1)

    counts = sum_over_tasks(labelled, add, (len(languages), 1 << hash_bits))
    # An n-gram that no language has shown is no evidence for the one with the least text.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    documents = np.array(list(sizes.values()), np.float64)
    log_priors = np.log(documents / documents.sum())
    return LanguageModel(languages, log_priors, log_probabilities, longest_gram)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add, or replace, ``lang_pred`` and ``score``, its posterior probability. Nothing is shuffled.

    Every row is judged by its own whole text and nothing else, so repeated rows and nulls in other
    columns need no care. A tie goes to the language that sorts first. A text that is null or has no
    letter gets ``und`` and a score of 0, as does every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = model.languages
    log_priors = model.log_priors
    longest_gram = model.longest_gram

    @arrow_udf("language string, posterior double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = rebatch_by_size([pa.record_batch({"text": texts})], GRAM_BATCH_BYTES)
        likelihoods = [
            _log_likelihoods(part["text"], shared.value, longest_gram) for part in parts
        ]
        joint = (
            np.concatenate([np.zeros((0, len(languages))), *likelihoods]) + log_priors
        )
        posteriors = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        best = pa.array(languages).take(joint.argmax(axis=1))
        return pa.StructArray.from_arrays([best, posteriors], ["language", "posterior"])

    guess = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("posterior"))
    if languages:
        # Marked as not deterministic, the function is not copied into filters and run again.
        predicted = predict.asNondeterministic()("text")
        guess = when(col("text").rlike(r"\p{L}"), predicted).otherwise(guess)
    return docs.withColumn("lang_pred", guess).withColumns(
        {"score": col("lang_pred.posterior"), "lang_pred": col("lang_pred.language")}
    )


def _hash_ngrams(
    texts: pa.Array, longest_gram: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the text and the hash of every n-gram. A space frames each text."""
    framed = pc.binary_join_element_wise("", lowercase_texts(texts), "", " ")
    utf32 = from_binary(framed, np.uint8)[0].tobytes().decode().encode("utf-32-le")
    points = np.frombuffer(utf32, np.uint32)
    lengths = pc.utf8_length(framed).to_numpy()
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    ends = np.cumsum(lengths)

    hashes = np.zeros(len(points), np.uint32)
    fits = np.ones(len(points), bool)
    for shift in range(min(longest_gram, len(points))):
        size = len(points) - shift
        hashes = (
            hashes[:size] ^ hashes[:size] >> 15 ^ points[shift:]
        ) * HASH_MULTIPLIER
        yield owners[fits], (hashes[fits[:size]] >> 32 - hash_bits).view(np.int32)
        fits[np.maximum(ends - shift - 1, 0)] = False


def _log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray, longest: int
) -> np.ndarray:
    """The sparse matrix of a batch's n-gram counts, times the matrix of the model."""
    width = log_probabilities.shape[1]
    rows, grams = map(
        np.concatenate, zip(*_hash_ngrams(texts, longest, width.bit_length() - 1))
    )
    counts = SparseRows.count(rows, grams, (len(texts), width))
    return np.column_stack([counts.times(language) for language in log_probabilities])
