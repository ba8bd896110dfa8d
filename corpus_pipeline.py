"""Five-stage pipeline from raw documents to a training mix, with each stage saved as Parquet.

Every stage takes the session, the previous stage's output and the data directory. All but the last
return the ``documents`` columns. Rows with a null ID cannot be referenced and are dropped by the
first stage that compares documents. Extra columns are dropped, and empty input yields empty output.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from blotter.errors import InputChangedError
from blotter.llm.decontamination import drop_leaking
from blotter.llm.exchange import save_result
from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.jobs import grade_by_labels, build_training_mix
from blotter.llm.lines import remove_similar_lines
from blotter.llm.tables import DOCUMENT_COLUMNS, read_table
from blotter.sources.files import is_write_complete, read_parquet
from blotter.sources.storage import Folder, join_path, resolve_output_dir
from blotter.sources.tables import compute_table_fingerprint

INPUT_TABLES = ("documents", "labels", "benchmark")
INPUT_FINGERPRINT_FILE = "_INPUT"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels predicts to be low quality or toxic.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    graded_df = grade_by_labels(
        docs[DOCUMENT_COLUMNS], read_table(spark, sf_dir, "labels")
    )
    return graded_df.filter("keep")[DOCUMENT_COLUMNS]


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines are all removed.

    Documents with null or blank text have no lines and are retained. ``n_chars`` is recomputed.
    """
    cleaned_df = remove_similar_lines(docs[DOCUMENT_COLUMNS])
    filtered_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_lines")
    return filtered_df.withColumn("n_chars", length("text").cast("long"))[
        DOCUMENT_COLUMNS
    ]


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate cluster.

    Documents with null or blank text never match other documents and are retained.
    """
    return drop_near_duplicates(docs[DOCUMENT_COLUMNS])


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item, retaining null and blank texts."""
    return drop_leaking(docs[DOCUMENT_COLUMNS], read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix blocks, by shard and position, with the ``doc_ids`` in each.

    Null and blank texts are excluded, and duplicate rows are counted once.
    """
    return build_training_mix(docs).blocks.withColumn("doc_ids", col("spans.doc_id"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, saving each result under its name in the output directory.

    Rerunning with the same directory resumes after the last completed stage. Raises
    ``InputChangedError`` if the input tables have changed since the previous run.
    """
    folder = resolve_output_dir(spark, output_dir)
    if output_dir:
        _check_input_fingerprint(
            Folder(spark, folder),
            compute_table_fingerprint(spark, sf_dir, *INPUT_TABLES),
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _resolve_stage_path(spark, folder, name)
        if is_write_complete(spark, path):
            docs = read_parquet(spark, path)
        else:
            docs = save_result(stage(spark, docs, sf_dir), path)
    return docs


def _check_input_fingerprint(folder: Folder, fingerprint: int) -> None:
    if not folder.exists(INPUT_FINGERPRINT_FILE):
        if any(folder.exists(name) for name, _ in STAGES):
            raise InputChangedError(
                f"{folder.path} has results of an unknown input; use a new one"
            )
        folder.publish_text(INPUT_FINGERPRINT_FILE, str(fingerprint))
    if folder.read_text(INPUT_FINGERPRINT_FILE) != str(fingerprint):
        raise InputChangedError(
            f"{folder.path} has results of another input; use a new one"
        )


def _resolve_stage_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a stage's output path, using ``<name>.2`` and so on after incomplete writes."""
    dir_names = (name if attempt == 1 else f"{name}.{attempt}" for attempt in count(1))
    paths = (join_path(folder, dir_name) for dir_name in dir_names)
    return next(
        p for p in paths if is_write_complete(spark, p) or not Folder(spark, p).exists()
    )
