"""Jobs that run each operator on its full input table with production settings."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    crc32,
    expr,
    inline,
    sha2,
    when,
)

from blotter.llm import (
    chat,
    decontamination,
    jaccard,
    language,
    lines,
    maxscore,
    mixing,
    quality,
    substrings,
    warc,
)
from blotter.llm.tables import read_table
from blotter.sources.storage import resolve_output_dir

TOXIC, POOR, GOOD = range(3)
SOURCE_WEIGHTS = (5, 2, 1)


def grade_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents with a model trained on their ``quality`` and ``toxic`` labels.

    Toxic text ranks below poor text, and a training example is good only if it is both high quality
    and non-toxic. Documents that the model grades as good are flagged to be kept.
    """
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(col("quality") == 0, POOR)
        .when((col("quality") == 1) & (col("toxic") == 0), GOOD)
    )
    model = quality.fit_quality_model(
        docs, labels.select("doc_id", grade.alias("grade"))
    )
    return quality.grade_documents(docs, model, least_grade=GOOD)


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix of 1.5x the corpus in at most two epochs, cycling source weights 5, 2 and 1."""

    def get_source_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mixing.mix_sources(docs, get_source_weights, total_share=1.5, max_epochs=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being good, and keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    graded = grade_by_labels(docs, labels)
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word spans and return word counts and a digest of each remaining text."""
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents")[["doc_id", "text"]]
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as fine-tuning text, with the spans of the assistant's turns."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = maxscore.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return maxscore.find_top_matches(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum LCS overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks_by_doc = decontamination.find_leaks(docs, benchmark).groupBy("doc_id")
    leaks = leaks_by_doc.agg(
        collect_set("item_id").alias("ids"), F.max("lcs_share").alias("most")
    )
    all_docs = docs.select("doc_id").join(leaks, "doc_id", "left")
    return all_docs.selectExpr(
        "doc_id",
        "ids IS NOT NULL AS contaminated",
        "sort_array(coalesce(ids, array())) AS leaked_items",
        "coalesce(most, 0D) AS lcs_share",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the record metadata."""
    archive_dir = resolve_output_dir(spark, output_dir)
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir, payloads=False).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("file_name", "offset"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    mix = build_training_mix(read_table(spark, data_dir, "documents"))
    spans = mix.blocks.select(inline("spans"))
    word_counts = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    documents = mix.documents.join(word_counts, "doc_id", "left").join(
        sources, expr("source <=> name")
    )
    return documents.select("doc_id", "size", "source_size", "target", "taken").fillna(
        {"taken": 0}
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines and return each document's remaining text and line counts."""
    deduplicated = lines.remove_similar_lines(
        read_table(spark, data_dir, "documents")[["doc_id", "text"]]
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")
