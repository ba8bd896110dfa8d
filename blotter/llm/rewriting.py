"""Rewrite document text while passing all other columns through unchanged."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from blotter.llm.exchange import Batches, broadcast_if_small
from blotter.llm.words import rebatch_by_size


def rewrite_texts(
    docs: DataFrame,
    edits: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Return the rows of ``docs`` with a non-null id, plus the columns produced by ``transform``.

    ``edits`` is a materialized table with at most one row per ``doc_id``. ``transform`` receives
    ``text`` and the columns of ``edits`` (null for unmatched documents) and returns the columns in
    ``schema``. A returned column replaces an input column of the same name.
    """
    output_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in output_schema.names
    ]
    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        "text",
        struct(*map(_quote_identifier, passthrough_cols)).alias("others"),
    )

    def rewrite_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch({"others": batch["others"], **transform(batch)})

    joined = rows.join(broadcast_if_small(edits), "doc_id", "left")
    result = joined.mapInArrow(
        rewrite_batches, StructType([rows.schema["others"], *output_schema])
    )
    col_order = [
        name if name in passthrough_cols else name.lower() for name in docs.columns
    ] + output_schema.names
    return result.select("others.*", *output_schema.names).select(
        *map(_quote_identifier, dict.fromkeys(col_order))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
