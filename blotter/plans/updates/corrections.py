"""Merge filed returns into the district series and track each record's version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from blotter.operators.columns import drop_missing
from blotter.operators.facts import DISTRICT_YEAR_KEYS
from blotter.operators.returns import (
    apply_returns,
    filter_valid_returns,
    compute_totals_by_filing_month,
    build_version_history,
)
from blotter.plans.inputs import load_districts
from blotter.sources.bucketed import BucketedTable
from blotter.sources.files import write_and_reload
from blotter.sources.storage import join_path, resolve_output_dir
from blotter.sources.tables import (
    DISTRICT_EXTRACTS,
    read_table,
    get_table_bytes,
    compute_table_fingerprint,
)


class CorrectedSeries:
    """The stored district series. Applying returns is idempotent and order-independent."""

    SCHEMA = (
        "state_key string, district_key string, year int, filed_at timestamp_ntz,"
        " return_id bigint, total_crimes double, in_extract boolean"
    )

    def __init__(self, spark: SparkSession, path: str, expected_bytes: int = 0):
        self._table = BucketedTable(
            spark, path, self.SCHEMA, DISTRICT_YEAR_KEYS, expected_bytes
        )

    @property
    def notes(self) -> dict:
        """Input metadata recorded by the latest commit."""
        return self._table.version.notes

    def start_from(
        self,
        series: DataFrame,
        returns: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the table with the extracts' ``series``, applying ``returns`` if given."""
        null_return_columns = [
            "CAST(NULL AS timestamp_ntz) AS filed_at",
            "bigint(NULL) AS return_id",
        ]
        records = series.selectExpr("*", *null_return_columns, "true AS in_extract")
        if returns is not None:
            records = apply_returns(records, filter_valid_returns(returns))
        self._table.replace(records, notes)

    def apply(self, returns: DataFrame, notes: dict | None = None) -> None:
        """Apply upserts and withdrawals atomically, rewriting only the affected buckets."""
        self._table.update(filter_valid_returns(returns), apply_returns, notes)

    def read(self) -> DataFrame:
        """Read the active records, each with its ``origin`` and the ``return_id`` that set it."""
        return drop_missing(self._table.read(), "total_crimes").selectExpr(
            *DISTRICT_YEAR_KEYS,
            "total_crimes",
            "nvl2(return_id, if(in_extract, 'updated', 'inserted'), 'extract') AS origin",
            "return_id",
        )


def merge_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving records, corrections and withdrawals into the stored district series.

    The first run on an ``output_dir`` does the initial load. Later runs apply only returns above
    the ``return_id`` high-water mark, or rebuild the table if the extracts or previously processed
    returns have changed. An interrupted run leaves the last committed version intact.
    """
    path = join_path(resolve_output_dir(spark, output_dir), "corrected_series")
    series = CorrectedSeries(
        spark, path, get_table_bytes(spark, data_dir, *DISTRICT_EXTRACTS)
    )
    returns = read_table(spark, data_dir, "district_returns")
    previous_metadata = series.notes
    is_processed = coalesce(
        col("return_id") <= previous_metadata.get("last_return"), lit(False)
    )
    row_hash = xxhash64(*returns.columns).cast("decimal(38, 0)")
    checksums = (
        F.sum(hash_col).cast("string")
        for hash_col in (row_hash, when(is_processed, row_hash))
    )
    max_return_id, full_checksum, processed_checksum = returns.agg(
        F.max("return_id"), *checksums
    ).first()
    extract_metadata = {
        "extracts": compute_table_fingerprint(spark, data_dir, *DISTRICT_EXTRACTS)
    }
    input_metadata = {
        **extract_metadata,
        "last_return": max_return_id,
        "returns": full_checksum,
    }

    if not previous_metadata:
        series.start_from(
            load_districts(spark, data_dir).rows(), notes=extract_metadata
        )
    if (
        extract_metadata.items() <= series.notes.items()
        and previous_metadata.get("returns") == processed_checksum
    ):
        series.apply(returns.filter(~is_processed), input_metadata)
    else:
        series.start_from(
            load_districts(spark, data_dir).rows(), returns, input_metadata
        )
    return series.read()


def return_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each filed total with its validity interval (SCD Type 2).

    ``valid_to`` is exclusive, and null for the current version. A null total is a withdrawal.
    """
    history = build_version_history(
        filter_valid_returns(read_table(spark, data_dir, "district_returns"))
    )
    return write_and_reload(
        history, join_path(resolve_output_dir(spark, output_dir), "return_history")
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's net change and running total by filing month.

    The running total is what a report would have shown as of the end of that month.
    """
    history = build_version_history(
        filter_valid_returns(read_table(spark, data_dir, "district_returns"))
    )
    return compute_totals_by_filing_month(
        load_districts(spark, data_dir).rows(), history
    )
