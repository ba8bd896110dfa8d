"""State totals and map markers, updated incrementally from filings, corrections and withdrawals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.expressions import sql_columns
from blotter.operators.facts import DISTRICT_YEAR_KEYS
from blotter.operators.markers import place_markers
from blotter.operators.returns import filter_valid_returns, superseding_returns
from blotter.plans.inputs import load_coordinates
from blotter.sources.bucketed import BucketedTable
from blotter.sources.storage import join_path, resolve_output_dir
from blotter.sources.tables import get_table_bytes, compute_table_fingerprint
from blotter.sources.versioned import VersionedTable
from blotter.streaming.feed import process_available_batches, stream_table

FEED_TABLE = "district_returns"
FIGURE_TYPES = {"state_key": "string", "district_key": "string", "year": "int"}
FIGURE_SCHEMA = (
    "state_key string, district_key string, year int, filed_at timestamp_ntz, return_id bigint,"
    " total_crimes bigint, replaced_total bigint"
)
MARKER_SCHEMA = "state_key string, lat double, lon double, total_crimes double, intensity double, radius double"

# Store totals as decimals so that repeated updates do not accumulate rounding error.
EXACT_DECIMAL_TYPE = "decimal(38, 0)"


class IncrementalTotals:
    """Running count and sum of the current figures, grouped by a subset of their key columns.

    Each batch upserts the returns that take effect, along with the totals they replace, and applies
    the deltas to the aggregates. Only the affected buckets of either table are read and written.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, group: Sequence[str], feed_bytes: int
    ):
        self._group = group
        key_schema = ", ".join(f"{name} {FIGURE_TYPES[name]}" for name in group)
        totals_schema = (
            f"{key_schema}, districts bigint, total_crimes {EXACT_DECIMAL_TYPE}"
        )
        self._totals = BucketedTable(
            spark, join_path(work_dir, "totals"), totals_schema, group, feed_bytes
        )
        self._figures = BucketedTable(
            spark,
            join_path(work_dir, "figures"),
            FIGURE_SCHEMA,
            DISTRICT_YEAR_KEYS,
            feed_bytes,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of returns, skipping writes that an earlier attempt committed."""
        if self._figures.awaits(batch_id):
            self._figures.update(filter_valid_returns(batch_df), superseding_returns)
        if self._totals.awaits(batch_id):
            self._totals.update(
                self._differences(self._figures.last_written()), self._added_up
            )

    @property
    def batch_id(self) -> int:
        """The ID of the last batch applied to the totals."""
        return self._totals.version.number

    def read(self) -> DataFrame:
        """Return the totals for groups with at least one current figure."""
        totals_df = self._totals.read()
        return totals_df.selectExpr(
            *self._group, "districts", "double(total_crimes) AS total_crimes"
        )

    def _differences(self, figures_df: DataFrame) -> DataFrame:
        return figures_df.filter(
            "total_crimes IS DISTINCT FROM replaced_total"
        ).selectExpr(
            *self._group,
            "nvl2(total_crimes, 1L, 0L) - nvl2(replaced_total, 1L, 0L) AS districts",
            f"CAST(nvl(total_crimes, 0) AS {EXACT_DECIMAL_TYPE}) - nvl(replaced_total, 0) AS total_crimes",
        )

    def _added_up(self, totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        sum_exprs = sql_columns(
            "sum(districts) AS districts", "sum(total_crimes) AS total_crimes"
        )
        updated_df = (
            totals_df.unionByName(deltas_df).groupBy(*self._group).agg(*sum_exprs)
        )
        return updated_df.filter("districts > 0")


def stream_state_year_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain state-year totals of the reported figures, accepting arbitrarily late returns.

    A correction replaces the earlier figure. A state-year is removed once all its figures are
    withdrawn.
    """
    work_dir = join_path(resolve_output_dir(spark, output_dir), "live_totals")
    feed_bytes = get_table_bytes(spark, data_dir, FEED_TABLE)
    totals = IncrementalTotals(spark, work_dir, ["state_key", "year"], feed_bytes)
    process_available_batches(
        stream_table(spark, data_dir, FEED_TABLE, work_dir), totals.apply, work_dir
    )
    return totals.read()


def stream_hotspot_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one map marker per state. Any batch can change the scale, so all are recomputed."""
    work_dir = join_path(resolve_output_dir(spark, output_dir), "live_markers")
    totals = IncrementalTotals(
        spark, work_dir, ["state_key"], get_table_bytes(spark, data_dir, FEED_TABLE)
    )
    markers_table = VersionedTable(spark, join_path(work_dir, "markers"), MARKER_SCHEMA)
    coords_lookup = load_coordinates(spark, data_dir)
    coords_fingerprint = compute_table_fingerprint(spark, data_dir, "state_coords")

    def refresh_markers() -> None:
        input_versions = {"batch": totals.batch_id, "positions": coords_fingerprint}
        if markers_table.version.notes != input_versions:
            markers_df = place_markers(totals.read(), coords_lookup)
            markers_table.replace(
                markers_df.drop("districts", "lightness"), input_versions
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.apply(batch_df, batch_id)
        refresh_markers()

    process_available_batches(
        stream_table(spark, data_dir, FEED_TABLE, work_dir), process_batch, work_dir
    )
    # The coordinate lookup may have changed even if no new returns arrived.
    refresh_markers()
    return markers_table.read()
