"""Collections of short yearly time series, such as one per district, and per-series analyses.

Each series is one row of ``folded``, whose ``totals`` array has one element per year in the range.
Shuffles then move one row per series instead of one per year, and per-series operations need no
shuffle at all. Every array and window here is bounded by the number of years.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lead, row_number, struct

from blotter.functions.expressions import prevent_inlining, sql_columns
from blotter.functions.statistics import array_median, median_slope
from blotter.operators.columns import drop_missing
from blotter.sources.storage import materialize


def aggregate_per_year(agg_sql: str, years: range) -> Column:
    """Build an array with one element per year, holding the SQL aggregate of that year's rows."""
    yearly_aggs = ", ".join(f"{agg_sql} FILTER (WHERE year = {year})" for year in years)
    return expr(f"array({yearly_aggs})")


@dataclass(frozen=True)
class YearlySeries:
    """One time series per combination of ``keys``. Missing years are null in ``totals``."""

    folded: DataFrame
    keys: Sequence[str]
    years: range

    @classmethod
    def fold(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        years: range,
        agg_sql: str = "sum(total_crimes)",
        also: Sequence[Column] = (),
    ) -> YearlySeries:
        """Aggregate rows with a ``year`` into series. ``also`` adds aggregates over all years."""
        totals = aggregate_per_year(agg_sql, years).alias("totals")
        return cls(df.groupBy(*keys).agg(totals, *also), keys, years)

    def slots(self) -> DataFrame:
        """Explode to one row per ``year``, with its index ``slot`` and nullable ``total_crimes``."""
        exploded = self.folded.selectExpr(
            "*", "posexplode(totals) AS (slot, total_crimes)"
        )
        return exploded.selectExpr("*", f"{self.years[0]} + slot AS year")

    def rows(self, also: Sequence[str] = ()) -> DataFrame:
        """Return the keys, ``year`` and ``total_crimes`` of every year with a non-null total.

        ``also`` names additional columns to select.
        """
        reported = drop_missing(self.slots(), "total_crimes")
        return reported.select(*self.keys, "year", "total_crimes", *also)

    def totals(self, keys: Sequence[str] | None = None) -> DataFrame:
        """Sum ``total_crimes`` over all years, per series or per coarser ``keys``."""
        total = expr("sum(total_crimes) AS total_crimes")
        return self.rows().groupBy(*(keys or self.keys)).agg(total)

    def summed_by(self, keys: Sequence[str]) -> YearlySeries:
        """Roll the series up to the coarser ``keys``, summing each year."""
        return self.merged_by(keys, "sum")

    def merged_by(self, keys: Sequence[str], agg_func: str) -> YearlySeries:
        """Group the series by ``keys`` and apply the named SQL aggregate to each year."""
        yearly_aggs = ", ".join(
            f"{agg_func}(totals[{i}])" for i in range(len(self.years))
        )
        merged = self.folded.groupBy(*keys).agg(expr(f"array({yearly_aggs}) AS totals"))
        return YearlySeries(merged, keys, self.years)

    def gathered_by(self, keys: Sequence[str]) -> YearlySeries:
        """Rebalance the series by ``keys``, allowing skewed partitions to be split."""
        return replace(self, folded=self.folded.hint("rebalance", *keys))

    def materialized(self) -> YearlySeries:
        """Materialize the series to avoid recomputation in a job that reads them several times."""
        return replace(self, folded=materialize(self.folded))

    def with_column(self, name: str, value: Column) -> YearlySeries:
        """Add a column that is evaluated once per series, not once per year."""
        return replace(
            self, folded=self.folded.withColumn(name, prevent_inlining(value))
        )

    def with_min_years(self, min_years: int) -> YearlySeries:
        """Keep the series with at least ``min_years`` non-null totals, counted in ``reports``."""
        with_counts = self.with_column("reports", expr("size(array_compact(totals))"))
        return replace(
            self, folded=with_counts.folded.filter(f"reports >= {min_years:d}")
        )


def compute_yearly_change(series: YearlySeries, window_years: int = 3) -> DataFrame:
    """Compute each total's year-over-year ``change`` and ``growth``, and a ``moving_mean``."""
    window_totals = [f"get(totals, slot - {lag})" for lag in range(window_years)]
    window_sum = " + ".join(f"zeroifnull({total})" for total in window_totals)
    window_count = " + ".join(f"int({total} IS NOT NULL)" for total in window_totals)
    return drop_missing(series.slots(), "total_crimes").selectExpr(
        *series.keys,
        "year",
        "total_crimes",
        "total_crimes - get(totals, slot - 1) AS change",
        "try_divide(change, get(totals, slot - 1)) AS growth",
        f"({window_sum}) / ({window_count}) AS moving_mean",
    )


def fill_gaps(series: YearlySeries) -> DataFrame:
    """Fill gaps between reported years by linear interpolation, flagging new rows as ``filled``."""
    year_window = Window.partitionBy(*series.keys).orderBy("year")
    interpolated = (
        "total_crimes + (next.total_crimes - total_crimes) * step / (next.year - year)"
    )
    return (
        series.rows()
        .withColumn("next", lead(struct("year", "total_crimes")).over(year_window))
        .selectExpr(
            "*", "explode(sequence(0, coalesce(next.year - year, 1) - 1)) AS step"
        )
        .selectExpr(
            *series.keys,
            "year + step AS year",
            f"if(step = 0, total_crimes, {interpolated}) AS total_crimes",
            "step > 0 AS filled",
        )
    )


def find_outlier_years(
    series: YearlySeries, min_years: int = 5, threshold: float = 5
) -> DataFrame:
    """Find totals more than ``threshold`` median absolute deviations from their series' median."""
    abs_deviations = expr("transform(totals, total -> abs(total - median_total))")
    return (
        series.with_min_years(min_years)
        .with_column("median_total", array_median("totals"))
        .with_column("median_deviation", array_median(abs_deviations))
        .slots()
        .filter("median_deviation > 0")
        .filter(f"abs(total_crimes - median_total) > {threshold} * median_deviation")
        .select(
            *series.keys, "year", "total_crimes", "median_total", "median_deviation"
        )
    )


def fit_robust_trends(series: YearlySeries, target_year: int) -> DataFrame:
    """Compute the Theil-Sen ``slope`` and ``forecast`` for each series of two or more years."""
    target_index = target_year - series.years[0]
    projections = expr(
        f"transform(totals, (total, i) -> total + slope * ({target_index} - i))"
    )
    fitted = series.with_min_years(2).with_column("slope", median_slope("totals"))
    return fitted.folded.select(
        *series.keys,
        col("reports").alias("training_years"),
        "slope",
        array_median(projections).alias("forecast"),
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], min_years: int
) -> DataFrame:
    """Find runs of at least ``min_years`` consecutive years per key (gaps and islands)."""
    # Year minus row number is constant within a run.
    run_id = col("year") - row_number().over(Window.partitionBy(*keys).orderBy("year"))
    agg_exprs = sql_columns(
        "min(year) AS first_year",
        "max(year) AS last_year",
        "sum(total_crimes) AS total_crimes",
    )
    runs = df.withColumn("run", run_id).groupBy(*keys, "run").agg(*agg_exprs)
    return runs.filter(f"last_year - first_year + 1 >= {min_years:d}").drop("run")
