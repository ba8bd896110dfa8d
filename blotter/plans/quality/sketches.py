"""Single-pass profiling of the facts. Tasks shuffle fixed-size sketches instead of raw keys.

Sketches are first merged into a fixed number of buckets (``BUNDLES``), so that no single task has
to merge all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from blotter.functions.expressions import sql_columns
from blotter.operators.facts import IS_DISTRICT, IS_SUBTOTAL
from blotter.operators.trend import build_period_range
from blotter.plans.inputs import REPORTING_YEARS, load_keyed_rows

PERCENTILES = (10, 25, 50, 75, 90, 99)

BUNDLES = 1024

# Each bucket is summarised by this many evenly spaced quantiles, each with a rank error of at most
# 1 / QUANTILE_ACCURACY. The combined rank error is at most 0.3%.
QUANTILE_STEPS = 500
QUANTILE_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Minimum share of all rows for a state to be reported. With this many counters, the count error is
# under 0.2% of all rows, so states with 1% are always included and states with 0.5% never are.
HEAVY_HITTER_SHARE = 0.0075
HEAVY_HITTER_COUNTERS = 1500


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each year's district totals, for map legends."""
    fractions = ", ".join(
        f"{(step + 0.5) / QUANTILE_STEPS}D" for step in range(QUANTILE_STEPS)
    )
    sketch_exprs = sql_columns(
        "count(total) AS weight",
        f"approx_percentile(total, array({fractions}), {QUANTILE_ACCURACY}) AS totals",
    )
    year_window = Window.partitionBy("year")
    return (
        load_keyed_rows(spark, data_dir)
        .filter(f"year IS NOT NULL AND NOT {IS_SUBTOTAL}")
        .selectExpr("year", "total_ipc_crimes AS total")
        .withColumn("bundle", spark_partition_id() % BUNDLES)
        .groupBy("year", "bundle")
        .agg(*sketch_exprs)
        .selectExpr("year", "weight", "explode(totals) AS total")
        .withColumn("reached", F.sum("weight").over(year_window.orderBy("total")))
        .withColumn("whole", F.sum("weight").over(year_window))
        .selectExpr("*", f"explode(array{PERCENTILES}) AS percentile")
        .filter("reached / whole >= percentile / 100")
        .groupBy("year", "percentile")
        .agg(
            *sql_columns(
                f"max(whole) DIV {QUANTILE_STEPS} fact_rows", "min(total) estimate"
            )
        )
    )


def approx_distinct_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct districts with data for every range of reporting years.

    HyperLogLog sketches are built per year, then unioned for each range.
    """
    first_year = REPORTING_YEARS[0]
    last_year = REPORTING_YEARS[-1]
    district_hash = (
        f"CASE WHEN {IS_DISTRICT} AND total_ipc_crimes IS NOT NULL"
        " THEN xxhash64(state_key, district_key) END"
    )
    sketches = (
        load_keyed_rows(spark, data_dir, REPORTING_YEARS)
        .selectExpr("year", f"{district_hash} AS district")
        .withColumn("bundle", spark_partition_id() % BUNDLES)
        .groupBy("year", "bundle")
        .agg(expr(f"hll_sketch_agg(district, {HLL_PRECISION}) AS sketch"))
    )
    return (
        sketches.unionByName(
            build_period_range(spark, first_year, last_year), allowMissingColumns=True
        )
        .selectExpr("*", f"explode(sequence({first_year}, year)) AS first_year")
        .selectExpr("*", f"explode(sequence(year, {last_year})) AS last_year")
        .groupBy("first_year", "last_year")
        .agg(
            expr("zeroifnull(hll_sketch_estimate(hll_union_agg(sketch))) AS districts")
        )
    )


def approx_heavy_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states with about 1% or more of all fact rows, and their estimated row counts."""
    sketch_exprs = sql_columns(
        f"approx_top_k_accumulate(state_key, {HEAVY_HITTER_COUNTERS}) FILTER (WHERE state_key IS NOT NULL)"
        " AS sketch",
        "count(state_key) AS rows",
    )
    merge_expr = f"approx_top_k_combine(sketch, {HEAVY_HITTER_COUNTERS})"
    return (
        load_keyed_rows(spark, data_dir)
        .selectExpr("nvl2(total_ipc_crimes, state_key, NULL) AS state_key")
        .withColumn("bundle", spark_partition_id() % BUNDLES)
        .groupBy("bundle")
        .agg(*sketch_exprs)
        # Spark cannot combine zero sketches. Grouping by a constant avoids that on empty input.
        .groupBy(lit("all"))
        .agg(*sql_columns(f"{merge_expr} AS sketch", "sum(rows) AS all_rows"))
        .selectExpr(
            "*",
            f"approx_top_k_estimate(sketch, {int(1 / HEAVY_HITTER_SHARE)}) AS heaviest",
        )
        .selectExpr("inline(heaviest) AS (state_key, estimated_rows)", "all_rows")
        .filter(f"estimated_rows >= {HEAVY_HITTER_SHARE} * all_rows")
    )
