"""Firearm murder jobs: validation, yearly trend and share of all murders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from blotter.functions.expressions import sql_columns
from blotter.functions.parsing import parse_integer
from blotter.functions.text import canonical_key
from blotter.operators.columns import filter_periods
from blotter.operators.series import aggregate_per_year
from blotter.plans.inputs import load_offence_rows
from blotter.sources.files import write_and_reload
from blotter.sources.storage import join_path, resolve_output_dir
from blotter.sources.tables import read_table

FIREARM_YEARS = range(2001, 2011)


def prepare_firearm_murders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated firearm rows with typed counts and a reconciliation ``status``.

    If exactly one of the licensed and unlicensed counts is null, it is derived from the total.
    """
    is_derivable = "isnull(licensed) <> isnull(unlicensed) AND victims >= nvl(licensed, unlicensed)"
    firearms_df = _load_distinct_rows(spark, data_dir).withColumn(
        "derivable", expr(is_derivable)
    )
    validated_df = firearms_df.selectExpr(
        "state_key",
        "year",
        "victims",
        "if(derivable, nvl(licensed, victims - unlicensed), licensed) AS licensed",
        "if(derivable, nvl(unlicensed, victims - licensed), unlicensed) AS unlicensed",
        """CASE WHEN derivable THEN 'derived'
                WHEN licensed + unlicensed = victims THEN 'ok'
                WHEN licensed + unlicensed <> victims THEN 'mismatch'
                ELSE 'incomplete' END AS status""",
    )
    return write_and_reload(
        validated_df,
        join_path(resolve_output_dir(spark, output_dir), "firearm_victims"),
    )


def firearm_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum firearm victims per year for all states and for those reporting every year (``steady``).

    Reporting gaps distort the overall total. The ``steady`` states form a balanced panel.
    """
    firearms_df = filter_periods(
        _load_distinct_rows(spark, data_dir), FIREARM_YEARS[0], FIREARM_YEARS[-1]
    )
    agg_exprs = sql_columns(
        "count(*) AS states",
        "sum(victims) AS victims",
        "count_if(steady) AS steady_states",
        "sum(if(steady, victims, 0)) AS steady_victims",
    )
    return (
        firearms_df.filter("state_key IS NOT NULL")
        .groupBy("state_key")
        .agg(aggregate_per_year("sum(victims)", FIREARM_YEARS).alias("yearly"))
        .selectExpr("yearly", "size(array_compact(yearly)) = size(yearly) AS steady")
        .selectExpr("steady", "posexplode(yearly) AS (slot, victims)")
        .filter("victims IS NOT NULL")
        .groupBy(expr(f"{FIREARM_YEARS[0]} + slot AS year"))
        .agg(*agg_exprs)
    )


def firearm_share_of_murders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute firearm victims as a share of district-reported murders per state and year."""
    join_keys = ["state_key", "year"]
    firearms_df = _load_distinct_rows(spark, data_dir).dropna(subset=join_keys)
    victims_df = firearms_df.groupBy(*join_keys).agg(expr("sum(victims) AS victims"))
    murders_df = (
        load_offence_rows(spark, data_dir)
        .groupBy(*join_keys)
        .agg(expr("sum(murder) AS murders"))
    )
    joined_df = victims_df.join(murders_df, join_keys, "left")
    return joined_df.withColumn("share", try_divide("victims", "murders"))


def _load_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows, dropping only exact duplicates. Other rows per state and year are additive."""
    deduplicated_df = read_table(spark, data_dir, "firearm_murders").distinct()
    return deduplicated_df.select(
        canonical_key("area_name").alias("state_key"),
        "year",
        expr("bigint(victims_by_fire_arms) AS victims"),
        parse_integer("victims_by_licensed_arms").cast("bigint").alias("licensed"),
        parse_integer("victims_by_unlicensed_arms").cast("bigint").alias("unlicensed"),
    )
