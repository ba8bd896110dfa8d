"""Forecast evaluation on held-out years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
)

from blotter.functions.expressions import sql_columns
from blotter.operators.facts import DISTRICT
from blotter.operators.trend import ridge_slope, ridge_prediction, compute_trend_moments
from blotter.plans.inputs import REPORTING_YEARS, load_districts, load_states

PENALTIES = (0, 0.3, 3, 30, 300, 3000)


def forecast_backtest(
    spark: SparkSession, data_dir: str, first_test_year: int = 2013
) -> DataFrame:
    """Compute yearly RMSE and MAE for the pooled trend, per-state trends and last-value baseline.

    All three are trained on years before ``first_test_year`` and evaluated on the same test rows.
    """
    series_df = load_states(spark, data_dir).materialized().rows()
    train_df = series_df.filter(f"year < {first_test_year:d}")
    pooled_trend = struct("mean_period", "mean_total", ridge_slope().alias("slope"))
    last_value = expr("max_by(total_crimes, year) AS last_value")
    prediction_exprs = {
        "pooled": expr("line.mean_total + line.slope * (year - line.mean_period)"),
        "per_state": ridge_prediction("year"),
    }
    metric_exprs = sql_columns(
        "count(*) AS test_rows",
        "sqrt(avg(pow(prediction - total_crimes, 2))) AS rmse",
        "avg(abs(prediction - total_crimes)) AS mae",
    )
    return (
        series_df.filter(f"year >= {first_test_year:d}")
        .join(
            compute_trend_moments(train_df, ["state_key"], also=[last_value]),
            "state_key",
        )
        .withColumn(
            "line", compute_trend_moments(train_df).select(pooled_trend).scalar()
        )
        .withColumns(prediction_exprs)
        .unpivot(
            ["year", "total_crimes"],
            [*prediction_exprs, "last_value"],
            "model",
            "prediction",
        )
        .groupBy("model", "year")
        .agg(*metric_exprs)
    )


def tune_trend_penalty(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = PENALTIES,
    first_test_year: int = 2012,
) -> DataFrame:
    """Compute each ridge penalty's RMSE by expanding-window cross-validation on district series.

    Trend moments do not depend on the penalty, so all penalties are evaluated in a single pass.
    """
    test_years = f"sequence(greatest(year, {first_test_year:d}), {REPORTING_YEARS[-1]})"
    folds_df = (
        load_districts(spark, data_dir)
        .rows()
        .selectExpr("*", f"explode({test_years}) AS test_year")
        .selectExpr("*", "if(year < test_year, total_crimes, NULL) AS known")
    )
    actual = expr("max(total_crimes) FILTER (WHERE year = test_year) AS actual")
    moments_df = compute_trend_moments(
        folds_df, [*DISTRICT, "test_year"], total="known", also=[actual]
    )
    score_exprs = [
        struct(
            sqrt(
                avg((ridge_prediction("test_year", penalty) - col("actual")) ** 2)
            ).alias("rmse"),
            lit(float(penalty)).alias("penalty"),
        )
        for penalty in penalties
    ]
    return (
        moments_df.filter("training_rows > 0 AND actual IS NOT NULL")
        .agg(
            count("*").alias("test_rows"),
            sort_array(array(*score_exprs)).alias("scores"),
        )
        .filter("test_rows > 0")
        .selectExpr("test_rows", "posexplode(scores) AS (place, score)")
        .selectExpr("score.penalty", "test_rows", "score.rmse", "place = 0 AS best")
    )
