"""Trend lines from ridge regression of a total on its period.

The fit has a closed form in five moments, so one aggregation fits a pooled line or millions of
per-group lines. The result matches MLlib's ``LinearRegression(regParam=penalty)``, which scales
the penalty by the standard deviation of the label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from blotter.errors import ModelFitError
from blotter.functions.expressions import quoted, sql_columns
from blotter.operators.columns import project_columns, union_extracts

DEFAULT_PENALTY = 0.3


@dataclass(frozen=True)
class TrendLine:
    """A fitted regression line through ``(mean_period, mean_total)``."""

    training_rows: int
    mean_period: float
    mean_total: float
    slope: float
    rmse: float

    @property
    def intercept(self) -> float:
        """The value of the line in period 0."""
        return self.mean_total - self.slope * self.mean_period


def compute_trend_moments(
    df: DataFrame,
    keys: Sequence[str] = (),
    period: str = "year",
    total: str = "total_crimes",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the regression moments per group, plus any extra aggregates in ``also``.

    Rows with a null period or total are excluded from the moments.
    """
    x = f"nvl2({quoted(total)}, double({quoted(period)}), NULL)"
    y = f"nvl2({quoted(period)}, double({quoted(total)}), NULL)"
    moments = sql_columns(
        f"count({y}) AS training_rows",
        f"avg({x}) AS mean_period",
        f"avg({y}) AS mean_total",
        f"var_pop({x}) AS period_variance",
        f"var_pop({y}) AS total_variance",
        f"covar_pop({x}, {y}) AS covariance",
        # Merging partial variances introduces rounding error, so detect constants by min = max.
        f"min({x}) = max({x}) OR min({y}) = max({y}) AS flat",
    )
    return df.groupBy(*keys).agg(*moments, *also)


def ridge_slope(penalty: float = DEFAULT_PENALTY) -> Column:
    """Build the ridge slope expression over the columns of ``compute_trend_moments``."""
    shrinkage = f"1 + try_divide({float(penalty)!r}D, sqrt(total_variance))"
    return expr(f"if(flat, 0D, covariance / period_variance / ({shrinkage}))")


def ridge_prediction(period: str | int, penalty: float = DEFAULT_PENALTY) -> Column:
    """Predict the total for a period, given as a number or a SQL expression, without clamping."""
    return col("mean_total") + ridge_slope(penalty) * expr(f"({period}) - mean_period")


def fit_trend(
    panel: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    period: str = "year",
    total: str = "total_crimes",
) -> TrendLine:
    """Fit one pooled line to all rows. It describes an average entity, not the sum of entities."""
    mse = "total_variance - 2 * slope * covariance + slope * slope * period_variance"
    fitted = (
        compute_trend_moments(panel, period=period, total=total)
        .withColumn("slope", ridge_slope(penalty))
        .selectExpr(
            "training_rows",
            "mean_period",
            "mean_total",
            "slope",
            f"sqrt(greatest({mse}, 0)) AS rmse",
        )
        .first()
    )
    if not fitted.training_rows:
        raise ModelFitError("there are no training rows to fit a trend to")
    return TrendLine(**fitted.asDict())


def build_period_range(
    spark: SparkSession, first: int, last: int, period: str = "year"
) -> DataFrame:
    """Return one row per period from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1, numPartitions=1).selectExpr(
        f"int(id) AS {quoted(period)}"
    )


def forecast(line: TrendLine, periods: DataFrame, period: str = "year") -> DataFrame:
    """Add the line's ``prediction`` to each row. It may be negative."""
    prediction = line.mean_total + line.slope * (col(period) - line.mean_period)
    return periods.withColumn("prediction", prediction)


def append_forecast(panel: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union the panel with a pooled forecast, setting ``kind`` to ``actual`` or ``forecast``."""
    actual_cols = {"actual_crimes": "total_crimes", "predicted_crimes": "total_crimes"}
    forecast_cols = {"predicted_crimes": "prediction"}
    dfs_by_kind = {
        "actual": project_columns(
            panel, {"state": "state", "year": "year", **actual_cols}
        ),
        "forecast": project_columns(predictions, {"year": "year", **forecast_cols}),
    }
    return union_extracts(
        df.selectExpr(f"'{kind}' AS kind", "*") for kind, df in dfs_by_kind.items()
    )
