"""The summary report as ``(section, position, line)`` rows. Only the year count affects its size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, format_string, lit, posexplode, struct

from blotter.functions.formatting import format_thousands
from blotter.operators.aggregates import entity_totals, period_totals, summary_stats
from blotter.operators.columns import drop_missing, union_extracts
from blotter.operators.ranking import add_row_numbers, rank_entities
from blotter.sources.local import create_local_df

SEPARATOR_LINE = "=" * 70


@dataclass(frozen=True)
class ReportLabels:
    """Text templates for the report, with ``{span}`` and ``{n}`` placeholders."""

    span: str = "2001-2014"
    title: str = "CRIME SUMMARY REPORT"
    period: str = "DATA PERIOD: {span}"
    statistics_heading: str = "OVERALL STATISTICS:"
    sum: str = "Total Crimes ({span})"
    mean: str = "Average Crimes per Record"
    max: str = "Maximum Crimes in Single Year-State"
    min: str = "Minimum Crimes in Single Year-State"
    ranking_heading: str = "TOP {n} STATES BY TOTAL CRIMES:"
    trend_heading: str = "YEARLY TRENDS:"


DEFAULT_LABELS = ReportLabels()


def build_report_lines(
    panel: DataFrame, labels: ReportLabels = DEFAULT_LABELS, n: int = 10
) -> DataFrame:
    """Build the data lines: statistics (section 1), top ``n`` states (2) and yearly totals (3).

    Rows with a null state or year count in the statistics but get no line of their own.
    """
    statistics = [
        struct(
            lit(getattr(labels, name).format(span=labels.span)).alias("label"),
            col(name).alias("amount"),
        )
        for name in ("sum", "mean", "max", "min")
    ]
    overall = (
        summary_stats(panel)
        .select(posexplode(array(*statistics)))
        .selectExpr("1 AS section", "pos + 1 AS position", "col.*")
    )
    ranking = rank_entities(entity_totals(drop_missing(panel, "state")), n).selectExpr(
        "2 AS section",
        "rank AS position",
        "concat(rank, '. ', state) AS label",
        "total_crimes AS amount",
    )
    yearly_totals = add_row_numbers(
        period_totals(drop_missing(panel, "year")), ["year"], "position"
    )
    trend = yearly_totals.selectExpr(
        "3 AS section",
        "position",
        "concat('Year ', year) AS label",
        "total_crimes AS amount",
    )
    entries = drop_missing(union_extracts([overall, ranking, trend]), "amount")
    line = format_string("  %s: %s", "label", format_thousands("amount"))
    return entries.select("section", "position", line.alias("line"))


def add_headings(
    lines: DataFrame, labels: ReportLabels = DEFAULT_LABELS, n: int = 10
) -> DataFrame:
    """Add the title, section headings and separators to the data lines, at positions below 1."""
    headings = {
        0: [labels.title, SEPARATOR_LINE, "", labels.period],
        1: ["", labels.statistics_heading],
        2: ["", labels.ranking_heading],
        3: ["", labels.trend_heading],
        4: ["", SEPARATOR_LINE],
    }
    rows = [
        (section, position, template.format(span=labels.span, n=n))
        for section, templates in headings.items()
        for position, template in enumerate(templates, start=-len(templates))
    ]
    headings_df = create_local_df(
        lines.sparkSession, rows, "section int, position int, line string"
    )
    return lines.unionByName(headings_df)
