"""Detect changes in totals between consecutive deliveries of the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.functions.expressions import sql_columns
from blotter.operators.deliveries import file_facts, parse_header_layouts
from blotter.operators.facts import DISTRICT_YEAR_KEYS, with_keys
from blotter.operators.ordering import scan_in_order
from blotter.sources.files import write_temp_table

MIN_CHANGE = 0.01
# Round differences to this many decimals first, as 12.01 - 12 is just under 0.01 in floating point.
CHANGE_DECIMALS = 7

_COMPARISON_KEYS = ["file_name", "file_id", "previous_file_id"]


def diff_deliveries(files: DataFrame) -> DataFrame:
    """Return a row per district-year total that a delivery ``added``, ``removed`` or ``changed``.

    Each delivery is parsed with its own header. File names delivered only once are skipped.
    """
    unpivoted_pairs = _pair_consecutive_deliveries(files).selectExpr(
        "*", "stack(2, file_id, true, previous_file_id, false) AS (delivery, is_new)"
    )
    paired_files = files.join(
        unpivoted_pairs.selectExpr("delivery AS file_id"), "file_id", "left_semi"
    )
    facts = with_keys(
        file_facts(parse_header_layouts(paired_files), {"file_id": "bigint"})
    )
    by_delivery = facts.groupBy(col("file_id").alias("delivery"), *DISTRICT_YEAR_KEYS)
    totals = by_delivery.agg(F.sum("total_ipc_crimes").alias("total"))

    pivot_aggs = sql_columns(
        "max(total) FILTER (WHERE NOT is_new) AS old_total",
        "max(total) FILTER (WHERE is_new) AS new_total",
    )
    change_type = f"""CASE
        WHEN old_total IS NULL THEN 'added'
        WHEN new_total IS NULL THEN 'removed'
        WHEN round(abs(new_total - old_total), {CHANGE_DECIMALS}) >= {MIN_CHANGE} THEN 'changed'
    END AS change"""
    comparison = (
        totals.join(unpivoted_pairs, "delivery")
        .groupBy(*_COMPARISON_KEYS, *DISTRICT_YEAR_KEYS)
        .agg(*pivot_aggs)
    )
    return comparison.selectExpr("*", change_type).filter("change IS NOT NULL")


def _pair_consecutive_deliveries(files: DataFrame) -> DataFrame:
    """Pair each redelivery with its predecessor. A file name may have any number of deliveries."""
    ordered = scan_in_order(
        files.select("file_name", "received_at", "file_id"),
        group=["file_name"],
        order=["received_at", "file_id"],
        leads=["file_id"],
        many_groups=True,
    )
    pairs = ordered.filter("next IS NOT NULL").select(
        "file_name", "next.file_id", "file_id"
    )
    return write_temp_table(pairs.toDF(*_COMPARISON_KEYS))
