"""Streaming monitors for the returns feed: daily filing counts and alerts on large revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from blotter.errors import InputChangedError
from blotter.operators.facts import DISTRICT_YEAR_KEYS, with_keys
from blotter.operators.returns import find_large_revisions
from blotter.plans.inputs import load_districts
from blotter.sources.bucketed import BucketedTable
from blotter.sources.storage import join_path, materialize, resolve_output_dir
from blotter.sources.tables import (
    DISTRICT_EXTRACTS,
    get_table_bytes,
    compute_table_fingerprint,
)
from blotter.sources.versioned import VersionedTable
from blotter.streaming.feed import process_available_batches, stream_table

DAILY_COUNTS = ("filed", "withdrawn", "late")
DAILY_SCHEMA = "filing_day date, filed bigint, withdrawn bigint, late bigint"
SERIES_SCHEMA = "state_key string, district_key string, year int, total_crimes double"
ALERT_SCHEMA = (
    "return_id bigint, state_key string, district_key string, year int, published_total double,"
    " returned_total bigint, ratio double"
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears (update mode).

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side first. A row is new if all its occurrences share one batch timestamp.
    There is no watermark because duplicates can arrive arbitrarily late, so the state store keeps
    one small entry per distinct row.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    is_new = expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def stream_daily_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of returns, withdrawals and returns that took over 24 hours to arrive.

    Each return is counted once, on its filing day, regardless of duplicates or late arrival.
    """
    work_dir = join_path(resolve_output_dir(spark, output_dir), "daily_filings")
    daily_table = VersionedTable(spark, join_path(work_dir, "days"), DAILY_SCHEMA)
    stream_df = stream_table(spark, data_dir, "district_returns", work_dir)
    returns_df = stream_df.filter("filed_at IS NOT NULL").selectExpr(
        "return_id",
        "date(filed_at) AS filing_day",
        "bigint(total_ipc_crimes IS NULL) AS withdrawn",
        "bigint(received_at > filed_at + INTERVAL 24 HOURS) AS late",
    )

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        if not daily_table.awaits(batch_id):
            # The counts are already committed, but the batch must run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        counts_df = daily_table.read().unionByName(
            batch_df.selectExpr("* EXCEPT (return_id)", "1L AS filed")
        )
        sum_exprs = [F.sum(name).alias(name) for name in DAILY_COUNTS]
        daily_table.replace(counts_df.groupBy("filing_day").agg(*sum_exprs))

    process_available_batches(
        deduplicate_stream(returns_df), update_daily_counts, work_dir
    )
    return daily_table.read()


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one alert for each return that at least doubles or halves a published figure.

    The published figures are snapshotted on the first run and are never updated by returns. Alerts
    cannot be retracted, so ``InputChangedError`` is raised if the figures in the extracts have
    changed since. Each batch reads only the figure and alert buckets that its returns map to.
    """
    work_dir = join_path(resolve_output_dir(spark, output_dir), "revision_alerts")
    size_bytes = get_table_bytes(spark, data_dir, *DISTRICT_EXTRACTS)
    published_table = BucketedTable(
        spark,
        join_path(work_dir, "published"),
        SERIES_SCHEMA,
        DISTRICT_YEAR_KEYS,
        size_bytes,
    )
    alerts_table = BucketedTable(
        spark,
        join_path(work_dir, "alerts"),
        ALERT_SCHEMA,
        DISTRICT_YEAR_KEYS,
        size_bytes,
    )
    source_fingerprint = compute_table_fingerprint(spark, data_dir, *DISTRICT_EXTRACTS)
    if published_table.version.notes.get("source") != source_fingerprint:
        figures_df = load_districts(spark, data_dir).rows()
        if alerts_table.exists() and _tables_differ(figures_df, published_table.read()):
            raise InputChangedError(
                f"the alerts in {work_dir} were raised against other published figures;"
                " run the stream on a new output folder"
            )
        published_table.replace(figures_df, {"source": source_fingerprint})

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if alerts_table.awaits(batch_id):
            revisions_df = materialize(
                find_large_revisions(
                    batch_df, published_table.read_around(with_keys(batch_df))
                )
            )
            alerts_table.append(
                revisions_df.join(
                    alerts_table.read_around(revisions_df), "return_id", "left_anti"
                )
            )

    process_available_batches(
        stream_table(spark, data_dir, "district_returns", work_dir),
        append_alerts,
        work_dir,
    )
    return alerts_table.read()


def _tables_differ(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames differ. Assumes neither contains duplicate rows."""
    return (
        not left_df.unionByName(right_df)
        .groupBy(*left_df.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
