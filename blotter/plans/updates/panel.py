"""State-year totals, loaded incrementally one extract at a time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from blotter.functions.expressions import sql_columns
from blotter.operators.facts import merge_extracts
from blotter.sources.storage import join_path, resolve_output_dir
from blotter.sources.tables import DISTRICT_EXTRACTS, read_table
from blotter.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class IncrementalPanel:
    """Stored state-year totals, committed atomically with the list of applied extracts."""

    SCHEMA = (
        "state string, year int, total_crimes double, fact_rows bigint, last_load int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self.SCHEMA)

    @property
    def applied(self) -> list[str]:
        """The names of the applied extracts, in load order."""
        return self._table.version.notes.get("applied", [])

    def add(self, name: str, extract: DataFrame) -> bool:
        """Merge an extract into the state-year totals, unless ``name`` was already applied."""
        if name in self.applied:
            logger.info("extract %s is already in the panel and is skipped", name)
            return False
        facts = merge_extracts([extract]).selectExpr(
            "state",
            "year",
            "total_ipc_crimes AS total_crimes",
            "1L AS fact_rows",
            f"{len(self.applied)} AS last_load",
        )
        agg_exprs = sql_columns(
            "sum(total_crimes) AS total_crimes",
            "sum(fact_rows) AS fact_rows",
            "max(last_load) AS last_load",
        )
        merged = (
            self._table.read()
            .unionByName(facts)
            .groupBy("state", "year")
            .agg(*agg_exprs)
        )
        self._table.replace(merged, notes={"applied": [*self.applied, name]})
        return True

    def read(self) -> DataFrame:
        """Read the totals with ``last_source``, the latest extract that contributed to each row."""
        last_source = get(lit(self.applied).cast("array<string>"), "last_load")
        return (
            self._table.read().withColumn("last_source", last_source).drop("last_load")
        )


def add_extracts_to_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each extract into the stored state-year totals without rereading earlier extracts.

    The latest extract is submitted twice to simulate a retried delivery, but is applied only once.
    """
    panel = IncrementalPanel(
        spark, join_path(resolve_output_dir(spark, output_dir), "running_panel")
    )
    for name in (*DISTRICT_EXTRACTS, DISTRICT_EXTRACTS[-1]):
        panel.add(name, read_table(spark, data_dir, name))
    return panel.read()
