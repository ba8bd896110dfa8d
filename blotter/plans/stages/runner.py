"""Run the stages in order under one output directory, resuming interrupted runs."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.errors import StageInputError
from blotter.functions.text import canonical_key
from blotter.operators.columns import conform_extract, union_extracts
from blotter.plans.inputs import load_coordinates, read_extracts
from blotter.plans.stages.analysis import DEFAULT_SETTINGS, AnalysisSettings, analyze
from blotter.plans.stages.outputs import (
    CLUSTERS,
    FACTS,
    FORECAST,
    MARKERS,
    PANEL,
    REPORT,
    read_output,
)
from blotter.plans.stages.preparation import prepare
from blotter.plans.stages.presentation import present
from blotter.sources.files import read_raw_csv, is_write_complete
from blotter.sources.storage import Folder, join_path, resolve_output_dir
from blotter.sources.tables import COLUMN_TYPES

logger = logging.getLogger(__name__)

STAGE_OUTPUTS = {
    "prepare": (FACTS,),
    "analyze": (PANEL, CLUSTERS, FORECAST),
    "present": (MARKERS, REPORT),
}
STAGES = tuple(STAGE_OUTPUTS)
PROGRESS_FILE = "_progress.json"

# The column to sum for each output in the run summary.
MEASURE_COLUMNS = {
    FACTS: "total_ipc_crimes",
    PANEL: "total_crimes",
    CLUSTERS: "total_crimes",
    FORECAST: "prediction",
    MARKERS: "total_crimes",
    REPORT: "double(NULL)",
}


@dataclass(frozen=True)
class StageInputs:
    """Raw input locations. CSV paths, if given, take precedence over the tables in ``data_dir``.

    Each entry of ``extract_csvs`` is a file or a directory of files with the same header.
    ``coordinates_csv`` has the columns ``state_key``, ``lat`` and ``lon``.
    """

    data_dir: str | None = None
    extract_csvs: tuple[str, ...] = ()
    coordinates_csv: str | None = None

    def extracts(self, spark: SparkSession) -> list[DataFrame]:
        """Read the district extracts, each with its own schema."""
        if self.extract_csvs:
            return [read_raw_csv(spark, path) for path in self.extract_csvs]
        return read_extracts(spark, self._tables("district extracts"))

    def coordinates(self, spark: SparkSession) -> DataFrame:
        """Load the coordinates lookup table. Raises on duplicate or incomplete CSV entries."""
        if not self.coordinates_csv:
            return load_coordinates(spark, self._tables("coordinates"))
        raw = read_raw_csv(spark, self.coordinates_csv)
        typed = conform_extract(raw, {}, COLUMN_TYPES["state_coords"])
        lookup = typed.withColumn("state_key", canonical_key("state_key"))
        is_invalid = expr("count(*) > 1 OR count(state_key, lat, lon) = 0 AS flawed")
        if (
            invalid_row := lookup.groupBy("state_key")
            .agg(is_invalid)
            .filter("flawed")
            .first()
        ):
            message = f"the entry {invalid_row.state_key!r} is repeated or incomplete"
            raise StageInputError(f"{self.coordinates_csv}: {message}")
        return lookup

    def _tables(self, input_name: str) -> str:
        if not self.data_dir:
            raise StageInputError(
                f"no {input_name} were given: name a data folder or CSV files"
            )
        return self.data_dir


class StageRunner:
    """Runs the stages for one output directory, tracking progress in a file in that directory."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: StageInputs,
        output_dir: str,
        settings: AnalysisSettings = DEFAULT_SETTINGS,
    ):
        self._spark = spark
        self._inputs = inputs
        self._settings = settings
        self._folder = Folder(spark, output_dir)

    def run(self, stage: str | None = None) -> list[str]:
        """Run the given stage, or all pending stages, and return the names of those that ran.

        An interrupted run resumes after the stages that completed with the same arguments. After a
        complete run, all stages rerun and overwrite their outputs.
        """
        if stage is not None and stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}: choose from {', '.join(STAGES)}"
            )
        pending_stages = [stage] if stage else self._due_stages()
        for name in pending_stages:
            self._run_stage(name)
        return pending_stages

    def account(self) -> DataFrame:
        """Read each output and return its row count and the sum of its measure column."""
        return union_extracts(
            self._read(name).selectExpr(
                f"'{name}' AS output",
                "count(*) AS row_count",
                f"sum({measure_col}) AS amount",
            )
            for name, measure_col in MEASURE_COLUMNS.items()
        )

    def _due_stages(self) -> list[str]:
        progress = self._progress()
        for index, stage in enumerate(STAGES):
            paths = (
                join_path(self._folder.path, name) for name in STAGE_OUTPUTS[stage]
            )
            args_match = progress.get(stage) == self._arguments(stage)
            if not args_match or not all(
                is_write_complete(self._spark, path) for path in paths
            ):
                return list(STAGES[index:])
        return list(STAGES)

    def _run_stage(self, stage: str) -> None:
        index = STAGES.index(stage)
        progress = self._progress()
        for upstream in STAGES[:index]:
            if upstream in progress and progress[upstream] is None:
                raise StageInputError(
                    f"stage {stage} needs stage {upstream}, which is unfinished"
                )
        stage_fn = self._with_inputs(stage)

        # Invalidate this stage and all downstream stages, as their outputs are about to go stale.
        progress |= dict.fromkeys(STAGES[index:])
        self._record(progress)
        logger.info("running stage %s in %s", stage, self._folder.path)
        stage_fn(self._folder.path)
        self._record(progress | {stage: self._arguments(stage)})

    def _with_inputs(self, stage: str) -> Callable[[str], object]:
        """Return the stage as a callable taking the output path. Fails fast on missing inputs."""
        if stage == "prepare":
            return partial(prepare, self._inputs.extracts(self._spark))
        if stage == "analyze":
            return partial(analyze, self._read(FACTS), settings=self._settings)
        return partial(
            present, self._read(PANEL), self._inputs.coordinates(self._spark)
        )

    def _read(self, name: str) -> DataFrame:
        return read_output(self._spark, self._folder.path, name)

    def _arguments(self, stage: str) -> str:
        return repr(self._settings if stage == "analyze" else self._inputs)

    def _progress(self) -> dict[str, str | None]:
        """Map each stage to the arguments it completed with, or None if it must be rerun."""
        if not self._folder.exists(PROGRESS_FILE):
            return {}
        try:
            return json.loads(self._folder.read_text(PROGRESS_FILE))
        except json.JSONDecodeError:
            logger.warning(
                "%s was cut short, so no stage counts as finished", PROGRESS_FILE
            )
            return dict.fromkeys(STAGES)

    def _record(self, progress: dict[str, str | None]) -> None:
        self._folder.write_text(PROGRESS_FILE, json.dumps(progress, indent=2))


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preparation, analysis and presentation, then summarise each of the six outputs.

    Restarting an interrupted run on the same ``output_dir`` resumes after the last completed stage.
    Use ``StageRunner`` directly to run a single stage or read CSV extracts.
    """
    runner = StageRunner(
        spark, StageInputs(data_dir), resolve_output_dir(spark, output_dir)
    )
    runner.run()
    return runner.account()
