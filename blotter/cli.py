"""Command-line interface to list jobs, run a single job, or run the yearly report stages."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from blotter.catalog import discover_jobs
from blotter.errors import BlotterError
from blotter.plans.stages.analysis import DEFAULT_SETTINGS, AnalysisSettings
from blotter.plans.stages.runner import STAGES, StageInputs, StageRunner
from blotter.session import build_session
from blotter.sources.files import write_and_reload
from blotter.sources.storage import join_path
from blotter.sources.versioned import GRACE_VERSIONS, VersionedTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        sys.stdout.write(
            "".join(f"{name:30} {summary}\n" for name, summary in summaries.items())
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        args.action(spark, args)
    except (BlotterError, AnalysisException) as error:
        print(f"blotter: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, output_dir=args.output)
    elif args.output:
        result = write_and_reload(
            job(spark, args.data), join_path(args.output, args.job)
        )
    else:
        result = job(spark, args.data)
    result.show(args.rows, truncate=80)


def _run_stages(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = StageInputs(args.data, tuple(args.extracts), args.coordinates)
    settings = AnalysisSettings(args.train, args.horizon, args.penalty, args.tiers)
    runner = StageRunner(spark, inputs, args.output, settings)
    if STAGES[-1] in runner.run(args.only):
        runner.account().show(truncate=False)


def _list_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    parts = VersionedTable(spark, args.table).expired_parts(args.keep)
    sys.stdout.write("".join(f"{part}\n" for part in parts))


def _parse_year_range(text: str) -> range:
    first, _, last = text.partition("-")
    if not (first.isdigit() and last.isdigit() and int(first) <= int(last)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a span of years such as 2001-2014"
        )
    return range(int(first), int(last) + 1)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which wins over those of blotter.session",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run one job and show its first rows"
    )
    run_parser.set_defaults(action=_run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="folder to store the result in")
    run_parser.add_argument("--rows", type=int, default=20, help="rows to show")

    stages_parser = subparsers.add_parser("stages", help="prepare, analyse and present")
    stages_parser.set_defaults(action=_run_stages)
    stages_parser.add_argument("--output", required=True, help="folder for all outputs")
    stages_parser.add_argument("--data", help="folder of the input tables")
    stages_parser.add_argument(
        "--extracts", nargs="+", default=(), metavar="CSV", help="CSV extracts"
    )
    stages_parser.add_argument(
        "--coordinates", metavar="CSV", help="lookup of state_key, lat and lon"
    )
    stages_parser.add_argument("--only", choices=STAGES, help="run just this stage")
    stages_parser.add_argument(
        "--train",
        type=_parse_year_range,
        default=DEFAULT_SETTINGS.train,
        metavar="FIRST-LAST",
    )
    stages_parser.add_argument(
        "--horizon",
        type=_parse_year_range,
        default=DEFAULT_SETTINGS.horizon,
        metavar="FIRST-LAST",
    )
    stages_parser.add_argument(
        "--penalty", type=float, default=DEFAULT_SETTINGS.penalty, help="ridge penalty"
    )
    stages_parser.add_argument(
        "--tiers",
        type=int,
        default=DEFAULT_SETTINGS.tiers,
        help="number of crime tiers",
    )

    expired_parser = subparsers.add_parser(
        "expired", help="list the folders that a table no longer needs"
    )
    expired_parser.set_defaults(action=_list_expired)
    expired_parser.add_argument(
        "table", metavar="TABLE", help="folder of a versioned table"
    )
    expired_parser.add_argument(
        "--keep", type=int, default=GRACE_VERSIONS, help="versions to keep"
    )
    return parser
