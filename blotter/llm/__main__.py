"""Run a training data job and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blotter.llm import jobs
from blotter.llm.exchange import save_result
from blotter.session import build_session
from blotter.sources.storage import join_path

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to ``<output>/<job>``."""
    parser = argparse.ArgumentParser(prog="python -m blotter.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder to store the result in")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    job = JOBS[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, args.output) if writes_files else job(spark, args.data)
    )
    save_result(result, join_path(args.output, args.job))


if __name__ == "__main__":
    main()
