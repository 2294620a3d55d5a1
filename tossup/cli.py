"""Command-line interface: ``python -m tossup JOB DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tossup.jobs.catalog import Job, get_all_jobs
from tossup.presets import PRESETS
from tossup.session import build_session
from tossup.sources.scratch import release_scratch
from tossup.sources.sinks import publish
from tossup.sources.versions import current_path
from tossup.spec import ContestSpec


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its output path."""
    args = parse_arguments(argv)
    spark = build_session(args.master)
    try:
        print(run_job(spark, args))
    finally:
        release_scratch(spark)
        spark.stop()


def run_job(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run a job, publish its result as Parquet and return the output path."""
    result_df = get_all_jobs()[args.job](spark, args.data_dir, **args.job_arguments)
    folder = f"{args.output_dir}/results/{args.job}"
    published_df = publish(result_df, folder)
    if args.show:
        published_df.show(args.show, truncate=False)
    return current_path(spark, folder)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate command-line arguments before a Spark session is started."""
    jobs = get_all_jobs()
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tossup",
        description="Compare and score forecasts of two-sided contests.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT_DIR", help="the folder to write to"
    )
    parser.add_argument(
        "--settings", help=f"a JSON file of settings, or one of {list(PRESETS)}"
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a keyword argument of the job, such as days=7",
    )
    parser.add_argument("--show", type=int, metavar="ROWS", help="also print some rows")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )

    args = parser.parse_args(argv)
    try:
        args.job_arguments = _build_job_arguments(jobs[args.job], args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    return args


def _build_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    kwargs: dict[str, Any] = {}
    if "output_dir" in parameters:
        kwargs["output_dir"] = args.output_dir
    if "spec" in parameters and args.settings:
        kwargs["spec"] = _load_spec(args.settings)
    for option in args.option:
        name, _, raw_value = option.partition("=")
        if (
            name not in parameters
            or parameters[name].kind != inspect.Parameter.KEYWORD_ONLY
        ):
            raise ValueError(f"{args.job} has no option {name!r}")
        value = json.loads(raw_value)
        default = parameters[name].default
        kwargs[name] = replace(default, **value) if is_dataclass(default) else value
    return kwargs


def _load_spec(source: str) -> ContestSpec:
    return PRESETS.get(source) or ContestSpec.from_json(Path(source).read_text("utf-8"))
