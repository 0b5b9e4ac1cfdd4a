"""Run one job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from morada.plans import (
    crawl,
    deliveries,
    listings,
    location,
    maps,
    model_logs,
    preparation,
    records,
    reports,
    streams,
    studies,
    training,
)
from morada.session import build_session, resolve_output_dir
from morada.sources.tables import write_table

JOB_MODULES = (
    crawl,
    records,
    deliveries,
    listings,
    location,
    maps,
    reports,
    preparation,
    training,
    studies,
    model_logs,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job, write its DataFrame to the `result` table in the output directory, and show the first rows."""
    jobs = discover_jobs(modules)
    summaries = (
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="morada",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", help="output folder (default: a new one below spark.checkpoint.dir)"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="job parameter",
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = jobs[args.job]
    job_params = dict(args.set)
    output_dir = resolve_output_dir(spark, args.out)
    if "out_dir" in inspect.signature(job).parameters:
        job_params["out_dir"] = output_dir
    write_table(job(spark, args.data, **job_params), output_dir, "result").show()
    print(f"Output is in {output_dir}")


def _parameter(assignment: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, but got {assignment!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
