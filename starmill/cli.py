"""Command-line interface for listing and running jobs."""

import argparse
import datetime
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from starmill import streaming
from starmill.plans import (
    currency,
    insights,
    medals,
    operational,
    people,
    products,
    quality,
    retail,
    sales,
    snowflake,
)
from starmill.session import build_session

JOB_PACKAGES = (
    medals,
    retail,
    sales,
    snowflake,
    currency,
    people,
    products,
    operational,
    quality,
    insights,
    streaming,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the CLI with the jobs in ``offered``, which defaults to the warehouse jobs."""
    offered = offered or get_jobs()
    parser = _build_parser(list(offered))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in offered.items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = offered[args.job]
    raw_params = dict(args.set) | (
        {"warehouse_dir": args.warehouse} if args.warehouse else {}
    )
    try:
        job_params = _parse_job_parameters(job, raw_params)
    except ValueError as error:
        parser.error(str(error))
    result_df = job(
        build_session(args.master, dict(args.conf)), args.data, **job_params
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmill", description="Build and analyse dimensional warehouses."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the source tables")
    run_parser.add_argument(
        "--warehouse", help="folder of the stored tables, for a job that stores any"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    repeatable_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument(
        "--set",
        help="a parameter of the job: text, an ISO date, or else JSON",
        **repeatable_kwargs,
    )
    run_parser.add_argument(
        "--conf",
        help="a Spark setting, which overrides the recommended one",
        **repeatable_kwargs,
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_job_parameters(
    job: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> dict[str, object]:
    """Parse each raw value according to the type of the parameter's default."""
    signature_params = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in signature_params
        if param.default is not param.empty
    }
    job_params = {}
    for name, text in raw_params.items():
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} takes no {name}; its parameters are {list(defaults)}"
            )
        if isinstance(defaults[name], datetime.date):
            job_params[name] = type(defaults[name]).fromisoformat(text)
        else:
            job_params[name] = (
                text if isinstance(defaults[name], str | None) else json.loads(text)
            )
    return job_params
