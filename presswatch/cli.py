"""Command-line interface with one subcommand per job and an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from presswatch.plans import (
    backfill,
    classification,
    cycles,
    datasets,
    evaluation,
    features,
    ingest,
    labelling,
    polled_cycles,
    quality,
    reports,
    scoring,
    sequences,
    temperatures,
    training,
    vibration,
)
from presswatch.session import build_session
from presswatch.sources.tables import Source
from presswatch.streaming import jobs as streams

_JOB_MODULES = (
    cycles,
    polled_cycles,
    backfill,
    ingest,
    reports,
    quality,
    features,
    labelling,
    datasets,
    training,
    classification,
    scoring,
    evaluation,
    temperatures,
    vibration,
    sequences,
    streams,
)
_ARGUMENT_PARSERS = {
    "datetime": datetime.fromisoformat,
    "date": date.fromisoformat,
    "int": int,
    "float": float,
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose only required parameters are `spark` and `source`."""

    def is_job(function: Callable[..., object]) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "source",
        ]

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_") and is_job(function)
    }


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Run timestamps and run dates default to `now`."""
    common = argparse.ArgumentParser(add_help=False)
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common.add_argument(
        "--source", required=True, help="folder of the source tables, or a JDBC URL"
    )
    common.add_argument(
        "--format", default="parquet", help="Spark format of the source tables"
    )
    common.add_argument(
        "--option", help="option for the source's reader", **key_value_kwargs
    )
    common.add_argument(
        "--table", help="another location for one source table", **key_value_kwargs
    )
    common.add_argument(
        "--rename",
        help="a source column and the declared name that it stands for",
        **key_value_kwargs,
    )
    common.add_argument("--conf", help="Spark setting", **key_value_kwargs)
    common.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )

    time_defaults = {"as_of": now, "day": now.date(), "last_day": now.date()}
    parser = argparse.ArgumentParser(
        prog="presswatch", description="Analytics for injection-moulding presses."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS.get(
                    parameter.annotation.removesuffix(" | None"), str
                ),
                default=time_defaults.get(parameter.name, parameter.default),
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("presswatch").setLevel(logging.INFO)
    args = vars(
        build_parser(datetime.now(timezone.utc).replace(microsecond=0)).parse_args(argv)
    )
    job, location, source_format, output = (
        args.pop(name) for name in ("job", "source", "format", "output")
    )
    options, paths, renames, spark_conf = (
        dict(args.pop(name)) for name in ("option", "table", "rename", "conf")
    )

    spark = build_session(f"presswatch {job.__name__}", spark_conf)
    result = job(
        spark, Source(location, source_format, options, paths, renames), **args
    )
    if output:
        result.write.parquet(output)
    else:
        result.show()
