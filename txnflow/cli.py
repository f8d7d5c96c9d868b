"""Command-line interface: ``run`` a job from a source store to an output store, or evaluate a ``query``.

The keyword-only parameters of a job or query are exposed as command-line options.
"""

import argparse
import inspect
import json
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import wraps
from types import UnionType
from typing import Any, get_args

from pyspark.sql import SparkSession

from txnflow.operators.rules import Rule, load_rules
from txnflow.registry import get_all_jobs, get_all_queries
from txnflow.session import build_session
from txnflow.sources.store import BATCH_BYTES, PUBLISH_AFTER, Store

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s`` or ``5m``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def table_location(text: str) -> tuple[str, str]:
    """Parse a ``TABLE=LOCATION`` argument."""
    name, location = text.split("=", 1)
    return name, location


_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    timedelta: {"type": duration, "metavar": "DURATION"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[Rule]: {"type": load_rules, "metavar": "JSON_FILE"},
    Mapping[str, object]: {"type": json.loads, "metavar": "JSON"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, building a Spark session if none is provided."""
    arguments = _build_parser().parse_args(argv)
    settings = {name: getattr(arguments, name) for name in arguments.setting_names}
    arguments.action(spark or build_session(), arguments, settings)


def _run_job(
    spark: SparkSession, arguments: argparse.Namespace, settings: dict[str, Any]
) -> None:
    source = Store(spark, arguments.source, dict(arguments.read), arguments.batch_bytes)
    timing_options = {
        "publish_after": arguments.publish_after,
        "patience": arguments.monitor,
    }
    output = Store(
        spark,
        arguments.output,
        dict(arguments.write),
        arguments.batch_bytes,
        **timing_options,
    )
    result = arguments.function(source, output, **settings)
    if isinstance(result, dict):
        print(json.dumps(result))
    elif settings.get("every") is not None:
        spark.streams.awaitAnyTermination()


def _run_query(
    spark: SparkSession, arguments: argparse.Namespace, settings: dict[str, Any]
) -> None:
    result_df = arguments.function(spark, arguments.source, **settings)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnflow", description="Spark jobs for an event-driven payments backend."
    )
    commands = parser.add_subparsers(required=True)

    jobs = commands.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in get_all_jobs().items():
        command = _add_command(jobs, name, job, _run_job)
        command.add_argument(
            "--output", required=True, help="folder of the tables to write"
        )
        for option, table_role in (("--read", "an input"), ("--write", "an output")):
            command.add_argument(
                option,
                type=table_location,
                action="append",
                default=[],
                metavar="TABLE=LOCATION",
                help=f"another location for {table_role} table",
            )
        command.add_argument(
            "--batch-bytes",
            type=int,
            default=BATCH_BYTES,
            help="most input per micro-batch",
        )
        duration_options = _OPTIONS_BY_TYPE[timedelta]
        command.add_argument(
            "--publish-after",
            **duration_options,
            default=PUBLISH_AFTER,
            help="delay until changes are published",
        )
        command.add_argument(
            "--monitor",
            **duration_options,
            help="record each micro-batch, and flag a stall of this length",
        )

    queries = commands.add_parser("query", help="evaluate a query").add_subparsers(
        required=True, metavar="QUERY"
    )
    for name, query in get_all_queries().items():
        command = _add_command(queries, name, query, _run_query)
        command.add_argument(
            "--output",
            help="new folder for the result; without it, the first rows are shown",
        )
    return parser


def _add_command(
    subparsers: Any, name: str, function: Callable, action: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.add_argument("--source", required=True, help="folder of the tables to read")
    setting_names = []
    for param in inspect.signature(function).parameters.values():
        if param.kind is param.KEYWORD_ONLY and (
            options := _get_argparse_options(param.annotation)
        ):
            flag = f"--{param.name.replace('_', '-')}"
            command.add_argument(
                flag, default=param.default, help="default: %(default)s", **options
            )
            setting_names.append(param.name)
    command.set_defaults(function=function, action=action, setting_names=setting_names)
    return command


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the argparse options for a type, or None if it is unsupported. Optional types also accept ``none``."""
    if not isinstance(annotation, UnionType):
        return _OPTIONS_BY_TYPE.get(annotation)
    options = _OPTIONS_BY_TYPE.get(get_args(annotation)[0])
    if options is None:
        return None

    @wraps(options["type"], updated=())
    def parse_optional(text: str) -> Any:
        return None if text == "none" else options["type"](text)

    return {**options, "type": parse_optional}
