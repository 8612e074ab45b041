"""Command-line interface: one subcommand per job, plus ``query`` for the built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta
from enum import Enum
from typing import Any

from pyspark.sql import SparkSession

from tickpane.jobs import JOBS
from tickpane.plans.catalog import discover_queries
from tickpane.plans.results import write_and_read_back
from tickpane.sources.topics import Start
from tickpane.streaming.runtime import Mode, Run, await_any_termination
from tickpane.streaming.window_state import Emit
from tickpane.windows import Windows, format_duration, parse_duration


def _comma_separated(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


# Parser and help text for each job parameter.
_OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    "responses": (str, "Parquet folder in which ticker responses land"),
    "ticks": (str, "Parquet file or folder of typed ticks"),
    "series": (str, "Parquet table with a keyed series"),
    "documents": (str, "Parquet file or folder of score documents"),
    "prices": (str, "price topic: a folder or kafka://host:port/name"),
    "stats": (str, "statistics topic: a folder or kafka://host:port/name"),
    "scores": (str, "score topic: a folder or kafka://host:port/name"),
    "store": (str, "score store: a folder or mongodb://host:port/database"),
    "quarantine": (str, "folder for responses without a usable price"),
    "late_ticks": (str, "folder for ticks that came too late to be checked"),
    "output": (str, "folder of the result"),
    "checkpoint": (str, "folder for the job's progress; give the same one to resume"),
    "mode": (
        Mode,
        "live; catch-up to work off what is there and stop; drain if no more input will come",
    ),
    "interval": (parse_duration, "time between the batches of a live run"),
    "labels": (_comma_separated, "window lengths, separated by commas"),
    "slide": (parse_duration, "distance between window starts"),
    "step": (parse_duration, "times are rounded down to a multiple of this"),
    "emit": (
        Emit,
        "updates to publish a window whenever it changes; closed to publish it once",
    ),
    "lateness": (parse_duration, "how far a tick may lie behind the newest"),
    "tick_lateness": (parse_duration, "how far a tick may lie behind the newest tick"),
    "stats_lateness": (
        parse_duration,
        "how far a window start may lie behind the newest start",
    ),
    "grid": (
        parse_duration,
        "the slide of the statistics, if known; ticks off it then need no join state",
    ),
    "max_ticks": (
        int,
        "ticks per score message; unless given, all of one symbol and time",
    ),
    "lanes": (int, "tasks over which the ticks of one symbol and time are spread"),
    "max_messages": (
        int,
        "messages per upsert; unless given, 1000 when live and otherwise all",
    ),
    "max_bytes": (
        int,
        "bytes that one batch takes from a folder; the other files wait",
    ),
    "start": (
        Start,
        "earliest or latest, for a new checkpoint; unless given, latest for Kafka and else earliest",
    ),
    "progress": (str, "folder for a record of every loaded batch"),
    "collection_prefix": (
        str,
        "what precedes the label in the name of a MongoDB collection",
    ),
    "id_columns": (
        _comma_separated,
        "what makes up a MongoDB id; score_time alone suits only a single symbol",
    ),
    "baseline": (parse_duration, "length of the trailing window"),
    "threshold": (float, "half the width of the band, in standard deviations"),
    "cooldown": (parse_duration, "least time between two alerts for one symbol"),
    "max_gap": (parse_duration, "longest pause within a session"),
    "length": (parse_duration, "length of a bar"),
    "key": (str, "column that names the series"),
    "value": (str, "column with the values"),
    "time": (str, "column with the times; those without a zone are UTC"),
    "defer": (
        bool,
        "only write the corrected windows; a later repair folds them into the table",
    ),
}
# Parameters that are built from several options.
_OPTION_GROUPS = {"run": Run, "windows": Windows}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the Spark session configured by ``spark-submit``, falling back to a local session."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickpane").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tickpane {options['command']}").getOrCreate()

    result = _call_with_options(options["job"], {"spark": spark, **options})
    if options.get("mode") is Mode.LIVE:
        await_any_termination(result if isinstance(result, list) else [result])


def _run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    query = discover_queries()[name]
    if output is None:
        query(spark, data).show(truncate=False)
    elif "output" in inspect.signature(query).parameters:
        query(spark, data, output=output)
    else:
        write_and_read_back(query(spark, data), output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickpane", description="Moving statistics and z-scores for price ticks."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=_get_doc_summary(job),
        )
        subparser.set_defaults(job=job)
        for parameter in _settings(job):
            _add_option(subparser, parameter)

    subparser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a recorded feed.",
        epilog="\n".join(
            f"{name:28}{_get_doc_summary(query)}"
            for name, query in discover_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=_run_query)
    subparser.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="one of those listed below",
    )
    subparser.add_argument(
        "--data", required=True, help="folder with the feed's tables"
    )
    subparser.add_argument(
        "--output", help="where the result goes; without it, the first rows are printed"
    )
    return parser


def _settings(function: Callable) -> Iterator[inspect.Parameter]:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in _OPTION_GROUPS:
            yield from _settings(_OPTION_GROUPS[name])
        elif name != "spark":
            yield parameter


def _call_with_options(function: Callable, options: Mapping[str, Any]) -> Any:
    parameters = inspect.signature(function).parameters
    return function(
        **{
            name: (
                _call_with_options(_OPTION_GROUPS[name], options)
                if name in _OPTION_GROUPS
                else options[name]
            )
            for name in parameters
        }
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, help_text = _OPTIONS[parameter.name]
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is parameter.empty or default is None:
        parser.add_argument(
            flag, type=arg_type, required=default is not None, help=help_text
        )
    else:
        parser.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=f"{help_text} (default: {_format_option_value(default)})",
        )


def _format_option_value(value: Any) -> str:
    if isinstance(value, timedelta):
        return format_duration(value)
    if isinstance(value, tuple):
        return ",".join(value)
    return value.value if isinstance(value, Enum) else str(value)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
