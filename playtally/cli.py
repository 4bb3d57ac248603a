"""CLI for `python -m playtally job NAME ...` and `python -m playtally query NAME ...`.

Each command's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.commands import JOBS, named_queries
from playtally.session import build_session
from playtally.sinks.messages import Destination
from playtally.sinks.parquet import save_table
from playtally.sinks.results import NoResultError
from playtally.sources.listen_csv import MissingColumnsError
from playtally.sources.tables import StreamSource
from playtally.sources.workspace import scratch_space
from playtally.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger

MAX_DISPLAY_ROWS = 20

# Option parsers by parameter type annotation. Parameters of other types keep their defaults.
_ARG_PARSERS = {
    str: str,
    str | None: str,
    StreamSource: str,
    Destination: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, removing its scratch directories after the result is saved or shown."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)

    spark = spark or build_session()
    with scratch_space(spark):
        try:
            result = function(spark, **options)
        except (MissingColumnsError, NoResultError) as error:
            raise SystemExit(str(error)) from error
        if isinstance(result, DataFrame):
            _show_result(result, save_to)
        elif isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, list):
            _await_all(result)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and named query, using docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="playtally", description="Music listening analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    command_groups = {
        "job": ("run a job on locations of your choice", JOBS),
        "query": ("run a named query on the tables of a data folder", named_queries()),
    }
    for group_name, (help_text, functions) in command_groups.items():
        group_parser = subparsers.add_parser(group_name, help=help_text)
        commands = group_parser.add_subparsers(required=True, metavar="NAME")
        for name, function in functions.items():
            docstring = inspect.getdoc(function)
            summary = docstring.splitlines()[0].replace("%", "%%")
            _add_options(
                commands.add_parser(name, help=summary, description=docstring), function
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, param in signature.parameters.items():
        flag = f"--{name.replace('_', '-')}"
        arg_type = param.annotation
        default = param.default
        if arg_type == Trigger:
            parser.add_argument(
                "--catch-up",
                dest=name,
                action="store_const",
                const=AVAILABLE_NOW_TRIGGER,
                default=default,
                help="stop when all that has arrived is processed, instead of running on",
            )
        elif arg_type in _ARG_PARSERS and default is param.empty:
            parser.add_argument(flag, type=_ARG_PARSERS[arg_type], required=True)
        elif arg_type in _ARG_PARSERS:
            parser.add_argument(
                flag, type=_ARG_PARSERS[arg_type], default=default, help=f"({default})"
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="also write the whole result to this new folder"
        )


def _show_result(df: DataFrame, save_to: str | None) -> None:
    if not df.columns:
        raise SystemExit("The request failed; the log above says why.")
    (save_table(df, save_to) if save_to else df).show(MAX_DISPLAY_ROWS, truncate=60)


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, raising as soon as any of them fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]
