"""CLI that exposes each query and job as a subcommand, with keyword-only arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salesloom.catalog import QUERIES
from salesloom.functions.money import Number
from salesloom.seed.demo import demo_warehouse_build
from salesloom.session import build_session
from salesloom.sources.star import Star
from salesloom.sources.store import TableStore


def sql(spark: SparkSession, *, tables: Sequence[str], statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the tables published in the given directories."""
    for root in tables:
        TableStore(spark, root).create_views()
    return spark.sql(statement)


COMMANDS = {"demo_warehouse_build": demo_warehouse_build, "sql": sql, **QUERIES}


def number(text: str) -> Decimal:
    """Parse an exact decimal. Invalid input raises ``ValueError``, which ``argparse`` reports."""
    float(text)
    return Decimal(text)


# Maps a parameter's type annotation to the ``add_argument`` kwargs that parse it.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Number: {"type": number},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line, start Spark and run the command."""
    options = parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, options)
    finally:
        spark.stop()


def parse_args(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command and its options, exiting with a usage error if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="salesloom", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        summary = docstring.partition("\n")[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), function
        )
    options = parser.parse_args(arguments)
    if options.command in QUERIES and not (options.source or options.warehouse):
        parser.error(f"{options.command} needs --source, --warehouse or both")
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, publish its result if requested, and print the first rows."""
    function = COMMANDS[options.command]
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_keyword_only_params(function)
    }
    inputs = [_open_star_schema(spark, options)] if options.command in QUERIES else []
    result = function(spark, *inputs, **kwargs)
    if options.output:
        store = TableStore(spark, options.output)
        store.publish(options.command, result)
        result = store.read_in_order(options.command)
    result.show(options.show, truncate=False)


def _open_star_schema(spark: SparkSession, options: argparse.Namespace) -> Star:
    star = Star(spark, options.source)
    return star.with_warehouse(options.warehouse) if options.warehouse else star


def _get_keyword_only_params(
    function: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    params = inspect.signature(function).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    if function.__name__ in QUERIES:
        parser.add_argument(
            "--source", help="folder with one <table>.parquet per source table"
        )
        parser.add_argument(
            "--warehouse", help="published tables to read in place of the source's"
        )
    for param in _get_keyword_only_params(function):
        flag = f"--{param.name.replace('_', '-')}"
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
        if param.name == "target":
            parser.add_argument(
                flag, required=True, help="folder for the tables that it writes"
            )
        elif param.default is param.empty:
            parser.add_argument(flag, required=True, **type_kwargs)
        else:
            help_text = None if param.default is None else "default: %(default)s"
            parser.add_argument(
                flag, default=param.default, help=help_text, **type_kwargs
            )
    parser.add_argument("--output", help="folder in which to publish the whole result")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print, default: %(default)s"
    )
