"""Read-only commands for running named queries and showing published tables."""

import inspect
from argparse import Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from onemark.audit import queries as audit
from onemark.cli.common import (
    INPUT_HELP,
    add_key_value_option,
    add_output_options,
    write_or_show,
)
from onemark.errors import OnemarkError
from onemark.history import queries as history
from onemark.matching import queries as matching
from onemark.repair import queries as repair
from onemark.rules import queries as rules
from onemark.sources import queries as sources
from onemark.sources.register import Register
from onemark.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (audit, repair, rules, history, matching, streaming, sources)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

# Converters from command-line strings to query arguments, keyed by type annotation.
_CONVERTERS = {
    str: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def add_commands(commands: Any) -> None:
    """Add this module's commands to the parser."""
    query_parser = commands.add_parser(
        "query",
        help=_query.__doc__,
        epilog=_format_query_help(),
        formatter_class=RawTextHelpFormatter,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    add_key_value_option(query_parser, "--set", "an argument of the query")
    table_parser = commands.add_parser("table", help=_table.__doc__)
    table_parser.add_argument("name", metavar="NAME")
    for parser, handler in [(query_parser, _query), (table_parser, _table)]:
        parser.set_defaults(run=handler)
        parser.add_argument("--input", required=True, help=INPUT_HELP)
        add_output_options(parser)


def _format_query_help() -> str:
    return "queries and their arguments:\n" + "\n".join(
        f"  {name}({', '.join(_get_argument_converters(query))})\n      {query.__doc__}"
        for name, query in QUERIES.items()
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query. The input is never changed."""
    query = QUERIES[args.name]
    converters = _get_argument_converters(query)
    query_kwargs = {}
    for name, raw_value in args.set:
        if name not in converters:
            raise OnemarkError(
                f"{args.name} has no argument {name}; it has {list(converters)}"
            )
        try:
            query_kwargs[name] = converters[name](raw_value)
        except ValueError as error:
            raise OnemarkError(f"{name}: {error}") from error
    write_or_show(query(spark, args.input, **query_kwargs), args)


def _table(spark: SparkSession, args: Namespace) -> None:
    """Show a table from the latest snapshot."""
    write_or_show(Register.open(spark, args.input).table(args.name), args)


def _get_argument_converters(
    query: Callable[..., DataFrame],
) -> dict[str, Callable[[str], Any]]:
    _, _, *optional_params = inspect.signature(query).parameters.values()
    return {
        p.name: _CONVERTERS[p.annotation]
        for p in optional_params
        if p.annotation in _CONVERTERS
    }
