"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from onemark.sources.register import Register
from onemark.sources.snapshots import Snapshot

Command = Callable[[SparkSession, Namespace], None]

INPUT_HELP = "a folder of <table>.parquet, the output folder of earlier jobs, or catalog:<database>"


def add_command(
    subparsers: Any, handler: Command, *, reads_register: bool = True
) -> ArgumentParser:
    """Add a subcommand that publishes to --output, using the handler's name and docstring."""
    name = handler.__name__.strip("_").replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    if reads_register:
        parser.add_argument("--input", required=True, help=INPUT_HELP)
    parser.add_argument(
        "--output", required=True, help="the folder for reports and snapshots"
    )
    return parser


def assignment(text: str) -> tuple[str, str]:
    """Parse an argument of the form NAME=VALUE."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def add_key_value_option(parser: ArgumentParser, flag: str, help: str) -> None:
    """Add an option that takes NAME=VALUE and may be repeated."""
    parser.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help,
    )


def add_output_options(parser: ArgumentParser) -> None:
    """Add the options used by `write_or_show`."""
    parser.add_argument("--save", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write `df` to Parquet if --save is set; otherwise show its first rows."""
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def open_register(spark: SparkSession, args: Namespace) -> Register:
    """Open the register specified by --input and --output."""
    return Register.open(spark, args.input, args.output)


def print_publish_status(before: Snapshot, after: Snapshot) -> None:
    """Print whether the job published a new snapshot."""
    if after.number == before.number:
        print("Nothing was published.")
    else:
        print(f"Published snapshot {after.number} of {after.root}.")
