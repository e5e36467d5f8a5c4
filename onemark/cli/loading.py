"""Commands for ingesting data and exporting changes."""

import json
from argparse import Namespace
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from onemark.cli.common import (
    add_key_value_option,
    add_command,
    print_publish_status,
    open_register,
)
from onemark.history.export import export_changes, read_exported_changes
from onemark.history.ingest import ingest
from onemark.history.upkeep import process_delivery
from onemark.schemas import TABLES, check_schema
from onemark.sources import database
from onemark.sources.exports import load_exports, read_loaded_lines
from onemark.sources.register import Register
from onemark.sources.snapshots import Snapshot


def add_commands(subparsers: Any) -> None:
    """Add this module's commands to the parser."""
    import_parser = add_command(subparsers, _import_database, reads_register=False)
    import_parser.add_argument(
        "--database",
        type=Path,
        required=True,
        help="a local JSON file with url and, if needed, options, tables and connections",
    )
    load_parser = add_command(subparsers, _load_exports, reads_register=False)
    load_parser.add_argument(
        "--exports", required=True, help="the folder of exported text files"
    )
    add_key_value_option(
        add_command(subparsers, _add_rows), "--rows", "a table and its new Parquet rows"
    )
    ingest_parser = add_command(subparsers, _ingest)
    ingest_parser.add_argument("--edits", help="a Parquet table of edits")
    ingest_parser.add_argument("--exports", help="the output folder of load-exports")
    ingest_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="when the new versions begin"
    )
    timestamp_kwargs = {"type": datetime.fromisoformat, "required": True}
    delivery_parser = add_command(subparsers, _take_delivery)
    delivery_parser.add_argument(
        "--edits", required=True, help="a Parquet table of edits"
    )
    delivery_parser.add_argument(
        "--occupations", help="a Parquet table of new occupations"
    )
    delivery_parser.add_argument(
        "--at", **timestamp_kwargs, help="the delivery's date; give the same to resume"
    )
    export_parser = add_command(subparsers, _export_changes)
    export_parser.add_argument(
        "--since",
        **timestamp_kwargs,
        help="when the outside copy was last synchronised"
    )


def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the register from a live database as one consistent snapshot."""
    source = database.Database(**json.loads(args.database.read_text("utf-8")))
    database.import_register(spark, source, args.output).read(database.SUMMARY).show(
        truncate=False
    )


def _load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV exports of points, quarantining invalid lines."""
    print_publish_status(
        Snapshot.open(spark, args.output),
        load_exports(spark, args.exports, args.output),
    )


def _add_rows(spark: SparkSession, args: Namespace) -> None:
    """Add newly delivered rows to the register."""
    register = open_register(spark, args)
    new_rows_by_table = {name: spark.read.parquet(path) for name, path in args.rows}
    print_publish_status(
        register.snapshot, register.add_rows(new_rows_by_table).snapshot
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest field edits, loaded exports or both into the points. Defaults to the input's edits."""
    register = open_register(spark, args)
    lines = (
        read_loaded_lines(Snapshot.open(spark, args.exports)) if args.exports else None
    )
    if args.edits:
        edits = check_schema(
            spark.read.parquet(args.edits), TABLES["point_edits"], args.edits
        )
    else:
        edits = None if args.exports else register.table("point_edits")
    print_publish_status(
        register.snapshot, ingest(register, args.at, edits=edits, lines=lines).snapshot
    )


def _take_delivery(spark: SparkSession, args: Namespace) -> None:
    """Add and relink occupations, apply edits and run a repair. Rerun to resume after a failure."""
    register = open_register(spark, args)
    edits = spark.read.parquet(args.edits)
    occupations = spark.read.parquet(args.occupations) if args.occupations else None
    print_publish_status(
        register.snapshot,
        process_delivery(register, args.at, edits, occupations).snapshot,
    )


def _export_changes(spark: SparkSession, args: Namespace) -> None:
    """Publish the net changes since a timestamp as phase_1 to phase_3, to be applied in order."""
    previous_snapshot = Snapshot.open(spark, args.output)
    export_snapshot = export_changes(
        Register.open(spark, args.input), args.since, args.output
    )
    read_exported_changes(export_snapshot).groupBy(
        "phase", "table_name", "change"
    ).count().sort("phase").show()
    print_publish_status(previous_snapshot, export_snapshot)
