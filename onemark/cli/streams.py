"""Commands that run streaming jobs and read their results."""

from argparse import Namespace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from onemark.cli.common import (
    INPUT_HELP,
    add_command,
    add_output_options,
    print_publish_status,
    write_or_show,
)
from onemark.errors import OnemarkError
from onemark.sources.compaction import compact_tables
from onemark.sources.register import Register
from onemark.sources.snapshots import Snapshot
from onemark.streaming import edits, merge, registrations
from onemark.streaming.feeds import read_feed

_EDITS = ["point_edits"]
_HISTORIES = ["bases_history", "occupations_history"]

# Job name -> (stream writer factory, source tables, result reader).
_JOBS = {
    "point-states": (edits.track_point_states, _EDITS, edits.point_states),
    "versions": (edits.track_versions, _EDITS, edits.versions),
    "activity": (edits.track_activity, _EDITS, edits.activity),
    "duplicate-groups": (edits.track_duplicate_groups, _EDITS, edits.duplicate_groups),
    "bursts": (registrations.track_bursts, ["bases_history"], registrations.bursts),
    "links": (registrations.track_links, _HISTORIES, registrations.link_statuses),
    "merges": (merge.track_merges, _HISTORIES, merge.losers),
}


def add_commands(commands: Any) -> None:
    """Add this module's commands to the parser."""
    stream_parser = add_command(commands, _stream, reads_register=False)
    stream_parser.add_argument("job", choices=_JOBS)
    stream_parser.add_argument(
        "--feed", required=True, help="where files land, in <table>.parquet/"
    )
    stream_parser.add_argument(
        "--input", help=f"the start of duplicate-groups: {INPUT_HELP}"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="the most input to take in one batch"
    )
    result_parser = add_command(commands, _stream_result, reads_register=False)
    result_parser.add_argument("job", choices=_JOBS)
    add_output_options(result_parser)
    add_command(commands, _stream_compact, reads_register=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on all available data, or with --every until it is stopped."""
    build_writer, tables, _ = _JOBS[args.job]
    if build_writer is edits.track_duplicate_groups:
        if not args.input:
            raise OnemarkError(
                "duplicate-groups needs --input for the points to start from"
            )
        build_writer = partial(
            build_writer, points=Register.open(spark, args.input).points
        )
    initial_snapshot = Snapshot.open(spark, args.output)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    feeds = [read_feed(spark, args.feed, table, args.batch_bytes) for table in tables]
    build_writer(*feeds, args.output).trigger(**trigger).start().awaitTermination()
    print_publish_status(initial_snapshot, Snapshot.open(spark, args.output))


def _stream_result(spark: SparkSession, args: Namespace) -> None:
    """Read the results a streaming job has published so far."""
    _, _, read_result = _JOBS[args.job]
    write_or_show(read_result(Snapshot.open(spark, args.output)), args)


def _stream_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files written by a stopped streaming job's micro-batches."""
    initial_snapshot = Snapshot.open(spark, args.output)
    print_publish_status(initial_snapshot, compact_tables(initial_snapshot))
