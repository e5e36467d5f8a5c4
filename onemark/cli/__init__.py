"""Find and merge duplicate points. The merge commands are dry runs unless --commit is given."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from onemark.cli import loading, proposals, repairs, reports, streams
from onemark.errors import OnemarkError
from onemark.session import build_session
from onemark.sources.workspace import temporary_workspace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 on a failed check or an invalid path."""
    parser = argparse.ArgumentParser(prog="onemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (reports, repairs, proposals, loading, streams):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        with temporary_workspace(spark):
            args.run(spark, args)
    except (OnemarkError, AnalysisException) as error:
        print(f"onemark: {error}", file=sys.stderr)
        return 1
    return 0
