"""Commands that publish tables for manual review without modifying any points."""

from argparse import Namespace
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from onemark.cli.common import add_command, open_register
from onemark.history.merges import FORWARDING, publish_forwarding_table
from onemark.matching import learned
from onemark.rules.drafting import DRAFT_RULES, draft_alias_rules
from onemark.sources.register import Register


def add_commands(subparsers: Any) -> None:
    """Add this module's commands to the parser."""
    add_command(subparsers, _draft_rules)
    add_command(subparsers, _forward_ids)
    for handler in (_score_reviews, _propose_clusters):
        add_command(subparsers, handler).add_argument(
            "--held-out-from",
            type=datetime.fromisoformat,
            required=True,
            help="reviews from this time on only measure the quality",
        )


def _draft_rules(spark: SparkSession, args: Namespace) -> None:
    """Draft alias rules for names that differ only in spaces, punctuation or accents."""
    _print_published_table(draft_alias_rules(open_register(spark, args)), DRAFT_RULES)


def _forward_ids(spark: SparkSession, args: Namespace) -> None:
    """Map each retired id to its current surviving point."""
    _print_published_table(
        publish_forwarding_table(open_register(spark, args)), FORWARDING
    )


def _score_reviews(spark: SparkSession, args: Namespace) -> None:
    """Train a matcher on the reviewed pairs and score all of them."""
    register = open_register(spark, args)
    register = learned.score_reviews(
        register, register.table("pair_reviews"), args.held_out_from
    )
    print(f"Held-out quality: {register.snapshot.state['matcher_quality']}")
    _print_published_table(register, learned.SCORED_REVIEWS)


def _propose_clusters(spark: SparkSession, args: Namespace) -> None:
    """Train a matcher on the reviewed pairs and use it to cluster all current points."""
    register = open_register(spark, args)
    reviews = register.table("pair_reviews")
    register = learned.propose_clusters(register, reviews, args.held_out_from)
    print(f"Held-out quality: {register.snapshot.state['cluster_quality']}")
    _print_published_table(register, learned.PROPOSED_CLUSTERS)


def _print_published_table(register: Register, table_name: str) -> None:
    snapshot = register.snapshot
    print(f"Published {table_name} in {snapshot.root}/{snapshot.parts(table_name)[0]}")
