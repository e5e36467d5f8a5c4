"""Training a matcher on manually reviewed point pairs, and using it to propose clusters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.names import normalize_or_null
from onemark.functions.sets import row_hash
from onemark.functions.validity import timestamp_literal
from onemark.matching.blocking import blocking_keys
from onemark.matching.clusters import cluster_points, with_node
from onemark.matching.evidence import (
    FEATURES,
    SIDES,
    compare_profiles,
    build_profiles,
    with_evidence,
)
from onemark.operators.graph import connected_components, with_component
from onemark.operators.joins import selective_semi_join, bloom_filter_by_keys, skew_join
from onemark.operators.pairs import pairs_across_groups, pairs_in_small_blocks
from onemark.sources.register import Register
from onemark.sources.snapshots import DraftSnapshot
from onemark.sources.workspace import materialize

SCORED_REVIEWS = "scored_reviews"
PROPOSED_CLUSTERS = "proposed_clusters"

MATCH_SCORE = 0.5
# A single false positive merges two whole clusters, so links use a stricter threshold.
LINK_SCORE = 0.7

# Up to this size, scoring all pairs of a block costs less than fetching its profiles twice.
_LARGE_BLOCK_THRESHOLD = 64

_RIDGE = 0.02
# Summation order across tasks is nondeterministic, which affects the last digits of the weights.
_SCORE_DIGITS = 6


@dataclass(frozen=True)
class Matcher:
    """A logistic regression model over the features in `onemark.matching.evidence`."""

    model: GeneralizedLinearRegressionModel

    @staticmethod
    def fit(examples: DataFrame) -> Matcher:
        """Train on pairs with `evidence` and a non-null `same_point` label.

        One all-zero example per label is added, as in Laplace smoothing. With few reviews, or with
        only one class, the matcher then gives low-confidence scores instead of failing.
        """
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            F.array_repeat(F.lit(0.0), len(FEATURES)), F.col("id") == 1
        )
        smoothed = examples.select("evidence", "same_point").union(prior)
        labelled = smoothed.select(
            _feature_vector(), F.col("same_point").cast("double").alias("label")
        )
        # With so few features, Newton steps need far fewer passes than gradient descent.
        regression = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE)
        return Matcher(regression.fit(labelled))

    @staticmethod
    def load(path: str) -> Matcher:
        """Load a matcher written by `save`."""
        return Matcher(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.model.save(path)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's match probability as `score`, or null if either row is unknown."""
        # Evaluate the model as a column expression to avoid creating a vector object per pair.
        weights = enumerate(map(float, self.model.coefficients))
        weighted_sum = sum(F.col("evidence")[i] * weight for i, weight in weights)
        probability = F.round(
            1 / (1 + F.exp(-(weighted_sum + self.model.intercept))), _SCORE_DIGITS
        )
        return pairs.withColumn("score", F.when(F.col("known"), probability))


def score_reviews(
    register: Register, reviews: DataFrame, holdout_start: datetime
) -> Register:
    """Train a matcher, save it, and publish all reviews as scored by the reloaded model.

    Reviews at or after `holdout_start` are excluded from training. The snapshot state records the
    model path as `matcher` and the holdout metrics as `matcher_quality`.
    """
    draft = register.draft()
    matcher, pairs = _train_matcher(register, reviews, holdout_start, draft)
    scored = matcher.score(pairs).withColumn("predicted", F.col("score") >= MATCH_SCORE)
    scored = scored.select("review_id", "held_out", "score", "predicted", "same_point")
    holdout = draft.write(SCORED_REVIEWS, scored).where("held_out").dropna()
    metrics = _classification_metrics(holdout)
    if metrics["pairs"]:
        predictions = holdout.select(
            "score", F.col("same_point").cast("double").alias("label")
        )
        metrics["auc"] = BinaryClassificationEvaluator(
            rawPredictionCol="score"
        ).evaluate(predictions)
    return register.at(draft.publish(matcher_quality=metrics))


def propose_clusters(
    register: Register, reviews: DataFrame, holdout_start: datetime
) -> Register:
    """Train a matcher and publish the clusters that it finds among the current points.

    Points with equal, non-blank names always share a cluster. No points are modified. Metrics on
    reviews at or after `holdout_start` are recorded in the snapshot state as `cluster_quality`.
    """
    draft = register.draft()
    matcher, _ = _train_matcher(register, reviews, holdout_start, draft)
    clusters = draft.write(
        PROPOSED_CLUSTERS, learned_clusters(register.points, matcher)
    )

    holdout = reviews.where(_is_held_out(holdout_start)).dropna(subset="same_point")
    for side in SIDES:
        members = clusters.select("row_id", "survivor_row_id").toDF(
            f"{side}_row_id", side
        )
        holdout = skew_join(holdout, members, f"{side}_row_id")
    metrics = _classification_metrics(
        holdout.withColumn("predicted", F.col("left") == F.col("right"))
    )
    return register.at(draft.publish(cluster_quality=metrics))


def learned_clusters(points: DataFrame, matcher: Matcher) -> DataFrame:
    """Cluster points with the matcher and return each point's cluster survivor and size.

    Two points share a cluster whenever they share a block and score at least `LINK_SCORE`. In
    large blocks, one representative per name is scored first. This links most name variants of a
    mark, regardless of how many duplicates each has. All remaining pairs that could merge two
    components are then scored.

    Each point is in a dozen or more blocks, so blocks store only ids until pairs are generated.
    """
    keys = {
        "project_key": normalize_or_null("projeto"),
        "name_key": normalize_or_null("nome_ponto"),
    }
    columns = [
        "row_id",
        "objectid",
        "globalid",
        "created_date",
        "node",
        "keyed",
        "profile",
    ]
    nodes = build_profiles(with_node(points.withColumns(keys))).select(columns)
    nodes = materialize(nodes, "profiles")
    members = materialize(_blocks(nodes), "blocks")
    details = nodes.select("row_id", F.struct("node", "profile")).toDF("item", "detail")

    small_block_pairs = pairs_in_small_blocks(members.where(~F.col("crowded")), details)
    links = _matching_links(
        small_block_pairs.where(F.col("a.node") < F.col("b.node")), matcher
    )
    if not (large_block_members := members.where("crowded")).isEmpty():
        links = links.union(_large_block_links(large_block_members, details, matcher))
    return cluster_points(nodes, links).select(
        "row_id", "objectid", "survivor_row_id", "cluster_points"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Return the row ids (`item`) of each multi-node `block`, flagging large blocks as `crowded`.

    Variants of a name share many blocks, so blocks with identical members are deduplicated by
    their size and the sum of their member hashes.
    """
    block = F.explode(blocking_keys(F.col("profile")))
    members = nodes.select("row_id", F.xxhash64("node"), block).toDF(
        "item", "node", "block"
    )
    item_hash = F.xxhash64("item")
    # Sum the high and low 32 bits separately to avoid overflow.
    checksum = F.struct(
        F.sum(F.shiftright(item_hash, 32)), F.sum(item_hash.bitwiseAND(2**32 - 1))
    )
    is_multi_node = (F.min("node") != F.max("node")).alias("mixed")
    blocks = members.groupBy("block").agg(
        F.count("*").alias("size"), checksum.alias("sum"), is_multi_node
    )
    deduplicated = (
        blocks.where("mixed").groupBy("size", "sum").agg(F.min("block").alias("block"))
    )
    is_large = (F.col("size") > _LARGE_BLOCK_THRESHOLD).alias("crowded")
    unique_blocks = materialize(deduplicated.select("block", is_large), "kept")
    return skew_join(
        bloom_filter_by_keys(members.drop("node"), unique_blocks.select("block")),
        unique_blocks,
        "block",
    )


def _large_block_links(
    members: DataFrame, details: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return enough links to connect all nodes with matching points in the same large block."""
    profiles = bloom_filter_by_keys(details, members.select("item")).select(
        "item", "detail.node", "detail.profile.*"
    )
    has_site = F.isnotnull("site")
    profile_hash = row_hash(profiles.drop("item"))
    items = profiles.select(
        "item", "node", has_site.alias("described"), profile_hash.alias("copies")
    )
    # Points with the same node and profile are in the same blocks, so deduplicate them.
    items = items.groupBy("node", "described", "copies").agg(
        F.min("item").alias("item")
    )
    members = skew_join(members.select("block", "item"), items.drop("copies"), "item")
    members = materialize(members, "crowded")

    representative = F.max(F.struct("described", "item"))["item"].alias("item")
    representatives = members.groupBy("block", F.col("node").alias("group")).agg(
        representative
    )
    components = connected_components(
        _matching_links(pairs_across_groups(representatives, details), matcher)
    )
    grouped = with_component(members, "node", components).withColumnRenamed(
        "component", "group"
    )
    return _matching_links(pairs_across_groups(grouped, details), matcher).union(
        components
    )


def _matching_links(pairs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the distinct node pairs (`a`, `b`) whose profiles score at least `LINK_SCORE`."""
    scored = matcher.score(
        compare_profiles(pairs.select("a.*", "b.*").toDF("a", "l", "b", "r"))
    )
    # A filter would be pushed down into the join, which recomputes common subexpressions.
    link = F.when(F.col("score") >= LINK_SCORE, F.array(F.struct("a", "b")))
    return materialize(scored.select(F.inline(link)).distinct(), "links")


def _train_matcher(
    register: Register,
    reviews: DataFrame,
    holdout_start: datetime,
    draft: DraftSnapshot,
) -> tuple[Matcher, DataFrame]:
    """Train a matcher and return it, reloaded from the draft, with all reviews and features."""
    reviewed_ids = reviews.select(
        F.explode(F.array("left_row_id", "right_row_id")).alias("row_id")
    )
    profiles = build_profiles(
        selective_semi_join(register.point_history, reviewed_ids)
    ).select("row_id", "profile")
    pairs = reviews.withColumn("held_out", _is_held_out(holdout_start))
    pairs = materialize(
        with_evidence(pairs, materialize(profiles, "profiles")), "evidence"
    )
    examples = pairs.where(F.col("known") & ~F.col("held_out")).dropna(
        subset="same_point"
    )
    draft.state["matcher"] = f"{draft.folder}/matcher"
    Matcher.fit(examples).save(draft.state["matcher"])
    return Matcher.load(draft.state["matcher"]), pairs


def _is_held_out(start: datetime) -> Column:
    return (F.col("reviewed_at") >= timestamp_literal(start)).eqNullSafe(True)


def _feature_vector() -> Column:
    return array_to_vector(F.col("evidence")).alias("features")


def _classification_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Evaluate `predicted` against `same_point`. A metric is None if its denominator is zero."""
    label = F.col("same_point")
    predicted = F.col("predicted")
    true_positives = F.count_if(label & predicted)
    metrics = predictions.agg(
        F.count("*").alias("pairs"),
        F.try_divide(F.count_if(label == predicted), F.count("*")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(label)).alias("recall"),
    )
    return metrics.first().asDict()
