"""Connected components and pointer chain resolution in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor requires recomputing at
most part of one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.operators.joins import skew_join, stack, with_group_aggregates
from onemark.sources.workspace import materialize


def star_edges(df: DataFrame, node: Column | str, link: Column | str) -> DataFrame:
    """Build edges (`a`, `b`) that connect all nodes sharing a non-null `link`.

    Each node connects to the link's smallest node, so n nodes give n - 1 edges, not all pairs.
    """
    node_links = df.select(node, link).toDF("a", "link")
    is_shared = F.min("a") != F.max("a")
    return with_group_aggregates(
        node_links, ["link"], {"b": F.min("a")}, is_shared, spread_by="a"
    ).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` that has an edge (`a`, `b`) to another node.

    Each component is labelled with an arbitrary member node. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the lowest hash,
    which shrinks any graph by an expected constant fraction per iteration. Alternate iterations
    order by node id instead, which collapses a star of any size in one step.
    """
    leader_maps: list[DataFrame] = []
    remaining = _distinct_edges(edges)
    while not remaining.isEmpty():
        leaders = _elect_leaders(remaining, step=len(leader_maps))
        leader_maps.append(leaders)
        for endpoint in ("a", "b"):
            joined = skew_join(remaining, leaders.toDF(endpoint, "leader"), endpoint)
            remaining = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        remaining = _distinct_edges(remaining)

    labels = (leader_maps.pop() if leader_maps else remaining).toDF("node", "component")
    for leaders in reversed(leader_maps):
        labels = with_component(leaders, "leader", labels).select("node", "component")
    return materialize(labels, "components")


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    labelled = skew_join(df, components.toDF(node_col, "component"), node_col, "left")
    return labelled.withColumn("component", F.coalesce("component", node_col))


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow each `node`'s single `target` transitively to a terminal node.

    Returns `node`, `end` and `hops`; the last two are null for paths that enter a cycle. Pointer
    jumping doubles the distance covered per iteration. While any acyclic path is unresolved, each
    iteration resolves at least one, so an iteration without progress means only cycles remain.
    """
    non_terminals = pointers.select(
        F.col("node").alias("target"), F.lit(False).alias("ended")
    )
    paths = skew_join(
        pointers.select("node", "target"), non_terminals, "target", "left"
    )
    paths = paths.fillna({"ended": True}).withColumn("hops", F.lit(1).cast("long"))
    resolved_batches: list[DataFrame] = []
    prev_unresolved_count = None
    while True:
        paths = materialize(paths, "walks")
        resolved_batches.append(paths.where("ended"))
        unresolved = paths.where(~F.col("ended"))
        unresolved_count = unresolved.count()
        if unresolved_count in (0, prev_unresolved_count):
            resolved = stack(resolved_batches).select(
                "node", F.col("target").alias("end"), "hops"
            )
            return stack([resolved, unresolved.select("node")])
        prev_unresolved_count = unresolved_count
        successors = stack([*resolved_batches, unresolved]).select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("ahead"),
        )
        paths = skew_join(unresolved, successors, "target").select(
            "node",
            "ahead.target",
            "ahead.ended",
            (F.col("hops") + F.col("ahead.hops")).alias("hops"),
        )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(F.col("a") != F.col("b"))
    ordered = non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct(), "edges")


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this step's ordering."""

    def sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(step), endpoint) if step % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("leader"))

    sort_keys = [sort_key("a"), sort_key("b")]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
