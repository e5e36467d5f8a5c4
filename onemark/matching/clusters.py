"""Transitive clustering of linked points, with one survivor per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.functions.age import min_age_sort_key
from onemark.functions.names import serialize_key, match_key
from onemark.operators.graph import connected_components, star_edges, with_component
from onemark.operators.joins import with_group_aggregates


def identity_clusters(points: DataFrame) -> DataFrame:
    """Cluster the points that are connected by match key, `globalid` or `objectid`.

    This resolves the overlapping groups that the bulk repair skips.
    """
    nodes = with_node(points.withColumns(match_key()))
    edges = star_edges(nodes, "node", "globalid").union(
        star_edges(nodes, "node", "objectid")
    )
    return cluster_points(nodes, edges).select(
        "row_id",
        "survivor_row_id",
        "survivor_globalid",
        "cluster_points",
        "cluster_keys",
    )


def with_node(points: DataFrame) -> DataFrame:
    """Add a graph `node` id from the key columns, falling back to the row id for a null key.

    Points with the same key share a node, so any number of them are connected without edges.
    """
    key = serialize_key()
    fallback = F.concat(F.lit("row "), F.col("row_id").cast("string"))
    return points.withColumns(
        {"node": F.coalesce(key, fallback), "keyed": key.isNotNull()}
    )


def cluster_points(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each point's cluster survivor and size, given the `edges` between `with_node` nodes."""
    labelled = with_component(points, "node", connected_components(edges))
    survivor = min_age_sort_key("globalid")
    aggregates = {
        "survivor_row_id": survivor["row_id"],
        "survivor_globalid": survivor["globalid"],
        "cluster_points": F.count("*"),
        "cluster_keys": F.count_distinct(F.when(F.col("keyed"), F.col("node"))),
    }
    return with_group_aggregates(labelled, ["component"], aggregates)
