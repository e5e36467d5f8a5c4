"""Near-duplicate detection using banded DartMinHash signatures, with every match verified exactly.

1. Exact duplicates collapse into one node, and nodes with a matching signature band share a bucket.
2. Each node is compared with one pivot, the most central node in any of its buckets. Matching nodes
   form a star cluster around the pivot, which resolves a group of near duplicates in linear time.
3. Buckets that still contain several stars are split into bounded-size tiles, where signatures and
   then texts are compared across stars. Tasks emit only a spanning forest rather than every pair.
4. The near-duplicate classes are the connected components of all these edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onemark.functions.labels import alias_columns
from onemark.llm.arrays import batch_udf
from onemark.llm.frames import document_key, left_join_as_struct, deduplicate_for_keys
from onemark.llm.similarity import COORDINATE_BYTES, Similarity
from onemark.operators.graph import connected_components, with_component
from onemark.operators.joins import shuffle_partitions, skew_join
from onemark.sources.workspace import materialize

# Approximate shingles per block, with two blocks per tile. A text counts as at least `_MIN_LOAD`.
BLOCK_LOAD = 400_000
_MIN_LOAD = 2000


def label_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Add each document's `class_id` (the smallest id in its class) and `class_size`.

    A class is a connected component of near-duplicate pairs. A text with fewer words than a shingle
    counts as one shingle, so null, empty and blank texts form one class. Repeated rows are exact
    duplicates. Rows with a null id are labelled like any other; `class_id` is null only if every id
    in the class is null. Texts are read in full, and empty input gives empty output. Other columns
    pass through unless their names collide with an output column. `block_load` only limits memory
    use per task.
    """
    classes = _classes(docs, similarity, id_column, text_column, block_load)
    labels = classes.select("digest", "class_id", "class_size")
    joined, match_column = left_join_as_struct(
        docs, {"digest": _digest(text_column)}, labels
    )
    return joined.withColumns(
        {c: F.col(match_column)[c] for c in ("class_id", "class_size")}
    ).drop(match_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Keep exactly one row per `label_near_duplicates` class, the one with the smallest id."""
    classes = _classes(docs, similarity, id_column, text_column, block_load)
    return deduplicate_for_keys(
        docs, document_key(id_column, text_column), classes.where("stays")
    )


def _digest(text_column: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256))


def _classes(
    docs: DataFrame,
    similarity: Similarity,
    id_column: str,
    text_column: str,
    block_load: int,
) -> DataFrame:
    """Return each distinct text's class and first document key; `stays` marks the ones to keep."""
    texts = docs.select(
        *alias_columns(document_key(id_column, text_column)),
        F.col(id_column).alias("id"),
        _digest(text_column).alias("digest"),
        F.make_valid_utf8(text_column).alias("text"),
    )
    nodes = materialize(_sketch_distinct_texts(texts, similarity), "signatures")
    members = materialize(_get_bucket_members(nodes, similarity), "buckets")
    candidate_keys = nodes.join(members, "node", "left_semi").select(
        "doc", "checksum", "node"
    )
    candidates = texts.join(candidate_keys, ["doc", "checksum"]).dropDuplicates(
        candidate_keys.columns
    )
    candidates = materialize(candidates.select("node", "text"), "candidates")

    stars = materialize(_build_star_clusters(members, candidates, similarity), "stars")
    tiles = _assign_tiles(members, nodes, stars, block_load)
    screened = _repartition_by_tile(tiles).mapInArrow(
        similarity.screen, tiles.drop("band", "signature").schema
    )
    with_texts = _repartition_by_tile(screened.join(candidates, "node"))
    cross_star_edges = with_texts.mapInArrow(similarity.link, "a long, b long")
    components = connected_components(stars.toDF("a", "b").union(cross_star_edges))

    labelled = with_component(nodes.drop("signature"), "node", components)
    classes = labelled.groupBy("component").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(F.struct(F.isnull("id"), "id", "digest"))["digest"].alias("first_digest"),
    )
    is_representative = F.col("digest") == F.col("first_digest")
    return skew_join(labelled, classes, "component").withColumn(
        "stays", is_representative
    )


def _sketch_distinct_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketch = batch_udf(similarity.sketch, "weight long, signature binary")("text")
    return (
        texts.withColumn("sketch", sketch)
        .groupBy("digest", "checksum", "sketch.weight", "sketch.signature")
        .agg(
            F.min("id").alias("id"),
            F.coalesce(F.min_by("doc", "id"), F.min("doc")).alias("doc"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _get_bucket_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `node`, `band`, `bucket` and bucket `size` for buckets with more than one node."""
    band_bytes = similarity.rows * COORDINATE_BYTES
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    members = nodes.select(
        "node", F.posexplode(F.array(buckets)).alias("band", "bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return skew_join(members, bucket_sizes.where("size > 1"), "bucket")


def _build_star_clusters(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each `node` that is a near duplicate of its pivot, with the pivot as its `star`."""
    centrality = F.sum("size").over(Window.partitionBy("node"))
    ranked = members.select("bucket", F.struct(centrality, "node").alias("pivot"))
    bucket_pivots = ranked.groupBy("bucket").agg(F.max("pivot").alias("pivot"))
    pairs = (
        skew_join(members, bucket_pivots, "bucket")
        .groupBy("node")
        .agg(F.max("pivot")["node"].alias("star"))
        .where("node != star")
        .join(candidates, "node")
    )
    pairs = skew_join(pairs, candidates.toDF("star", "star_text"), "star")
    is_similar = batch_udf(similarity.are_similar, "boolean")("text", "star_text")
    return pairs.where(is_similar).select("node", "star")


def _assign_tiles(
    members: DataFrame, nodes: DataFrame, stars: DataFrame, block_load: int
) -> DataFrame:
    """Return one row per member and tile for buckets that contain more than one star.

    A bucket's largest star is hashed into blocks separately from its other members, since that star
    needs no self-comparison. `side` is 0 in a one-block tile, and -1 or 1 in a two-block tile.
    """
    nodes_with_stars = nodes.join(stars, "node", "left").select(
        "node",
        "signature",
        F.coalesce("star", "node").alias("star"),
        F.greatest("weight", F.lit(_MIN_LOAD)).alias("load"),
    )
    members = members.select("node", "band", "bucket").join(nodes_with_stars, "node")
    multi_star_buckets = (
        members.groupBy("bucket", "star")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "star"))["star"].alias("main_star"),
            F.ceil(F.max("load") / block_load).alias("main_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / block_load).alias("other_blocks"),
        )
        .where("other_blocks > 0")
    )
    other_blocks = F.col("other_blocks")
    main_blocks = F.col("main_blocks")
    in_main_star = F.col("star") == F.col("main_star")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_main_star, other_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main_star, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    with_blocks = skew_join(members, multi_star_buckets, "bucket").withColumn(
        "block", block
    )
    tile = F.concat_ws(
        ":", "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return with_blocks.withColumn("partner", F.explode(partner_blocks)).select(
        tile.alias("tile"),
        "node",
        "star",
        F.signum(F.col("block") - F.col("partner")).cast("int").alias("side"),
        "band",
        "signature",
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(shuffle_partitions(df), "tile").sortWithinPartitions("tile")
