"""Find near-duplicate site descriptions: word sets with a Jaccard similarity of at least 0.8.

Sites that share a signature become candidate pairs, which are then verified with the exact
similarity. There are no false negatives at any description length.

Most descriptions are a dozen common words plus a few numbers, so blocking on single words would
put unrelated sites in the same bucket. A prefix signature instead combines several of a site's
rarest words. Similar sites differ in only a few words, so when words are sorted by frequency, the
rarest shared ones fall within a short prefix of both. Longer descriptions have more combinations
but also rarer words, so they use fewer words per signature.

However, a long description may have no rare words: lists of bearings and distances all use the
same few hundred numbers. Long sites therefore also get covering signatures (Pagh, 2016), which
rarely collide for sites that differ in many words, regardless of word frequency. Either signature
type finds all of a site's matches, so each site probes with the type that has fewer collisions.
"""

import json
from fractions import Fraction
from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.names import words
from onemark.operators.joins import count_by, shuffle_partitions, skew_join, stack
from onemark.sources.workspace import materialize

THRESHOLD = Fraction(4, 5)
MIN_WORDS = 5

# Words per signature, keyed by the minimum word count of the shorter site in a pair.
_SIGNATURE_WORDS = {MIN_WORDS: 5, 20: 3, 45: 2, 100: 1}

# Maximum fraction of unshared words in the longer and the shorter site of a matching pair.
_LONGER_SLACK = 1 - THRESHOLD
_SHORTER_SLACK = (1 - THRESHOLD) / (1 + THRESHOLD)

# Minimum word count for covering signatures. Must be a key of `_SIGNATURE_WORDS`.
_LONG_WORDS = 45
# Each extra bit nearly doubles the covering signatures and cuts random collisions about tenfold.
_COVER_BITS = 7


def similar_sites(points: DataFrame) -> DataFrame:
    """Return pairs of similar but distinct word sets with Jaccard similarity and point counts.

    Points with identical word sets are deduplicated into one site, identified by the lowest
    `row_id`, so exact duplicates add no comparisons.
    """
    sites = (
        points.groupBy(words("local_ponto").alias("words"))
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("points"))
        .withColumn("size", F.size("words"))
    )
    sites = materialize(sites, "sites").where(F.col("size") >= MIN_WORDS)
    pairs = candidate_pairs(sites)
    for side in ("left", "right"):
        prefixed_sites = sites.toDF(*[f"{side}_{column}" for column in sites.columns])
        pairs = skew_join(pairs, prefixed_sites, f"{side}_row_id")
    overlap = F.size(F.array_intersect("left_words", "right_words"))
    return (
        pairs.withColumn(
            "similarity", overlap / (F.col("left_size") + F.col("right_size") - overlap)
        )
        .where(F.col("similarity") >= float(THRESHOLD))
        .select(
            "left_row_id", "right_row_id", "similarity", "left_points", "right_points"
        )
    )


def candidate_pairs(sites: DataFrame) -> DataFrame:
    """Generate candidate pairs from sites with `row_id`, `words` and `size` (word count)."""
    tokens = sites.withColumn("word", F.explode("words")).withColumn(
        "word", F.xxhash64("word")
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("uses", "word")))["word"]
    ranked = (
        skew_join(tokens, count_by(tokens, "word", "uses"), "word")
        .groupBy("row_id", "size")
        .agg(words_by_frequency.alias("rarest"))
    )
    ranked = materialize(ranked, "ranked")
    short_tiers, long_tiers = [], []
    for min_size, next_min_size in pairwise([*_SIGNATURE_WORDS, None]):
        max_size = next_min_size and next_min_size - 1
        shorter = _prefix_signatures(ranked, min_size, max_size, _SHORTER_SLACK)
        longer = _prefix_signatures(
            ranked, min_size, max_size and int(max_size / THRESHOLD), _LONGER_SLACK
        )
        (short_tiers if min_size < _LONG_WORDS else long_tiers).append(
            (shorter, longer)
        )
    covering = _covering_signatures(ranked.where(F.col("size") >= _LONG_WORDS))
    selected = _select_cheaper_signatures(
        *map(stack, zip(*long_tiers)), materialize(covering, "covers")
    )
    return _join_on_signature(*map(stack, zip(*short_tiers, selected))).distinct()


def _prefix_signatures(
    ranked: DataFrame, min_size: int, max_size: int | None, slack: Fraction
) -> DataFrame:
    """Hash rare-word combinations for sites in the size range, skipping up to fraction `slack`."""
    num_words = _SIGNATURE_WORDS[min_size]
    prefix_len = F.expr(
        f"least(size, int(size * {slack.numerator} div {slack.denominator}) + {num_words})"
    )
    sites = ranked.where(F.col("size") >= min_size)
    if num_words == 1:
        word = F.explode(F.slice("rarest", 1, prefix_len))
        return sites.select("row_id", "size", word.alias("signature"))

    max_prefix_len = num_words + int(max_size * slack)
    # Sort by highest index so that combinations of the first n words precede all others.
    index_combos = sorted(combinations(range(max_prefix_len), num_words), key=max)
    num_combos = F.lit(
        [comb(length, num_words) for length in range(max_prefix_len + 1)]
    )[prefix_len]
    prefix_combos = F.slice(
        F.from_json(F.lit(json.dumps(index_combos)), "array<array<int>>"), 1, num_combos
    )
    signature = F.xxhash64(
        *[F.col("rarest")[F.col("places")[i]] for i in range(num_words)]
    )
    return (
        sites.where(F.col("size") <= max_size)
        .withColumn("places", F.explode(prefix_combos))
        .select("row_id", "size", signature.alias("signature"))
    )


def _covering_signatures(ranked: DataFrame) -> DataFrame:
    """Hash subsets of each site's words so that similar sites always share a signature.

    Words are hash-partitioned into enough parts that a similar pair differs by fewer than
    `_COVER_BITS` words in at least one part. Each word gets a code of that many bits, and each
    non-zero mask selects the words where `code & mask` has odd parity. With fewer codes than bits,
    at least one mask excludes all of the differing words.

    The longer site determines the number of parts, so each site is partitioned for its own size
    (flagged `own`) and for every possible size of a longer match.
    """
    num_masks = 2**_COVER_BITS - 1
    num_parts = F.col("parts")
    size = F.col("size")

    def xor_if_selected(acc: Column, word: Column) -> Column:
        code = F.pmod(F.shiftright(word, 32), num_masks) + 1
        return acc.bitwiseXOR(word * (F.bit_count(code.bitwiseAND(F.col("mask"))) % 2))

    max_match_size = F.floor(size * THRESHOLD.denominator / THRESHOLD.numerator)
    part_counts = F.array_distinct(
        F.transform(F.sequence(size.cast("long"), max_match_size), _parts)
    )
    part_words = F.filter(
        "rarest", lambda word: F.pmod(word, num_parts) == F.col("part")
    )
    subset_hash = F.aggregate("in_part", F.lit(0).cast("long"), xor_if_selected)
    return (
        ranked.repartition(shuffle_partitions(ranked), "row_id")
        .withColumn("parts", F.explode(part_counts))
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns({"in_part": part_words, "own": num_parts == _parts(size)})
        .withColumn("mask", F.explode(F.sequence(F.lit(1), F.lit(num_masks))))
        .select(
            "row_id",
            "size",
            "own",
            F.xxhash64(num_parts, "part", "mask", subset_hash).alias("signature"),
        )
    )


def _parts(size: Column) -> Column:
    """Return the number of parts needed for a pair whose longer site has `size` words.

    Rounds up to three significant bits, so a site of any length needs only a few partitionings.
    """
    max_differences = F.floor(
        size * 2 * _SHORTER_SLACK.numerator / _SHORTER_SLACK.denominator
    )
    min_parts = F.floor(max_differences / _COVER_BITS) + 1
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(min_parts)) - 3, F.lit(0)))
    return (F.ceil(min_parts / step) * step).cast("int")


def _select_cheaper_signatures(
    shorter: DataFrame, longer: DataFrame, covering: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep both signature types for shorter sites, and the one that collides less for longer."""
    columns = shorter.columns
    is_prefix = F.isnull("own")
    shorter = stack([shorter, covering.select(columns)])
    buckets = shorter.groupBy("signature").agg(
        F.count("*").alias("sites"), F.min("row_id").alias("first")
    )
    hits = skew_join(
        stack([longer, covering.where("own")]), buckets.hint("merge"), "signature"
    )
    hits = materialize(
        hits.where((F.col("sites") > 1) | (F.col("first") != F.col("row_id"))), "met"
    )
    cost_diff = F.sum(F.when(is_prefix, F.col("sites")).otherwise(-F.col("sites")))
    strategies = hits.groupBy("row_id").agg((cost_diff <= 0).alias("by_rare"))
    selected = skew_join(hits, strategies, "row_id").where(
        is_prefix == F.col("by_rare")
    )
    return shorter, selected.select(columns)


def _join_on_signature(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    site = F.struct("size", "row_id")
    id_cols = ["shorter.row_id", "longer.row_id"]
    # Size estimates ignore the number of signatures per site, so prevent a broadcast join.
    return (
        skew_join(
            shorter.select("signature", site.alias("shorter")).hint("merge"),
            longer.select("signature", site.alias("longer")),
            "signature",
        )
        .where(F.col("shorter") < F.col("longer"))
        .select(
            F.least(*id_cols).alias("left_row_id"),
            F.greatest(*id_cols).alias("right_row_id"),
        )
    )
