"""Match URLs against allow and block rules with a sort-merge range join.

Reversing the host labels turns a URL into a sort key such as ``org.example.www.?/en/1``, and a rule
into the interval of all keys with a given prefix. A rule without a path, ``org.example.``, covers
its subdomains automatically. To match rules with a path, such as ``org.example.?/en/``, each URL
gets an additional key for every parent domain at the same depth as one of those rules.

Keys and intervals are range-partitioned and sorted together. Any two intervals are either nested or
disjoint, so the sweep only needs a stack of open intervals. Neither table is broadcast or held in a
task's memory, and a hot host is spread across many partitions.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.llm.frames import left_join_as_struct
from onemark.operators.joins import shuffle_partitions, stack

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLED_KEYS_PER_RANGE = 30
# This byte never occurs in valid UTF-8 and sorts after all others.
_MAX_BYTE = b"\xff"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing ASCII."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path; a null path is treated as empty. The longest rule takes
    precedence, then the longest host, then block over allow. Rules with a null or empty host, or a
    verdict other than allow or block, are ignored.

    If no rule matches, `rule` is null and the verdict is `default`. This includes null URLs and
    those without ``://``, whose host and path are empty. URLs may have any length. Duplicate rows
    get the same verdict, and empty input gives empty output. Other columns are preserved unless
    their names collide with an output column.
    """
    host = url_host(url_column)
    path = url_path(url_column)
    url_hash = F.unhex(F.md5(F.concat(host, path)))
    intervals = _rule_intervals(rules)
    depths = [
        row.depth for row in intervals.select("depth").dropna().distinct().collect()
    ]
    distinct_urls = (
        pages.select(host, path, url_hash).toDF("host", "path", "address").distinct()
    )
    events = stack([intervals.drop("depth"), _keys(distinct_urls, depths)])

    matches = _range_partition_and_sort(events).mapInArrow(
        _sweep_intervals, events.select("address", "rule").schema
    )
    best_rules = matches.groupBy("address").agg(F.max("rule").alias("rule"))
    joined, match_column = left_join_as_struct(pages, {"address": url_hash}, best_rules)
    rule = F.col(match_column)["rule"]
    verdict = F.coalesce(rule["verdict"], F.lit(default))
    output_columns = {
        "host": host,
        "path": path,
        "rule": rule["text"],
        "verdict": verdict,
    }
    return joined.withColumns(output_columns).drop(match_column)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_labels(host: Column | str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _rule_intervals(rules: DataFrame) -> DataFrame:
    """Convert each valid rule to a prefix `key` and a `rule` struct that sorts by precedence."""
    host = _ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    text = F.concat(host, path)
    labels = _reversed_labels(host)
    key_suffix = F.when(path == "", ".").otherwise(F.concat(F.lit(".?"), path))
    rule = F.struct(
        F.length(text).alias("length"),
        F.length(host).alias("host_length"),
        F.col("verdict"),
        text.alias("text"),
    )
    is_valid = (host != "") & ~text.rlike("[?#]") & F.col("verdict").isin(*VERDICTS)
    return rules.where(is_valid).select(
        F.concat(F.array_join(labels, "."), key_suffix).cast("binary").alias("key"),
        rule.alias("rule"),
        F.when(path != "", F.size(labels)).alias("depth"),
    )


def _keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build each URL's join keys, salted with its hash so that equal keys can span partitions."""
    labels = _reversed_labels("host")
    host_depth = F.size(labels)
    key_depths = F.array_distinct(
        F.array(host_depth, *[F.least(host_depth, F.lit(depth)) for depth in depths])
    )
    domain = F.array_join(F.slice(labels, 1, F.col("depth")), ".")
    key = F.concat(
        F.concat(domain, F.lit(".?"), "path", F.lit("#")).cast("binary"), "address"
    )
    return urls.withColumn("depth", F.explode(key_depths)).select(
        key.alias("key"), "address"
    )


def _range_partition_and_sort(events: DataFrame) -> DataFrame:
    """Sort by key into balanced range partitions, replicating each rule to all that it overlaps."""
    num_partitions = shuffle_partitions(events)
    sample = (
        events.select("key")
        .orderBy(F.xxhash64("key"))
        .take(num_partitions * _SAMPLED_KEYS_PER_RANGE)
    )
    boundaries = sorted(bytes(row.key) for row in sample)[::_SAMPLED_KEYS_PER_RANGE][1:]

    @F.arrow_udf("int")
    def get_partition(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.tolist()], pa.int32()
        )

    end_key = F.when(F.isnull("rule"), F.col("key")).otherwise(
        F.concat("key", F.lit(_MAX_BYTE))
    )
    with_ranges = events.withColumn(
        "range", F.sequence(get_partition("key"), get_partition(end_key))
    )
    exploded = with_ranges.withColumn("range", F.explode("range"))
    return (
        exploded.repartitionById(num_partitions, "range")
        .sortWithinPartitions("key")
        .drop("range")
    )


def _sweep_intervals(events: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best rule for each key in an interval, using a stack of (prefix, best rule so far)."""
    open_intervals: list[tuple[bytes, tuple]] = []
    for batch in events:
        matches = []
        for key, rule in zip(batch["key"].tolist(), batch["rule"].tolist()):
            while open_intervals and not key.startswith(open_intervals[-1][0]):
                open_intervals.pop()
            best_rule = open_intervals[-1][1] if open_intervals else None
            matches.append(None if rule else best_rule)
            if rule:
                if open_intervals and open_intervals[-1][0] == key:
                    open_intervals.pop()
                open_intervals.append((key, max(tuple(rule.values()), best_rule or ())))
        rules = pa.array(matches, batch["rule"].type)
        yield pa.record_batch({"address": batch["address"], "rule": rules}).filter(
            rules.is_valid()
        )
