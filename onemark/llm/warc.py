"""Payload deduplication and revisit record resolution for web archives.

A capture is a row of `page_id`, `url`, `date`, `http_head` and `payload`. Duplicates are detected
from the headers alone, which are pre-aggregated and then shuffled by payload digest. Payloads are
partitioned by capture, so a heavily duplicated payload does not cause skew.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onemark.llm.warc_files import (
    CRLF,
    base32,
    read_records,
    serialize_record,
    write_records,
)
from onemark.operators.joins import skew_join, stack
from onemark.sources.workspace import materialize

# Approximate maximum uncompressed file size. Each file is read in full by a single task.
ARCHIVE_BYTES = 64 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE = ["page_id", "url", "date", "http_head", "payload"]
_HEAD_BYTES = 500


def pages_to_captures(pages: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Convert rows of `page_id`, `url` and `html` to HTTP 200 captures fetched at `date`.

    Null html becomes an empty payload, and a null or empty URL becomes `UNKNOWN_URL`. Line breaks,
    tabs and spaces in a URL are percent-encoded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    prefix = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "
    http_head = F.concat(F.lit(prefix), F.length(payload), F.lit(2 * CRLF)).cast(
        "binary"
    )
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit(UNKNOWN_URL))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return pages.select("page_id", url, F.lit(date), http_head, payload).toDF(*_CAPTURE)


def write_deduplicated(
    captures: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per capture, with newly generated headers, to archives in a new folder.

    Among captures with identical payloads of at least `min_payload_bytes`, the one with the largest
    `page_id` is written as a response and the rest as revisits of it. Smaller payloads are always
    responses. Null ids sort lowest. Among duplicate rows, one may be the response and the rest its
    revisits. Payloads are never truncated, empty input produces a folder with no records, and extra
    columns are ignored.
    """
    captures = _with_digest(captures.select(_CAPTURE))
    capture_id = F.md5(F.to_json(F.struct("page_id", "url", "date", "payload_digest")))
    captures = captures.withColumn("capture", capture_id)
    headers = materialize(captures.drop("http_head", "payload"), "headers")
    avg_record_bytes = (
        headers.agg(F.avg("payload_bytes")).first()[0] or 0
    ) + _HEAD_BYTES

    originals = (
        headers.where(F.col("payload_bytes") >= min_payload_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(F.struct("page_id", "capture", "url", "date")).alias("original"),
            F.count("*").alias("captures"),
        )
        .where("captures > 1")
    )
    links = (
        skew_join(headers, originals, "payload_digest")
        .select("capture", "original")
        .distinct()
    )
    copy_number = F.row_number().over(Window.partitionBy("capture").orderBy("capture"))
    joined = captures.join(links, "capture", "left").withColumn("copy", copy_number)
    records = joined.select(_serialize_capture(folder).alias("record"))
    write_records(records, folder, per_file=ceil(archive_bytes / avg_record_bytes))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit headers from `read_records`, resolving revisits to originals.

    Returns `page_id`, `url`, `record_id`, `record_type`, and the `payload_bytes` and
    `payload_digest` of the full payload. Revisits also get the original response's page id as
    `refers_to` and its record id as `refers_to_record`. If several responses match the digest, the
    one with the largest page id is used; if none match, the size and both references are null.
    """
    headers = _payload_records(records).select(
        "page_id", "url", "record_id", "record_type", "payload_bytes", "payload_digest"
    )
    headers = materialize(headers, "headers")
    original = F.col("original")
    revisits = _with_originals(headers, "payload_bytes").withColumns(
        {"refers_to": original["page_id"], "refers_to_record": original["record_id"]}
    )
    return stack([headers.where("record_type = 'response'"), revisits.drop("original")])


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert responses and revisits back to captures. Unresolved revisits get a null payload."""
    records = _payload_records(records)
    responses = records.where("record_type = 'response'")
    return stack([responses, _with_originals(records, "payload")]).select(_CAPTURE)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, **options: int
) -> DataFrame:
    """Rewrite a folder's captures with `write_deduplicated` and return the skipped records.

    Revisits whose original is not in the folder are skipped, as are other record types such as
    requests, resources and metadata. Each is returned as a capture with its `record_type`.
    """
    records = read_records(spark, source)
    captures = restore_captures(records)
    write_deduplicated(captures.where(F.isnotnull("payload")), target, **options)
    unresolved = captures.where(F.isnull("payload")).withColumn(
        "record_type", F.lit("revisit")
    )
    unsupported = records.where(
        ~F.col("record_type").isin("response", "revisit").eqNullSafe(True)
    )
    return unresolved.union(unsupported.select(unresolved.columns))


def _with_digest(df: DataFrame) -> DataFrame:
    columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    return (
        df.withColumns(columns)
        .withColumn("payload_digest", base32("sha1"))
        .drop("sha1")
    )


def _payload_records(records: DataFrame) -> DataFrame:
    """Return responses with their computed digest and revisits with their declared digest."""
    records = _with_digest(
        records.where(F.col("record_type").isin("response", "revisit"))
    )
    digest = F.when(F.col("record_type") == "revisit", F.col("stated_digest"))
    return records.withColumn(
        "payload_digest", digest.otherwise(F.col("payload_digest"))
    )


def _with_originals(records: DataFrame, inherited_col: str) -> DataFrame:
    """Left-join each revisit to its `original` response and copy `inherited_col` from it."""
    originals = (
        records.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.max(F.struct("page_id", "record_id", inherited_col)).alias("original"))
    )
    revisits = records.where("record_type = 'revisit'")
    joined = skew_join(revisits, originals, "payload_digest", "left")
    return joined.withColumn(inherited_col, F.col("original")[inherited_col])


def _serialize_capture(folder: str) -> Column:
    original = F.col("original")
    is_original = (original["capture"] == F.col("capture")) & (F.col("copy") == 1)
    is_revisit = original.isNotNull() & ~is_original

    def build_record_id(capture_id: Column, copy_number: Column) -> Column:
        digest = F.md5(F.concat_ws(" ", F.lit(folder), capture_id, copy_number))
        uuid_format = "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return F.regexp_replace(digest, *uuid_format)

    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(F.col("capture"), F.col("copy")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(
            is_revisit, build_record_id(original["capture"], F.lit(1))
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, original["date"]),
        "Content-Type": F.when(
            F.length("http_head") > 0, "application/http; msgtype=response"
        ),
    }
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    return serialize_record(fields, block)
