"""Reading and writing WARC files (ISO 28500) on any file system that Spark supports."""

import gzip
import io
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onemark.llm.arrays import batch_udf
from onemark.sources.files import WriteOnceFolder

CRLF = "\r\n"
_END_OF_HEAD = b"\r\n\r\n"
_RECORD = pa.schema(
    {"head": pa.string(), "http_head": pa.binary(), "payload": pa.binary()}
)
_RECORDS_PER_BATCH = 256
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1_hex: Column | str) -> Column:
    """Convert a hex SHA-1 digest to the uppercase Base32 used in WARC headers."""
    hex_chunks = [F.substring(sha1_hex, start, 10) for start in (1, 11, 21, 31)]
    base32_chunks = [F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks]
    return F.translate(F.concat(*base32_chunks), *_BASE32_DIGITS)


def serialize_record(fields: dict[str, Column], block: Column) -> Column:
    """Serialize header fields and a content block as a WARC record, omitting null fields."""
    fields = {**fields, "Content-Length": F.length(block)}
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_END_OF_HEAD), block, F.lit(_END_OF_HEAD))


def write_records(
    records: DataFrame, folder: str, per_file: int, level: int = 3
) -> None:
    """Write a column of `serialize_record` output to size-limited ``.warc.gz`` files.

    The folder must be new. Each record is its own gzip member, so readers can seek to it. Spark's
    text writer commits the files, which keeps output from failed attempts out of the folder. The
    writer requires a line separator, so each member's trailing zero byte is stripped and written
    as the separator.
    """

    def compress(batch: pa.Array) -> pa.Array:
        members = (gzip.compress(record, level, mtime=0) for record in batch.tolist())
        # Members of 16 MiB or more may end in a nonzero byte; if so, append an empty member.
        return pa.array(
            [(m + gzip.compress(b"", mtime=0) if m[-1] else m)[:-1] for m in members]
        )

    members = records.select(batch_udf(compress, "binary")(records[0]).cast("string"))
    members.write.option("maxRecordsPerFile", per_file).text(
        folder, "none", lineSep="\0"
    )
    output_folder = WriteOnceFolder(records.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's ``.warc`` and ``.warc.gz`` files, without splitting files.

    Returns `record_type`, `record_id`, `page_id`, `url`, `date`, `stated_digest`, `http_head` and
    `payload`. Missing fields are null. A corrupt or truncated file raises an error.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    records = files.select("path", "content").mapInArrow(
        _parse_files, "head string, http_head binary, payload binary"
    )

    def extract_field(name: str, prefix: str = "") -> Column:
        value = F.regexp_extract("head", rf"(?i)\n{name}:[ \t]*{prefix}([^\r\n]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    return records.select(
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Page-ID").try_cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").alias("date"),
        F.upper(extract_field("WARC-Payload-Digest", "sha1:")).alias("stated_digest"),
        "http_head",
        "payload",
    )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].tolist(), batch["content"]):
            stream = pa.BufferReader(content.as_buffer())
            stream = (
                gzip.open(stream) if path.endswith(".gz") else io.BufferedReader(stream)
            )
            for records in batched(_parse_records(stream, path), _RECORDS_PER_BATCH):
                yield pa.record_batch(list(zip(*records)), _RECORD)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[str, bytes, bytes]]:
    for version in filter(bytes.strip, stream):
        lines = [version]
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = dict(line.lower().partition(b":")[::2] for line in lines)
        length = fields.get(b"content-length", b"").strip()
        if not version.startswith(b"WARC/") or not length.isdigit():
            raise ValueError(f"{path} has no valid record at {version[:40]!r}")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{path} ends within a record")
        http_head, separator, payload = b"", b"", block
        if b"application/http" in fields.get(b"content-type", b""):
            http_head, separator, payload = block.partition(_END_OF_HEAD)
        yield b"".join(lines).decode(errors="replace"), http_head + separator, payload
