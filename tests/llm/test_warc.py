import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from onemark.llm import warc
from onemark.llm.warc_files import read_records
from tests.llm.tables import table, with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that looks like a WARC record header.
WARC_LIKE_PAYLOAD = (
    "é\0\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def round_trip_warc(spark, archive_dir, pages, **options):
    captures_df = warc.pages_to_captures(
        with_colliding_columns(table(spark, pages, PAGES_SCHEMA), "payload", "date")
    )
    warc.write_deduplicated(captures_df, str(archive_dir), **options)
    return read_records(spark, str(archive_dir))


def summarize_records(records_df):
    rows = warc.resolve_revisits(records_df).collect()
    return Counter(
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows
    )


def members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_highest_page_id_stores_payload_and_duplicates_become_revisits(spark, tmp_path):
    pages = [
        (1, "x://a", WARC_LIKE_PAYLOAD),
        (9, "x://b\r\nWARC-Page-ID: 7", WARC_LIKE_PAYLOAD),
        (4, None, "other"),
    ]
    pages += [
        (2, "x://c", None),
        (3, "", ""),
        (None, "x://d", "other"),
        *[(5, "x://e", "two")] * 2,
    ]
    records_df = round_trip_warc(spark, tmp_path / "a", pages)
    payload_size = len(WARC_LIKE_PAYLOAD.encode())
    assert summarize_records(records_df) == Counter(
        [(9, "response", None, payload_size), (1, "revisit", 9, payload_size)]
        + [(4, "response", None, 5), (None, "revisit", 4, 5)]
        + [(3, "response", None, 0), (2, "revisit", 3, 0)]
        + [(5, "response", None, 3), (5, "revisit", 5, 3)]
    )
    restored = warc.restore_captures(records_df).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in restored) == Counter(
        (page_id, html or "") for page_id, _, html in pages
    )


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    pages = [(n, f"x://{n}", "hot page" if n % 3 else f"page {n}") for n in range(60)]
    round_trip_warc(spark, tmp_path / "a", pages, archive_bytes=10_000)
    assert len(list((tmp_path / "a").glob("*.warc.gz"))) > 1
    records = {}
    for record in members(tmp_path / "a"):
        header, block = record.decode().split("\r\n\r\n", 1)
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header))
        assert header.startswith("WARC/1.1\r\n")
        assert block[int(fields["Content-Length"]) :] == "\r\n\r\n"
        records[fields["WARC-Record-ID"]] = fields | {
            "payload": block.split("\r\n\r\n")[1]
        }
    assert (
        len(records) == 60
        and sum(r["payload"] == "hot page" for r in records.values()) == 1
    )
    for record in records.values():
        original = records[record.get("WARC-Refers-To", record["WARC-Record-ID"])]
        assert record["WARC-Payload-Digest"] == f"sha1:{digest(original['payload'])}"


def test_small_payloads_can_remain_responses_and_be_deduplicated_later(spark, tmp_path):
    pages = [
        (1, "x://a", "abc"),
        (2, "x://b", "abc"),
        (3, "x://c", "abcd"),
        (4, "x://d", "abcd"),
    ]
    first_pass_df = round_trip_warc(spark, tmp_path / "a", pages, min_payload_bytes=4)
    unchanged = [
        (2, "response", None, 3),
        (3, "revisit", 4, 4),
        (4, "response", None, 4),
    ]
    assert summarize_records(first_pass_df) == Counter(
        [(1, "response", None, 3), *unchanged]
    )

    # Synthetic records from another crawl. The revisit's original is not in the input directory.
    orphan_revisit = "WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Target-URI: x://e\r\ncontent-length: 0\r\n\r\n"
    record_types = ["revisit", "request", "resource", "metadata", None]
    external_warc = "".join(
        orphan_revisit.replace("revisit", record_type or "")
        for record_type in record_types
    )
    (tmp_path / "a" / "other.warc").write_text(external_warc, newline="")
    skipped_df = warc.deduplicate_archives(
        spark, str(tmp_path / "a"), str(tmp_path / "b")
    )
    second_pass_df = read_records(spark, str(tmp_path / "b"))
    assert summarize_records(second_pass_df) == Counter(
        [(1, "revisit", 2, 3), *unchanged]
    )
    assert Counter(row.record_type for row in skipped_df.collect()) == Counter(
        record_types
    )
    assert first_pass_df.join(second_pass_df, "record_id").isEmpty()


def test_round_trips_large_payload_and_empty_input(spark, tmp_path):
    records_df = round_trip_warc(
        spark, tmp_path / "a", [(1, "x://a", "a" * 2**24), (2, "x://b", "b")]
    )
    assert summarize_records(records_df) == Counter(
        [(1, "response", None, 2**24), (2, "response", None, 1)]
    )
    assert summarize_records(round_trip_warc(spark, tmp_path / "b", [])) == Counter()


def test_truncated_archive_raises(spark, tmp_path):
    # Synthetic record, deliberately truncated.
    truncated = b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(truncated))
    with pytest.raises(PythonException, match="ends within a record"):
        read_records(spark, str(tmp_path)).collect()
