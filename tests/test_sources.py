"""Tests for reading, loading and publishing tables."""

import os
import uuid
from collections import Counter
from datetime import datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from onemark import OnemarkError, Register, SchemaError
from onemark.schemas import PHOTO, PHOTO_KINDS, POINT
from onemark.sources import exports
from onemark.sources.locators import read_row_by_locator, locate_photos, publish_photos
from onemark.sources.snapshots import Snapshot
from onemark.sources.workspace import materialize, shared_folder, temporary_workspace
from tests.tables import point, read_rows, make_occupations, values


def test_only_published_snapshots_are_visible_and_old_ones_are_retained(
    spark, tmp_path
):
    snapshot = Snapshot.open(spark, str(tmp_path))
    for version in range(1, 6):
        snapshot.draft().write("t", spark.range(100, numPartitions=1))
        draft = snapshot.draft()
        draft.append("t", spark.range(version, version + 1, numPartitions=1))
        draft.publish(last=version)
        snapshot = Snapshot.open(spark, str(tmp_path))
        assert (snapshot.number, snapshot.state) == (version, {"last": version})
        assert len(snapshot.parts("t")) == version
    assert values(snapshot.read("t"), "id") == Counter([1, 2, 3, 4, 5])
    assert values(Snapshot.open(spark, str(tmp_path), 2).read("t"), "id") == Counter(
        [1, 2]
    )


def test_output_folder_can_be_opened_as_register(spark, register):
    tables = register([point("A")], make_occupations("A"))
    tables.add_rows({"bases_history": register([point("B", row_id=2)]).point_history})
    published = Register.open(spark, tables.snapshot.root)
    assert values(published.points, "globalid") == Counter("AB")
    assert values(published.occupations, "parentglobalid") == Counter("A")
    with pytest.raises(OnemarkError, match="already has"):
        published.add_rows({"bases_history": tables.point_history})


def test_temporary_workspace_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3), "kept")
    with temporary_workspace(spark):
        temp_files = materialize(outer_df, "dropped").inputFiles()
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert outer_df.count() == 3


def test_catalog_tables_are_read_with_schema_validation(spark, register):
    history_df = register([point("A")]).point_history
    history_df.createOrReplaceGlobalTempView("bases_history")
    assert Register.open(spark, "catalog:global_temp").points.count() == 1

    invalid_df = history_df.drop("globalid").withColumn("projeto", history_df.objectid)
    invalid_df.createOrReplaceGlobalTempView("bases_history")
    with pytest.raises(
        SchemaError, match="globalid is missing; projeto is bigint, not string"
    ):
        Register.open(spark, "catalog:global_temp").table("bases_history")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OnemarkError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_folder(session) == "hdfs:///work"


# Synthetic export lines, most of them deliberately invalid, with their expected status.
LINES = [
    (exports.HEADER, "header"),
    ('007,{A}," a,""b"" ",""," ",,x ,"2024-02-29 23:59:59.5",', "ok"),
    ("8,,,,,,,,", "ok"),
    (f'9,,,,"{'long ""text"", ' * 20_000}",,,2023-03-12 02:30:00,', "ok"),
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "malformed"),
    ("1,,,,,,,", "malformed"),
    ("1,,,,,,,,,", "malformed"),
    ('1,a"b,,,,,,,', "malformed"),
    ('1,"a"b,,,,,,,', "malformed"),
    ('1,,,,,,,,"cut', "malformed"),
    ('1,,,,,,,,,"', "malformed"),
    (",,,,,,,,", "bad_objectid"),
    (" 1,,,,,,,,", "bad_objectid"),
    ("-1,,,,,,,bad,", "bad_objectid"),
    ("١,,,,,,,,", "bad_objectid"),
    (f"{'1' * 19},,,,,,,,", "bad_objectid"),
    (exports.HEADER.replace("projeto", '"projeto"'), "bad_objectid"),
    ('1,,,,,,,"",', "bad_date"),
    ("1,,,,,,,2023-02-29 00:00:00,", "bad_date"),
    ("1,,,,,,,2023-01-01 24:00:00,", "bad_date"),
    ("1,,,,,,,2023-01-01 23:59:60,", "bad_date"),
    ("1,,,,,,,2023-01-01 00:00:00.1234567,", "bad_date"),
    ("1,,,,,,,2023-01-01,", "bad_date"),
    ("1,,,,,,,04/05/2025 11:25,", "bad_date"),
]


def test_exports_are_parsed_or_quarantined_and_each_file_is_loaded_once(
    spark, tmp_path, configure
):
    input_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "".join(f"{line}\r\n" for line, _ in LINES), "utf-8"
    )
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    snapshot = exports.load_exports(spark, str(input_dir), output_dir)

    assert values(
        snapshot.read(exports.QUARANTINE_TABLE), "line_number", "raw_line", "status"
    ) == Counter(
        (number, line, status)
        for number, (line, status) in enumerate(LINES, 1)
        if status != "ok"
    )
    first, second, third = sorted(values(snapshot.read(exports.LOADED_TABLE), *POINT))
    leap_day_ts = datetime(2024, 2, 29, 23, 59, 59, 500_000)
    assert first == (7, "{A}", ' a,"b" ', "", " ", None, "x ", leap_day_ts, None)
    assert second == (8, *[None] * 8)
    assert (third[4], third[7]) == (
        'long "text", ' * 20_000,
        datetime(2023, 3, 12, 2, 30),
    )

    assert (
        exports.load_exports(spark, str(input_dir), output_dir).number
        == snapshot.number
    )
    (input_dir / "b.csv").write_text("10,,,,,,,,", "utf-8")
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(input_dir / "b.csv", (old_mtime, old_mtime))
    snapshot = exports.load_exports(spark, str(input_dir), output_dir)
    assert values(snapshot.read(exports.LOADED_TABLE), "objectid") == Counter(
        [7, 8, 9, 10]
    )


@pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])
@pytest.mark.parametrize("query", ["row_locator"])
def test_duplicate_rows_are_numbered_and_get_unique_locators(rows, datasets, dataset):
    row_counts = Counter(
        (kind, *photo.values())
        for kind in PHOTO_KINDS
        for photo in read_rows(datasets[dataset], f"photos_{kind}")
    )
    assert Counter(row[:-1] for row in rows) == Counter(
        (*photo, i + 1, copies)
        for photo, copies in row_counts.items()
        for i in range(copies)
    )
    assert len({row.locator for row in rows} - {None}) == len(rows)


def test_locator_is_stable_and_selects_one_row(register):
    photos = [{"objectid": 1, "globalid": "F"}] * 3 + [{"objectid": 2}]
    published = publish_photos(register(photos_pano=photos), files=2)
    located_rows = values(locate_photos(published), *PHOTO, "locator")
    assert located_rows == values(locate_photos(published.reopen()), *PHOTO, "locator")
    for *photo, locator in located_rows:
        assert values(read_row_by_locator(published.table("photos_pano"), locator)) == {
            tuple(photo): 1
        }
