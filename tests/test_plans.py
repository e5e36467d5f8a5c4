"""Tests for the physical plan properties that determine whether jobs scale to a large register."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from onemark.cli.reports import QUERIES
from tests.tables import point, make_occupations, write_tables
from tests.work import measure_job


@pytest.fixture
def plans(spark, datasets, monkeypatch, capsys, configure):
    """Capture the physical plans of a query and its writes, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def explain_query(name, dataset="messy", **kwargs):
        QUERIES[name](spark, datasets[dataset], **kwargs).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain_query


@pytest.mark.parametrize(
    "name", ["merge_exact", "merge_by_alias_rules", "merge_by_pattern_rules"]
)
def test_repair_plans_have_no_window_broadcast_cartesian_or_python_nodes(plans, name):
    assert not re.findall("Window|Broadcast|Cartesian|Python", plans(name))


def test_bulk_repair_plan_is_independent_of_group_count(plans):
    few_groups_nodes = re.findall("Exchange|FileScan", plans("merge_all", "messy"))
    many_groups_nodes = re.findall("Exchange|FileScan", plans("merge_all", "sample"))
    assert (
        few_groups_nodes == many_groups_nodes
        and many_groups_nodes.count("Exchange") <= 8
    )


def test_global_row_numbering_avoids_nested_loop_joins(plans):
    assert not re.findall("NestedLoop|Cartesian", plans("suggest_alias_rules"))


@pytest.mark.parametrize(
    "name", ["merge_all", "link_audit", "photo_counts", "duplicate_groups"]
)
def test_counts_prune_wide_columns(plans, name):
    schemas = re.findall("ReadSchema: .*", plans(name))
    assert schemas and not [s for s in schemas if "image:" in s or "local_ponto:" in s]


def test_filters_are_pushed_down_to_scan(plans):
    assert "EqualTo(objectid,7)" in plans("record_versions", objectid=7)
    assert "GreaterThanOrEqual(gdb_to_date,9999-12-31" in plans("current_rows")


def test_history_audit_shuffles_each_version_once(spark, tmp_path):
    points = [point(f"P{n}", 1, f"N{n}", "4870") for n in range(1000)]
    audit_df = QUERIES["history_integrity"](
        spark, write_tables(tmp_path, bases_history=points)
    )
    assert 1000 <= measure_job(spark, audit_df.collect).shuffled < 1010


@pytest.mark.parametrize("name", ["merge_exact", "merge_aliases"])
def test_single_group_repair_avoids_full_table_shuffle(spark, tmp_path, name):
    points = [
        point(f"P{n}", 1, "Sede 1" if n < 2 else f"N{n}", "4870") for n in range(3000)
    ]
    folder = write_tables(
        tmp_path,
        bases_history=points,
        occupations_history=make_occupations(*[p["globalid"] for p in points]),
        photos_pano=[{"parentglobalid": f"O{n}"} for n in range(3000)],
    )
    assert (
        0
        < measure_job(spark, lambda: QUERIES[name](spark, folder).collect()).shuffled
        < 150
    )
