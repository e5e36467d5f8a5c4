"""Tests for how much commits and lookups read and rewrite, which drives their cost at scale."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from onemark import (
    Register,
    RepairError,
    merge_aliases,
    merge_by_alias_rules,
    merge_exact,
)
from onemark.audit import queries
from onemark.history.superseding import with_origins
from onemark.plans.changes import changes_from_plan
from onemark.repair.commit import commit_changes
from onemark.repair.merge import plan_all
from onemark.repair.resumable import merge_in_batches
from onemark.repair.undo import undo_last_repair
from onemark.sources.compaction import compact_register
from tests.tables import day, point, rule, make_occupations, values
from tests.work import measure_job

HISTORY_TABLES = ("bases_history", "occupations_history")
PAIRS, VISITS = 2000, 3


@pytest.fixture
def pairs(register, configure):
    """Write duplicate point pairs and their occupations to many files in random order."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    points = [
        point(f"{rng.getrandbits(64):x}", created, name.format(n), f"{n % 4:04d}")
        for n in range(PAIRS)
        for created, name in [(1, "N{}"), (2, " n{}")]
    ]
    parents = [p["globalid"] for p in points] * VISITS
    return register(
        [*rng.sample(points, len(points)), points[0] | {"gdb_to_date": day(1)}],
        make_occupations(*rng.sample(parents, len(parents))),
        alias_rules=[rule(f"{n % 4:04d}", f"N{n}", "new", f"N{n}") for n in range(200)],
    )


def files(register):
    return {file for name in HISTORY_TABLES for file in register.stored(name).paths}


def count_parquet_rows(spark, paths):
    return spark.read.parquet(*paths, recursiveFileLookup=True).count()


def test_commit_clusters_occupations_by_parent_to_limit_later_rewrites(spark, pairs):
    first = merge_exact(pairs, "0001", "N1", commit=True).register
    occupations = first.stored("occupations_history").read(F.col("_metadata.file_path"))
    bounds = occupations.groupBy("file_path").agg(
        F.min("parentglobalid"), F.max("parentglobalid")
    )
    ranges = sorted(row[1:] for row in bounds.collect())
    assert len(ranges) == 8 and all(a[1] <= b[0] for a, b in pairwise(ranges))

    second = merge_exact(first, "0002", "N2", commit=True).register
    rewritten = files(first) - files(second)
    assert len(rewritten) <= 3 and not any("closed" in file for file in rewritten)


def test_batched_merge_rewrites_each_file_at_most_once(spark, pairs):
    rules = pairs.table("alias_rules")
    states = [merge_in_batches(pairs, rules, 4, max_commits=0)]
    assert values(states[0].occupation_history) == values(pairs.occupation_history)
    for _ in range(4):
        job = measure_job(
            spark, lambda: merge_in_batches(states[-1], rules, 4, max_commits=1)
        )
        states.append(job.result)
        assert job.read < 2 * PAIRS

    rewritten = [files(before) - files(after) for before, after in pairwise(states)]
    assert all(paths <= files(states[0]) for paths in rewritten)
    assert [count_parquet_rows(spark, paths) for paths in rewritten] == [
        50 * (2 + VISITS)
    ] * 4
    unbatched = merge_by_alias_rules(pairs, rules)
    assert values(states[-1].points) == values(unbatched.points)
    assert values(states[-1].occupations) == values(unbatched.occupations)


def test_commit_on_partitioned_tables_rewrites_only_affected_files(
    spark, pairs, tmp_path
):
    # Numeric partition values must stay strings, and the brace must not be parsed as a glob.
    lot = F.expr("left(parentglobalid, 1) || '}'")
    tables = pairs.point_history, pairs.occupation_history.withColumn("lot", lot)
    for name, df, column in zip(HISTORY_TABLES, tables, ["projeto", "lot"]):
        df.write.partitionBy(column).parquet(f"{tmp_path}/in put/{name}.parquet")
    before = Register.open(spark, f"{tmp_path}/in put", f"{tmp_path}/out")
    dry_run = merge_exact(before, "0003", "N7")
    after = merge_exact(before, "0003", "N7", commit=True).register.reopen()

    rewritten = sorted(files(before) - files(after))
    assert len(rewritten) == 2 and "projeto=0003" in rewritten[0]
    for view in (after, Register.open(spark, f"{tmp_path}/out")):
        assert values(view.points) == values(dry_run.points)
        assert values(view.occupations) == values(dry_run.occupations)
    assert (
        measure_job(spark, after.points.where("projeto = '0001'").collect).read
        <= PAIRS // 2
    )
    assert values(undo_last_repair(after).point_history) == values(before.point_history)


def test_commit_validates_row_counts_without_rescanning_tables(spark, pairs):
    tables = compact_register(pairs)
    changes = changes_from_plan(merge_exact(tables, "0001", "N1").plan)
    job = measure_job(spark, lambda: commit_changes(tables, tables.draft(), changes))
    # Each table is scanned once, then an eighth of it is read to be range-partitioned and rewritten.
    assert job.read < 1.4 * 2 * PAIRS * (1 + VISITS)


def test_commit_shuffles_rows_of_affected_files_only_once(spark, pairs, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dry_run = merge_exact(pairs, "0001", "N1")
    changes = changes_from_plan(dry_run.plan)
    job = measure_job(
        spark, lambda: commit_changes(pairs, pairs.draft(), changes, day(9))
    )
    assert job.shuffled < 1.1 * 2 * PAIRS * (1 + VISITS)
    key_columns = ["objectid", "parentglobalid"]
    assert values(job.result.occupations, *key_columns) == values(
        dry_run.occupations, *key_columns
    )

    lineage = with_origins(job.result, "occupations_history", job.result.occupations)
    job = measure_job(spark, lambda: values(lineage, "is_new"))
    assert job.result == {True: VISITS, False: (2 * PAIRS - 1) * VISITS}
    assert job.shuffled <= 2 * VISITS


def test_observed_counts_detect_incorrect_reparenting_and_deletes(register):
    points = [point("A"), point("B", 2), point("C", 1, "P2"), point("D", 2, "P2")]
    tables = register(points, make_occupations(*"ABBCD"))
    changes = changes_from_plan(plan_all(tables).settled())
    swapped = changes.moves.replace(["A", "C"], ["C", "A"], "new_parent")
    faults = {
        "expected occupations": {"moves": swapped},
        "changed their number by 3": {"moves": changes.moves.union(changes.moves)},
        "2 points were to be deleted, but 1": {
            "edits": changes.edits.where("globalid <> 'D'")
        },
    }
    for message, fault in faults.items():
        with pytest.raises(RepairError, match=message):
            commit_changes(tables, tables.draft(), replace(changes, **fault))
    assert tables.reopen().snapshot.number == 0


def test_lookup_pushes_down_filters_on_stored_key(
    spark, pairs, register, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    late = register(
        [point("late", 3, "n7 ", "0003", row_id=9999, objectid=9999)]
    ).point_history
    tables = pairs.add_rows({"bases_history": late})
    assert (
        queries.count_points(spark, tables.snapshot.root, "0003", "N7").first()[0] == 3
    )

    tables = compact_register(tables)
    count_df = queries.count_points(spark, tables.snapshot.root, "0003", "N7")
    count_df.explain()
    [pushed] = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        "EqualTo(_folded_projeto,0003)" in pushed
        and "EqualTo(_folded_nome_ponto,N7)" in pushed
    )
    job = measure_job(spark, count_df.first)
    assert job.result[0] == 3 and job.read < 0.3 * 2 * PAIRS
    assert tables.points.columns == pairs.points.columns
    assert (
        queries.count_points(spark, tables.snapshot.root, "0003", "n7").first()[0] == 0
    )

    report = merge_aliases(tables, "0002 , 0003", ["n6", "N11", None], "x", "y").report
    assert values(report, "status", "members") == Counter([("ok", 4)])
    assert values(merge_aliases(tables, [], "N6", "x", "y").report, "status") == {
        "no_match": 1
    }
