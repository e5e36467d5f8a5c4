"""End-to-end CLI tests covering dry runs, commits and undo."""

from collections import Counter

import pytest

from onemark import cli
from tests.tables import day, point, make_occupations, values


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line):
        exit_code = cli.main(command_line.split())
        return exit_code, "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def tables(register):
    return register(
        [point("A"), point("B", 2), point("C", 3, "lone")], make_occupations(*"ABC")
    )


def test_dry_run_commit_query_and_undo(spark, run, tables, tmp_path):
    output_dir = tables.snapshot.root
    io_args = f"--input {tables.source.root} --output {output_dir}"
    assert "Nothing was published" in run(f"merge-all {io_args}")[1]
    assert "Published snapshot 1" in run(f"merge-all {io_args} --commit")[1]

    query_args = f"--set project=% --set point=% --save {tmp_path}/found"
    assert run(f"query find_points --input {output_dir} {query_args}")[0] == 0
    assert values(spark.read.parquet(f"{tmp_path}/found"), "globalid") == Counter("AC")

    assert "Published snapshot 2" in run(f"undo {io_args}")[1]
    assert values(tables.reopen().points) == values(tables.points)


def test_repair_can_preserve_history(run, tables):
    io_args = f"--input {tables.source.root} --output {tables.snapshot.root}"
    assert run(f"merge-all {io_args} --commit --keep-history 2024-01-09")[0] == 0
    assert ("B", day(9)) in values(
        tables.reopen().point_history, "globalid", "gdb_to_date"
    )
    assert "Published snapshot 2" in run(f"ingest {io_args}")[1]


def test_failed_validation_exits_with_error(run, tables):
    io_args = f"--input {tables.source.root} --output {tables.snapshot.root}"
    exit_code, output = run(
        f"merge-exact {io_args} --project 1332 --point lone --commit"
    )
    assert exit_code == 1 and "too_few_rows" in output


@pytest.mark.parametrize(
    "argument, message", [("day=1", "no argument day"), ("moment=x", "'x'")]
)
def test_reports_invalid_query_arguments(run, tables, argument, message):
    exit_code, output = run(
        f"query points_as_of --input {tables.source.root} --set {argument}"
    )
    assert exit_code == 1 and message in output


def test_reports_missing_input(run, tmp_path):
    exit_code, output = run(f"query duplicate_groups --input {tmp_path}")
    assert exit_code == 1 and "bases_history.parquet" in output


def test_help_lists_queries_with_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "review_sample(size, seed)" in capsys.readouterr().out


def test_delivery_is_idempotent_and_changes_are_exported(run, tables, tmp_path):
    input_dir = tables.source.root
    output_dir = tables.snapshot.root
    delivery_args = f"--input {input_dir} --output {output_dir} --edits {input_dir}/point_edits.parquet"
    assert (
        "Published snapshot 2"
        in run(f"take-delivery {delivery_args} --at 2024-01-09")[1]
    )
    assert (
        "Nothing was published"
        in run(f"take-delivery {delivery_args} --at 2024-01-09")[1]
    )
    assert run(f"take-delivery {delivery_args} --at 2024-01-08")[0] == 1
    io_args = f"--input {output_dir} --output {tmp_path}/export"
    exit_code, output = run(f"export-changes {io_args} --since 2024-01-05")
    assert exit_code == 0 and "delete" in output and "Published snapshot 1" in output
