import hashlib
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onemark.llm import queries, suffix_runs
from onemark.llm.suffix_dedup import remove_repeats
from onemark.llm.suffix_runs import common_prefix, decode_run, encode_run, merge_runs
from tests.llm.brute_force import repeated_spans, without_spans
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
)

RUNS = st.lists(
    st.lists(st.text("ab\0", min_size=1).map(str.encode), min_size=1), max_size=9
)


def make_sorted_run(suffixes):
    sorted_suffixes = sorted(suffixes)
    lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    return [
        (lcp, suffix, suffix[::-1], bytes(16))
        for lcp, suffix in zip(lcps, sorted_suffixes)
    ]


def assert_exact(rows, window, keep_first=False):
    for row, spans in zip(
        rows, repeated_spans([row.text for row in rows], window, keep_first)
    ):
        assert list(map(tuple, row.removed_spans)) == spans
        assert row.kept_bytes == without_spans(row.text, spans)
        assert (row.n_spans, row.n_bytes - row.n_removed) == (
            len(spans),
            len(row.kept_bytes),
        )


@settings(max_examples=200)
@given(RUNS)
def test_merges_front_coded_runs_into_sorted_run_with_lcps(runs):
    merged = merge_runs(decode_run(encode_run(make_sorted_run(run))) for run in runs)
    assert list(merged) == make_sorted_run([suffix for run in runs for suffix in run])


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        make_sorted_run(b"x" * 1000 + b"%04d" % n for n in range(start, 400, 8))
        for start in range(8)
    ]
    compared_lengths = []

    def common_prefix_spy(a, b, known_lcp):
        compared_lengths.append(common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + compared_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged = list(merge_runs(map(iter, runs)))
    input_lcp_total = sum(entry[0] for run in runs for entry in run)
    assert sum(compared_lengths) == sum(entry[0] for entry in merged) - input_lcp_total


@pytest.mark.parametrize(
    "window, limits",
    [
        (1, {}),
        (9, {}),
        (40, {"run_entries": 50, "max_fan_out": 4}),
        (200, {"run_entries": 20}),
    ],
)
@pytest.mark.parametrize("keep_first", [False, True], ids=["all go", "the first stays"])
def test_matches_brute_force_on_random_shared_substrings(
    spark, window, limits, keep_first
):
    rng = random.Random(window)
    source = "".join(rng.choices("abcdé ", k=12 * window))

    def random_fragment():
        start = rng.randrange(len(source))
        shared = source[start : start + rng.randint(window // 2, 3 * window // 2)]
        fillers = ["", "x", "y" * window, "xy" * (window // 3), prose(start, 2)]
        return shared + rng.choice(fillers)

    texts = [
        "".join(random_fragment() for _ in range(rng.randrange(5))) for _ in range(60)
    ]
    docs_df = table(spark, zip(rng.sample(range(-500, 500), 60), texts))
    rows = remove_repeats(docs_df, window, **limits, keep_first=keep_first).collect()
    assert_exact(sorted(rows), window, keep_first)


def test_supports_string_ids(spark):
    rows = [("urn:a", prose(1, 40)), ("urn:b", prose(1, 60)), ("urn:c", prose(2, 40))]
    assert_exact(
        remove_repeats(table(spark, rows, "doc_id string, text string")).collect(), 200
    )


def test_minimum_repeat_length_equals_window_size(spark):
    texts = []
    for length in range(195, 206):
        shared = prose(length, 40).replace("é", "e")[:length]
        texts += [f"{prose(length + 1000 * n, 30)}{n}{shared}{n}" for n in (1, 2)]
    rows = sorted(remove_repeats(table(spark, enumerate(texts))).collect())
    assert [row.n_removed for row in rows[::2]] == [0] * 5 + list(range(200, 206))


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = prose(1, 35)
    docs_df = table(
        spark, enumerate([full_text, full_text[:150], full_text[150:]])
    ).coalesce(1)
    assert [row.n_removed for row in remove_repeats(docs_df).collect()] == [0, 0, 0]


def test_removes_passage_shared_by_all_documents_in_varying_contexts(spark):
    texts = [
        f"{prose(n, n % 30)} {prose(-999, 30)} {prose(n + 500, n % 7)}"
        for n in range(300)
    ]
    assert_exact(
        remove_repeats(table(spark, enumerate(texts)), run_entries=100).collect(), 200
    )


def test_kept_text_drops_multibyte_characters_split_by_span(spark):
    shared = "0123456789"
    [row, _] = remove_repeats(
        table(spark, [(1, f"a{shared}éb"), (2, f"{shared}è")]), 8
    ).collect()
    assert (row.kept_bytes, row.kept_text) == (b"a\xa9b", "ab")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    duplicate_text = prose(1, 40)
    long_text = prose(2, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, "short"),
        (4, "short"),
    ]
    rows += [
        (None, prose(3, 40)),
        (None, long_text[70_000:70_300]),
        (5, long_text),
        (5, "a" * 5000),
    ]
    result = remove_repeats(
        with_colliding_columns(table(spark, rows), "n_bytes")
    ).collect()
    assert len(result) == len(rows) and colliding_columns_preserved(result)
    assert_exact(result, 200)
    assert remove_repeats(table(spark, [])).collect() == []


def test_matches_brute_force_at_smallest_scale_factor(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id")
    texts = docs["text"].to_pylist()
    rows = sorted(queries.repeated_substrings(spark, str(data_dir)).collect())
    expected = map(without_spans, texts, repeated_spans(texts, 200))
    assert [row.kept_sha256 for row in rows] == [
        hashlib.sha256(data).hexdigest() for data in expected
    ]
