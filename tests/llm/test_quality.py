import random

import pyarrow.parquet as pq

from onemark.llm import queries
from onemark.llm.quality import QualityRules, apply_quality_rules
from tests.llm.brute_force import base_quality_metrics, evaluate_quality
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
    words,
)


def run_quality_checks(spark, texts, rules=QualityRules()):
    return sorted(apply_quality_rules(table(spark, enumerate(texts)), rules).collect())


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    alphabet = [*"abé😀  \n\t\r\xa0\x1c#\0", "abcdefghi"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(40)] + [prose(0, 200_000)]
    for row, text in zip(run_quality_checks(spark, texts), texts):
        assert base_quality_metrics(text).items() <= row.asDict().items()


def test_filter_results_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        *words(1, 60),
        *"||>....",
        "#$%",
        "!!",
        "Read more",
        "Terms of Use",
        "we use cookies",
    ]

    def make_line():
        return " ".join(rng.choices(fragments, k=rng.choice([0, 1, 6, 12, 40])))

    texts = [
        "\n".join(make_line() for _ in range(rng.randrange(6))) for _ in range(500)
    ]
    rows = run_quality_checks(spark, texts)
    assert 100 < sum(row.kept for row in rows) < 400
    assert all(
        evaluate_quality(row.text).items() <= row.asDict().items() for row in rows
    )


def test_line_rules_remove_only_matching_lines(spark):
    first = prose(1, 40)
    second = prose(2, 40) + " someone@example.com"
    lines = [
        "Home | News | Sport | Contact us.",
        first,
        "",
        "Read more...",
        "We use cookies to count visits.",
        "a heading without an end",
        "win$$$ big### now!!!",
        second,
        "Yes!",
    ]
    [row] = run_quality_checks(spark, ["\n".join(lines)])
    assert row.clean_text == "\n".join([first, "", second, "Yes!"])
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.kept


def test_preserves_long_paragraph_containing_boilerplate_phrase(spark):
    text = f"{prose(1, 30)} Their privacy policy was the subject of the trial."
    assert run_quality_checks(spark, [text])[0].clean_text == text


def test_rejects_document_when_removed_text_exceeds_threshold(spark):
    sentence = " ".join(words(1, 10))[:-1] + "."
    at_limit, over_limit = (
        f"{sentence}\n{' '.join(words(2, 10))}{extra}" for extra in ("", "x")
    )
    rows = run_quality_checks(spark, [at_limit, over_limit])
    assert [(row.lost_chars, row.base_failed, row.kept) for row in rows] == [
        (70, False, True),
        (71, False, False),
    ]
    assert run_quality_checks(spark, [over_limit], QualityRules(max_lost_percent=60))[
        0
    ].kept


def test_base_rules_at_threshold_boundaries(spark):
    repeated_words = words(1, 5) * 2
    texts = [prose(0, 9), prose(0, 10)] + [
        " ".join([*repeated_words, prose(2, n)]) for n in (39, 40)
    ]
    assert [row.kept for row in run_quality_checks(spark, texts)] == [
        False,
        True,
        False,
        True,
    ]


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        (None, prose(1, 20)),
        (1, None),
        (2, ""),
        (3, prose(2, 20)),
        (3, prose(2, 20)),
    ]
    result = apply_quality_rules(
        with_colliding_columns(table(spark, rows), "kept", "n_words")
    ).collect()
    assert [(row.n_words, row.kept) for row in result] == [
        (20, True),
        (0, False),
        (0, False),
        (20, True),
        (20, True),
    ]
    assert result[1].clean_text == "" and colliding_columns_preserved(result)
    assert run_quality_checks(spark, []) == []


def test_sample_corpus_matches_brute_force_and_quality_labels(
    spark, corpus, sample_texts
):
    rows = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus).collect()
    }
    for doc_id, text in sample_texts.items():
        expected = evaluate_quality(text)
        del expected["clean_text"]
        assert expected.items() <= rows[doc_id].asDict().items()
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    for quality, min_recall in [(0, 0.95), (1, 0.95)]:
        predictions = [
            rows[label["doc_id"]].kept
            for label in labels
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)
