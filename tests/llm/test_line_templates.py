import random
from collections import Counter

import pytest

from onemark.llm import line_templates, queries
from onemark.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.brute_force import remove_template_lines
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
    words,
)
from tests.work import measure_job


def run_template_removal(spark, texts, **options):
    rows = drop_template_lines(table(spark, enumerate(texts)), **options).collect()
    return [row.kept_text for row in sorted(rows)]


def make_text_with_byline(n):
    """Return text with a synthetic byline whose author and date vary with `n`."""
    return f"{prose(n, 12)}\nPosted by {words(n, 1)[0]} on 2024-05-{n} in General\n\n{prose(n, 3)}"


def test_replaces_variable_fields_with_wildcards(spark):
    docs = table(spark, [(n, make_text_with_byline(n)) for n in range(5)])
    assert list(map(tuple, find_recurring_templates(docs).collect())) == [
        ("Posted by <*> on <*>-<*>-<*> in General", 5, 5)
    ]


def make_bylines(count, template="Posted by {} in the {} section of our site."):
    """Return synthetic bylines that cycle through all pairs of 30 names and 30 topics."""
    names = words("names", 30)
    topics = words("topics", 30)
    return [
        template.format(names[n % 30], topics[(n + n // 30) % 30]) for n in range(count)
    ]


@pytest.mark.parametrize("count", [30, 900, 30_000])
def test_word_fields_are_wildcards_regardless_of_value_frequency(spark, count):
    texts = make_bylines(count)
    assert run_template_removal(spark, texts) == [""] * count
    assert (
        list(filter(None, run_template_removal(spark, texts, keep_first=True)))
        == texts[:1]
    )
    assert list(
        map(tuple, find_recurring_templates(table(spark, enumerate(texts))).collect())
    ) == [("Posted by <*> in the <*> section of our site.", count, count)]


def test_detects_rare_template_in_same_leaf_as_frequent_template(spark):
    templated = make_bylines(900) + make_bylines(
        5, "Posted by {} for all {} readers on this page."
    )
    unique_lines = [f"Posted by {prose(n, 8)}" for n in range(50)]
    assert (
        run_template_removal(spark, templated + unique_lines)
        == [""] * len(templated) + unique_lines
    )


def test_groups_variants_with_frequent_line_matching_their_templates(spark):
    # Synthetic data: one line repeated in five documents, plus variants with word substitutions.
    base_words = words("line", 10)
    replacements = words("edits", 10)

    def make_variant(*positions):
        return " ".join(
            replacements[n] if n in positions else base_words[n] for n in range(10)
        )

    similar = [make_variant()] * 5 + [
        make_variant(position) for position in range(2, 10)
    ]
    dissimilar = " ".join(base_words[:6] + words("other", 4))
    texts = [*similar, dissimilar]
    assert run_template_removal(spark, texts) == [""] * len(similar) + [dissimilar]
    assert list(filter(None, run_template_removal(spark, texts, keep_first=True))) == [
        similar[0],
        dissimilar,
    ]


def test_near_duplicate_lines_match_brute_force(spark):
    # Synthetic data: copies of one line with about a quarter of the words replaced.
    rng = random.Random(2)
    base_words = words("line", 14)
    replacements = words("edits", 12)
    suffixes = [
        [
            rng.choice(replacements) if rng.random() < 0.25 else word
            for word in base_words[2:]
        ]
        for _ in range(300)
    ]
    texts = [" ".join(base_words[:2] + suffix) for suffix in suffixes]
    assert run_template_removal(spark, texts) == list(
        remove_template_lines(dict(enumerate(texts))).values()
    )


def test_scales_linearly_on_large_leaf_with_small_vocabulary(spark, monkeypatch):
    rng = random.Random(3)
    vocab = words("values", 4)
    joins = []
    shuffle_sizes = []
    original_join = line_templates.skew_join
    monkeypatch.setattr(
        line_templates,
        "skew_join",
        lambda *args: joins.append(original_join(*args)) or joins[-1],
    )
    for count in (1000, 2000):
        texts = [
            " ".join(["Row", "of", *rng.choices(vocab, k=24)]) for _ in range(count)
        ]
        metrics = measure_job(spark, lambda: run_template_removal(spark, texts))
        assert metrics.result == list(
            remove_template_lines(dict(enumerate(texts))).values()
        )
        [candidate_pairs] = [df for df in joins if "leader_line" in df.columns]
        assert candidate_pairs.count() <= count
        shuffle_sizes.append(metrics.shuffled)
        joins.clear()
    assert shuffle_sizes[1] < 2.1 * shuffle_sizes[0]


def test_supports_string_ids(spark):
    docs = table(
        spark,
        [(f"urn:{n}", make_text_with_byline(n)) for n in range(5)],
        "doc_id string, text string",
    )
    rows = drop_template_lines(docs, keep_first=True).collect()
    assert sorted(row.n_dropped_lines for row in rows) == [0, 1, 1, 1, 1]


def test_template_requires_minimum_document_frequency(spark):
    texts = [make_text_with_byline(n) for n in range(5)]
    cleaned = [f"{prose(n, 12)}\n\n{prose(n, 3)}" for n in range(5)]
    assert run_template_removal(spark, texts) == cleaned
    assert (
        run_template_removal(spark, texts, keep_first=True) == texts[:1] + cleaned[1:]
    )
    in_four_documents = [*texts[:3], f"{texts[3]}\n{texts[4]}"]
    assert run_template_removal(spark, in_four_documents) == in_four_documents


def test_removes_only_template_lines_from_duplicate_rows(spark):
    rows = [
        (n, f"All rights reserved.\n{prose(n, 12)}\n{prose(n, 3)}") for n in range(5)
    ]
    rows += [rows[1], *[rows[2]] * 6, *[(None, rows[3][1])] * 2]
    result = drop_template_lines(table(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.kept_text, row.n_dropped_lines) for row in result
    ) == Counter((doc_id, text.split("\n", 1)[1], 1) for doc_id, text in rows)


def test_preserves_lines_sharing_only_a_prefix(spark):
    texts = [f"It was {prose(n, 4)}\n第{n}章{words(n, 1)[0]}é" for n in range(20)]
    assert run_template_removal(spark, texts) == texts


def test_random_lines_match_brute_force(spark):
    rng = random.Random(1)

    def make_line():
        tokens = rng.choices(["a", "b", "x1", "27", None], k=rng.randrange(6))
        separator = rng.choice([" ", " ", "  ", "\t"])
        tokens = [token or words(rng.random(), 1)[0] for token in tokens]
        return rng.choice(["", " "]) + separator.join(tokens) + rng.choice(["", "\r"])

    texts = [
        "\n".join(make_line() for _ in range(rng.randrange(8))) for _ in range(200)
    ]
    expected = remove_template_lines(dict(enumerate(texts)), 1, 3, 0.6)
    assert run_template_removal(spark, texts, tree=TemplateTree(1, 3, 0.6)) == list(
        expected.values()
    )


def test_handles_edge_cases_and_column_collisions(spark):
    long_text = "\n".join(["All rights reserved.", prose(0, 1)] * 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (None, "All rights reserved."),
        *[(3, "again")] * 3,
    ]
    docs = with_colliding_columns(table(spark, rows), "n_lines")
    result = drop_template_lines(docs, TemplateTree(min_documents=2)).collect()
    assert sorted(
        (row.n_lines, row.n_dropped_lines, row.kept_text) for row in result
    ) == [
        *[(1, 0, "")] * 2,
        *[(1, 0, "again")] * 3,
        (1, 1, ""),
        (60_000, 30_000, "\n".join([prose(0, 1)] * 30_000)),
    ]
    assert colliding_columns_preserved(result)
    assert run_template_removal(spark, []) == []


def test_sample_corpus_matches_brute_force(spark, corpus, sample_texts):
    rows = queries.template_free_texts(spark, corpus).collect()
    assert {row.doc_id: row.text for row in rows} == remove_template_lines(sample_texts)
