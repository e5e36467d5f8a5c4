"""Check site similarity and clusters against brute force, and the matcher on held-out reviews."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from onemark import Register, merge_by_alias_rules
from onemark.matching import learned
from onemark.matching.evidence import FEATURES
from onemark.matching.queries import HELD_OUT_FROM
from onemark.matching.sites import candidate_pairs, similar_sites
from onemark.operators.pairs import TILE_ROWS, pairs_across_groups
from onemark.rules.drafting import DRAFT_RULES, draft_alias_rules
from tests import brute_force
from tests.brute_force import age, current, group_rows, key, merge_as_aliases
from tests.tables import make_df, point, read_rows, make_occupations, values

every_dataset = pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])


def all_similar_pairs(folder):
    def tokenize(point):
        tokens = frozenset(re.findall(r"[^\W_]+", (point["local_ponto"] or "").upper()))
        return tokens if len(tokens) >= 5 else None

    sites = group_rows(sorted(current(folder), key=lambda p: p["row_id"]), tokenize)
    return Counter(
        (
            left[0]["row_id"],
            right[0]["row_id"],
            len(a & b) / len(a | b),
            len(left),
            len(right),
        )
        for (a, left), (b, right) in combinations(sites.items(), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )


def make_near_duplicate_sites(sizes):
    """Generate groups of points whose descriptions are near the Jaccard similarity threshold."""
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(3 * max(sizes))]
    points = []
    for size in sizes:
        original = rng.sample(vocabulary, size)
        for _ in range(12):
            retained_words = rng.sample(original, size - rng.randint(0, size // 7 + 1))
            added_words = rng.sample(vocabulary, rng.randint(0, 1))
            points.append(
                point(None, local_ponto=" ".join(retained_words + added_words))
            )
    return points


@every_dataset
@pytest.mark.parametrize("query", ["approx_similar_sites"])
def test_similar_sites_match_brute_force(rows, datasets, dataset):
    assert Counter(map(tuple, rows)) == all_similar_pairs(datasets[dataset])


def test_finds_all_similar_pairs_at_any_description_length(register):
    sizes = [*range(4, 19)] * 3 + [*range(19, 60), *range(95, 125, 2), 150, 250, 400]
    tables = register(make_near_duplicate_sites(sizes))
    assert values(similar_sites(tables.points)) == all_similar_pairs(tables.source.root)


def test_finds_pairs_at_exact_threshold_at_any_description_length(register):
    texts = [
        [f"s{n}w{k}" for k in range(size * n)] for n in range(2, 81) for size in (4, 5)
    ]
    tables = register([point(None, local_ponto=" ".join(words)) for words in texts])
    assert values(similar_sites(tables.points), "similarity") == {0.8: 79}


@pytest.mark.parametrize("common, own", [(11, 2), (30, 5), (120, 20)])
def test_candidate_pairs_are_pruned_for_descriptions_sharing_a_template(
    spark, common, own
):
    template = [f"stock{n}" for n in range(common)]
    sites = [(n, template + [f"own{n}x{k}" for k in range(own)]) for n in range(2_000)]
    sites += [(-n, words[1:]) for n, words in sites[1:101]]
    sites_df = make_df(spark, sites, "row_id long, words array<string>")
    candidates = values(
        candidate_pairs(sites_df.selectExpr("*", "size(words) AS size"))
    )
    assert candidates.keys() >= {(-n, n) for n in range(1, 101)}
    assert len(candidates) < len(sites)


@pytest.mark.parametrize("size", [70, 200])
def test_candidate_pairs_are_pruned_for_long_descriptions_without_rare_words(
    spark, size
):
    rng = random.Random(size)
    vocabulary = [str(n) for n in range(2 * size)]
    sites = [(n, rng.sample(vocabulary, size)) for n in range(1, 301)]
    sites += [(-n, words[size // 5 :]) for n, words in sites[:50]]
    sites_df = make_df(spark, sites, "row_id long, words array<string>")
    candidates = values(
        candidate_pairs(sites_df.selectExpr("*", "size(words) AS size"))
    )
    assert candidates.keys() >= {(-n, n) for n in range(1, 51)}
    assert len(candidates) < len(sites)


@every_dataset
@pytest.mark.parametrize("query", ["identity_clusters"])
def test_identity_clusters_match_brute_force(rows, datasets, dataset):
    assert Counter(map(tuple, rows)) == Counter(
        (
            p["row_id"],
            cluster[0]["row_id"],
            cluster[0]["globalid"],
            len(cluster),
            key_count,
        )
        for cluster in brute_force.identity_clusters(current(datasets[dataset]))
        for key_count in [len(group_rows(cluster, key))]
        for p in cluster
    )


@every_dataset
@pytest.mark.parametrize("query", ["merge_identity_clusters"])
def test_identity_clusters_are_repaired_like_alias_rules(rows, datasets, dataset):
    points = current(datasets[dataset])
    occupations = current(datasets[dataset], "occupations_history")
    expected = Counter()
    for cluster in brute_force.identity_clusters(points):
        if len(cluster) > 1:
            status, survivor, *totals = merge_as_aliases(cluster, points, occupations)
            ids = survivor["objectid"], survivor["globalid"]
            expected[survivor["row_id"], status, len(cluster), *ids, *totals] += 1
    assert Counter(map(tuple, rows)) == expected


@every_dataset
@pytest.mark.parametrize("query", ["merge_suggested_aliases"])
def test_draft_rules_match_exactly_their_spelling_variants(rows, datasets, dataset):
    def loose_key(project, name):
        return project, "".join(filter(str.isalnum, unicodedata.normalize("NFD", name)))

    groups = group_rows(
        filter(key, current(datasets[dataset])), lambda p: loose_key(*key(p))
    )
    assert {
        loose_key(r.canonical_project.upper(), r.canonical_point): (
            r.members,
            r.survivor_objectid,
        )
        for r in rows
    } == {
        group_key: (len(group), min(group, key=age)["objectid"])
        for group_key, group in groups.items()
        if group_key[1] and len(group_rows(group, key)) > 1
    }


def test_committing_draft_rules_preserves_stored_project_spelling(register):
    names = [("MR-1", "OBRA 58"), ("MR 1", "Obra 58"), ("MR 1", " Obra 58")]
    tables = register(
        [point(i, 1, *n) for i, n in zip("ABC", names)], make_occupations(*"BCC")
    )
    drafted = draft_alias_rules(tables)
    repair = merge_by_alias_rules(drafted, drafted.table(DRAFT_RULES), commit=True)
    assert values(repair.report, "status", "rows_deleted", "children_moved") == {
        ("ok", 2, 3): 1
    }
    [survivor] = values(repair.points, "globalid", "projeto", "nome_ponto").elements()
    assert survivor == ("A", "Obra 58", "MR 1")


@every_dataset
@pytest.mark.parametrize("query", ["learned_pair_matcher"])
def test_every_review_of_known_rows_is_scored(rows, datasets, dataset):
    reviews = {r["review_id"]: r for r in read_rows(datasets[dataset], "pair_reviews")}
    known_row_ids = {p["row_id"] for p in read_rows(datasets[dataset], "bases_history")}
    assert sorted(row.review_id for row in rows) == sorted(reviews)
    for row in rows:
        review = reviews[row.review_id]
        reviewed_at = review["reviewed_at"]
        assert row.held_out is (
            reviewed_at is not None and reviewed_at >= HELD_OUT_FROM
        )
        if {review["left_row_id"], review["right_row_id"]} <= known_row_ids:
            assert 0 <= row.score <= 1 and row.predicted is (row.score >= 0.5)
        else:
            assert row.score is None and row.predicted is None


@pytest.mark.parametrize("query, dataset", [("learned_pair_matcher", "sample")])
def test_matcher_accuracy_and_auc_on_held_out_reviews(rows, datasets, dataset):
    labels = {
        r["review_id"]: r["same_point"]
        for r in read_rows(datasets[dataset], "pair_reviews")
    }
    by_label = group_rows(
        [row for row in rows if row.held_out], lambda row: labels[row.review_id]
    )
    correct = [
        row.predicted == label for label, group in by_label.items() for row in group
    ]
    concordant = [
        pos.score > neg.score for pos in by_label[True] for neg in by_label[False]
    ]
    assert sum(correct) / len(correct) >= 0.85
    assert sum(concordant) / len(concordant) >= 0.85


@pytest.mark.parametrize("query, dataset", [("learned_pair_matcher", "sample")])
def test_pair_order_and_held_out_labels_do_not_affect_scores(
    spark, rows, datasets, dataset
):
    register = Register.open(spark, datasets[dataset])
    altered = register.table("pair_reviews").selectExpr(
        "review_id",
        "reviewed_at",
        "left_row_id AS right_row_id",
        "right_row_id AS left_row_id",
        f"if(reviewed_at >= '{HELD_OUT_FROM}', NOT same_point, same_point) AS same_point",
    )
    scored = learned.score_reviews(register, altered, HELD_OUT_FROM)
    scores = values(scored.table(learned.SCORED_REVIEWS), "review_id", "score")
    assert scores == Counter((row.review_id, row.score) for row in rows)
    assert scored.snapshot.state["matcher_quality"]["auc"] <= 0.15


@every_dataset
@pytest.mark.parametrize("query", ["learned_point_clusters"])
def test_learned_clusters_partition_points_without_splitting_equal_keys(
    rows, datasets, dataset
):
    points = sorted(current(datasets[dataset]), key=age)
    by_id = {row.row_id: row for row in rows}
    assert len(rows) == len(points)
    for survivor, cluster in group_rows(
        points, lambda p: by_id[p["row_id"]].survivor_row_id
    ).items():
        assert survivor == cluster[0]["row_id"]
        assert {by_id[p["row_id"]].cluster_points for p in cluster} == {len(cluster)}
    for group_key, group in group_rows(points, key).items():
        assert (
            "" in group_key
            or len({by_id[p["row_id"]].survivor_row_id for p in group}) == 1
        )


@pytest.mark.parametrize("query, dataset", [("learned_point_clusters", "sample")])
def test_learned_cluster_precision_and_recall_on_held_out_reviews(
    rows, datasets, dataset
):
    cluster_ids = {row.row_id: row.survivor_row_id for row in rows}
    confusion_matrix = Counter(
        (
            r["same_point"],
            cluster_ids[r["left_row_id"]] == cluster_ids[r["right_row_id"]],
        )
        for r in read_rows(datasets[dataset], "pair_reviews")
        if r["reviewed_at"] >= HELD_OUT_FROM
        and {r["left_row_id"], r["right_row_id"]} <= cluster_ids.keys()
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[False, True]) >= 0.85
    assert true_positives / (true_positives + confusion_matrix[True, False]) >= 0.7


def test_each_cross_group_pair_in_a_block_is_emitted_once(spark):
    groups = ["hot"] * (2 * TILE_ROWS + 1) + ["a", "a", "z"]
    rows = [(0, group, n) for n, group in enumerate(groups)] + [
        (1, "a", -1),
        (1, "a", -2),
    ]
    pairs = pairs_across_groups(
        make_df(spark, rows, "block int, group string, item int")
    ).collect()
    assert sorted(map(sorted, pairs)) == [
        [a, b] for a, b in combinations(range(len(groups)), 2) if groups[a] != groups[b]
    ]


class SameCrewMatcher:
    """Stub matcher that scores two points as a match if the same crew registered them."""

    def score(self, pairs):
        return pairs.withColumn(
            "score", pairs.evidence[list(FEATURES).index("same_crew")]
        )


def test_matches_points_that_were_not_registered_consecutively(register):
    records = [
        ("MR 7", "y"),
        ("MR 7", "b"),
        ("MS 7", "x"),
        ("MR 7", "a"),
        ("MT 7", "z"),
    ]
    records += [("MT 7", "c"), ("MU 7", "w"), ("MT 7", "b")]
    points = [
        point(None, n, name, cadastrador=crew)
        for n, (name, crew) in enumerate(records, 1)
    ]
    clusters = learned.learned_clusters(register(points).points, SameCrewMatcher())
    assert values(clusters, "survivor_row_id") == {1: 6, 3: 1, 7: 1}


def test_spellings_that_share_many_blocks_are_scored_once(spark, register):
    names = [
        name.format(n) for n in range(200) for name in ("ESTACAO {}", "Estacao-{}")
    ]
    points = [point(None, 1, name, cadastrador="a") for name in names * 2]
    pair_counts = []

    class CountingMatcher(SameCrewMatcher):
        def score(self, pairs):
            pair_counts.append(pairs.count())
            return super().score(pairs)

    clusters = learned.learned_clusters(register(points).points, CountingMatcher())
    assert values(clusters, "cluster_points") == {4: 800}
    assert sum(pair_counts) <= 200 * 2 * 2


def test_finds_match_between_any_two_points_in_a_large_block(register):
    records = [
        (name, f"{name} {n}") for name in ("MR 7", "MS 7", "MT 7") for n in range(30)
    ]
    records[5], records[35] = ("MR 7", "shared"), ("MS 7", "shared")
    records.append(("MU 7", "MT 7 19"))
    points = [point(None, 1, name, cadastrador=crew) for name, crew in records]
    clusters = learned.learned_clusters(register(points).points, SameCrewMatcher())
    assert values(clusters, "survivor_row_id") == {1: 60, 61: 31}
