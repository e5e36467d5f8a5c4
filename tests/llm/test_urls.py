import random

from onemark.llm.queries import URL_RULES
from onemark.llm.urls import classify_urls
from tests.llm.brute_force import match_url_rule
from tests.llm.tables import colliding_columns_preserved, table, with_colliding_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def run_url_rules(spark, urls, rules, **options):
    pages_df = with_colliding_columns(
        table(spark, enumerate(urls), PAGES_SCHEMA), "host", "rule"
    )
    rows = sorted(
        classify_urls(pages_df, table(spark, rules, RULES_SCHEMA), **options).collect()
    )
    assert colliding_columns_preserved(rows)
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # All URLs are synthetic test data.
    expected = {
        "https://M.Example.ORG/es/1?a#b": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/x://y": ("É.com", "/de/x://y", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://org/" + "a" * 100_000: ("org", "/" + "a" * 100_000, "org/", "allow"),
    }
    assert (
        run_url_rules(spark, list(expected) * 2, URL_RULES)
        == list(expected.values()) * 2
    )


def test_matches_brute_force_with_nested_rules_and_host_skew(spark):
    rng = random.Random(1)

    def random_host(max_labels):
        labels = ["a", "b", "ab", "a-b", "é"]
        return ".".join(rng.choices(labels, k=rng.randint(1, max_labels)))

    def random_path():
        chars = rng.choices(["a", "b", "/", ".", "😀"], k=rng.randrange(4))
        return rng.choice(["", *["/" + "".join(chars)] * 5])

    rules = [
        (random_host(3), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    url_parts = [
        (random_host(4) if n % 3 else "b.a", random_path()) for n in range(3000)
    ]
    assert run_url_rules(
        spark, [f"http://{host}{path}" for host, path in url_parts], rules
    ) == [(*parts, *match_url_rule(*parts, rules)) for parts in url_parts]


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "/#", "block"),
    ]
    assert run_url_rules(
        spark, ["x://a/", "x://c.b", None], [*rules, ("B", None, "block")]
    ) == [
        ("a", "/", None, "allow"),
        ("c.b", "", "b", "block"),
        ("", "", None, "allow"),
    ]
    assert run_url_rules(spark, ["x://a/"], [], default="block") == [
        ("a", "/", None, "block")
    ]
    assert run_url_rules(spark, [], URL_RULES) == []
