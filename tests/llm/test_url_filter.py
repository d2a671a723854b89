"""Tests for sort-based URL rule matching, using a brute-force check of every rule and URL as the reference."""

import random

import pytest

from tapehouse.llm import queries, statements
from tapehouse.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.builders import make_df, rows
from tests.compare import assert_same_rows, run_sql


def make_pages_df(spark, urls):
    return make_df(spark, "page_id long, url string", list(enumerate(urls)))


def test_nested_rules_and_skewed_host_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_path() -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "b", "é", ""], k=rng.randint(0, 3))
        labels.append(rng.choice(["test", "invalid"]))
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(150)
    ]
    host_paths = [generate_host_path() for _ in range(1200)] + [
        ("a.b.test", generate_host_path()[1]) for _ in range(800)
    ]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in host_rules
            if path.startswith(p)
        ]
        expected.append((page_id, *max(matches, default=(0, 0, "block", None))[2:]))
    pages_df = make_pages_df(
        spark, [f"https://{host}{path}?q=/x" for host, path in host_paths]
    )
    assert (
        rows(
            apply_url_rules(pages_df, make_df(spark, RULE_SCHEMA, rules), "block"),
            "page_id",
            "verdict",
            "rule",
        )
        == expected
    )


def test_parses_host_and_path_from_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/X#/en": (
            "www.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://É.example.org/ES/": ("É.example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=http://example.com/de/": (
            "example.org",
            "",
            None,
            "allow",
        ),
        "://example.org/en/1\n2": (
            "example.org",
            "/en/1\n2",
            "example.org/en/1",
            "block",
        ),
        "http://me@example.com.:80/de/": ("me@example.com.:80", "/de/", None, "allow"),
        "http://com/de/"
        + "x" * 300_000: ("com", "/de/" + "x" * 300_000, "com/de/", "block"),
    }
    pages_df = make_pages_df(spark, cases)
    rules_df = make_df(spark, RULE_SCHEMA, queries.URL_RULES)
    assert [row[2:] for row in rows(apply_url_rules(pages_df, rules_df))] == list(
        cases.values()
    )
    bare_host_df = apply_url_rules(pages_df, rules_df, bare_hosts=True).filter(
        "page_id = 7"
    )
    assert rows(bare_host_df, "host", "verdict") == [("example.com", "block")]


def test_handles_edge_case_rules_duplicates_column_name_collisions_and_empty_input(
    spark,
):
    pages_df = make_df(
        spark, "key string, url string, verdict int", [(None, "http://a.test/", 1)] * 2
    )
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [("block", "A.Test", None), (None, "a.test", "/"), ("allow", None, "/long")],
    )
    assert (
        rows(apply_url_rules(pages_df, rules_df))
        == [(None, "http://a.test/", "block", "a.test", "/", "a.test")] * 2
    )
    assert (
        rows(apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 2
    )
    assert rows(apply_url_rules(pages_df.limit(0), rules_df)) == []
    with pytest.raises(ValueError):
        apply_url_rules(pages_df, rules_df, "maybe")


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir),
        run_sql(sample_dir, statements.URL_VERDICTS),
    )
