from __future__ import annotations

import random
from itertools import product
from urllib.parse import urljoin, urlsplit

import pytest

from panelwright.llm import queries
from panelwright.llm.url_filter import drop_blocked, apply_url_rules
from panelwright.sources.literals import literal_table
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import sort_rows, add_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "s://WWW.Example.com/en/a?x#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "x://net/fr/y://com/": ("net", "/fr/y://com/", "net/fr/", "block"),
    "http://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return literal_table(spark, [(url,) for url in urls], "url string")


@pytest.fixture
def rules(spark):
    return literal_table(spark, queries.URL_RULES, RULE_SCHEMA)


def test_known_cases_with_duplicate_rows(spark, rules, either_route):
    verdicts_df = apply_url_rules(pages(spark, [*CASES] * 30), rules)
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        [(u, *rest) for u, rest in CASES.items()] * 30
    )


def test_matches_linear_scan_with_hash_prefix_collisions_and_ties(spark, either_route):
    rng = random.Random(5)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "ba", "c"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x/", repeat=n)),
    ]
    rule_rows = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(150)
    ]

    def scan_rules(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rule_rows
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("allow", None))
        return f"s://{host}{path}", host, path, rule, verdict

    expected = [scan_rules(host, path) for host in hosts for path in paths]
    pages_df = pages(spark, [row[0] for row in expected])
    rules_df = literal_table(spark, rule_rows, RULE_SCHEMA)
    assert sort_rows(
        apply_url_rules(pages_df, rules_df, prefix_bytes=1).collect()
    ) == sort_rows(expected)
    allowed = [row[:1] for row in expected if row[-1] == "allow"]
    assert sort_rows(drop_blocked(pages_df, rules_df).collect()) == sort_rows(allowed)


def test_null_rule_fields_and_empty_rule_table(spark):
    rules_with_nulls = [(None, "/", "block"), ("a", "/", None), ("B", None, "allow")]
    pages_df = pages(spark, ["s://a/", "s://b"])
    for rule_rows, expected in (
        (rules_with_nulls, ["block", "allow"]),
        ([], ["block", "block"]),
    ):
        verdicts_df = apply_url_rules(
            pages_df, literal_table(spark, rule_rows, RULE_SCHEMA), default="block"
        )
        assert [row.verdict for row in verdicts_df.orderBy("url").collect()] == expected


def test_canonicalization_blocks_equivalent_urls(spark, either_route):
    # These URLs and their embedded credentials are fake test data.
    blocked = [
        "http://name:word@Example.NET.:8080/caf%C3%A9/",
        "http://ex%41mple..net//café/a",
        "http://example.net/en/../%63afé/.",
        "http://example.net/en/%2e%2E/café/100%",
        "http://[::1]:80",
    ]
    allowed = [
        "http://example.net@example.org/café/",
        "http://example.net/café/../en/",
        "http://example.net/café%2Fa+%zz%ff",
        "example.net/café/",
        None,
    ]
    rule_rows = [("example.net.", "caf%c3%a9/", "block"), ("[::1]", None, "block")]
    rules_df = literal_table(spark, rule_rows, RULE_SCHEMA)
    pages_df = pages(spark, blocked + allowed)
    actual = drop_blocked(pages_df, rules_df, canonical=True).collect()
    assert sort_rows(actual) == sort_rows((url,) for url in allowed)


def test_dot_segment_resolution_matches_urllib(spark, rules):
    paths = [
        "/" + "/".join(segments)
        for segments in product(["a", "é.", ".", "..", "..."], repeat=4)
    ]
    verdicts_df = apply_url_rules(
        pages(spark, [f"http://h{path}" for path in paths]), rules, canonical=True
    )
    expected = {
        f"http://h{path}": urlsplit(urljoin("http://h", path)).path for path in paths
    }
    assert dict(verdicts_df.select("url", "path").collect()) == expected


@pytest.mark.parametrize("canonical", [False, True])
def test_very_long_url(spark, rules, canonical):
    url = "http://" + "a." * 200_000 + "net/es/" + "b/" * 200_000
    assert (
        apply_url_rules(pages(spark, [url]), rules, canonical=canonical).first().rule
        == "net/es/"
    )


def test_conflicting_column_names_and_empty_table(spark, rules):
    pages_df = add_conflicting_columns(
        pages(spark, CASES), "HOST", "rule", "digest", "prefix"
    )
    verdicts_df = apply_url_rules(pages_df, rules)
    assert verdicts_df.columns[-6:] == [
        "digest",
        "prefix",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    allowed_df = drop_blocked(pages_df, rules)
    assert (allowed_df.columns, allowed_df.count(), allowed_df.first().rule) == (
        pages_df.columns,
        8,
        "rule",
    )
    assert apply_url_rules(pages_df.limit(0), rules).collect() == []


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.URL_VERDICTS_SQL)
    assert_tables_equal(queries.url_verdicts(spark, sample_dir), expected)
