"""Tests for token-indexed URL rule matching against brute-force evaluation of every rule."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import pytest

from tests.llm.corpus import (
    collect_sorted,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tripledger.llm.queries import URL_RULES
from tripledger.llm.url_rules import Rule, index_rules, apply_url_rules


def pages(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).toDF("page_id", "url"), "host", "rule", "decision"
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # All URLs are synthetic test data.
    long_path = "/es/" + "x/" * 100_000
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.com/de/a://b\n": ("É.com", "/de/a://b\n", "com/de/", "block"),
        "http://x.net/y.com/de/": ("x.net", "/y.com/de/", None, "allow"),
        f"://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    expected = sort_rows((page_id, *cases[url]) for page_id, url in rows)
    assert collect_sorted(apply_url_rules(pages(spark, rows), URL_RULES)) == expected


def test_matches_brute_force_on_random_patterns(spark):
    rng = random.Random(0)

    def join_random(separator: str, parts: list[str]) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    literals = ["a", "b", "ab", "a-b"]
    patterns = ["a", "b", "ab", "a-b", "*", "a*", "*b"]
    rules = [
        Rule(
            rng.choice(["allow", "block"]),
            join_random(".", patterns),
            "/" + join_random("/", patterns),
        )
        for _ in range(80)
    ] + [Rule("block", "ab.a"), Rule("allow", "ab.a")]
    targets = [
        (join_random(".", literals), rng.choice(["", "/" + join_random("/", literals)]))
        for _ in range(900)
    ]

    expected = []
    for page_id, (host, path) in enumerate(targets):
        matches = [
            (-len(rule.pattern), rule.verdict == "allow", rule.pattern, rule.verdict)
            for rule in rules
            if fnmatchcase(f".{host}", f"*.{rule.host}")
            and fnmatchcase(path, f"{rule.path}*")
        ]
        expected.append(
            (page_id, host, path, *min(matches, default=(None, "block"))[-2:])
        )
    pages_df = pages(
        spark, [(n, f"http://{host}{path}") for n, (host, path) in enumerate(targets)]
    )
    assert collect_sorted(
        apply_url_rules(pages_df, rules, default="block")
    ) == sort_rows(expected)


def test_indexes_rules_by_rarest_complete_token():
    rules = [
        Rule("block", "example.org", "/en/1"),
        Rule("block", "ads*.org"),
        Rule("allow", "*"),
    ]
    index = index_rules(rules, {"example": 50, "org": 90, "en": 20})
    patterns_by_token = {
        token: [entry[2] for entry in entries] for token, entries in index.items()
    }
    assert patterns_by_token == {
        "en": ["example.org/en/1"],
        "org": ["ads*.org"],
        "": ["*"],
    }


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(pages(spark, []), URL_RULES).collect() == []
    result_df = apply_url_rules(pages(spark, [(1, "x://a/b")]), [])
    assert collect_sorted(result_df) == [(1, "a", "/b", None, "allow")]


@pytest.mark.parametrize(
    "rule", [("deny", "a"), ("block", "A"), ("block", ""), ("block", "a", "b")]
)
def test_rejects_malformed_rules(rule):
    with pytest.raises(ValueError):
        Rule(*rule)
