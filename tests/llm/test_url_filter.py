"""Tests for URL allow/block list matching and association rule mining on synthetic URLs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from careledger.llm.queries import URL_LIST
from careledger.llm.url_filter import (
    MiningThresholds,
    filter_urls,
    mine_rules,
    build_url_list,
)
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import sort_rows, get_executed_plan

LABELS_SCHEMA = "url string, verdict string"
LONG_HOST = "a." * 20_000 + "net"

# Each case is a URL followed by its expected host, path, matching list entry and verdict.
LISTED_URL_CASES = [
    (
        "http://EXAMPLE.com/en/a?x=/y#z",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    (
        "x://a.www.example.com/en/b",
        "a.www.example.com",
        "/en/b",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("ftp://net/fr/http://a.com/", "net", "/fr/http://a.com/", "net/fr/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    (f"http://{LONG_HOST}/es/", LONG_HOST, "/es/", "net/es/", "block"),
    ("a.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_match_to_edge_case_and_duplicate_urls(spark):
    pages_df = make_df(spark, [row[:1] for row in LISTED_URL_CASES * 2], "url string")
    colliding_columns_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("HOST", "verdict", "tokens")}
    )
    verdicts_df = filter_urls(colliding_columns_df, build_url_list(spark, URL_LIST))
    assert verdicts_df.columns[:3] == ["url", "tokens", "host"]
    actual = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sort_rows(actual) == sort_rows(LISTED_URL_CASES * 2)
    assert "Python" not in get_executed_plan(verdicts_df)


def test_blocks_on_tied_entries_and_ignores_invalid_entries(spark):
    entries = [
        ("org", "/", "allow"),
        ("ORG", "/", "block"),
        (None, "/", "allow"),
        ("a.org", "/", "?"),
    ]
    url_list_df = make_df(spark, entries, "host string, path string, verdict string")
    verdicts_df = filter_urls(
        make_df(spark, [("http://a.org/",)], "url string"), url_list_df
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [("org/", "block")]


def brute_force_rules(
    examples: list[tuple], min_count: int, min_confidence: float
) -> list[tuple]:
    """Mine association rules from (URL, host tokens, verdict) examples by counting every itemset."""
    counts = Counter(
        (itemset, outcome)
        for _, tokens, verdict in examples
        for size in range(1, len(tokens) + 1)
        for itemset in combinations(sorted(tokens), size)
        for outcome in (verdict, None)
    )
    confidence = {
        rule: n / counts[rule[0], None]
        for rule, n in counts.items()
        if rule[1] and n >= min_count
    }
    strong_rules = {
        rule: value for rule, value in confidence.items() if value >= min_confidence
    }
    support = {
        rule: pytest.approx(counts[rule] / len(examples)) for rule in strong_rules
    }
    return [
        (
            [f"host:{token}" for token in itemset],
            verdict,
            value,
            support[itemset, verdict],
        )
        for (itemset, verdict), value in sorted(strong_rules.items())
        if all(
            strong_rules.get((subset, verdict), 0) < value
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]


def test_mined_rules_match_brute_force(spark):
    rng, examples = random.Random(4), []
    for n in range(400):
        tokens = sorted(rng.sample("abcdefg", 3))
        is_blocked = {"a", "b"} <= set(tokens) or (
            "c" in tokens and rng.random() < 0.85
        )
        examples.append(
            (f"x://{'.'.join(tokens)}/{n}", tokens, "block" if is_blocked else "allow")
        )
    expected = brute_force_rules(examples, 12, 0.8)
    labels_df = make_df(
        spark, [(url, verdict) for url, _, verdict in examples], LABELS_SCHEMA
    )
    rules_df = mine_rules(
        labels_df, MiningThresholds(min_support=0.03, min_confidence=0.8)
    )
    assert (
        collect_sorted_rows(rules_df, "tokens", "verdict", "confidence", "support")
        == expected
    )
    assert len(expected) > 5


def test_template_tokens_of_high_volume_site_do_not_mask_rules(spark):
    rng = random.Random(5)
    template = list("abcdefghijk")
    high_volume_site = [(template + ["casino"] * (n < 12), n < 15) for n in range(200)]
    # Other sites share some template tokens, so only the remaining tokens always co-occur.
    other_sites = [
        (rng.sample("uvwxyz", 2) + list("abcd"[n : n + 1]), n % 5 < 3)
        for n in range(400)
    ]
    examples = [
        (f"x://{'.'.join(tokens)}/{n}", tokens, "block" if is_blocked else "allow")
        for n, (tokens, is_blocked) in enumerate(high_volume_site + other_sites)
    ]
    rules_df = mine_rules(
        make_df(spark, [(url, verdict) for url, _, verdict in examples], LABELS_SCHEMA)
    )
    actual = collect_sorted_rows(rules_df, "tokens", "verdict", "confidence", "support")
    assert (["host:casino"], "block", 1.0, 12 / 600) in actual
    assert actual == brute_force_rules(examples, 10, 0.9)


def test_mines_all_rules_when_long_template_tokens_also_occur_individually(spark):
    template = [a + b for a in "abcdefgh" for b in "stuvwxyz"]
    labels = [(f"x://{'.'.join(template)}/{n}", "block") for n in range(20)]
    labels += [(f"x://{token}/", "allow") for token in template]
    expected = [
        ([f"host:{token}" for token in itemset], confidence)
        for size, confidence in [(1, 20 / 21), (2, 1.0)]
        for itemset in combinations(template, size)
    ]
    rules_df = mine_rules(make_df(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_rows(rules_df, "tokens", "confidence") == sorted(expected)


def test_multi_token_rule_blocks_unseen_urls_only_when_all_tokens_match(spark):
    filler = "/".join(a + b for a in "uvwxyz" for b in "uvwxyz")
    labels = [
        (
            f"http://{host}.org/{topic}/{filler}/{n}",
            "block" if host + topic == "freebets" else "allow",
        )
        for host in ("free", "news")
        for topic in ("bets", "books")
        for n in range(15)
    ]
    urls = [
        (f"http://a.free.info/{filler}/bets",),
        ("http://free.info/",),
        ("http://b.info/bets",),
    ]
    verdicts_df = filter_urls(
        make_df(spark, urls, "url string"),
        build_url_list(spark, []),
        make_df(
            spark,
            [*labels, (None, "block"), ("http://b.info/bets", None)],
            LABELS_SCHEMA,
        ),
    )
    assert collect_sorted_rows(verdicts_df, "host", "mined_rule", "verdict") == [
        ("a.free.info", "host:free path:bets", "block"),
        ("b.info", None, "allow"),
        ("free.info", None, "allow"),
    ]
