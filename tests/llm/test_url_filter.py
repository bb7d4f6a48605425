"""Test static and mined URL filtering rules. All URLs are synthetic."""

from __future__ import annotations

import itertools
import math
import random
import string
from collections import Counter

from tests.llm.corpus import corpus, document
from waitwatch.llm import url_filter
from waitwatch.llm.queries import STATIC_URL_RULES
from waitwatch.llm.url_filter import classify_urls, mine_rules

URL_CASES = {
    "HTTP://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "x://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/es/\nx://b": ("net", "/es/\nx://b", "net/es/", "block"),
    "x://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "x://a.net/fr/"
    + "b/" * 50_000: ("a.net", "/fr/" + "b/" * 50_000, "net/fr/", "block"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return corpus(spark, [document(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )


def test_longest_matching_static_rule_takes_precedence(spark):
    classified_rows = classify_urls(
        pages(spark, [*URL_CASES] * 2), listed=STATIC_URL_RULES
    ).collect()
    assert len(classified_rows) == 2 * len(URL_CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == URL_CASES
    assert {row.tokens for row in classified_rows} == {"mine"}


def test_multi_token_rules_block_held_out_urls_that_single_tokens_miss(spark):
    def make_labelled_urls(sites):
        parts = itertools.product(
            sites, ("free", "daily", "pills"), ("chips", "recipes", "news")
        )
        return {
            f"x://{a}-{site}.org/{b}/7?id=1": a == "pills"
            or (a, b) == ("free", "chips")
            for site, a, b in parts
        }

    rare_row = ("x://rare.org/", True)
    unlabelled_row = ("x://daily.org/", None)
    long_url = "x://pills.org/" + "/".join("abcdefgh")
    train_rows = [
        *make_labelled_urls("ijklmnopqrst").items(),
        *[rare_row] * 3,
        *[unlabelled_row, (long_url, True), (None, False)] * 12,
    ]
    rules_df = mine_rules(
        spark.createDataFrame(train_rows, "url string, blocked boolean")
    )
    rules = {
        tuple(rule.antecedent): (rule.support, rule.confidence)
        for rule in rules_df.collect()
    }
    letter_rules = {(f"path:{letter}",): (12, 1.0) for letter in "abcdefgh"}
    assert (
        rules
        == {("host:pills",): (48, 1.0), ("host:free", "path:chips"): (12, 1.0)}
        | letter_rules
    )

    held_out = make_labelled_urls(["new", "other"]) | {
        "x://pills.com/": False,
        "x://rare.org/": False,
        None: False,
    }
    classified_rows = classify_urls(
        pages(spark, held_out), rules_df, STATIC_URL_RULES
    ).collect()
    assert {row.url: row.verdict == "block" for row in classified_rows} == held_out


def mine_sorted_rules(spark, train_rows):
    rules_df = mine_rules(
        spark.createDataFrame(train_rows, "url string, blocked boolean")
    )
    return sorted(
        (tuple(rule.antecedent), rule.support, rule.confidence)
        for rule in rules_df.collect()
    )


def test_finds_rule_despite_fifty_individually_more_predictive_tokens(spark):
    template = "/".join(
        first + second for first in "xy" for second in string.ascii_lowercase[:25]
    )
    train_rows = [(f"x://free/chips/{template}", True)] * 12
    for allowed_url in ("x://free/news", "x://daily/chips"):
        train_rows += [(f"{allowed_url}/{template}", False)] * 4 + [
            (allowed_url, False)
        ] * 14
    assert mine_sorted_rules(spark, train_rows) == [
        (("host:free", "path:chips"), 12, 1.0)
    ]


def random_urls(count, words, rule_words, probability):
    """Generate labelled URLs that include each word with the given ``probability``.

    URLs that contain all ``rule_words`` are always blocked; the rest are blocked at random.
    """
    rng = random.Random(0)
    baskets = [
        [word for word in words if rng.random() < probability] for _ in range(count)
    ]
    return [
        (
            "x://1/" + "/".join(basket),
            set(rule_words) <= set(basket) or rng.random() < 0.4,
        )
        for basket in baskets
    ]


def test_rules_mined_from_long_urls_match_brute_force(spark):
    def subsets(tokens, min_size, max_size):
        return [
            subset
            for size in range(min_size, max_size + 1)
            for subset in itertools.combinations(tokens, size)
        ]

    train_rows = random_urls(1500, "abcdefghijklm", "abc", 0.6)
    match_counts = Counter()
    block_counts = Counter()
    for url, is_blocked in train_rows:
        itemsets = subsets([f"path:{word}" for word in url.split("/")[3:]], 0, 13)
        match_counts.update(itemsets)
        block_counts.update(itemsets if is_blocked else [])

    def is_significant(tokens):
        rate = block_counts[tokens] / match_counts[tokens]
        base_rate = block_counts[()] / match_counts[()]
        kl_divergence = sum(
            p * math.log(p / q)
            for p, q in ((rate, base_rate), (1 - rate, 1 - base_rate))
            if p
        )
        return (
            rate > base_rate
            and math.comb(13, len(tokens))
            * math.exp(-match_counts[tokens] * kl_divergence)
            <= 0.05
        )

    confident_itemsets = {
        tokens
        for tokens, count in block_counts.items()
        if count >= 10 and count / match_counts[tokens] >= 0.9
    }
    minimal_itemsets = sorted(
        tokens
        for tokens in confident_itemsets
        if confident_itemsets.isdisjoint(subsets(tokens, 1, len(tokens) - 1))
    )
    rules = [
        tokens
        for tokens in minimal_itemsets
        if all(map(is_significant, [tokens, *subsets(tokens, 2, len(tokens))]))
    ]
    assert ("path:a", "path:b", "path:c") in rules
    assert mine_sorted_rules(spark, train_rows) == [
        (tokens, block_counts[tokens], block_counts[tokens] / match_counts[tokens])
        for tokens in rules
    ]


def test_mining_stops_after_pairs_when_labels_are_random(spark, monkeypatch):
    calls = []
    original_extended = url_filter._extended
    monkeypatch.setattr(
        url_filter,
        "_extended",
        lambda *args: calls.append(1) or original_extended(*args),
    )
    words = [first + second for first in "abcde" for second in "uvwxyz"]
    assert mine_sorted_rules(spark, random_urls(300, words, ["absent"], 0.8)) == []
    assert len(calls) == 1


def test_empty_inputs_return_no_rules_or_verdicts(spark):
    rules_df = mine_rules(spark.createDataFrame([], "url string, blocked boolean"))
    assert not rules_df.collect()
    assert not classify_urls(pages(spark, []), rules_df).collect()
