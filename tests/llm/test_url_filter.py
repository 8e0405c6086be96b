"""Tests that listed rules use the longest match and mined rules match a brute-force search. The URLs are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from platterhouse.llm.queries import LISTED_URL_RULES
from platterhouse.llm.url_filter import classify_urls, label_by_host_words, mine_rules
from platterhouse.operators.rows import create_small_df
from tests.llm import plain
from tests.support import collect_sorted

LABEL_SCHEMA = "url string, blocked boolean"
WORDS = ["free", "win", "news", "cash", "shop", "blog", "pills"]


def listed(spark, *extra_rules):
    return create_small_df(
        spark,
        [*LISTED_URL_RULES, *extra_rules],
        "host string, path string, verdict string",
    )


def labelled_word_sets():
    rng = random.Random(0)
    for _ in range(400):
        words = set(rng.sample(WORDS, rng.choice([3, 3, 4])))
        yield words, {"free", "win"} <= words or (
            "pills" in words and rng.random() < 0.97
        )


@pytest.mark.parametrize("basket_tokens", [3, 8])
def test_mined_rules_match_brute_force_search(any_spark, basket_tokens):
    rows = [
        (f"http://{'-'.join(words)}/{i}", blocked)
        for i, (words, blocked) in enumerate(labelled_word_sets())
    ]
    expected = {}
    for itemset in (
        itemset
        for size in (1, 2, 3)
        for itemset in itertools.combinations(sorted(WORDS), size)
    ):
        labels = [
            blocked
            for words, blocked in labelled_word_sets()
            if words.issuperset(itemset)
        ]
        if sum(labels) >= max(5, 0.9 * len(labels)) and not any(
            set(itemset).issuperset(rule) for rule in expected
        ):
            expected[itemset] = (sum(labels), sum(labels) / len(labels))
    labelled_df = create_small_df(
        any_spark,
        [*rows, *rows[:50], (None, True), ("http://news/", None)],
        LABEL_SCHEMA,
    )
    mined_rules_df = mine_rules(labelled_df, min_urls=5, basket_tokens=basket_tokens)
    actual = {
        tuple(item.removeprefix("host:") for item in row["items"]): row
        for row in mined_rules_df.collect()
    }
    assert {
        itemset: (row.support, row.confidence) for itemset, row in actual.items()
    } == expected

    urls = ["http://win.big-FREE.org/", "http://free.org/win", "http://free-win.com/"]
    pages_df = create_small_df(any_spark, enumerate(urls), "page_id int, url string")
    assert collect_sorted(
        classify_urls(pages_df, listed(any_spark), mined_rules_df),
        "page_id",
        "verdict",
        "mined_rule",
    ) == [
        (0, "block", "host:free host:win"),
        (1, "allow", None),
        (2, "allow", "host:free host:win"),
    ]


def test_mines_rule_of_common_tokens_from_very_long_urls(spark):
    filler = "/".join(plain.VOCABULARY[:500])
    rows = [(f"http://free-win/{filler}/{i}", True) for i in range(3)]
    rows += [
        (f"http://{word}/{i}", False) for word in ("free", "win") for i in range(5)
    ]
    rules = {
        " ".join(row["items"])
        for row in mine_rules(create_small_df(spark, rows, LABEL_SCHEMA)).collect()
    }
    assert rules == {
        "host:free host:win",
        *(f"path:{word}" for word in plain.VOCABULARY[:500]),
    }


@pytest.mark.parametrize(("size", "n_fillers"), [(4, 0), (5, 30)])
def test_mines_rule_regardless_of_itemset_size(spark, size, n_fillers):
    words = sorted(WORDS[:size])
    filler = "/".join(plain.VOCABULARY[:n_fillers])
    rows = [(f"http://{'-'.join(words)}/{filler}/{i}", True) for i in range(3)]
    rows += [
        (f"http://{'-'.join(subset)}/{filler}", False)
        for subset in itertools.combinations(words, size - 1)
    ]
    rules = (
        mine_rules(create_small_df(spark, rows, LABEL_SCHEMA))
        .select("items", "support", "confidence")
        .collect()
    )
    assert rules == [([f"host:{word}" for word in words], 3, 1.0)]


def test_longest_matching_listed_rule_takes_precedence(any_spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://É.net/FR/", "É.net", "/FR/", None, "allow"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    pages_df = create_small_df(any_spark, [case[:1] for case in cases], "url string")
    mined_rules_df = mine_rules(label_by_host_words(pages_df, ["casino"]))
    pages_df = pages_df.withColumns(dict.fromkeys(["host", "tokens"], lit("mine")))
    classified_df = classify_urls(
        pages_df,
        listed(any_spark, ("tie.org", "/", "allow"), ("tie.org", "/", "block")),
        mined_rules_df,
    )
    assert collect_sorted(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == plain.sort_rows(cases)


def test_empty_input(spark):
    empty_df = create_small_df(spark, [], LABEL_SCHEMA)
    assert (
        classify_urls(empty_df, listed(spark).limit(0), mine_rules(empty_df)).collect()
        == []
    )
