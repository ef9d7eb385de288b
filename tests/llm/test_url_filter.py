"""Tests for URL rules, word segmentation and naive Bayes classification. All URLs are fictitious."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, make_df
from tillwatch.llm import queries
from tillwatch.llm.segmentation import viterbi_segment
from tillwatch.llm.url_filter import filter_urls

PAGES_SCHEMA = "page_id bigint, url string"
WORD_COUNTS = {
    "best": 40,
    "bonus": 20,
    "garden": 30,
    "news": 50,
    "roads": 9,
    "example": 99,
    "test": 99,
}


def run_url_filter(spark, urls, **options):
    pages_df = make_df(
        spark, [*enumerate(urls), (None, "http://no.id/"), (0, urls[0])], PAGES_SCHEMA
    )
    word_counts_df = make_df(
        spark, list(WORD_COUNTS.items()), "word string, count bigint"
    )
    conflicting_df = pages_df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, "host", "path", "rule"), F.lit("mine"))
    )
    return (
        filter_urls(conflicting_df, word_counts_df, **options)
        .orderBy("page_id")
        .collect()
    )


@given(st.text("ab", min_size=1, max_size=8))
@settings(deadline=None, database=None)
def test_viterbi_segmentation_maximizes_likelihood(text):
    counts = {"a": 5, "ab": 30, "ba": 20, "bab": 9, "abab": 1}

    def likelihood(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 100 for word in words)

    cuts = (
        c for size in range(len(text)) for c in combinations(range(1, len(text)), size)
    )
    segmentations = (
        [text[a:b] for a, b in pairwise([0, *inner_cuts, len(text)])]
        for inner_cuts in cuts
    )
    actual = viterbi_segment(text, counts, 100)
    assert "".join(actual) == text
    assert likelihood(actual) == pytest.approx(
        max(map(likelihood, segmentations)), rel=1e-9, abs=0
    )


def test_longest_matching_rule_applies_and_malformed_urls_have_no_host(spark):
    expected = {
        "HTTP://M.Example.ORG/es/a?x=/#y": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "a://com/de/\nb://org/": ("com", "/de/\nb://org/", "com/de/", "block"),
        "http://É.org?/es/": ("É.org", "", None, "allow"),
        "http://example.org:80/": ("example.org:80", "/", None, "allow"),
        "a://"
        + "q" * 200_000
        + "/x" * 99_000: ("q" * 200_000, "/x" * 99_000, None, "allow"),
        **dict.fromkeys([None, "", "example.org/es/", "://"], ("", "", None, "allow")),
    }
    verdicts = run_url_filter(spark, list(expected), rules=queries.URL_RULES)
    assert [row[1:5] for row in verdicts] == list(expected.values())


def test_learns_words_that_co_occur_with_blocklisted_words(spark):
    hosts = 10 * ["bestcasinobonus"] + 40 * ["gardennews"] + ["bestbonus", "roadsnews"]
    verdicts = run_url_filter(spark, [f"http://{host}.test/" for host in hosts])
    assert {(" ".join(row.host_words), row.verdict) for row in verdicts} == {
        ("best casino bonus test", "block"),
        ("best bonus test", "block"),
        ("garden news test", "allow"),
        ("roads news test", "allow"),
    }


def test_explicit_labels_yield_naive_bayes_probability(spark):
    labels = make_df(
        spark, [(0, True), (1, False), (2, None)], "page_id bigint, blocked boolean"
    )
    urls = ["a://bonus/news", "a://garden/news", "a://bonusbonus/best/garden"]
    # Each class has two tokens, and smoothing adds 0.5 to every relative frequency.
    odds = (1 / 0.5) ** 2 * (0.5 / 1)
    unlabelled = run_url_filter(spark, urls, labels=labels, unwanted_words=())[2]
    assert unlabelled.block_probability == pytest.approx(odds / (1 + odds))


def test_query_blocks_only_spam_hosts_when_no_rule_matches(spark, medium_data):
    unmatched_rows = (
        queries.url_verdicts(spark, medium_data).where("rule IS NULL").collect()
    )
    outcomes = {("-" in row.host, row.verdict) for row in unmatched_rows}
    assert outcomes == {(True, "block"), (False, "allow")}


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, [], f"{PAGES_SCHEMA}, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.url_verdicts(spark, str(tmp_path)).collect() == []
