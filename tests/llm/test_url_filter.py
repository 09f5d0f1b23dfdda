import math
import random
import zlib
from collections import Counter
from statistics import fmean

import pytest

from tests.llm.support import with_conflicting_columns
from tickloom.llm import url_filter
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

PAGES_SCHEMA = "page_id bigint, url string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.com/de/?u=http://a.org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        "http://É.ORG/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", ALLOW),
        "http://a.net?/": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://a.com/" + "x" * 50_000: ("a.com", "/" + "x" * 50_000, None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
    rows = classified_df.collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert (
            row.verdict in (ALLOW, BLOCK)
            and row["key"] == row["a.b"] == "mine" != row.score
        )


def test_unmatched_urls_are_classified_like_similar_rule_labeled_urls(spark):
    rng = random.Random(0)
    words = {
        ALLOW: "news science library health garden".split(),
        BLOCK: "casino pillz xxx win-cash bet4u".split(),
    }

    def make_url(label, tld):
        first, second, third = rng.choices(words[label], k=3)
        return f"https://{first}{second}.{tld}/{third}/{rng.randrange(999)}"

    rows = [(0, make_url(ALLOW, "good")) for _ in range(300)] + [
        (0, make_url(BLOCK, "evil")) for _ in range(60)
    ]
    rows += [(1, make_url(ALLOW, "info")) for _ in range(100)] + [
        (2, make_url(BLOCK, "info")) for _ in range(100)
    ]
    classified_df = classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "evil")],
    )
    verdict_counts = Counter(
        (row.page_id, row.verdict) for row in classified_df.collect()
    )
    assert verdict_counts[1, ALLOW] >= 97 and verdict_counts[2, BLOCK] >= 97


def test_smoothing_matches_witten_bell_recursion(spark):
    counts = {
        b"abc": (3, 0),
        b"abd": (1, 2),
        b"xbc": (0, 4),
        b"xyc": (2, 1),
        b"new": (0, 0),
    }

    def probability(ngram, label):
        if not ngram:
            return 1 / 256
        next_counts = Counter()
        for other, label_counts in counts.items():
            if other[-len(ngram) : -1] == ngram[:-1] and label_counts[label]:
                next_counts[other[-1]] += label_counts[label]
        backoff_prob = probability(ngram[1:], label)
        num_types = len(next_counts)
        return (
            (next_counts[ngram[-1]] + num_types * backoff_prob)
            / (next_counts.total() + num_types)
            if num_types
            else backoff_prob
        )

    rows = [(ngram, *label_counts) for ngram, label_counts in counts.items()]
    counts_df = spark.createDataFrame(rows, "gram binary, allow bigint, block bigint")
    actual = {
        bytes(ngram): ratio
        for ngram, ratio in url_filter._compute_log_likelihood_ratios(
            counts_df, 2
        ).collect()
    }
    assert actual == pytest.approx(
        {
            ngram: math.log(probability(ngram, 0) / probability(ngram, 1))
            for ngram in counts
        }
    )


def test_scores_and_verdicts_match_reference_implementation(spark):
    rng = random.Random(1)
    alphabet_by_tld = {"good": "abc", "evil": "cde", "info": "abcde"}
    urls = sorted(
        {
            f"{''.join(rng.choices(alphabet, k=9))}.{tld}/"
            for tld, alphabet in alphabet_by_tld.items()
            for _ in range(60)
        }
    )
    held_out = {url for url in urls if zlib.crc32(f"x://{url}".encode()) % 5 == 0}

    def extract_ngrams(url):
        return [f"^^{url}$"[i : i + 3] for i in range(len(url) + 1)]

    def probability(ngram, training_ngrams):
        if not ngram:
            return 1 / 256
        next_counts = Counter(
            other[-1]
            for other in training_ngrams
            if other[-len(ngram) : -1] == ngram[:-1]
        )
        backoff_prob = probability(ngram[1:], training_ngrams)
        num_types = len(next_counts)
        return (
            (next_counts[ngram[-1]] + num_types * backoff_prob)
            / (next_counts.total() + num_types)
            if num_types
            else backoff_prob
        )

    allow_ngrams, block_ngrams = (
        [g for url in set(urls) - held_out if tld in url for g in extract_ngrams(url)]
        for tld in ("good", "evil")
    )
    scores = {
        url: fmean(
            math.log(probability(g, allow_ngrams) / probability(g, block_ngrams))
            for g in extract_ngrams(url)
        )
        for url in urls
    }
    min_allow_score = min(scores[url] for url in held_out if "good" in url)
    threshold = (
        min_allow_score + max(scores[url] for url in held_out if "evil" in url)
    ) / 2

    pages_df = spark.createDataFrame([(0, f"x://{url}") for url in urls], PAGES_SCHEMA)
    classified_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "evil")], order=2
    )
    rows_by_url = {row.url[4:]: row for row in classified_df.collect()}
    assert {url: row.score for url, row in rows_by_url.items()} == pytest.approx(scores)
    unambiguous_urls = [
        url for url in urls if "info" in url and abs(scores[url] - threshold) > 0.01
    ]
    assert {
        (rows_by_url[url].verdict, scores[url] > threshold) for url in unambiguous_urls
    } == {(ALLOW, True), (BLOCK, False)}


def test_allows_all_urls_when_there_are_no_rules(spark):
    (row,) = classify_urls(
        spark.createDataFrame([(1, "http://a.b/")], PAGES_SCHEMA), []
    ).collect()
    assert (row.rule, row.verdict, row.score) == (None, ALLOW, None)
