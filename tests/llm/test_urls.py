"""All URLs in this file are synthetic test data."""

import random
from collections import Counter, defaultdict
from math import log

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dockledger.llm.queries import URL_RULES
from dockledger.llm.url_model import fit_url_model
from dockledger.llm.urls import Rule, apply_rules, classify_urls
from tests.llm.corpus import sorted_rows, records

URL_RULE_CASES = [
    (
        "https://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, None),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("x://É.org/fr/a\nb://c#/", "É.org", "/fr/a\nb://c", "org/fr/", "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(table):
    pages_df = table("url string", *([url] for url, *_ in URL_RULE_CASES))
    assert sorted_rows(apply_rules(pages_df, URL_RULES).collect()) == sorted_rows(
        URL_RULE_CASES
    )


def events(url: str, order: int) -> list[tuple[list[bytes], int]]:
    padded = b"\xff" * order + url.encode() + b"\xff"
    return [
        ([padded[pos - n : pos] for n in range(order + 1)], padded[pos])
        for pos in range(order, len(padded))
    ]


def reference_log_likelihood(training_urls: list[str], url: str, order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        event for example in training_urls for event in events(example, order)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    log_probs = []
    for contexts, byte in events(url, order):
        prob = 1 / 256
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            prob = (counts[byte] + len(counts) * prob) / (counts.total() + len(counts))
        log_probs.append(log(prob))
    return sum(log_probs) / len(log_probs)


def test_log_likelihoods_match_reference_witten_bell_smoothing(table):
    classes = ["a://news/é", "a://new/b", ""] * 2, ["a://bets/win", "b://bet"] * 2
    examples = [
        (url, bool(index)) for index, urls in enumerate(classes) for url in urls
    ]
    model = fit_url_model(table("url string, rejected boolean", *examples), order=6)
    urls = ["a://news/win", "", "語" * 500]
    expected = [
        reference_log_likelihood(training_urls, url, 6)
        for url in urls
        for training_urls in classes
    ]
    assert model.log_likelihoods(pa.array(urls)).ravel() == pytest.approx(expected)


def test_unmatched_urls_are_classified_by_model(table):
    rng = random.Random(1)
    words = {
        "allow": ["library", "news", "garden", "museum"],
        "block": ["casino", "pills", "xxx", "777"],
    }

    def make_url(verdict: str, domain: str) -> str:
        host, folder, page = rng.choices(words[verdict], k=3)
        return f"http://{host}.{domain}/{folder}/{page}-{rng.randrange(100)}"

    rows = [
        (make_url(verdict, domain), verdict)
        for verdict in words
        for domain in [verdict] * 300 + ["test"] * 100
    ]
    rows += [(make_url("block", "allow"), "allow")] * 2
    pages_df = table("url string, wanted string", *rows).withColumn("verdict", lit(1))
    classified = records(
        classify_urls(pages_df, [Rule("allow", "allow"), Rule("block", "block")])
    )
    assert len(classified) == len(rows)
    assert all(row["verdict"] == row["wanted"] for row in classified)


def test_unmatched_urls_are_allowed_with_single_class_training_data(table):
    pages_df = table(
        "url string",
        *([f"http://a.net/{n}"] for n in range(30)),
        ["http://a.org/"],
        [None],
    )
    unmatched_df = (
        classify_urls(pages_df, URL_RULES)
        .filter("rule IS NULL")
        .select("verdict", "block_chance")
    )
    assert sorted_rows(unmatched_df.collect()) == [("allow", None)] * 2
