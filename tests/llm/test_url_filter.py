"""Test URL rules against a Python reference, and character models on held-out URLs. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from featurerec.llm.queries import URL_RULES, url_verdicts
from featurerec.llm.url_filter import (
    ALLOW,
    BLOCK,
    MarkovModel,
    UrlRule,
    classify_urls,
    extract_ngrams,
)
from tests.llm.corpus import TextGenerator, create_documents_df
from tests.support import assert_same_rows, rows, sql_rows

PAGES_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/at.org/",
    "://",
    "http://org",
    "http://org/",
    "http://borg/",
    "HTTP://WWW.Example.ORG/es/Ünï?x=/en/",
    "http://É.example.org/en/1#://a.com/de/",
    "http://example.org/en/2",
    "http://notexample.org/es/",
    "http://a.com:80/de/",
    "x\n://a.com/de/\n/" + "long/" * 20_000,
    "http://a.com?/fr/",
]


def match_url_rule(url):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def assert_verdicts_match_rules(verdicts_df, pages):
    actual = rows(
        verdicts_df.select(
            "page_id", "host", "path", "rule", "verdict", "block_probability"
        )
    )
    parsed = [(page_id, *match_url_rule(url)) for page_id, url in pages]
    assert_same_rows(
        [(*row[:4], row[3] and row[4]) for row in actual],
        [
            (page_id, host, path, rule and rule.name, rule and rule.verdict)
            for page_id, host, path, rule in parsed
        ],
    )
    assert all(
        verdict == (BLOCK if prob > 0.5 else ALLOW)
        for *_, rule, verdict, prob in actual
        if rule is None
    )


def test_classifies_edge_case_and_duplicate_urls(spark):
    pages = [*enumerate(EDGE_CASE_URLS), (5, "http://org/"), (None, "http://a.com/fr/")]
    assert_verdicts_match_rules(
        classify_urls(create_documents_df(spark, pages, PAGES_SCHEMA), URL_RULES), pages
    )


def test_verdicts_match_rules_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_verdicts_match_rules(
        url_verdicts(spark, data_dir),
        sql_rows(data_dir, "SELECT page_id, url FROM pages"),
    )


@pytest.mark.parametrize("model_size", [1 << 20, 600])
def test_unmatched_urls_get_verdict_of_similar_urls(spark, model_size):
    generator = TextGenerator(1)

    def generate_url(page_id):
        is_spam = page_id % 2
        stem = (
            "-".join(generator.random.choices(["win", "777", "cash", "bet"], k=3))
            if is_spam
            else "".join(generator.words(3))
        )
        return f"http://{stem}.{'other' if page_id % 10 < 2 else ['good', 'bad'][is_spam]}/{page_id}"

    pages_df = create_documents_df(
        spark,
        [(page_id, generate_url(page_id)) for page_id in range(1000)],
        PAGES_SCHEMA,
    )
    verdicts_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")], model_size=model_size
    )
    unmatched = rows(verdicts_df.where("rule IS NULL").select("page_id", "verdict"))
    assert len(unmatched) == 200
    assert (
        sum(verdict == [ALLOW, BLOCK][page_id % 2] for page_id, verdict in unmatched)
        >= 195
    )


def test_results_are_independent_of_broadcast_model_size(spark):
    generator = TextGenerator(2)
    suffixes = ["org/", "com/de/", "com/fr/", "net/"]
    urls = [
        f"http://{'-'.join(generator.words(2))}.{suffixes[n % 4]}{n}"
        for n in range(200)
    ] + EDGE_CASE_URLS
    pages_df = create_documents_df(
        spark, [*enumerate(urls), (0, urls[0]), (None, urls[3])], PAGES_SCHEMA
    )
    expected = rows(classify_urls(pages_df, URL_RULES))
    for model_size in (0, 300):
        assert_same_rows(
            classify_urls(pages_df, URL_RULES, model_size=model_size), expected
        )


def test_allows_all_urls_without_training_examples(spark):
    verdicts_df = classify_urls(
        create_documents_df(spark, [(1, "http://a.net/")], PAGES_SCHEMA), []
    )
    assert rows(verdicts_df.select("verdict", "block_probability")) == [(ALLOW, 0.5)]
    assert (
        rows(classify_urls(create_documents_df(spark, [], PAGES_SCHEMA), URL_RULES))
        == []
    )


def test_markov_model_uses_witten_bell_smoothing():
    training_texts = ["abracadabra", "abba", "", "cadé"]
    order = 3
    counts_by_context = defaultdict(Counter)

    def extract_events(text):
        padded = b"\xfe" * order + text.encode() + b"\xff"
        return [
            ([padded[end - n : end] for n in range(order + 1)], padded[end])
            for end in range(order, len(padded))
        ]

    def estimate_probability(contexts, byte):
        prob = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[byte] + len(counts) * prob) / (counts.total() + len(counts))
        return prob

    for contexts, byte in (
        event for text in training_texts for event in extract_events(text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    ngrams = np.concatenate(extract_ngrams(pa.array(training_texts), order)[0])
    model = MarkovModel.of(order, *np.unique(ngrams, return_counts=True))
    texts = ["abra", "", "zébra"]
    expected = [
        np.mean(
            [math.log(estimate_probability(*event)) for event in extract_events(text)]
        )
        for text in texts
    ]
    assert model.mean_log_likelihood(pa.array(texts)) == pytest.approx(expected)
