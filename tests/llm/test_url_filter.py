"""Tests for URL rules, and for the likelihood ratio against a reference model. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from postpulse.llm.url_filter import (
    CALIBRATION_FOLDS,
    RULES_SCHEMA,
    apply_rules,
    fit_sigmoid,
    classify_urls,
)
from tests.llm.corpus import TextGenerator, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

PAGES_SCHEMA = "page_id bigint, url string"


def make_pages_df(spark, urls):
    return with_conflicting_columns(make_df(spark, PAGES_SCHEMA, *enumerate(urls)))


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    rules = [
        ("test", "/", "allow"),
        ("A.test", "/x", "block"),
        ("a.test", "/x", "allow"),
        ("b.a.test", None, "allow"),
    ]
    invalid_rules = [(None, "/", "block"), ("a.test", "/x/long", None)]
    cases = {
        "http://WWW.A.test/x/long?q=/y#z": (
            "www.a.test",
            "/x/long",
            "a.test/x",
            "block",
        ),
        "http://a.test/X": ("a.test", "/X", "test/", "allow"),
        "http://data.test/x": ("data.test", "/x", "test/", "allow"),
        "http://b.a.test/x": ("b.a.test", "/x", "b.a.test", "allow"),
        "http://a.test?to=http://a.test/x": ("a.test", "", None, None),
        "http://É.contest/": ("É.contest", "/", None, None),
        f"://{'a.' * 50_000}test/x": (
            f"{'a.' * 50_000}test",
            "/x",
            "a.test/x",
            "block",
        ),
        "a.test/x": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_pages_df(spark, cases),
        make_df(spark, RULES_SCHEMA, *rules, *rules, *invalid_rules),
    ).drop("page_id")
    assert_rows_equal(result_df, [(url, *expected) for url, expected in cases.items()])


def steps(url, order):
    padded = b"\1" * order + url.encode() + b"\2"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def fit_witten_bell(urls, order):
    """Fit a Witten-Bell n-gram model and return a function giving a URL's log-likelihood per character."""
    counts = defaultdict(Counter)
    for context, symbol in (ngram for url in urls for ngram in steps(url, order)):
        for start in range(order + 1):
            counts[context[start:]][symbol] += 1

    def probability(context, symbol):
        backoff_prob = probability(context[1:], symbol) if context else 1 / 256
        symbol_counts = counts[context]
        return (
            (symbol_counts[symbol] + len(symbol_counts) * backoff_prob)
            / (symbol_counts.total() + len(symbol_counts))
            if symbol_counts
            else backoff_prob
        )

    return lambda url: np.mean(
        [math.log(probability(*ngram)) for ngram in steps(url, order)]
    )


@pytest.mark.parametrize("order, broadcast_keys", [(2, 10), (5, 10**6)])
def test_unmatched_urls_are_classified_by_likelihood_ratio(
    spark, order, broadcast_keys
):
    generator = TextGenerator(order)

    def make_url(is_spam, tld):
        path = (
            f"win-{generator.randrange(10**6)}-casino?ref=ad"
            if is_spam
            else f"news/{generator.word()}"
        )
        return f"https://{generator.word()}.{tld}/{path}"

    urls = [make_url(i % 2, "example") for i in range(100)] + [
        make_url(False, "test") for _ in range(150)
    ]
    spam_urls = [make_url(True, "test") for _ in range(150)]
    examples_df = make_df(
        spark,
        "url string, verdict string",
        *[(url, "block") for url in spam_urls],
        ("x", None),
    )
    rules_df = make_df(spark, RULES_SCHEMA, ("test", "/", "allow"))
    actual = sorted(
        classify_urls(
            make_pages_df(spark, urls),
            rules_df,
            examples_df,
            0.5,
            order,
            broadcast_keys,
        ).collect()
    )
    assert [row.verdict for row in actual] == ["allow", "block"] * 50 + ["allow"] * 150

    def fit_reference_model(class_urls):
        train_df = make_pages_df(spark, class_urls).filter(
            f"pmod(xxhash64(url), {CALIBRATION_FOLDS}) != 0"
        )
        return fit_witten_bell([row.url for row in train_df.collect()], order)

    allow_model = fit_reference_model(urls[100:])
    block_model = fit_reference_model(spam_urls)
    assert [row.ratio for row in actual] == pytest.approx(
        [block_model(url) - allow_model(url) for url in urls]
    )


def test_calibration_recovers_known_sigmoid():
    scores = np.linspace(-2, 2, 41)
    positives = 1e6 / (1 + np.exp(-(3 * scores - 1)))
    assert fit_sigmoid(scores, 1e6 - positives, positives) == pytest.approx(
        (3, -1), abs=1e-3
    )
    slope, intercept = fit_sigmoid(
        np.array([0.5]), np.array([3000.0]), np.array([1000.0])
    )
    assert 0.5 * slope + intercept == pytest.approx(math.log(1 / 3), abs=1e-2)


def test_model_abstains_with_single_class_training_data(spark):
    pages = [
        (1, None),
        (2, ""),
        (None, "http://other.example/"),
        *[(3, "http://a.test/")] * 2,
    ]
    rules_df = make_df(spark, RULES_SCHEMA, ("test", "/", "block"))
    result_df = classify_urls(make_df(spark, PAGES_SCHEMA, *pages), rules_df).select(
        "page_id", "verdict", "block_chance"
    )
    assert_rows_equal(
        result_df,
        [
            (1, "allow", None),
            (2, "allow", None),
            (None, "allow", None),
            (3, "block", None),
        ],
    )
    assert classify_urls(
        make_df(spark, PAGES_SCHEMA), make_df(spark, RULES_SCHEMA)
    ).isEmpty()
