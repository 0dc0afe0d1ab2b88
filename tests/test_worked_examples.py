"""Tests for named queries on small synthetic inputs with hand-calculated expected results."""

import json
from datetime import date

import pytest

from postpulse.plans.catalog import named_queries
from tests.odd_tables import write_tables
from tests.support import HOUR, UNKNOWN_TIME, assert_rows_equal, at, ms, payload

WORD_TABLES = {
    "lexicon": [("good", 2.0), ("love", 3.0), ("bad", -2.5)],
    "topic_phrases": [("acme", "refund"), ("acme", "outage"), ("quiet", "nothing")],
}
LINES = [
    json.dumps({"text": text, "timestamp_ms": "1", "lang": lang})
    for text, lang in [
        ("Acme refund outage bad bad", "en"),
        ("acme refund love", "en"),
        ("acmecorp refund", "en"),
        ("acmecorp refund", "en"),
        ("acme is here", "en"),
        ("acme refund", "de"),
    ]
] + ["", '{"limit": 1}', '{"text": "cut']
STATUSES = [
    (at(0), at(0), "#go #GO #on", "Positive"),
    (at(0), at(HOUR - 1), "#go", "POSITIVE"),
    (at(0), at(-1), "#go", "Negative"),
    (at(0), at(-1), "#go", " neutral"),
    (at(0), UNKNOWN_TIME, None, None),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, write_tables(tmp_path, WORD_TABLES | tables)
    )


def feed_lines():
    return [
        (line_id, at(HOUR * (line_id > 0)), line) for line_id, line in enumerate(LINES)
    ]


def post(post_id, text, second=0, lang="en"):
    return {
        "post_id": post_id,
        "text": text,
        "timestamp_ms": str(ms(second)),
        "lang": lang,
    }


def test_feed_funnel(run):
    expected = [(ms(0), 1, 0, 1, 1, 1, 1, 2), (ms(HOUR), 8, 1, 5, 4, 2, 1, 1)]
    assert_rows_equal(run("feed_funnel", feed_lines=feed_lines()), expected)


def test_live_topic_sentiment(run):
    expected = [("acme", 4, 25.0, 50.0, 25.0), ("quiet", 0, 0.0, 0.0, 0.0)]
    assert_rows_equal(run("live_topic_sentiment", feed_lines=feed_lines()), expected)


def test_phrase_sentiment_daily(run):
    posts = [
        post(1, "acme refund good"),
        post(2, "acme refund love"),
        post(3, "love acme refund"),
    ]
    posts += [
        *[post(4, "acme refund bad")] * 2,
        post(5, "acme outage", -1),
        post(6, "acme refund bad", lang="de"),
    ]
    assert_rows_equal(
        run("phrase_sentiment_daily", posts=posts),
        [
            ("acme", "refund", date(2024, 3, 4), 4, 1, 3, 50.0, 4, 2),
            ("acme", "outage", date(2024, 3, 3), 1, 0, 0, 0.0, 5, 5),
        ],
    )


def test_sentiment_rollup(run):
    levels = ("day", "week", "weekday", "clock_hour")
    monday = ("2024-03-04", "2024-03-04", "1", "00")
    sunday = ("2024-03-03", "2024-02-26", "7", "23")
    expected = [(*bucket, 2, 0, 0, 2) for bucket in zip(levels, monday)]
    expected += [(*bucket, 2, 1, 0, 0) for bucket in zip(levels, sunday)]
    assert_rows_equal(
        run("sentiment_rollup", stored_statuses=STATUSES),
        [*expected, ("all", "all", 4, 1, 0, 2)],
    )


def test_sentiment_share(run):
    counts = {"positive": 2, "negative": 1, "neutral": 0, " neutral": 1, "unknown": 1}
    assert_rows_equal(
        run("sentiment_share", stored_statuses=STATUSES),
        [(label, n, 20.0 * n) for label, n in counts.items()],
    )


def test_hashtag_sentiment(run):
    expected = [("go", 4, 1, 0, 2, 25.0), ("on", 1, 0, 0, 1, 100.0)]
    assert_rows_equal(run("hashtag_sentiment", stored_statuses=STATUSES), expected)


def test_label_rule_comparison(run):
    texts = ["", "good", "good", "bad aa bb cc dd"]
    messages = [
        (message_id, at(0), payload(0, text)) for message_id, text in enumerate(texts)
    ] + [(9, at(0), "ping")]
    result = run("label_rule_comparison", messages=messages)
    expected = [
        ("Negative", "Neutral", 1, 25.0),
        ("Positive", "Positive", 2, 50.0),
        ("Neutral", "Negative", 1, 25.0),
    ]
    assert result.count() == 9
    assert_rows_equal(result.filter("n > 0"), expected)


def test_hashtag_negativity_spread(run):
    texts = ["#a #b bad", "#a #b bad", "#b good", "#b #c good"]
    # The scores of #a and #b always sum to 3/2. Their difference starts at 1/2 and moves halfway to 1/6 per iteration.
    difference = 1 / 6 + 1 / 3 / 2**10
    assert_rows_equal(
        run(
            "hashtag_negativity_spread",
            posts=[post(post_id, text) for post_id, text in enumerate(texts)],
        ),
        [
            ("a", 1.0, 0.75 + difference / 2),
            ("b", 0.5, 0.75 - difference / 2),
            ("c", 0.0, 0.0),
        ],
    )


def test_live_sliding_hashtags(run):
    tags = [
        (at(9), at(0), "go"),
        (at(5), at(899), "GO"),
        (at(0), at(1800), "go"),
        (at(0), at(HOUR), "go"),
    ]
    expected = [(ms(-900), "go", 3), (ms(0), "go", 3)]
    assert_rows_equal(
        run(
            "live_sliding_hashtags",
            stored_hashtags=tags + [(at(0), UNKNOWN_TIME, "go")] * 3,
        ),
        expected,
    )
