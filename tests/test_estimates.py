"""Tests that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from postpulse.operators import sketches
from postpulse.plans import (
    dashboard_sql,
    live,
    networks,
    networks_sql,
    topics,
    topics_sql,
    trends,
    trends_sql,
)
from tests.support import data_dir, normalize_and_sort_rows, rows, fetch_sql_rows


def test_vocabulary_sizes(spark):
    exact = normalize_and_sort_rows(
        fetch_sql_rows(trends_sql.EXACT_VOCABULARY, data_dir("sf0.1"))
    )
    for actual, expected in zip(
        rows(trends.approx_vocabulary(spark, data_dir("sf0.1"))), exact, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_hashtag_reach(spark):
    exact = dict(fetch_sql_rows(networks_sql.EXACT_HASHTAG_REACH, data_dir("sf0.1")))
    assert dict(
        rows(networks.approx_hashtag_reach(spark, data_dir("sf0.1")))
    ) == pytest.approx(exact, rel=0.03)


def test_hashtag_reach_when_cardinality_exceeds_sketch_size(spark):
    posts_df = spark.range(600_000).selectExpr(
        "id div 2 AS author_id", "'#Hot #hot' AS text"
    )
    assert dict(rows(sketches.hashtag_reach(posts_df))) == {
        "hot": pytest.approx(300_000, rel=0.03)
    }


def test_heavy_hitter_terms(spark):
    exact = dict(fetch_sql_rows(dashboard_sql.TERM_COUNTS, data_dir("sf0.1")))
    total = sum(exact.values())
    actual = rows(live.approx_heavy_terms(spark, data_dir("sf0.1")))
    assert (
        {term for term, _, _ in actual}
        >= {term for term, freq in exact.items() if freq * 500 >= total}
        != set()
    )
    for term, freq, reported_total in actual:
        assert (
            reported_total == total
            and exact[term] * 1000 >= total
            and 0 <= exact[term] - freq <= total / 2000
        )


def test_score_quantiles(spark):
    exact = dict(fetch_sql_rows(topics_sql.SORTED_TOPIC_SCORES, data_dir("sf0.1")))
    actual = rows(topics.approx_score_quantiles(spark, data_dir("sf0.1")))
    assert {anchor: n for anchor, n, *_ in actual} == {
        anchor: len(scores) for anchor, scores in exact.items()
    }
    for anchor, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            lower_rank = bisect_left(exact[anchor], value)
            upper_rank = bisect_right(exact[anchor], value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.01) * n + 1
                and upper_rank >= (probability - 0.01) * n - 1
            )
