"""Tests for topic matching. All posts are synthetic."""

import importlib

import pytest

from postpulse.operators.topics import Topic, TopicTable, filter_topic, match_phrases
from postpulse.plans.catalog import named_queries
from postpulse.plans.ingest import crawl_feed
from postpulse.plans.ingest_sql import CRAWLED_POSTS
from postpulse.schemas import POSTS, TOPIC_PHRASES
from tests.odd_tables import TOPICS, WORDS, generate_edge_case_rows, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_posts_df,
    fetch_sql_rows,
)

TOPIC = Topic("acme", ("outage", "service outage", "refund", "refund"))


def test_post_is_counted_once_per_distinct_phrase(spark):
    posts = make_posts_df(
        spark,
        "ACME service outage",
        "acmecorp refund refunds",
        "acme is fine",
        "an outage",
        None,
    )
    assert_rows_equal(
        filter_topic(posts, TOPIC).select("post_id", "n_phrases"), [(1, 2), (2, 1)]
    )
    matches = match_phrases(posts, TOPIC).select("post_id", "phrase")
    assert_rows_equal(matches, [(1, "outage"), (1, "service outage"), (2, "refund")])


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inlined", "joined"])
def test_topic_table_matches_nested_loop_reference(spark, inline_limit):
    phrases = [*TOPICS, ("", "but"), ("😀", "a"), ("\n", ""), ("a.m_", "acme")]
    topics = TopicTable(
        make_df(spark, TOPIC_PHRASES, *phrases, phrases[0]), inline_limit
    )
    posts = generate_edge_case_rows()["posts"]
    expected = [
        (post_id, anchor, phrase)
        for post_id, _, text, *_ in posts
        for anchor, phrase in phrases
        if text is not None and anchor in text.lower() and phrase in text.lower()
    ]
    assert_rows_equal(
        topics.matches(make_df(spark, POSTS, *posts)).select(
            "post_id", "anchor", "phrase"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def large_topic(tmp_path_factory):
    """Write the edge-case tables with 6,000 extra phrases, most of which match post text only on a prefix."""
    tables = generate_edge_case_rows()
    extra_phrases = [
        ("acme", f"{WORDS[i % len(WORDS)].lower()} {i}") for i in range(6000)
    ]
    tables["topic_phrases"] += [
        *extra_phrases,
        ("acme", "😀"),
        ("acme", "#a"),
        ("acme", "bad"),
    ]
    return write_tables(tmp_path_factory.mktemp("large-topic"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "feed_funnel",
        "feed_to_report",
        "filter_topic",
        "live_negative_alerts",
        "match_phrases",
        "posts_on_topic",
        "topic_expansion",
        "write_messages",
    ],
)
def test_query_matches_sql_for_large_topic(spark, large_topic, name):
    query = named_queries()[name]
    reference_sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper()
    )
    assert assert_matches_sql(query(spark, large_topic), reference_sql, large_topic)


def test_crawl_feed_matches_sql_for_large_topic(spark, large_topic):
    assert_rows_equal(
        crawl_feed(spark, large_topic).drop("payload"),
        fetch_sql_rows(CRAWLED_POSTS, large_topic),
    )
