"""Tests for the query plan properties the jobs rely on at scale: few shuffles, pruned scans and skew handling."""

import re
import time

import pytest
from pyspark.sql import functions as F

from postpulse.operators import analysis, audience, feed, rankings
from postpulse.operators.frames import lookup_join, repeat_rows
from postpulse.operators.messages import decode_messages
from postpulse.operators.topic_insights import topic_hourly_sentiment
from postpulse.plans import dashboard, trends
from postpulse.session import overridden
from postpulse.sources.tables import TableReader
from tests.support import assert_rows_equal, data_dir, get_physical_plan, make_posts_df

MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def tables(spark):
    return TableReader(spark, data_dir("sf0.001"))


def test_crawl_and_analyze_parse_json_once_without_shuffles_or_python_udfs(tables):
    crawled = feed.crawl(tables.read("feed_lines"), tables.topics().topic("acme"))
    for result in (
        crawled,
        analysis.analyze(tables.read("messages"), tables.lexicon()),
    ):
        plan = get_physical_plan(result)
        assert not re.search("Exchange|Python", plan)
        assert plan.count("from_json(") == 1


def test_analyzer_shuffles_only_for_summary_count(tables):
    timestamped = analysis.add_process_time(decode_messages(tables.read("messages")))
    result_tables = analysis.build_result_tables(
        timestamped, tables.lexicon(), tables.stop_words()
    )
    assert [
        name
        for name, df in result_tables.items()
        if "hashpartitioning" in get_physical_plan(df)
    ] == ["summary"]


def test_archive_scan_is_pruned_and_text_column_is_not_shuffled(tables):
    plan = get_physical_plan(
        topic_hourly_sentiment(
            tables.english_posts(), tables.topics(), tables.lexicon()
        )
    )
    assert "EqualTo(lang,en)" in plan
    assert (
        "ReadSchema: struct<post_id:bigint,timestamp_ms:string,text:string,lang:string>"
        in plan
    )
    assert (
        plan.count("hashpartitioning") == 2
        and "text#" not in plan[: plan.rindex("hashpartitioning")]
    )


def test_top_n_queries_apply_limit_before_final_shuffle(spark):
    assert "TakeOrderedAndProject(limit=5" in get_physical_plan(
        dashboard.top_terms(spark, data_dir("sf0.001"))
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        trends.trending_terms(spark, data_dir("sf0.001"))
    )


def test_report_scans_each_table_once(spark):
    report = dashboard.nested_report(spark, data_dir("sf0.001"))
    report.collect()
    final_plans = re.sub(
        r"(?m)^( *\W*)\+- == Initial Plan ==\n(\1 .*\n)*", "", get_physical_plan(report)
    )
    assert final_plans.count("FileScan") == 4


def test_lookup_join_to_aggregate_uses_skew_join(spark):
    ids = spark.range(200_000, numPartitions=8)
    facts = ids.selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "xxhash64(id) AS load"
    )
    with overridden(spark, MANY_TASKS_SETTINGS | LOW_SKEW_THRESHOLD_SETTINGS):
        key_counts = facts.groupBy("key").count()
        joined = lookup_join(facts, key_counts, "key").selectExpr(
            "count(*)", "max(load)", "max(count)"
        )
        assert joined.collect()[0][0] == 200_000
    assert "skew=true" in get_physical_plan(joined)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    copies = repeat_rows(
        spark.range(1).selectExpr("'hot' AS key", "100001L AS n"), "n", chunk=1000
    )
    partition_counts = [
        row["count"] for row in copies.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 100_001 and max(partition_counts) < 30_000


def test_small_table_is_repartitioned_evenly_when_half_its_rows_are_identical(
    spark, tmp_path
):
    posts = spark.range(40_000, numPartitions=1).selectExpr(
        "id * (id % 2) AS post_id", "sha(string(post_id)) AS text"
    )
    posts.write.parquet(str(tmp_path / "posts.parquet"))
    partition_counts = (
        TableReader(spark, str(tmp_path))
        .texts("posts")
        .groupBy(F.spark_partition_id())
        .count()
    )
    min_rows, max_rows = partition_counts.selectExpr("min(count)", "max(count)").first()
    assert max_rows <= min(min_rows + 1, 20_000)


def test_large_post_is_fully_processed_in_linear_time(spark, lexicon):
    posts = make_posts_df(spark, " ".join(f"@u{i} good" for i in range(60_000)))
    start_time = time.perf_counter()
    assert_rows_equal(
        audience.mention_sentiment(posts, lexicon).selectExpr("sum(n_positive)"),
        [(60_000,)],
    )
    assert time.perf_counter() - start_time < 60


def test_full_ranking_is_correct_across_partitions_with_many_ties(spark):
    terms = spark.range(1100).selectExpr("format_string('t%04d', id % 1000) AS term")
    with overridden(spark, MANY_TASKS_SETTINGS):
        assert_rows_equal(
            rankings.full_ranking(terms, "term").select("term", "place", "covered_pct"),
            [(f"t{i:04d}", i + 1, (i + 1 + min(i + 1, 100)) / 11) for i in range(1000)],
        )


def test_sentiment_changes_are_counted_when_one_author_spans_all_partitions(
    spark, lexicon
):
    text_expr = (
        "if(id BETWEEN 600 AND 2399, 'aa', array('good', 'bad', 'aa')[id % 3]) AS text"
    )
    posts = spark.range(3000).selectExpr("id AS post_id", "1L AS author_id", text_expr)
    with overridden(spark, MANY_TASKS_SETTINGS):
        assert_rows_equal(
            audience.author_sentiment(posts, lexicon),
            [(1, 3000, 400, 400, 799, "Negative")],
        )
