"""Audience analytics for authors, mentioned accounts, reposts and reply threads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import NEUTRAL, POLAR_LABELS, label_counts, sums
from postpulse.functions.text import extract_distinct_mentions
from postpulse.functions.times import HOUR_MS, epoch_ms, floor_to
from postpulse.operators import graphs
from postpulse.operators.frames import with_computed
from postpulse.operators.ordering import BLOCK_COLUMN, assign_range_blocks, top
from postpulse.operators.scoring import SCORES, label_posts, score_distinct
from postpulse.operators.words import Lexicon
from postpulse.sources.workspace import materialize


def _posts_with_mentions(posts: DataFrame) -> DataFrame:
    return with_computed(
        posts.filter(F.col("text").contains("@")),
        handles=extract_distinct_mentions("text"),
    )


def mention_sentiment(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts, distinct authors and sentiment labels for each mentioned account."""
    return (
        label_posts(_posts_with_mentions(posts), lexicon)
        .select("post_id", "author_id", "sentiment", "handles")
        .distinct()
        .withColumn("handle", F.explode("handles"))
        .groupBy("handle")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            *label_counts(POLAR_LABELS),
        )
    )


def mention_rank(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute account PageRank, where each post adds an edge from its author to every other account it mentions."""
    edges = (
        _posts_with_mentions(posts.filter("author_handle IS NOT NULL"))
        .select("post_id", F.lower("author_handle").alias("source"), "handles")
        .distinct()
        .withColumn("target", F.explode("handles"))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return graphs.page_rank(edges, iterations, damping).toDF(
        "handle", "score", "n_mentioners"
    )


def author_sentiment(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each author's label counts, number of polarity changes between posts, and latest non-neutral sentiment.

    To handle skew from prolific authors, posts are split into blocks by id range. Polarity changes are counted
    within each block and then across the boundaries of adjacent blocks.
    """
    labelled = score_distinct(
        posts.select("post_id", "author_id", "text").dropna(), "text", lexicon
    ).select(
        "post_id", "author_id", F.nullif("sentiment", F.lit(NEUTRAL)).alias("sentiment")
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("author_id", BLOCK_COLUMN)
        .orderBy("post_id")
        .rowsBetween(*preceding_rows)
    )
    author_window = (
        Window.partitionBy("author_id")
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(*preceding_rows)
    )
    block_stats = (
        assign_range_blocks(labelled, ["author_id", "post_id"])
        .withColumn(
            "previous", F.last("sentiment", ignorenulls=True).over(block_window)
        )
        .groupBy("author_id", BLOCK_COLUMN)
        .agg(
            F.count("*").alias("n_posts"),
            *label_counts(POLAR_LABELS),
            F.expr("count_if(sentiment != previous) AS n_swings"),
            F.expr(
                "min_by(sentiment, post_id) FILTER (WHERE sentiment IS NOT NULL) AS first_opinion"
            ),
            F.expr(
                "max_by(sentiment, post_id) FILTER (WHERE sentiment IS NOT NULL) AS last_opinion"
            ),
        )
    )
    return (
        block_stats.withColumn(
            "previous", F.last("last_opinion", ignorenulls=True).over(author_window)
        )
        .groupBy("author_id")
        .agg(
            *sums("n_posts", "n_negative", "n_positive"),
            F.expr("sum(n_swings) + count_if(first_opinion != previous) AS n_swings"),
            F.expr(
                f"max_by(last_opinion, {BLOCK_COLUMN}) FILTER (WHERE last_opinion IS NOT NULL) AS last_opinion"
            ),
        )
    )


def viral_posts(posts: DataFrame, lexicon: Lexicon, k: int = 100) -> DataFrame:
    """Return the ``k`` most reposted posts with their distinct reposter count, peak hour and sentiment."""
    hour = floor_to(epoch_ms("timestamp_ms"), HOUR_MS).alias("hour_ms")
    reposts = materialize(
        posts.filter("repost_of_id IS NOT NULL")
        .select("post_id", F.col("repost_of_id").alias("source_id"), "author_id", hour)
        .distinct()
    )
    repost_counts = reposts.groupBy("source_id").agg(F.count("*").alias("n_reposts"))
    top_posts = F.broadcast(
        materialize(top(repost_counts, "n_reposts", "source_id", k))
    )
    viral_reposts = reposts.join(top_posts, "source_id", "left_semi")
    author_counts = viral_reposts.groupBy("source_id").agg(
        F.count_distinct("author_id").alias("n_authors")
    )
    peak_hours = (
        viral_reposts.filter("hour_ms IS NOT NULL")
        .groupBy("source_id", "hour_ms")
        .count()
        .groupBy("source_id")
        .agg(
            F.expr("min(struct(-count, hour_ms)).hour_ms AS peak_hour_ms"),
            F.max("count").alias("n_peak"),
        )
    )
    source_posts = posts.selectExpr("post_id AS source_id", "text").join(
        top_posts, "source_id", "left_semi"
    )
    labels = score_distinct(source_posts, "text", lexicon)
    return (
        author_counts.join(top_posts, "source_id")
        .join(peak_hours, "source_id", "left")
        .join(labels, "source_id", "left")
        .select(
            "place",
            "source_id",
            "n_reposts",
            "n_authors",
            "peak_hour_ms",
            "n_peak",
            "sentiment",
        )
    )


def reply_threads(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the size, depth, author count and sentiment counts of each thread with at least two posts.

    A reply belongs to a thread only if its parent post is present and has a smaller id, which also
    prevents cycles.
    """
    nodes = posts.selectExpr(
        "post_id AS node", "reply_to_id AS parent", "author_id", "text"
    )
    labelled = materialize(score_distinct(nodes, "text", lexicon).drop(*SCORES))
    edges = labelled.filter("parent < node").join(
        labelled.selectExpr("node AS parent"), "parent", "left_semi"
    )
    replies = graphs.forest_roots(edges)
    roots = replies.selectExpr("root AS node", "root", "0 AS depth").distinct()
    return (
        labelled.join(replies.unionByName(roots), "node")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.count("*").alias("n_posts"),
            F.max("depth").alias("depth"),
            F.count_distinct("author_id").alias("n_authors"),
            *label_counts(POLAR_LABELS),
        )
    )
