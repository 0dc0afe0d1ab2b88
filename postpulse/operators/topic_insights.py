"""Metrics for all tracked topics at once, computed directly from the post archive.

The archive contains duplicate posts. Each operator projects posts to the few columns it needs before
deduplicating, which minimizes shuffle size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import (
    LABELS,
    POLAR_LABELS,
    has_label,
    label_counts,
    net_sentiment,
    percent,
    sums,
)
from postpulse.functions.text import (
    clean_tokens,
    extract_hashtags,
    extract_distinct_hashtags,
)
from postpulse.functions.times import HOUR_MS, epoch_ms_to_date, floor_to
from postpulse.operators.feed import filter_valid_timestamps
from postpulse.operators.frames import with_computed
from postpulse.operators.ordering import top_per_group
from postpulse.operators.rankings import TOP_K, frequency_order
from postpulse.operators.scoring import score_distinct
from postpulse.operators.topics import TopicTable
from postpulse.operators.words import Lexicon, StopWords
from postpulse.sources.workspace import materialize

QUANTILE_PERCENTS = (5, 25, 50, 75, 95)


def topic_hourly_sentiment(
    posts: DataFrame, topics: TopicTable, lexicon: Lexicon
) -> DataFrame:
    """Count phrase matches by topic, hour and label, zero-filling labels missing from an hour."""
    hour = floor_to(F.col("posted_ms"), HOUR_MS).alias("hour_ms")
    label_counts_sql = ", ".join(
        f"'{label}', sum(if(sentiment = '{label}', matches, 0))" for label in LABELS
    )
    topic_posts = topics.members(filter_valid_timestamps(posts)).withColumn(
        "matches", F.size("phrases")
    )
    return (
        score_distinct(
            topic_posts.select("post_id", "anchor", hour, "matches", "text"),
            "text",
            lexicon,
        )
        .groupBy("anchor", "hour_ms")
        .agg(F.expr(f"map({label_counts_sql}) AS counts"))
        .select("anchor", "hour_ms", F.explode("counts").alias("sentiment", "n"))
    )


def topic_top_lists(
    posts: DataFrame, topics: TopicTable, stop_words: StopWords, k: int = TOP_K
) -> DataFrame:
    """Return each topic's top ``k`` hashtags and terms. A post counts once per matching phrase.

    The full text is needed, so posts are deduplicated first. Each text is then shuffled only once, regardless of
    how many topics it matches.
    """
    items_by_kind = F.create_map(
        F.lit("hashtag"), extract_hashtags("text"), F.lit("term"), clean_tokens("text")
    )
    is_stop_word = F.expr("kind = 'term' AND item = word")
    counts = materialize(
        topics.members(
            filter_valid_timestamps(posts).select("post_id", "text").distinct()
        )
        .select(
            "anchor",
            F.size("phrases").alias("freq"),
            F.explode(items_by_kind).alias("kind", "items"),
        )
        .select("anchor", "freq", "kind", F.explode("items").alias("item"))
        .join(stop_words.joinable(stop_words.table), is_stop_word, "left_anti")
        .groupBy("anchor", "kind", "item")
        .agg(*sums("freq"))
    )
    return (
        top_per_group(counts, ["anchor", "kind"], frequency_order("item"), k)
        .join(
            counts.groupBy("anchor", "kind").agg(F.sum("freq").alias("total")),
            ["anchor", "kind"],
        )
        .selectExpr(
            "anchor", "kind", "place", "item", "freq", "100D * freq / total AS pct"
        )
    )


def phrase_sentiment_daily(
    posts: DataFrame, topics: TopicTable, lexicon: Lexicon
) -> DataFrame:
    """Compute the post count, net sentiment, and lowest- and highest-scoring posts per phrase and day."""
    day = epoch_ms_to_date(F.col("posted_ms")).alias("day")
    topic_posts = topics.members(filter_valid_timestamps(posts)).select(
        "post_id", "anchor", "phrases", day, "text"
    )
    return (
        score_distinct(topic_posts, "text", lexicon)
        .withColumn("phrase", F.explode("phrases"))
        .groupBy("anchor", "phrase", "day")
        .agg(
            F.count("*").alias("n_posts"),
            *label_counts(POLAR_LABELS),
            net_sentiment("n_posts").alias("net"),
            F.expr("min(struct(compound, post_id)).post_id AS worst_post_id"),
            F.expr("min(struct(0 - compound, post_id)).post_id AS best_post_id"),
        )
    )


def sentiment_by_weighting(
    posts: DataFrame, topics: TopicTable, lexicon: Lexicon
) -> DataFrame:
    """Compute each topic's label percentages weighted by match, by post, by original post and by author."""
    topic_posts = topics.members(posts).selectExpr(
        "post_id",
        "anchor",
        "author_id",
        "size(phrases) AS matches",
        "repost_of_id IS NULL AS is_original",
        "text",
    )
    by_author = (
        score_distinct(topic_posts, "text", lexicon)
        .groupBy("anchor", "author_id", "sentiment")
        .agg(
            F.sum("matches").alias("per_match"),
            F.count("*").alias("per_post"),
            F.count_if("is_original").alias("originals"),
        )
    )
    author_weight = F.col("per_post") / F.sum("per_post").over(
        Window.partitionBy("anchor", "author_id")
    )
    label_pcts = [
        percent(
            F.sum(F.when(has_label(label), F.col("weight"))), F.sum("weight")
        ).alias(f"pct_{label.lower()}")
        for label in LABELS
    ]
    return (
        by_author.withColumn(
            "per_author", F.when(F.isnotnull("author_id"), author_weight)
        )
        .unpivot(
            ["anchor", "sentiment"],
            ["per_match", "per_post", "originals", "per_author"],
            "weighting",
            "weight",
        )
        .groupBy("anchor", "weighting")
        .agg(F.sum("weight").alias("total_weight"), *label_pcts)
        .filter("total_weight > 0")
    )


def phrase_candidates(posts: DataFrame, topics: TopicTable, k: int = 10) -> DataFrame:
    """Return the ``k`` hashtags per topic that occur in matched posts and would add the most unmatched posts."""
    counts = (
        with_computed(
            topics.mentions(posts.filter(F.col("text").contains("#"))),
            tags=extract_distinct_hashtags("text"),
        )
        .selectExpr("post_id", "anchor", "size(phrases) > 0 AS caught", "tags")
        .distinct()
        .withColumn("hashtag", F.explode("tags"))
        .groupBy("anchor", "hashtag")
        .agg(
            F.expr("count_if(NOT caught) AS n_missed"),
            F.expr("count_if(caught) AS n_caught"),
        )
        .filter("n_missed > 0 AND n_caught > 0 AND hashtag != anchor")
    )
    top_candidates = top_per_group(
        counts, ["anchor"], [F.desc("n_missed"), F.desc("n_caught"), "hashtag"], k
    )
    return top_candidates.select("anchor", "place", "hashtag", "n_missed", "n_caught")


def score_quantiles(
    posts: DataFrame,
    topics: TopicTable,
    lexicon: Lexicon,
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate compound score quantiles per topic, using mergeable sketches with rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "compound", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        score_distinct(
            topics.members(posts).select("post_id", "anchor", "text"), "text", lexicon
        )
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .selectExpr(
            "anchor",
            "n",
            *[
                f"quantiles[{i}] AS p{percentile:02d}"
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
