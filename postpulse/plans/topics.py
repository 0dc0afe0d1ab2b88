"""Queries across all tracked topics, over the archived English posts."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import topic_insights
from postpulse.sources.tables import TableReader


def topic_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment labels per topic and hour.

    As in the crawler, a post is counted once per matching phrase. Every hour with a match has a row for each of the
    three labels.

    Columns: anchor, hour_ms, sentiment, n
    """
    tables = TableReader(spark, data_dir)
    return topic_insights.topic_hourly_sentiment(
        tables.english_posts(), tables.topics(), tables.lexicon()
    )


def topic_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags and terms for each topic.

    This produces each topic's dashboard rankings without running a separate crawler per topic.

    Columns: anchor, kind, place, item, freq, pct
    """
    tables = TableReader(spark, data_dir)
    return topic_insights.topic_top_lists(
        tables.english_posts(), tables.topics(), tables.stop_words()
    )


def phrase_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per topic phrase and day.

    The IDs of the posts with the lowest and highest compound scores are included as examples.

    Columns: anchor, phrase, day, n_posts, n_negative, n_positive, net, worst_post_id, best_post_id
    """
    tables = TableReader(spark, data_dir)
    return topic_insights.phrase_sentiment_daily(
        tables.english_posts(), tables.topics(), tables.lexicon()
    )


def sentiment_by_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how double counting, reposts and high-volume authors bias each topic's label distribution.

    The weightings are 'per_match', 'per_post', 'originals' (no reposts) and 'per_author' (equal weight per author).

    Columns: anchor, weighting, total_weight, pct_negative, pct_neutral, pct_positive
    """
    tables = TableReader(spark, data_dir)
    return topic_insights.sentiment_by_weighting(
        tables.english_posts(), tables.topics(), tables.lexicon()
    )


def phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest hashtags to add to each topic's phrases.

    A candidate occurs both in matched posts and in posts that contain the anchor but match no phrase. The ten
    candidates with the most unmatched posts are returned for each topic.

    Columns: anchor, place, hashtag, n_missed, n_caught
    """
    tables = TableReader(spark, data_dir)
    return topic_insights.phrase_candidates(tables.english_posts(), tables.topics())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the compound score for each topic.

    Quantiles distinguish a polarized audience from a neutral one, even when their mean scores are equal.

    Columns: anchor, n, p05, p25, p50, p75, p95
    """
    tables = TableReader(spark, data_dir)
    return topic_insights.score_quantiles(
        tables.english_posts(), tables.topics(), tables.lexicon()
    )
