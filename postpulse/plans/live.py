"""Queries that replay a stored table through a streaming job and return its final results."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.report import report_rows
from postpulse.plans import DEFAULT_ANCHOR
from postpulse.sources.tables import TableReader
from postpulse.sources.workspace import new_temp_folder
from postpulse.streaming import counts
from postpulse.streaming.alerts import LiveNegativeAlerts
from postpulse.streaming.arrivals import LiveDistinctMessages, LiveReplyPairs
from postpulse.streaming.closed_hours import LiveClosedHours
from postpulse.streaming.leaders import LiveHeavyTerms, LiveTopHashtags
from postpulse.streaming.live_report import LiveReport
from postpulse.streaming.replay import Replay


def _replay_stored_table(spark: SparkSession, data_dir: str, table: str) -> Replay:
    return Replay(
        TableReader(spark, data_dir).read(f"stored_{table}").drop("status"),
        "process_time",
    )


def _replay_messages(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        TableReader(spark, data_dir).read("messages"), "arrived_at", "message_id"
    )


def live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics from incrementally updated hourly, hashtag and term counts.

    Columns: section, item, place, hour_ms, n, pct
    """
    stored_tables = TableReader(spark, data_dir).stored()
    job = LiveReport(new_temp_folder(spark, "report"))
    Replay(stored_tables.stacked().drop("status"), "process_time").play(job)
    return report_rows(job.report(stored_tables.summary))


def live_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment counts incrementally, across a restart.

    Late statuses always count toward their event-time hour.

    Columns: hour_ms, sentiment, n
    """
    job = counts.LiveHourlySentiment(new_temp_folder(spark, "hourly"))
    _replay_stored_table(spark, data_dir, "statuses").play_with_restart(job)
    return job.current()


def live_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all-time term counts with first-seen and last-seen timestamps, across a restart.

    Each batch writes only the terms that changed, and retrying a batch after a failure is idempotent.

    Columns: term, freq, first_seen, last_seen
    """
    job = counts.LiveItemCounts(new_temp_folder(spark, "terms"), "term")
    _replay_stored_table(spark, data_dir, "terms").play_with_restart(job)
    return job.current()


def live_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time hashtag counts with first-seen and last-seen timestamps.

    Columns: hashtag, freq, first_seen, last_seen
    """
    job = counts.LiveItemCounts(new_temp_folder(spark, "hashtags"), "hashtag")
    _replay_stored_table(spark, data_dir, "hashtags").play(job)
    return job.current()


def live_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment percentages per topic directly from the raw feed.

    An English post counts once per matching topic. Topics without posts are zero-filled.

    Columns: anchor, n, pct_negative, pct_neutral, pct_positive
    """
    tables = TableReader(spark, data_dir)
    job = counts.LiveTopicSentiment(
        new_temp_folder(spark, "topics"), tables.topics(), tables.lexicon()
    )
    Replay(tables.read("feed_lines"), "line_id").play(job)
    return job.current()


def live_sliding_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent hashtags in one-hour windows that slide every 15 minutes.

    A hashtag needs at least three occurrences in a window. Late rows still count toward their event-time windows.

    Columns: window_ms, hashtag, freq
    """
    job = counts.LiveSlidingHashtags(new_temp_folder(spark, "sliding"))
    _replay_stored_table(spark, data_dir, "hashtags").play(job)
    return job.current()


def live_hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag's occurrences to detect bursts of activity.

    A burst has at least five occurrences and no gap longer than 30 minutes. A late row can merge two bursts.

    Columns: hashtag, first_time, last_time, freq
    """
    job = counts.LiveHashtagBursts(new_temp_folder(spark, "bursts"))
    _replay_stored_table(spark, data_dir, "hashtags").play(job)
    return job.current()


def live_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top five hashtags in the message stream.

    The counts are exact, and the ranking is published after every batch.

    Columns: place, hashtag, freq, pct
    """
    job = LiveTopHashtags(new_temp_folder(spark, "leaders"))
    _replay_messages(spark, data_dir).play(job)
    return job.current()


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms (heavy hitters) using a fixed number of counters.

    The result includes every term that accounts for at least 1/500 of all rows, and none below 1/1000.

    Columns: term, freq, total
    """
    job = LiveHeavyTerms(new_temp_folder(spark, "heavy"))
    _replay_stored_table(spark, data_dir, "terms").play(job)
    return job.current()


def live_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream to one row per post, across a restart.

    This removes the crawler's per-phrase duplicates and the broker's redeliveries, no matter how late a duplicate
    arrives.

    Columns: posted_ms, text
    """
    job = LiveDistinctMessages(new_temp_folder(spark, "distinct"))
    _replay_messages(spark, data_dir).play_with_restart(job)
    return job.log.read()


def live_negative_alerts(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Track negative sentiment alerts for the topic's phrases, across a restart.

    An alert is raised when at least four of a phrase's last ten messages are Negative, and cleared at one or fewer.

    Columns: phrase, raised_id, raised_at, cleared_id, cleared_at
    """
    tables = TableReader(spark, data_dir)
    job = LiveNegativeAlerts(
        new_temp_folder(spark, "alerts"),
        tables.topics().topic(anchor),
        tables.lexicon(),
    )
    _replay_messages(spark, data_dir).play_with_restart(job)
    return job.current()


def live_reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join posts to the replies made within one hour, with the sentiment of each.

    A pair is logged as soon as both posts have arrived, in either order.

    Columns: reply_id, parent_id, delay_ms, reply_sentiment, parent_sentiment
    """
    tables = TableReader(spark, data_dir)
    job = LiveReplyPairs(new_temp_folder(spark, "replies"), tables.lexicon())
    Replay(
        tables.read("posts").select("post_id", "timestamp_ms", "text", "reply_to_id"),
        "post_id",
    ).play(job)
    return job.log.read()


def live_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly sentiment counts, published two hours after each window ends.

    Published windows are immutable and their state is evicted. Messages that arrive later go to a separate table.

    Columns: hour_ms, n_negative, n_neutral, n_positive
    """
    job = LiveClosedHours(
        new_temp_folder(spark, "closed"), TableReader(spark, data_dir).lexicon()
    )
    _replay_messages(spark, data_dir).play(job)
    return job.closed()
