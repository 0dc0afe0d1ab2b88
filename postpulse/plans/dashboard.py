"""Dashboard queries over the four stored tables."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions import text, times
from postpulse.jobs.board import ReportStore
from postpulse.operators import batches, rankings, sentiment
from postpulse.operators.report import report, report_rows
from postpulse.sources.tables import TableReader
from postpulse.sources.workspace import new_temp_folder


def _read_stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return TableReader(spark, data_dir).read(f"stored_{table}")


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as JSON and return the same metrics as rows.

    The sections are 'stats', 'sentiment', 'hourly', 'hashtag' and 'term'. Percentages are relative to all rows, not
    just the top five.

    Columns: section, item, place, hour_ms, n, pct
    """
    return report_rows(
        ReportStore(new_temp_folder(spark, "reports")).publish(
            nested_report(spark, data_dir)
        )
    )


def nested_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report as a single nested row.

    Columns: stats, sentiment, hourly, hashtags, terms
    """
    return report(TableReader(spark, data_dir).stored())


def hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status timestamp with its hourly bucket.

    Columns: status_time, hour_ms
    """
    return _read_stored_table(spark, data_dir, "statuses").select(
        "status_time", times.hour_key("status_time").alias("hour_ms")
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored hashtag with its normalized grouping key.

    Columns: hashtag, key
    """
    distinct_hashtags = (
        _read_stored_table(spark, data_dir, "hashtags").select("hashtag").distinct()
    )
    return distinct_hashtags.withColumn("key", text.normalize_key("hashtag"))


def observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with at least one status.

    Columns: hour_ms
    """
    return sentiment.observed_hours(_read_stored_table(spark, data_dir, "statuses"))


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses per hour and label.

    Columns: hour_ms, sentiment, n
    """
    return sentiment.hourly_sentiment(_read_stored_table(spark, data_dir, "statuses"))


def pivot_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the hourly counts into one column per label.

    Columns: hour_ms, positive, negative, neutral
    """
    return sentiment.pivot_hourly(hourly_sentiment(spark, data_dir))


def hourly_sentiment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly label counts in wide format for charting.

    Late-arriving statuses are counted in the hour they were posted. Hours with no statuses are omitted.

    Columns: hour_ms, positive, negative, neutral
    """
    return sentiment.hourly_wide(_read_stored_table(spark, data_dir, "statuses"))


def fill_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for all three labels in every observed hour, zero-filling missing labels.

    Columns: hour_ms, sentiment, n
    """
    return sentiment.fill_hourly(hourly_sentiment_wide(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series per label, zero-filling only the first missing label in each hour.

    The label order is positive, negative, neutral. This supports charts that expect a partial fill; the report fills
    all three.

    Columns: sentiment, points
    """
    return sentiment.hourly_series(hourly_sentiment_wide(spark, data_dir), fill="first")


def total_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored statuses.

    Columns: num_processed
    """
    return sentiment.total_processed(_read_stored_table(spark, data_dir, "statuses"))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses per label.

    Columns: sentiment, n
    """
    return sentiment.sentiment_counts(_read_stored_table(spark, data_dir, "statuses"))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of every stored label, including unexpected ones.

    Null and empty labels are counted as 'unknown' to expose errors from an earlier scorer.

    Columns: sentiment, n, pct
    """
    return sentiment.sentiment_share(_read_stored_table(spark, data_dir, "statuses"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per hashtag.

    Columns: hashtag, freq
    """
    return rankings.item_counts(
        _read_stored_table(spark, data_dir, "hashtags"), "hashtag"
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per term.

    Columns: term, freq
    """
    return rankings.item_counts(_read_stored_table(spark, data_dir, "terms"), "term")


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent hashtags and their shares.

    Columns: place, hashtag, freq, pct
    """
    return rankings.top_items(hashtag_counts(spark, data_dir), "hashtag")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms and their shares.

    Columns: place, term, freq, pct
    """
    return rankings.top_items(term_counts(spark, data_dir), "term")


def hashtag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hashtags by frequency and compute their shares.

    Frequency counts occurrences rather than posts and is case-insensitive. Ties are broken by code point order.

    Columns: hashtag, freq, pct, place
    """
    return rankings.full_ranking(
        _read_stored_table(spark, data_dir, "hashtags"), "hashtag"
    ).drop("covered_pct")


def term_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by frequency and compute their individual and cumulative shares.

    The cumulative share shows the vocabulary size needed to cover a given percentage of all occurrences.

    Columns: term, freq, pct, place, covered_pct
    """
    return rankings.full_ranking(_read_stored_table(spark, data_dir, "terms"), "term")


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed batches.

    Columns: num_batch
    """
    return batches.batch_statistics(
        _read_stored_table(spark, data_dir, "batches")
    ).select("num_batch")


def avg_batch_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time between batches, in whole seconds.

    Columns: avg_time_window
    """
    return batches.batch_statistics(
        _read_stored_table(spark, data_dir, "batches")
    ).select("avg_time_window")


def batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between consecutive batches, in seconds.

    A gap well above the trigger interval means that the analyzer was lagging, was stopped or had no input.

    Columns: process_time, gap_s
    """
    return batches.batch_gaps(_read_stored_table(spark, data_dir, "batches"))


def analyzer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize batches into continuous analyzer runs and report the gaps between them.

    A gap of more than one minute ends a run.

    Columns: run_start, run_end, n_batches, n_statuses, largest_batch, pause_s
    """
    return batches.analyzer_runs(_read_stored_table(spark, data_dir, "batches"))


def processing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily percentiles of the latency from posting to processing.

    The percentiles are exact. A status is late if it was processed after its posting hour ended.

    Columns: day, n, p50_s, p95_s, p99_s, max_s, n_late
    """
    return batches.processing_lag(_read_stored_table(spark, data_dir, "statuses"))
