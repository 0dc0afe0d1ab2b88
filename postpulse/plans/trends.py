"""Queries on trends in the stored history and the terms that distinguish its sentiment labels."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import sentiment, sketches, trends, wording
from postpulse.sources.tables import TableReader
from postpulse.sources.workspace import materialize, new_temp_folder


def report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative summary metrics as of the end of each processing day.

    Snapshots use processing time, so late-arriving posts don't change what the dashboard showed on earlier days.

    Columns: day, num_processed, pct_positive, pct_negative, pct_neutral, top_hashtags, top_terms
    """
    return trends.report_as_of(TableReader(spark, data_dir).stored())


def sentiment_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sentiment over a rolling 24-hour window and over the 24 hours preceding it.

    Net sentiment is positive minus negative statuses as a percentage of all statuses. The 24-hour window smooths out
    daily seasonality.

    Columns: hour_ms, n, n_24h, net_24h, net_before
    """
    return sentiment.rolling_sentiment(
        TableReader(spark, data_dir).read("stored_statuses")
    )


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment labels by day, week, day of week and hour of day, and in total.

    Weeks start on Monday. Statuses with an unknown timestamp are excluded, and every level sums to the same total.

    Columns: level, bucket, n, n_negative, n_neutral, n_positive
    """
    return sentiment.sentiment_rollup(
        TableReader(spark, data_dir).read("stored_statuses")
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment label distribution for each hashtag.

    The hashtag table has no labels, so hashtags are re-extracted from the statuses and deduplicated per status.

    Columns: hashtag, n_statuses, n_negative, n_neutral, n_positive, net
    """
    return sentiment.hashtag_sentiment(
        TableReader(spark, data_dir).read("stored_statuses")
    )


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five hashtags with their rank on the previous day.

    ``place_before`` is null if the hashtag was not used on the previous day.

    Columns: day, place, hashtag, freq, pct, place_before
    """
    return trends.daily_top_hashtags(
        TableReader(spark, data_dir).read("stored_hashtags")
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten trending terms relative to the preceding week.

    ``rise`` is the ratio of a term's relative frequencies in the two periods, with add-one smoothing so that it is
    also defined for new terms.

    Columns: day, place, term, freq, freq_before, rise
    """
    return trends.trending_terms(TableReader(spark, data_dir).read("stored_terms"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume spikes and return the top hashtag for each.

    A spike has at least ten statuses and is more than three standard deviations above the mean of the prior 24 hours.

    Columns: hour_ms, n, base_mean, base_sd, n_negative, top_hashtag
    """
    tables = TableReader(spark, data_dir)
    return trends.volume_spikes(
        tables.read("stored_statuses"), tables.read("stored_hashtags")
    )


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most distinctive terms for each sentiment label.

    These show what drives positive or negative sentiment. A term must occur at least five times under the label to
    qualify.

    Columns: sentiment, place, term, freq, freq_other, ratio
    """
    tables = TableReader(spark, data_dir)
    return wording.distinctive_terms(
        tables.texts("stored_statuses"), tables.stop_words()
    )


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations, which single-term counts don't capture.

    A bigram must occur at least five times. ``lift`` is its observed frequency divided by that expected by chance.

    Columns: first_term, second_term, freq, lift
    """
    tables = TableReader(spark, data_dir)
    return wording.collocations(tables.texts("stored_statuses"), tables.stop_words())


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per day and trailing week from materialized daily sketches.

    Each weekly estimate merges seven small daily sketches, so the terms are scanned only once.

    Columns: day, n_rows, terms_day, terms_week
    """
    daily_sketches = sketches.daily_vocabulary_sketches(
        TableReader(spark, data_dir).read("stored_terms")
    )
    return sketches.vocabulary_sizes(
        materialize(daily_sketches, new_temp_folder(spark, "daily-sketches"))
    )
