"""Sentiment aggregations over stored statuses: hourly counts, totals, rollups and rolling windows."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import (
    REPORT_LABELS,
    label_counts,
    net_sentiment,
    percent,
    normalize_stored_label,
    sums,
)
from postpulse.functions.text import extract_distinct_hashtags
from postpulse.functions.times import (
    HOUR_MS,
    epoch_ms_to_date,
    has_known_time,
    hour_key,
)
from postpulse.operators.frames import literal_dataframe, union_all

FillMode = Literal["all", "first"]

_COUNT_COLUMNS = ("n", "n_negative", "n_neutral", "n_positive")


def _hour() -> Column:
    return hour_key("status_time").alias("hour_ms")


def observed_hours(statuses: DataFrame) -> DataFrame:
    """Return the distinct hours with at least one status."""
    return statuses.select(_hour()).distinct()


def hourly_sentiment(statuses: DataFrame) -> DataFrame:
    """Count statuses by posting hour and label. Supports streaming DataFrames."""
    return statuses.groupBy(_hour(), normalize_stored_label().alias("sentiment")).agg(
        F.count("*").alias("n")
    )


def pivot_hourly(hourly: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot ``hourly_sentiment`` to one column per label.

    Unexpected labels still produce a row for their hour but are not counted in any label column.
    """
    return hourly.groupBy("hour_ms").agg(
        *[
            F.expr(f"sum(if(sentiment = '{label}', n, 0)) AS {label}")
            for label in REPORT_LABELS
        ],
        *extra_aggs,
    )


def hourly_wide(statuses: DataFrame) -> DataFrame:
    """Return the same rows as ``pivot_hourly(hourly_sentiment(statuses))`` using a single shuffle."""
    return statuses.groupBy(_hour()).agg(*label_counts(REPORT_LABELS, prefix=""))


def _has_point_sql(label: str, fill: FillMode) -> str:
    """Build a SQL predicate for whether a wide hourly row produces a data point for ``label``."""
    if fill not in ("all", "first"):
        raise ValueError(f"fill must be 'all' or 'first', not {fill!r}")
    preceding_labels = REPORT_LABELS[: REPORT_LABELS.index(label)]
    if fill == "all" or not preceding_labels:
        return "true"
    return f"{label} > 0 OR " + " AND ".join(
        f"{other} > 0" for other in preceding_labels
    )


def fill_hourly(wide_df: DataFrame, fill: FillMode = "all") -> DataFrame:
    """Unpivot to one row per observed hour and label, zero-filling missing labels.

    With ``fill='first'``, only the first missing label is filled, in the order positive, negative, neutral.
    """
    points = ", ".join(
        f"'{label}', {label}, {_has_point_sql(label, fill)}" for label in REPORT_LABELS
    )
    stacked = wide_df.selectExpr(
        "hour_ms", f"stack({len(REPORT_LABELS)}, {points}) AS (sentiment, n, kept)"
    )
    return stacked.filter("kept").drop("kept")


def hourly_series(wide_df: DataFrame, fill: FillMode = "all") -> DataFrame:
    """Collect a sorted time series per label. Its size depends on the hours covered, not on the number of posts."""
    series = ", ".join(
        f"""struct('{label}' AS sentiment, sort_array(
            collect_list(struct(hour_ms, {label} AS n)) FILTER (WHERE {_has_point_sql(label, fill)})) AS points)"""
        for label in REPORT_LABELS
    )
    return wide_df.selectExpr(f"array({series}) AS series").select(F.inline("series"))


def total_processed(statuses: DataFrame) -> DataFrame:
    """Count all statuses, regardless of label."""
    return statuses.agg(F.count("*").alias("num_processed"))


def sentiment_counts(statuses: DataFrame) -> DataFrame:
    """Count statuses per label. The three expected labels are always included."""
    defaults = literal_dataframe(
        statuses.sparkSession,
        "sentiment string, n int",
        [(label, 0) for label in REPORT_LABELS],
    )
    observed = statuses.select(
        normalize_stored_label().alias("sentiment"), F.lit(1).alias("n")
    )
    return union_all([observed, defaults]).groupBy("sentiment").agg(*sums("n"))


def sentiment_share(statuses: DataFrame) -> DataFrame:
    """Return ``sentiment_counts`` with each label's percentage of all statuses."""
    counts = sentiment_counts(statuses)
    return counts.withColumn(
        "pct", percent(F.col("n"), counts.agg(F.sum("n")).scalar())
    )


def hashtag_sentiment(statuses: DataFrame) -> DataFrame:
    """Compute label counts and net sentiment for the statuses containing each hashtag."""
    return (
        statuses.select(
            "sentiment", F.explode(extract_distinct_hashtags("status")).alias("hashtag")
        )
        .groupBy("hashtag")
        .agg(F.count("*").alias("n_statuses"), *label_counts())
        .withColumn("net", net_sentiment("n_statuses"))
    )


def known_time_hourly_counts(statuses: DataFrame) -> DataFrame:
    """Count statuses with a known posting time by hour, in total (``n``) and per label."""
    return (
        statuses.filter(has_known_time())
        .groupBy(_hour())
        .agg(F.count("*").alias("n"), *label_counts())
    )


def explode_rolling_window(hourly: DataFrame, window_hours: int) -> DataFrame:
    """Replicate each row for its own hour and the next ``window_hours - 1`` hours, with the offset as ``age``.

    Grouping the result by ``hour_ms`` computes a rolling window without a global sort.
    """
    exploded = hourly.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1)))
    )
    return exploded.withColumn("hour_ms", F.expr(f"hour_ms + age * {HOUR_MS}L"))


def rolling_sentiment(statuses: DataFrame) -> DataFrame:
    """For each hour with statuses, compute net sentiment over the trailing 24 hours and the 24 hours before that."""
    return (
        explode_rolling_window(known_time_hourly_counts(statuses), 48)
        .withColumn("balance", F.expr("n_positive - n_negative"))
        .groupBy("hour_ms")
        .agg(
            F.expr("sum(n) FILTER (WHERE age = 0) AS n"),
            F.expr("sum(n) FILTER (WHERE age < 24) AS n_24h"),
            F.expr(
                "100D * sum(balance) FILTER (WHERE age < 24) / sum(n) FILTER (WHERE age < 24) AS net_24h"
            ),
            F.expr(
                "100D * sum(balance) FILTER (WHERE age > 23) / sum(n) FILTER (WHERE age > 23) AS net_before"
            ),
        )
        .filter("n > 0")
    )


def sentiment_rollup(statuses: DataFrame) -> DataFrame:
    """Roll up hourly label counts by day, week, weekday and hour of day, plus a grand total."""
    buckets = F.expr(f"""
        map('day', string(day),
            'week', string(date_sub(day, weekday(day))),
            'weekday', string(weekday(day) + 1),
            'clock_hour', lpad(string(pmod(hour_ms div {HOUR_MS}, 24)), 2, '0'),
            'all', 'all')
    """)
    return (
        known_time_hourly_counts(statuses)
        .withColumn("day", epoch_ms_to_date(F.col("hour_ms")))
        .select(F.explode(buckets).alias("level", "bucket"), *_COUNT_COLUMNS)
        .groupBy("level", "bucket")
        .agg(*sums(*_COUNT_COLUMNS))
    )
