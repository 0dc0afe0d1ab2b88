"""Trend analysis: daily top hashtags, trending terms, volume spikes and point-in-time reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import REPORT_LABELS, label_counts, sums
from postpulse.functions.times import has_known_time, hour_key, utc_day
from postpulse.operators.analysis import ResultTables
from postpulse.operators.frames import union_all
from postpulse.operators.ordering import top_per_group
from postpulse.operators.rankings import (
    TOP_K,
    frequency_order,
    dated_occurrences,
    occurrences,
)
from postpulse.operators.sentiment import (
    known_time_hourly_counts,
    explode_rolling_window,
)
from postpulse.sources.workspace import materialize


def smoothed_ratio_order(baseline_col: str, item_col: str) -> list[Column]:
    """Sort by ``(freq + 1) / (baseline_col + 1)`` descending, with enough precision to distinguish all ratios."""
    ratio = F.expr(
        f"cast(freq + 1 AS decimal(23, 9)) / cast({baseline_col} + 1 AS decimal(14, 0))"
    )
    return [ratio.desc(), *frequency_order(item_col)]


def smoothed_ratio(total: str, baseline_freq: str, baseline_total: str) -> Column:
    """Return the ratio of ``freq``'s share of its total to the baseline share, with add-one smoothing."""
    return F.expr(
        f"((freq + 1) / ({total} + 1)) / (({baseline_freq} + 1) / ({baseline_total} + 1))"
    )


def _daily_counts(df: DataFrame, item_col: str) -> DataFrame:
    return materialize(
        dated_occurrences(df, item_col)
        .groupBy("day", item_col)
        .agg(F.count("*").alias("freq"))
    )


def daily_top_hashtags(hashtags: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each day's top ``k`` hashtags with their share and previous-day rank, which may exceed ``k``.

    The previous rank is one plus the number of higher-ranked hashtags, which avoids ranking any day in full.
    """
    counts = _daily_counts(hashtags, "hashtag")
    previous_counts = counts.selectExpr(
        "date_add(day, 1) AS day", "hashtag", "freq AS freq_before"
    )
    top_hashtags = top_per_group(counts, ["day"], frequency_order("hashtag"), k)
    recurring_hashtags = top_hashtags.select("day", "hashtag").join(
        previous_counts, ["day", "hashtag"]
    )
    previous_ranks = (
        previous_counts.toDF("day", "rival", "rival_freq")
        .join(recurring_hashtags, "day")
        .filter(
            "rival_freq > freq_before OR rival_freq = freq_before AND rival <= hashtag"
        )
        .groupBy("day", "hashtag")
        .agg(F.expr("int(count(*)) AS place_before"))
    )
    return (
        top_hashtags.join(
            counts.groupBy("day").agg(F.sum("freq").alias("total")), "day"
        )
        .join(previous_ranks, ["day", "hashtag"], "left")
        .selectExpr(
            "day",
            "place",
            "hashtag",
            "freq",
            "100D * freq / total AS pct",
            "place_before",
        )
    )


def trending_terms(
    terms: DataFrame, k: int = 10, min_freq: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Return each day's ``k`` terms whose share rose most relative to the previous ``lookback_days`` calendar days."""
    counts = _daily_counts(terms, "term")
    totals = (
        counts.groupBy("day")
        .agg(*sums("freq"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.expr("sum(if(age = 0, freq, 0)) AS total"),
            F.expr("sum(if(age > 0, freq, 0)) AS total_before"),
        )
        .filter("total_before > 0")
    )
    lookback_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = counts.withColumn(
        "freq_before", F.coalesce(F.sum("freq").over(lookback_window), F.lit(0))
    )
    frequent_terms = with_baseline.filter(F.col("freq") >= min_freq)
    growth_ratio = smoothed_ratio("total", "freq_before", "total_before")
    return (
        top_per_group(
            frequent_terms, ["day"], smoothed_ratio_order("freq_before", "term"), k
        )
        .join(totals, "day")
        .select(
            "day", "place", "term", "freq", "freq_before", growth_ratio.alias("rise")
        )
    )


def volume_spikes(
    statuses: DataFrame, hashtags: DataFrame, min_count: int = 10, z_threshold: int = 3
) -> DataFrame:
    """Return the hours with a volume spike, each with its top hashtag.

    A spike is more than ``z_threshold`` standard deviations above the mean of the previous 24 hours. The
    comparison uses integer arithmetic, so rounding errors cannot flag an hour exactly at the threshold.
    """
    spikes = (
        explode_rolling_window(known_time_hourly_counts(statuses), 25)
        .withColumn("base", F.expr("cast(if(age > 0, n, 0) AS decimal(13, 0))"))
        .groupBy("hour_ms")
        .agg(
            F.expr("sum(if(age = 0, n, 0)) AS n"),
            F.expr("sum(if(age = 0, n_negative, 0)) AS n_negative"),
            F.expr("sum(base) AS base_sum"),
            F.expr("24 * sum(base * base) - sum(base) * sum(base) AS spread"),
        )
        .withColumn("excess", F.expr("24 * n - base_sum"))
        .filter(
            f"n >= {min_count} AND excess > 0 AND excess * excess > {z_threshold**2} * spread"
        )
        .selectExpr(
            "hour_ms",
            "n",
            "double(base_sum) / 24 AS base_mean",
            "sqrt(spread) / 24 AS base_sd",
            "n_negative",
        )
    )
    counts = (
        occurrences(hashtags.filter(has_known_time()), "hashtag")
        .groupBy(hour_key("status_time").alias("hour_ms"), "hashtag")
        .agg(F.count("*").alias("freq"))
    )
    top_hashtags = top_per_group(counts, ["hour_ms"], frequency_order("hashtag"), 1)
    return spikes.join(
        top_hashtags.selectExpr("hour_ms", "hashtag AS top_hashtag"), "hour_ms", "left"
    )


def _top_k_candidates(df: DataFrame, item_col: str, k: int) -> DataFrame:
    """Return each processing day's top ``k`` items by cumulative count, among those that occurred that day."""
    window = Window.partitionBy(item_col).orderBy("day")
    counts = (
        occurrences(df, item_col)
        .groupBy(utc_day("process_time").alias("day"), item_col)
        .count()
    )
    top_k = top_per_group(
        counts.withColumn("freq", F.sum("count").over(window)),
        ["day"],
        frequency_order(item_col),
        k,
    )
    return top_k.selectExpr(
        "day", f"struct(-freq AS rank, {item_col} AS item) AS {item_col}s"
    )


def report_as_of(tables: ResultTables, k: int = TOP_K) -> DataFrame:
    """Return the report's summary metrics as of the end of each processing day.

    Cumulative counts never decrease, so an item in the top ``k`` was also in the top ``k`` on the last day it
    occurred. Only ``k`` candidates per day need to be carried forward. The final window runs over one row per day.
    """
    array_cols = ("hashtags", "terms")
    counts = tables.statuses.groupBy(utc_day("process_time").alias("day")).agg(
        F.count("*").alias("n"), *label_counts(REPORT_LABELS, prefix="")
    )
    daily_totals = (
        union_all(
            [
                counts,
                _top_k_candidates(tables.hashtags, "hashtag", k),
                _top_k_candidates(tables.terms, "term", k),
            ]
        )
        .groupBy("day")
        .agg(
            *sums("n", *REPORT_LABELS),
            *[F.collect_list(name).alias(name) for name in array_cols],
        )
    )
    window = "OVER (ORDER BY day)"
    candidate_exprs = {
        name: f"sort_array(flatten(collect_list({name}) {window})).item"
        for name in array_cols
    }
    metrics = daily_totals.selectExpr(
        "day",
        "n",
        f"sum(n) {window} AS num_processed",
        *[
            f"try_divide(100D * sum({label}) {window}, sum(n) {window}) AS pct_{label}"
            for label in REPORT_LABELS
        ],
        *[
            f"slice(array_distinct({candidate_exprs[name]}), 1, {k}) AS top_{name}"
            for name in array_cols
        ],
    )
    return metrics.filter("n > 0").drop("n")
