"""All-time counts, percentages and rankings of hashtags and terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import percent
from postpulse.functions.text import normalize_key
from postpulse.functions.times import has_known_time, utc_day
from postpulse.operators.ordering import (
    assign_range_blocks,
    top,
    with_preceding_aggregates,
)
from postpulse.sources.workspace import materialize_with_metrics

TOP_K = 5


def frequency_order(item_col: str) -> list[Column]:
    """Return the sort order for rankings: descending frequency, with ties broken in code point order."""
    return [F.desc("freq"), F.asc(item_col)]


def occurrences(df: DataFrame, item_col: str) -> DataFrame:
    """Drop rows with a null or empty item and lowercase the remaining items."""
    return df.filter(F.col(item_col) != "").withColumn(
        item_col, normalize_key(item_col)
    )


def dated_occurrences(df: DataFrame, item_col: str) -> DataFrame:
    """Return the ``occurrences`` with a known posting time, adding its UTC date as ``day``."""
    return occurrences(df.filter(has_known_time()), item_col).withColumn(
        "day", utc_day("status_time")
    )


def item_counts(df: DataFrame, item_col: str) -> DataFrame:
    """Count the occurrences of each item as ``freq``."""
    return occurrences(df, item_col).groupBy(item_col).agg(F.count("*").alias("freq"))


def top_items(counts: DataFrame, item_col: str, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent items from ``item_counts``, with their percentage of all occurrences."""
    pct = percent(F.col("freq"), counts.agg(F.sum("freq")).scalar())
    return top(counts, "freq", item_col, k).select(
        "place", item_col, "freq", pct.alias("pct")
    )


def full_ranking(df: DataFrame, item_col: str) -> DataFrame:
    """Rank all items by frequency, with each item's percentage and cumulative percentage of occurrences."""
    order = frequency_order(item_col)
    counts, metrics = materialize_with_metrics(
        assign_range_blocks(item_counts(df, item_col), order), total=F.sum("freq")
    )
    ranked = with_preceding_aggregates(
        counts, order, sums={"items_before": F.lit(1), "freq_before": F.col("freq")}
    )
    return ranked.withColumn("total", F.lit(metrics["total"])).selectExpr(
        item_col,
        "freq",
        "100D * freq / total AS pct",
        "items_before + 1 AS place",
        "100D * (freq_before + freq) / total AS covered_pct",
    )
