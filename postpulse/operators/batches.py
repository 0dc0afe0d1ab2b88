"""Analyzer health metrics computed from its stored output: batch gaps, runs and processing lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import sums
from postpulse.functions.times import floor_to, has_known_time, hour_key, utc_day
from postpulse.operators.frames import repeat_rows
from postpulse.operators.ordering import BLOCK_COLUMN, with_preceding_aggregates
from postpulse.sources.workspace import materialize

RUN_GAP_SECONDS = 60
LAG_PERCENTILES = (50, 95, 99)
_DAY_SECONDS = 86_400


def batch_statistics(summary: DataFrame) -> DataFrame:
    """Return the batch count and the mean gap in seconds, rounded down (0 for fewer than two batches).

    The gaps sum to the time between the first and last batch, so no sort is needed.
    """
    return summary.select(F.unix_seconds("process_time").alias("second")).selectExpr(
        "count(*) AS num_batch",
        "if(count(*) > 1, (max(second) - min(second)) div (count(*) - 1), 0) AS avg_time_window",
    )


def batch_gaps(summary: DataFrame) -> DataFrame:
    """Return the seconds since the previous batch for every batch but the first. Duplicate timestamps yield 0."""
    batch_counts = (
        summary.groupBy("process_time")
        .count()
        .withColumn(BLOCK_COLUMN, utc_day("process_time"))
    )
    gaps = with_preceding_aggregates(
        batch_counts, ["process_time"], maxima={"previous": F.col("process_time")}
    ).selectExpr(
        "process_time",
        "stack(2, unix_seconds(process_time) - unix_seconds(previous), 1L, 0L, count - 1) AS (gap_s, copies)",
    )
    return repeat_rows(gaps.filter("gap_s IS NOT NULL"), "copies")


def analyzer_runs(
    summary: DataFrame, max_gap_seconds: int = RUN_GAP_SECONDS
) -> DataFrame:
    """Sessionize batches into runs in which consecutive batches are at most ``max_gap_seconds`` apart.

    Batches in the same time bucket of that length always belong to the same run, so they are pre-aggregated
    by bucket. This bounds the row count by the time range rather than the number of batches.
    """
    slots = materialize(
        summary.groupBy(
            floor_to(F.unix_seconds("process_time"), max_gap_seconds).alias("slot")
        ).agg(
            F.expr("min(process_time) AS slot_start"),
            F.expr("max(process_time) AS slot_end"),
            F.expr("count(*) AS n_batches"),
            F.expr("sum(status_count) AS n_statuses"),
            F.expr("max(coalesce(status_count, 0)) AS largest_batch"),
        )
    ).withColumn(BLOCK_COLUMN, utc_day("slot_start"))
    with_previous_end = with_preceding_aggregates(
        slots, ["slot"], maxima={"previous_end": F.col("slot_end")}
    )
    with_run_starts = with_previous_end.withColumn(
        "pause", F.expr("unix_seconds(slot_start) - unix_seconds(previous_end)")
    ).withColumn("opens", F.expr(f"if(pause <= {max_gap_seconds}, NULL, slot_start)"))
    return (
        with_preceding_aggregates(
            with_run_starts, ["slot"], maxima={"opened": F.col("opens")}
        )
        .groupBy(F.coalesce("opens", "opened").alias("run_start"))
        .agg(
            F.expr("max(slot_end) AS run_end"),
            *sums("n_batches", "n_statuses"),
            F.expr("max(largest_batch) AS largest_batch"),
            F.expr("max(pause) FILTER (WHERE opens IS NOT NULL) AS pause_s"),
        )
    )


def processing_lag(statuses: DataFrame) -> DataFrame:
    """Compute exact percentiles of the posting-to-processing lag, in seconds, for each processing day.

    Percentiles come from a lag histogram, so no task has to hold a full day of rows. ``n_late`` counts
    late-arriving statuses, which were processed after the hour they were posted in had ended.
    """
    lag = F.unix_seconds("process_time") - F.unix_seconds("status_time")
    is_late = hour_key("status_time") < hour_key("process_time")
    histogram = materialize(
        statuses.filter(has_known_time())
        .groupBy(utc_day("process_time").alias("day"), lag.alias("lag"))
        .agg(F.count("*").alias("freq"), F.count_if(is_late).alias("n_late"))
    ).withColumn(BLOCK_COLUMN, floor_to(F.col("lag"), _DAY_SECONDS))
    percentiles = [
        F.expr(
            f"min(lag) FILTER (WHERE 100 * (below + freq) >= {percentile} * n) AS p{percentile}_s"
        )
        for percentile in LAG_PERCENTILES
    ]
    return (
        with_preceding_aggregates(
            histogram, ["lag"], by=["day"], sums={"below": F.col("freq")}
        )
        .join(histogram.groupBy("day").agg(F.sum("freq").alias("n")), "day")
        .groupBy("day", "n")
        .agg(*percentiles, F.max("lag").alias("max_s"), *sums("n_late"))
    )
