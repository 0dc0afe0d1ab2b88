"""A forecast of hourly message volume, for sizing the analyzer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import HOUR_MS, epoch_ms_to_date, hour_key
from postpulse.sources.workspace import materialize, materialize_with_metrics

HORIZON_HOURS = 48


def _build_hourly_series(counts: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return one row per hour in ``[start_ms, end_ms)``, with a zero-filled ``actual`` count and calendar features."""
    hours = counts.sparkSession.range(start_ms, max(start_ms, end_ms), HOUR_MS).toDF(
        "hour_ms"
    )
    return hours.join(counts, "hour_ms", "left").select(
        "hour_ms",
        F.expr("coalesce(actual, 0) AS actual"),
        F.expr(f"pmod(hour_ms div {HOUR_MS}, 24) AS clock_hour"),
        (F.weekday(epoch_ms_to_date(F.col("hour_ms"))) >= 5).alias("is_weekend"),
    )


def _predict(history: DataFrame, future: DataFrame) -> DataFrame:
    """Predict volume as an hour-of-day profile times a weekday/weekend factor. Medians make both robust to spikes."""
    history = materialize(history)
    profile = history.groupBy("clock_hour").agg(F.median("actual").alias("usual"))
    factors = (
        history.join(profile, "clock_hour")
        .groupBy("is_weekend")
        .agg(F.expr("median(try_divide(actual, usual)) AS factor"))
    )
    baseline = F.coalesce("usual", history.agg(F.median("actual")).scalar(), F.lit(0.0))
    return (
        future.join(profile, "clock_hour", "left")
        .join(factors, "is_weekend", "left")
        .select(
            "hour_ms",
            "actual",
            (baseline * F.coalesce("factor", F.lit(1.0))).alias("predicted"),
        )
    )


def forecast_arrivals(
    messages: DataFrame, hours: int = HORIZON_HOURS, backtest: bool = False
) -> DataFrame:
    """Return the ``predicted`` message count for each of the ``hours`` after the last arrival.

    With ``backtest``, hold out and predict the last ``hours`` instead, and include their ``actual`` counts.
    """
    counts, time_range = materialize_with_metrics(
        messages.groupBy(hour_key("arrived_at").alias("hour_ms")).agg(
            F.count("*").alias("actual")
        ),
        first=F.min("hour_ms"),
        last=F.max("hour_ms"),
    )
    if time_range["first"] is None:
        predictions = counts.withColumn("predicted", F.lit(0.0))
    else:
        cutoff_ms = time_range["last"] + HOUR_MS - (hours * HOUR_MS if backtest else 0)
        history = _build_hourly_series(counts, time_range["first"], cutoff_ms)
        predictions = _predict(
            history,
            _build_hourly_series(counts, cutoff_ms, cutoff_ms + hours * HOUR_MS),
        )
    return predictions if backtest else predictions.drop("actual")
