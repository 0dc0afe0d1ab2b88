"""The three sentiment labels, with expressions for label counts and percentages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.text import normalize_key

NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("Negative", "Neutral", "Positive")
POLAR_LABELS = (NEGATIVE, POSITIVE)

# Label spelling and order used in reports.
REPORT_LABELS = ("positive", "negative", "neutral")
UNKNOWN_LABEL = "unknown"


def label_sentiment(neg: Column, neu: Column, pos: Column) -> Column:
    """Label by the largest proportion. Ties resolve in argument order, so text with no tokens is Negative."""
    return (
        F.when(neg >= F.greatest(neu, pos), NEGATIVE)
        .when(neu >= pos, NEUTRAL)
        .otherwise(POSITIVE)
    )


def label_compound(compound: Column, threshold: float = 0.05) -> Column:
    """Label by compound score. Scores with an absolute value below ``threshold`` are Neutral."""
    return (
        F.when(compound >= threshold, POSITIVE)
        .when(compound <= -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def normalize_stored_label() -> Column:
    """Lowercase the stored ``sentiment`` for grouping in reports, mapping null or empty values to 'unknown'."""
    return F.when(F.col("sentiment") != "", normalize_key("sentiment")).otherwise(
        UNKNOWN_LABEL
    )


def has_label(label: str) -> Column:
    """Check whether ``sentiment`` equals the label, ignoring case."""
    return normalize_key("sentiment") == label.lower()


def label_counts(labels: Sequence[str] = LABELS, prefix: str = "n_") -> list[Column]:
    """Return one row count aggregate per label, with aliases such as ``n_negative``."""
    return [
        F.count_if(has_label(label)).alias(prefix + label.lower()) for label in labels
    ]


def sums(*columns: str) -> list[Column]:
    """Return aggregates that sum partial counts, keeping the column names and coalescing null sums to 0."""
    return [F.expr(f"coalesce(sum(`{column}`), 0) AS `{column}`") for column in columns]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator * 100.0, denominator), F.lit(0.0))


def net_sentiment(total_col: str) -> Column:
    """Return ``n_positive - n_negative`` as a percentage of ``total_col``."""
    return percent(F.col("n_positive") - F.col("n_negative"), F.col(total_col))
