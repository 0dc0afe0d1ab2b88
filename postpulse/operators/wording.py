"""Term analysis: distinctive terms per sentiment label, and collocations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import (
    REPORT_LABELS,
    label_counts,
    normalize_stored_label,
    sums,
)
from postpulse.functions.text import clean_tokens
from postpulse.operators.analysis import explode_terms
from postpulse.operators.frames import lookup_join, with_computed
from postpulse.operators.ordering import top_per_group
from postpulse.operators.trends import smoothed_ratio_order, smoothed_ratio
from postpulse.operators.words import StopWords
from postpulse.sources.workspace import materialize_with_metrics


def labelled_statuses(statuses: DataFrame) -> DataFrame:
    """Return statuses with non-null text and one of the three report labels, normalized to lowercase."""
    normalized = statuses.filter("status IS NOT NULL").withColumn(
        "sentiment", normalize_stored_label()
    )
    return normalized.filter(F.col("sentiment").isin(*REPORT_LABELS))


def distinctive_terms(
    statuses: DataFrame, stop_words: StopWords, k: int = 25, min_freq: int = 5
) -> DataFrame:
    """Return each label's ``k`` terms whose share is largest relative to their share under the other labels."""
    terms = explode_terms(
        labelled_statuses(statuses).select("sentiment", "status"), "status", stop_words
    )
    counts, totals = materialize_with_metrics(
        terms.groupBy("term").agg(*label_counts(REPORT_LABELS, prefix="")),
        **dict(zip(REPORT_LABELS, sums(*REPORT_LABELS))),
    )
    stack_args = ", ".join(
        f"'{label}', {label}, {total}L" for label, total in totals.items()
    )
    candidates = (
        counts.selectExpr(
            "*", f"stack({len(totals)}, {stack_args}) AS (sentiment, freq, total)"
        )
        .filter(F.col("freq") >= min_freq)
        .withColumn("freq_other", F.expr(f"{' + '.join(REPORT_LABELS)} - freq"))
    )
    ratio = smoothed_ratio("total", "freq_other", f"{sum(totals.values())}L - total")
    return top_per_group(
        candidates, ["sentiment"], smoothed_ratio_order("freq_other", "term"), k
    ).select("sentiment", "place", "term", "freq", "freq_other", ratio.alias("ratio"))


def collocations(
    statuses: DataFrame, stop_words: StopWords, min_freq: int = 5
) -> DataFrame:
    """Return frequent bigrams with their lift: observed frequency divided by the frequency expected by chance."""
    tokens = stop_words.blank(
        with_computed(statuses, words=clean_tokens("status")), "words", "tokens"
    )
    bigrams, metrics = materialize_with_metrics(
        tokens.selectExpr("tokens", "posexplode(tokens) AS (place, first_term)")
        .selectExpr("first_term", "get(tokens, place + 1) AS second_term")
        .dropna()
        .groupBy("first_term", "second_term")
        .agg(F.count("*").alias("freq")),
        total=F.sum("freq"),
    )
    frequent = bigrams.filter(F.col("freq") >= min_freq)
    for key in ("first_term", "second_term"):
        frequent = lookup_join(
            frequent, bigrams.groupBy(key).agg(F.sum("freq").alias(f"{key}_freq")), key
        )
    lift = F.expr(
        f"double(freq) * {metrics['total'] or 0} / first_term_freq / second_term_freq"
    )
    return frequent.select("first_term", "second_term", "freq", lift.alias("lift"))
