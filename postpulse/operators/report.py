"""The dashboard report in three formats: a single nested row, flat rows and a JSON document."""

from pyspark.sql import DataFrame

from postpulse.functions.labels import REPORT_LABELS, sums
from postpulse.operators.analysis import ResultTables
from postpulse.operators.batches import batch_statistics
from postpulse.operators.frames import union_all
from postpulse.operators.rankings import TOP_K, item_counts, top_items
from postpulse.operators.sentiment import hourly_sentiment, pivot_hourly


def _label_struct_sql(template: str) -> str:
    """Build the SQL for a struct with one field per label."""
    return (
        "struct("
        + ", ".join(
            f"{template.format(label=label)} AS {label}" for label in REPORT_LABELS
        )
        + ")"
    )


def _status_metrics(hourly: DataFrame) -> DataFrame:
    return pivot_hourly(hourly, *sums("n")).selectExpr(
        "coalesce(sum(n), 0) AS num_processed",
        _label_struct_sql("coalesce(100D * sum({label}) / sum(n), 0D)")
        + " AS sentiment",
        _label_struct_sql("sort_array(collect_list(struct(hour_ms, {label} AS n)))")
        + " AS hourly",
    )


def _top_list(counts: DataFrame, item_col: str, k: int) -> DataFrame:
    return top_items(counts, item_col, k).selectExpr(
        f"sort_array(collect_list(struct(place, struct({item_col}, freq, pct) AS entry))).entry AS {item_col}s"
    )


def report(tables: ResultTables, k: int = TOP_K) -> DataFrame:
    """Build a single-row report with ``stats``, ``sentiment``, ``hourly``, ``hashtags`` and ``terms``.

    Each table is scanned once. The row's size depends on ``k`` and on the hours covered, not on the number
    of posts. Empty tables produce zeros and empty lists.
    """
    counts = item_counts(tables.hashtags, "hashtag"), item_counts(tables.terms, "term")
    return report_from_counts(
        hourly_sentiment(tables.statuses), *counts, tables.summary, k
    )


def report_from_counts(
    hourly: DataFrame,
    hashtag_counts: DataFrame,
    term_counts: DataFrame,
    summary: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Build the ``report`` from precomputed hourly sentiment, hashtag and term counts."""
    sections = union_all(
        [
            _status_metrics(hourly),
            batch_statistics(summary),
            _top_list(hashtag_counts, "hashtag", k),
            _top_list(term_counts, "term", k),
        ]
    )
    return sections.selectExpr(
        *[f"any_value({column}, true) AS {column}" for column in sections.columns]
    ).selectExpr(
        "struct(num_processed, num_batch, avg_time_window) AS stats",
        "sentiment",
        "hourly",
        "hashtags",
        "terms",
    )


def _metric_struct_sql(
    section: str,
    item: str,
    n: str,
    place: str = "0",
    hour_ms: str = "NULL",
    pct: str = "NULL",
) -> str:
    return f"""named_struct('section', '{section}', 'item', {item}, 'place', {place},
        'hour_ms', bigint({hour_ms}), 'n', {n}, 'pct', double({pct}))"""


def report_rows(report_df: DataFrame) -> DataFrame:
    """Flatten the report to one row per metric: ``section``, ``item``, ``place``, ``hour_ms``, ``n`` and ``pct``."""
    structs = [
        _metric_struct_sql("stats", f"'{name}'", f"stats.{name}")
        for name in report_df.schema["stats"].dataType.names
    ]
    arrays = []
    for label in REPORT_LABELS:
        total = f"aggregate(hourly.{label}, 0L, (sum, point) -> sum + point.n)"
        structs.append(
            _metric_struct_sql(
                "sentiment", f"'{label}'", total, pct=f"sentiment.{label}"
            )
        )
        point = _metric_struct_sql(
            "hourly", f"'{label}'", "point.n", place="i + 1", hour_ms="point.hour_ms"
        )
        arrays.append(f"transform(hourly.{label}, (point, i) -> {point})")
    for item in ("hashtag", "term"):
        entry = _metric_struct_sql(
            item, f"entry.{item}", "entry.freq", place="i + 1", pct="entry.pct"
        )
        arrays.append(f"transform({item}s, (entry, i) -> {entry})")
    return report_df.selectExpr(
        f"inline(concat(array({', '.join(structs)}), {', '.join(arrays)}))"
    )


def report_json(report_df: DataFrame) -> DataFrame:
    """Serialize the report to the dashboard's ``document``: a JSON array of its five sections.

    Each time series is a list of ``[hour_ms, count]``, and each top-k entry is ``[value, count, percent]``.
    """
    series = _label_struct_sql(
        "transform(hourly.{label}, point -> array(point.hour_ms, point.n))"
    )
    top_lists = [
        f"transform({item}s, entry -> array(entry.{item}::variant, entry.freq::variant, entry.pct::variant))"
        for item in ("hashtag", "term")
    ]
    sections = ", ".join(
        f"to_json({section})" for section in ["stats", "sentiment", series, *top_lists]
    )
    return report_df.selectExpr(
        f"concat('[', concat_ws(',', {sections}), ']') AS document"
    )
