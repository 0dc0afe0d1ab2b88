"""Audit and repair operations for the four stored tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import label_counts, normalize_stored_label, sums
from postpulse.functions.times import start_of_day, utc_day
from postpulse.operators.analysis import (
    ResultTables,
    summarize_batches,
    explode_hashtags,
    explode_terms,
)
from postpulse.operators.frames import repeat_rows, union_all
from postpulse.operators.rankings import occurrences
from postpulse.operators.scoring import with_sentiment
from postpulse.operators.words import Lexicon, StopWords
from postpulse.schemas import STORED_TABLE_NAMES

_TIME_COLUMNS = ("process_time", "status_time")
_CONTENT_COLUMNS = {
    "statuses": "status",
    "hashtags": "hashtag",
    "terms": "term",
    "summary": "status_count",
}


def get_time_column(table_name: str) -> str:
    """Return the name of the timestamp column that determines a result table's row dates."""
    return "process_time" if table_name == "summary" else "status_time"


def filter_date_range(
    tables: ResultTables, start_date: date, end_date: date
) -> ResultTables:
    """Filter the tables to an inclusive date range, using partition pruning or file skipping."""

    def filter_table(name: str, df: DataFrame) -> DataFrame:
        if "day" in df.columns:
            df = df.filter(
                F.col("day").between(start_date, end_date) | F.isnull("day")
            ).drop("day")
        time = F.col(get_time_column(name))
        return df.filter(
            (time >= start_of_day(start_date))
            & (time < start_of_day(end_date + timedelta(days=1)))
        )

    return ResultTables(*[filter_table(name, df) for name, df in tables.items()])


def count_rows_by_key(tables: ResultTables, key: Column) -> DataFrame:
    """Return each table's row count, status counts by label and the total ``status_count`` per key."""
    row_counts = [
        F.expr(f"count_if(table_name = '{name}') AS n_{name}")
        for name in ResultTables._fields
    ]
    return (
        tables.stacked()
        .groupBy(key)
        .agg(*row_counts, *label_counts(), *sums("status_count"))
    )


def reconcile(tables: ResultTables) -> DataFrame:
    """Count each table's rows per batch time and check that the batch was written completely and exactly once."""
    return count_rows_by_key(tables, F.col("process_time")).selectExpr(
        "process_time",
        "n_statuses",
        "n_hashtags",
        "n_terms",
        "n_summary AS n_summaries",
        "status_count AS claimed",
        """CASE WHEN n_statuses = 0 THEN 'no_statuses' WHEN n_summary = 0 THEN 'no_summary'
                WHEN status_count != n_statuses THEN 'count_differs' ELSE 'ok' END AS verdict""",
    )


def count_missing_rows(tables: ResultTables, stop_words: StopWords) -> DataFrame:
    """Count the hashtag and term rows that are expected from the stored statuses but missing from their tables.

    Expected rows count as +1 and stored rows as -1, so one aggregation replaces two aggregations and a join.
    """
    texts = tables.statuses.select(*_TIME_COLUMNS, "status")
    expected = {
        "hashtag": explode_hashtags(texts, "status"),
        "term": explode_terms(texts, "status", stop_words),
    }
    stored = {
        "hashtag": occurrences(tables.hashtags, "hashtag"),
        "term": occurrences(tables.terms, "term"),
    }
    deltas = [
        df.selectExpr(
            f"'{item_col}s' AS table_name",
            *_TIME_COLUMNS,
            f"{item_col} AS item",
            f"{sign} AS n_added",
        )
        for dfs_by_item, sign in ((expected, 1), (stored, -1))
        for item_col, df in dfs_by_item.items()
    ]
    return (
        union_all(deltas)
        .groupBy("table_name", *_TIME_COLUMNS, "item")
        .agg(*sums("n_added"))
        .filter("n_added > 0")
    )


def repaired(tables: ResultTables, missing: DataFrame) -> ResultTables:
    """Return all stored rows, plus those reported by ``count_missing_rows`` and any missing batch summary rows."""

    def build_missing_rows(item: str) -> DataFrame:
        df = missing.filter(F.col("table_name") == f"{item}s").selectExpr(
            *_TIME_COLUMNS, f"item AS {item}", "n_added"
        )
        return repeat_rows(df, "n_added")

    missing_summaries = summarize_batches(tables.statuses).join(
        tables.summary.select("process_time").distinct(), "process_time", "left_anti"
    )
    return ResultTables(
        statuses=tables.statuses,
        hashtags=tables.hashtags.unionByName(build_missing_rows("hashtag")),
        terms=tables.terms.unionByName(build_missing_rows("term")),
        summary=tables.summary.unionByName(missing_summaries),
    )


def relabel(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Recompute sentiment labels and add ``old_label``. Rows without text keep their stored label."""
    df = statuses.select(
        *_TIME_COLUMNS,
        "status",
        F.col("sentiment").alias("stored"),
        normalize_stored_label().alias("old_label"),
    )
    return with_sentiment(df, "status", lexicon).select(
        *_TIME_COLUMNS,
        "status",
        F.coalesce("sentiment", "stored").alias("sentiment"),
        "old_label",
    )


def count_label_transitions(relabelled: DataFrame) -> DataFrame:
    """Count statuses by posting day, old label and new label."""
    return relabelled.groupBy(
        utc_day("status_time").alias("day"),
        "old_label",
        normalize_stored_label().alias("new_label"),
    ).agg(F.count("*").alias("n"))


def batches_per_day(tables: ResultTables) -> DataFrame:
    """Return the row count, batch count and batch time range per table and day. Requires a ``day`` column."""
    combined = union_all(
        df.select(
            F.lit(STORED_TABLE_NAMES[name]).alias("table_name"), "day", "process_time"
        )
        for name, df in tables.items()
    )
    return combined.groupBy("table_name", "day").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT process_time) AS n_batches"),
        F.expr("min(process_time) AS first_batch"),
        F.expr("max(process_time) AS last_batch"),
    )


def daily_content_checksums(tables: ResultTables) -> DataFrame:
    """Compute control totals per table and processing day for validating a copy.

    The totals detect lost rows or nulls, truncated text and shifted timestamps.
    """
    row_metrics = union_all(
        df.select(
            F.lit(STORED_TABLE_NAMES[name]).alias("table_name"),
            utc_day("process_time").alias("day"),
            (
                F.col("status_count")
                if name == "summary"
                else F.length(_CONTENT_COLUMNS[name])
            ).alias("content_total"),
            F.col(get_time_column(name)).alias("time"),
        )
        for name, df in tables.items()
    )
    return row_metrics.groupBy("table_name", "day").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(content_total IS NULL) AS n_null"),
        *sums("content_total"),
        F.expr("min(time) AS first_time"),
        F.expr("max(time) AS last_time"),
    )
