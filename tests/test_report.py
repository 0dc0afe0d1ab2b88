"""Tests for the dashboard report and its underlying metrics."""

import json

import pytest

from postpulse.jobs.board import ReportStore
from postpulse.operators import batches, sentiment
from postpulse.operators.report import report, report_rows
from postpulse.plans import dashboard, dashboard_sql
from postpulse.schemas import STATUSES, SUMMARY
from tests.support import (
    HOUR,
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    make_df,
    ms,
    make_result_tables,
)


def test_report_document_has_five_sections(spark, folder):
    tables = make_result_tables(
        spark,
        statuses=[(at(0), at(15), "a", "Neutral")] * 3
        + [(at(0), at(2 * HOUR), "b", "Mixed")],
        hashtags=[(at(0), at(0), hashtag) for hashtag in [*"aAabbgfedc", "", None]],
        terms=[(at(0), at(0), 'say "é"')],
        summary=[(at(15), 1), (at(0), None), (at(5), 3)],
    )
    store = ReportStore(folder)
    store.publish(report(tables))
    assert json.loads(store.document()) == [
        {"num_processed": 4, "num_batch": 3, "avg_time_window": 7},
        {"positive": 0, "negative": 0, "neutral": 75},
        {
            "positive": [[ms(0), 0], [ms(2 * HOUR), 0]],
            "negative": [[ms(0), 0], [ms(2 * HOUR), 0]],
            "neutral": [[ms(0), 3], [ms(2 * HOUR), 0]],
        },
        [["a", 3, 30], ["b", 2, 20], ["c", 1, 10], ["d", 1, 10], ["e", 1, 10]],
        [['say "é"', 1, 100]],
    ]


def test_store_serves_latest_report_and_empty_tables_yield_zeros(spark, folder):
    store = ReportStore(folder)
    assert store.document() is None
    store.publish(report(make_result_tables(spark, summary=[(at(0), 1)])))
    store.publish(report(make_result_tables(spark)))
    assert json.loads(ReportStore(folder).document()) == [
        {"num_processed": 0, "num_batch": 0, "avg_time_window": 0},
        {"positive": 0, "negative": 0, "neutral": 0},
        {"positive": [], "negative": [], "neutral": []},
        [],
        [],
    ]


def test_nested_report_matches_reference_sql(spark):
    nested = dashboard.nested_report(spark, data_dir("sf0.01"))
    assert nested.columns == ["stats", "sentiment", "hourly", "hashtags", "terms"]
    assert assert_matches_sql(
        report_rows(nested), dashboard_sql.DASHBOARD_REPORT, data_dir("sf0.01")
    )


def test_fill_hourly_first_mode_zero_fills_only_first_missing_label(spark):
    statuses = make_df(
        spark,
        STATUSES,
        (at(0), at(0), "", "Neutral"),
        (at(0), at(HOUR), "", "Positive"),
    )
    wide = sentiment.hourly_wide(statuses)
    partial = [
        (ms(0), "positive", 0),
        (ms(0), "neutral", 1),
        (ms(HOUR), "positive", 1),
        (ms(HOUR), "negative", 0),
    ]
    assert_rows_equal(sentiment.fill_hourly(wide, "first"), partial)
    assert_rows_equal(
        sentiment.fill_hourly(wide),
        [*partial, (ms(0), "negative", 0), (ms(HOUR), "neutral", 0)],
    )
    with pytest.raises(ValueError, match="fill"):
        sentiment.fill_hourly(wide, "last")


def test_batch_gaps_and_analyzer_runs_handle_midnight_and_empty_days(spark):
    day = 24 * HOUR
    summary = make_df(
        spark,
        SUMMARY,
        *[
            (at(second), 2)
            for second in (4 * day, day + 30, day - 30, day + 91, day + 30)
        ]
    )
    gaps = [
        (at(day + 30), 60),
        (at(day + 30), 0),
        (at(day + 91), 61),
        (at(4 * day), 3 * day - 91),
    ]
    assert_rows_equal(batches.batch_gaps(summary), gaps)
    assert_rows_equal(
        batches.analyzer_runs(summary),
        [
            (at(day - 30), at(day + 30), 3, 6, 2, None),
            (at(day + 91), at(day + 91), 1, 2, 2, 61),
            (at(4 * day), at(4 * day), 1, 2, 2, 3 * day - 91),
        ],
    )
