"""Tests that results are unchanged when failed tasks are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext

from postpulse.jobs.backfill import backfill
from postpulse.operators import audience, cooccurrence, rankings, upkeep
from postpulse.plans import dashboard_sql, networks_sql
from postpulse.schemas import REJECTS
from postpulse.sources.logs import AppendLog
from postpulse.sources.store import ParquetStore
from postpulse.sources.tables import TableReader
from tests.support import assert_matches_sql, data_dir, rows


@pytest.fixture
def tables(spark):
    return TableReader(spark, data_dir("sf0.001"))


def with_first_attempt_failure(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure that is made up for the test")

    return df.repartition(3).mapInArrow(yield_then_fail_once, df.schema)


def test_totals_do_not_double_count_retried_tasks(tables):
    ranking_df = rankings.full_ranking(
        with_first_attempt_failure(tables.read("stored_terms")), "term"
    )
    assert assert_matches_sql(ranking_df, dashboard_sql.TERM_SHARE, data_dir("sf0.001"))
    pairs_df = cooccurrence.hashtag_pairs(
        with_first_attempt_failure(tables.read("posts"))
    )
    assert assert_matches_sql(pairs_df, networks_sql.HASHTAG_PAIRS, data_dir("sf0.001"))


def test_blockwise_processing_preserves_order_on_retry(tables):
    profiles_df = audience.author_sentiment(
        with_first_attempt_failure(tables.english_posts()), tables.lexicon()
    )
    assert assert_matches_sql(
        profiles_df, networks_sql.AUTHOR_SENTIMENT, data_dir("sf0.001")
    )


def test_backfill_stores_or_rejects_each_message_exactly_once(tables, folder):
    store = ParquetStore(folder / "store")
    rejects = AppendLog(folder / "rejects", REJECTS)
    backfill(
        with_first_attempt_failure(tables.read("messages")),
        tables.lexicon(),
        tables.stop_words(),
        store,
        rejects,
    )
    assert (
        store.read_table("statuses").count() + rejects.read().count()
        == tables.read("messages").count()
    )
    assert rows(upkeep.reconcile(store.read()).select("verdict").distinct()) == [
        ("ok",)
    ]
