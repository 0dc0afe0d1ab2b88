"""Tests for each named query against its reference SQL on sample, edge-case and empty datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from postpulse.plans import learned
from postpulse.plans.catalog import named_queries
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import assert_matches_sql, data_dir

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
    if query.__module__ != learned.__name__
}
QUERY_NAMES_WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]


def get_documented_columns(name):
    return QUERIES[name].__doc__.partition("Columns:")[2].replace(",", " ").split()


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    input_dirs = {
        "sample": data_dir("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def compare(name, tables):
        result_df = QUERIES[name](spark.newSession(), input_dirs[tables])
        assert result_df.columns == get_documented_columns(name)
        return assert_matches_sql(result_df, SQL_STATEMENTS[name], input_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    n_rows = comparisons[name, tables].result()
    assert n_rows > 0 or tables == "empty"


def test_only_separately_tested_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERY_NAMES_WITH_SQL) == {
        "approx_hashtag_reach",
        "approx_heavy_terms",
        "approx_score_quantiles",
        "approx_vocabulary",
        "arrival_forecast",
        "arrival_outlook",
        "crawl_feed",
        "drop_stopwords",
        "emphatic_scores",
        "encode_messages",
        "learned_lexicon",
        "nested_report",
        "read_messages",
        "related_terms",
        "relay_queue",
        "sentiment_classifier",
        "sentiment_scores_full_rules",
        "theme_discovery",
        "topic_stores",
    }
