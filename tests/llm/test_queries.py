"""Tests for the corpus queries on the sample tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from postpulse.llm import queries, queries_sql
from postpulse.llm.__main__ import parse_arguments, write_result
from postpulse.llm.queries import QUERIES
from tests.support import assert_rows_equal, data_dir


def fetch_sql_rows(statement, input_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).fetchall()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_documented_columns_and_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    result_df = QUERIES[name](spark, input_dir)
    assert (
        result_df.columns
        == QUERIES[name].__doc__.partition("Columns:")[2].replace(",", " ").split()
    )
    if statement := getattr(queries_sql, name.upper(), None):
        assert_rows_equal(result_df, fetch_sql_rows(statement, input_dir))
    assert not result_df.isEmpty()


def test_url_rule_verdicts_match_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    verdicts_df = queries.url_verdicts(spark, input_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_rows_equal(
        verdicts_df, fetch_sql_rows(queries_sql.URL_RULE_VERDICTS, input_dir)
    )


def test_predicts_held_out_toxicity_labels(spark):
    input_dir = data_dir("sf0.1")
    predictions_df = queries.toxicity_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_cli_writes_query_result(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "index")
    write_result(spark, parse_arguments(["token_index", input_dir, output_dir]))
    assert (
        spark.read.parquet(output_dir).count()
        == queries.read_table(spark, input_dir, "documents").count()
    )
