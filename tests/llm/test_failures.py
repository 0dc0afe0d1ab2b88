"""Tests that results are unchanged when tasks reading the documents fail and are retried."""

import pytest
from pyspark.sql import functions as F

from postpulse.llm.jaccard_join import jaccard_components
from postpulse.llm.language_model import score_texts
from postpulse.llm.packing import pack_documents
from postpulse.llm.queries import read_table
from tests.support import data_dir, rows
from tests.test_failures import with_first_attempt_failure

OPERATORS = {
    "join": lambda docs_df, _: jaccard_components(docs_df),
    "scores": lambda docs_df, _: score_texts(
        docs_df, F.col("doc_id") % 10 == 0, depth=1
    ).drop("score", "bits_per_byte"),
    "packing": pack_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, vocabulary, name):
    docs_df = read_table(spark, data_dir("sf0.001"), "documents")
    operator = OPERATORS[name]
    assert rows(operator(with_first_attempt_failure(docs_df), vocabulary)) == rows(
        operator(docs_df, vocabulary)
    )
