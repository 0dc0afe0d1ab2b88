"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve
their input columns, including extra columns with any name. Every stage processes text of any length without
truncation, accepts nulls in the other columns, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.core.encoding import Vocabulary
from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.jaccard_join import drop_near_duplicates
from postpulse.llm.packing import pack_documents
from postpulse.llm.queries import read_table, train_toxicity_model
from postpulse.llm.secret_scan import fit_forest, redact_secrets
from postpulse.llm.starter_findings import generate_starter_findings
from postpulse.llm.toxicity import drop_toxic
from postpulse.session import build_session
from postpulse.sources.workspace import IterationCheckpointer, release_working_storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored only on its full text, so duplicate rows get the same prediction. Null text is treated as
    empty, and a score of exactly 0.5 is classified as toxic.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster and one copy of repeated rows.

    Rows with no words or no id are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents containing at least half of a benchmark item. Rows with no text or id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every row and recompute ``n_chars``. Null text stays null, with a null ``n_chars``."""
    redacted_df = redact_secrets(
        docs, fit_forest(generate_starter_findings(spark)), "source"
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of 16-bit token ids and pack them into sequences of 1,024 tokens.

    Null or empty text is encoded as just the end-of-document token.
    Columns: doc_id, piece, start, length, ids, sequence_id, offset
    """
    return pack_documents(docs, Vocabulary(spark), id_bytes=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    with build_session() as session:
        try:
            run(session, arguments.data_dir).write.parquet(arguments.out)
        finally:
            release_working_storage(session)
