"""Joins between documents and their metadata that avoid shuffling the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.tasks import text_bytes
from postpulse.sources.folders import Folder
from postpulse.sources.workspace import materialize_with_metrics

BROADCAST_ROWS = 500_000


def materialize_lookup(
    df: DataFrame, folder: Folder | None = None, weight: Column | None = None
) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small. Larger tables use a shuffle join.

    For rows that contain a list, ``weight`` sets how many rows each counts as towards the broadcast threshold.
    """
    lookup, metrics = materialize_with_metrics(
        df, folder, size=F.sum(F.lit(1) if weight is None else weight)
    )
    return F.broadcast(lookup) if (metrics["size"] or 0) <= BROADCAST_ROWS else lookup


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids`` (left semi join)."""
    return _join_on_doc_id(docs, ids, "left_semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``ids`` (left anti join)."""
    return _join_on_doc_id(docs, ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.alias("_docs").join(
        ids.select("doc_id").alias("_ids"), F.expr("_docs.doc_id = _ids.doc_id"), how
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Only duplicates are shuffled as full rows."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize_lookup(counts.filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return without(docs, duplicate_ids).union(
        only(docs, duplicate_ids).groupBy("doc_id").agg(max_text_row).select("row.*")
    )


def prepare_doc_texts(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, containing only the ID and its ``text`` as bytes."""
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    return deduplicate_by_id(valid_docs).select("doc_id", text_bytes())
