"""Queries that apply each corpus operator to a directory of tables. Each takes a SparkSession and that directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.core.encoding import Vocabulary
from postpulse.llm.decontamination import find_contamination
from postpulse.llm.jaccard_join import jaccard_components
from postpulse.llm.language_model import score_texts
from postpulse.llm.packing import split_documents, place_pieces
from postpulse.llm.passages import remove_repeated_passages
from postpulse.llm.secret_scan import find_secrets, fit_forest
from postpulse.llm.starter_findings import generate_starter_findings
from postpulse.llm.token_counts import index_tokens
from postpulse.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from postpulse.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, classify_urls
from postpulse.llm.vector_search import quantize, top_k
from postpulse.operators.frames import literal_dataframe

VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10

# Number of folds per model. One fold is held out from training.
LANGUAGE_MODEL_FOLDS, TOXICITY_FOLDS = 10, 5

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the holdout set: its ``doc_id`` hashes to the first fold or is null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(TOXICITY_FOLDS))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, with values quantized to 1/1024.

    Columns: query_id, rank, vec_id, score
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences, returning each piece's position and token id checksum.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset
    """
    pieces = split_documents(
        read_table(spark, data_dir, "documents"), Vocabulary(spark)
    )
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that already occur earlier in the corpus.

    Columns: doc_id, has_repeats, removed_bytes, removed, text
    """
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least half of a benchmark item, in any order.

    Columns: doc_id, item_id, coverage, item_words, tiled_words, tiles
    """
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify candidate secrets with a random forest trained on the starter findings, using ``source`` as the path.

    Columns: doc_id, start, length, hint, score, is_secret
    """
    return find_secrets(
        read_table(spark, data_dir, "documents"),
        fit_forest(generate_starter_findings(spark)),
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under byte-level and word-level models trained on 90% of the documents.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte
    """
    return score_texts(
        read_table(spark, data_dir, "documents"), _is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of 80% of the documents.

    Columns: doc_id, held_out, score, predicted
    """
    score = train_toxicity_model(spark, data_dir).score(spark)
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            _is_held_out(TOXICITY_FOLDS).alias("held_out"),
            score.alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the crawl policy, falling back to the URL classifier when no rule matches.

    Columns: page_id, host, path, rule, verdict, ratio, block_chance
    """
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        literal_dataframe(spark, RULES_SCHEMA, URL_RULES),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.75 on five-word shingles.

    Columns: doc_id, n_shingles, component_id
    """
    return jaccard_components(read_table(spark, data_dir, "documents"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its token count and the tree used to update that count incrementally after edits.

    Columns: doc_id, text, n_tokens, tree
    """
    return index_tokens(read_table(spark, data_dir, "documents"), Vocabulary(spark))


QUERIES = {
    query.__name__: query
    for query in (
        toxicity_scores,
        url_verdicts,
        secret_findings,
        language_model_scores,
        near_duplicate_components,
        deduplicated_passages,
        benchmark_overlaps,
        nearest_vectors,
        token_index,
        packed_pieces,
    )
}
