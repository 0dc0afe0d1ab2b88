"""Find terms related to a tracked phrase by comparing their context words.

Each term or phrase is represented by a vector of shifted positive pointwise mutual information (PMI) over its
contexts, the count-based counterpart of word embeddings (Levy and Goldberg, NeurIPS 2014). The vectors are stored
as table rows, so no model has to fit on one machine, and the result is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.analysis import with_terms
from postpulse.operators.frames import (
    broadcast_if_small,
    lookup_join,
    repartition_for_explode,
)
from postpulse.operators.graphs import to_bidirectional_edges
from postpulse.operators.ordering import top_per_group
from postpulse.operators.topics import TopicTable
from postpulse.operators.words import StopWords
from postpulse.sources.workspace import materialize, materialize_with_metrics


def _count_term_contexts(positions: DataFrame, window_size: int) -> DataFrame:
    """Count co-occurrences of different terms within ``window_size``. Each pair is counted once, then mirrored."""
    next_terms_sql = ", ".join(
        f"get(terms, place + {offset})" for offset in range(1, window_size + 1)
    )
    pairs = (
        positions.selectExpr("term", f"stack({window_size}, {next_terms_sql}) AS later")
        .filter("later != term")
        .groupBy(
            F.least("term", "later").alias("first"),
            F.greatest("term", "later").alias("second"),
        )
        .count()
    )
    return to_bidirectional_edges(pairs, "first", "second", "count").toDF(
        "unit", "context", "n"
    )


def _count_phrase_contexts(
    positions: DataFrame, phrases: DataFrame, max_length: int, window_size: int
) -> DataFrame:
    """Count how often each term occurs within ``window_size`` of each multi-term phrase."""
    multi_term_phrases = (
        phrases.filter("size(terms) > 1")
        .selectExpr("terms[0] AS term", "terms AS words")
        .distinct()
    )
    context_windows = positions.selectExpr(
        "term",
        f"slice(terms, greatest(place - {window_size}, 0) + 1, least(place, {window_size})) AS behind",
        f"slice(terms, place + 1, {max_length + window_size}) AS ahead",
    )
    return (
        context_windows.join(broadcast_if_small(multi_term_phrases), "term")
        .filter("words = slice(ahead, 1, size(words))")
        .selectExpr(
            "array_join(words, ' ') AS unit",
            f"concat(behind, slice(ahead, size(words) + 1, {window_size})) AS near",
        )
        .selectExpr("unit", "explode(near) AS context")
        .groupBy("unit", "context")
        .agg(F.count("*").alias("n"))
    )


def _build_context_vectors(
    context_counts: DataFrame, min_count: int, min_lift: float
) -> DataFrame:
    """Build a shifted PMI vector per ``unit`` (term or phrase), keeping contexts whose lift exceeds ``min_lift``."""
    counts, metrics = materialize_with_metrics(context_counts, total=F.sum("n"))
    marginals = materialize(counts.groupBy("unit").agg(F.sum("n").alias("n")))
    pairs = counts.filter(F.col("n") >= min_count)
    for join_key in ("unit", "context"):
        pairs = pairs.join(marginals.toDF(join_key, f"n_{join_key}"), join_key)
    shifted_pmi_sql = (
        f"ln(double(n) * {metrics['total'] or 0} / n_unit / n_context / {min_lift})"
    )
    return materialize(
        pairs.selectExpr("unit", "context", f"{shifted_pmi_sql} AS weight").filter(
            "weight > 0"
        )
    )


def _compute_cosine_similarities(
    vectors: DataFrame, phrases: DataFrame, doubt: int
) -> DataFrame:
    """Compute cosine similarity, with shrinkage, for each ``tracked`` phrase and ``term`` that share a context."""
    similarity_sql = f"sum(weight * tracked_weight) * count(*) / (count(*) + {doubt})"
    norms = vectors.groupBy("unit").agg(F.expr("sqrt(sum(weight * weight)) AS norm"))
    normalized = materialize(
        lookup_join(vectors, norms, "unit").selectExpr(
            "unit", "context", "weight / norm AS weight"
        )
    )
    tracked_vectors = normalized.toDF("tracked", "context", "tracked_weight").join(
        phrases, "tracked", "left_semi"
    )
    return (
        repartition_for_explode(normalized.filter("NOT contains(unit, ' ')"), "unit")
        .join(tracked_vectors, "context")
        .groupBy("tracked", F.col("unit").alias("term"))
        .agg(
            F.expr(f"rint(1e9 * {similarity_sql}) / 1e9 AS similarity"),
            F.count("*").alias("n_contexts"),
        )
    )


def find_nearest_terms(
    posts: DataFrame,
    topics: TopicTable,
    stop_words: StopWords,
    k: int = 10,
    window_size: int = 3,
    min_count: int = 2,
    min_lift: float = 2.0,
    doubt: int = 10,
) -> DataFrame:
    """Return the top ``k`` terms by ``similarity`` for each tracked phrase found in the posts.

    Texts are deduplicated, so reposts add no weight. Words the topic already tracks are excluded. ``n_contexts``
    is the number of shared contexts behind each similarity. A cosine based on few contexts can be high by chance,
    so it is shrunk towards zero. ``doubt`` is the shrinkage constant: the score is halved at that many contexts.
    """
    phrases, metrics = materialize_with_metrics(
        with_terms(topics.table.distinct(), "phrase", stop_words).withColumn(
            "tracked", F.array_join("terms", " ")
        ),
        longest=F.expr("greatest(max(size(terms)), 1)"),
    )
    texts = materialize(
        with_terms(posts.select("text"), "text", stop_words).select("terms").distinct()
    )
    positions = texts.selectExpr("terms", "posexplode(terms) AS (place, term)")
    counts = _count_term_contexts(positions, window_size).unionByName(
        _count_phrase_contexts(positions, phrases, metrics["longest"], window_size)
    )
    similarities = _compute_cosine_similarities(
        _build_context_vectors(counts, min_count, min_lift), phrases, doubt
    )

    # A topic only excludes terms it tracks, so ``k + max_excluded`` candidates per phrase are enough.
    tracked_terms = phrases.selectExpr(
        "anchor", "explode(array_append(terms, anchor)) AS term"
    ).distinct()
    max_excluded = (
        tracked_terms.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
    )
    candidates = (
        top_per_group(
            similarities, ["tracked"], [F.desc("similarity"), "term"], k + max_excluded
        )
        .join(phrases, "tracked")
        .join(tracked_terms, ["anchor", "term"], "left_anti")
    )
    nearest = top_per_group(
        candidates, ["anchor", "phrase"], [F.desc("similarity"), "term"], k
    )
    return nearest.select(
        "anchor", "phrase", "place", "term", "similarity", "n_contexts"
    )
