"""Exact top-k inner product search, using a branch-and-bound scan over vertically partitioned vectors.

This follows BOND (de Vries et al., SIGMOD 2002). Each candidate block is stored by dimension. A query scans its
largest-magnitude dimensions first, a few at a time. By Cauchy-Schwarz, the unscanned dimensions can contribute at
most the product of the two residual norms, so candidates that cannot reach the k-th best score are pruned, and
the remaining ones are compacted before the next dimensions are read.

Vectors have integer components, so scores and ties are exact.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.tasks import initialize_executors
from postpulse.operators.frames import repartition_for_explode, with_computed
from postpulse.sources.workspace import materialize_with_metrics

# Target number of vector components per query or candidate block.
BLOCK_VALUES = 1 << 20
DIMENSIONS_PER_STEP = 8

# The inner product of two vectors with squared norms below this limit fits in a long.
MAX_MASS = float(1 << 62)

# Bounds are floats, so widen them by this fraction of the maximum possible score to avoid pruning on rounding error.
BOUND_SLACK = 1e-12

HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates with the query's
    own id are excluded, and ties are broken by ascending id. If there are fewer than ``k`` candidates, all are
    returned. Rows are dropped if the id, the vector or any component is null, or if the norm is large enough (2**31)
    to overflow scores. Duplicate rows count once. Shorter vectors are zero-padded. Empty input returns an empty result.

    Each pair of query and candidate blocks is searched in one task and emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    initialize_executors(queries.sparkSession)
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_values)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_values
    )
    tile_keys = ("query_block", "candidate_block")
    queries = queries.withColumn(
        "candidate_block", F.expr(f"explode(sequence(0L, {n_candidate_blocks - 1}))")
    )
    candidates = candidates.withColumn(
        "query_block", F.expr(f"explode(sequence(0L, {n_query_blocks - 1}))")
    )
    hits = (
        repartition_for_explode(queries, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(repartition_for_explode(candidates, *tile_keys).groupBy(*tile_keys))
        .applyInArrow(
            partial(_search_tile, k), "query_id bigint, vec_id bigint, score bigint"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_values: int
) -> tuple[DataFrame, int]:
    typed = with_computed(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "vector"),
        vector=F.col("vector").cast("array<bigint>"),
    )
    sq_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_vectors, metrics = materialize_with_metrics(
        typed.filter(F.col("vec_id").isNotNull() & (sq_norm < MAX_MASS)),
        n_values=F.sum(F.size("vector") + 1),
    )
    n_blocks = (metrics["n_values"] or 0) // block_values + 1
    return (
        valid_vectors.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
        ),
        n_blocks,
    )


def _to_column_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix with their vectors as columns."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    vectors = Ragged.of_lists(table["vector"]).take(first_indices)
    matrix = np.zeros((vectors.lengths.max(initial=0), len(ids)), np.int64)
    matrix[vectors.positions(), vectors.owners()] = vectors.values
    return ids, matrix


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return HITS_SCHEMA.empty_table()
    (query_ids, query_columns), (ids, columns) = _to_column_matrix(
        queries
    ), _to_column_matrix(candidates)
    query_columns, columns = (
        query_columns[: len(columns)],
        columns[: len(query_columns)],
    )
    sq_norms = (columns * columns).sum(axis=0)
    hits = []
    for query_id, query in zip(query_ids, query_columns.T):
        top_indices, scores = find_top_k_columns(
            query, columns, sq_norms, np.flatnonzero(ids != query_id), k
        )
        hits.append((np.full(len(top_indices), query_id), ids[top_indices], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=HITS_SCHEMA
    )


def find_top_k_columns(
    query: np.ndarray,
    columns: np.ndarray,
    sq_norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` column indices in ``active`` and their scores. Ties go to the earlier column."""
    query_sq_norm = int(query @ query)
    residual_sq_norms = sq_norms[active]
    scores = np.zeros(len(active), np.int64)
    slack = 1 + BOUND_SLACK * math.sqrt(query_sq_norm * float(sq_norms.max()))
    dimensions = np.argsort(-np.abs(query))[: np.count_nonzero(query)]
    threshold = -math.inf
    for start in range(0, len(dimensions), DIMENSIONS_PER_STEP):
        for dimension in dimensions[start : start + DIMENSIONS_PER_STEP]:
            values = columns[dimension][active]
            scores += query[dimension] * values
            residual_sq_norms -= values * values
            query_sq_norm -= int(query[dimension]) ** 2
        if len(active) > k:
            # Fully score the current top k; their minimum is a lower bound on the final k-th best score.
            current_top = active[np.argpartition(scores, -k)[-k:]]
            threshold = max(threshold, (query @ columns[:, current_top]).min())
            unpruned = np.flatnonzero(
                scores + np.sqrt(residual_sq_norms * float(query_sq_norm))
                >= threshold - slack
            )
            active = active[unpruned]
            scores = scores[unpruned]
            residual_sq_norms = residual_sq_norms[unpruned]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return active[top_indices], scores[top_indices]
