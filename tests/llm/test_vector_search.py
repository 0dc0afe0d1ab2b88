"""Tests for top-k vector search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm.vector_search import find_top_k_columns, quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        other_candidates = [
            candidate for candidate in candidates if candidate[0] != query_id
        ]
        scores = [
            (-sum(map(math.prod, zip(query, vector))), candidate_id)
            for candidate_id, vector in other_candidates
        ]
        hits += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize(
    "reach, block_values", [(1, 700), (1000, 700), (1000, 1 << 20)]
)
def test_top_k_matches_brute_force_across_blocks_and_ties(spark, reach, block_values):
    rng = random.Random(reach)
    vectors = [
        (vec_id, [rng.randint(-reach, reach) for _ in range(20)])
        for vec_id in range(200)
    ]
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(200, 300)]
    df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, *vectors))
    assert_rows_equal(
        top_k(df.filter("vec_id % 5 = 0"), df, 7, block_values),
        brute_force_top_k(vectors[::5], vectors, 7),
    )


def test_top_k_handles_invalid_duplicate_and_empty_input(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, []),
        (3, [0, 0]),
        (4, [-5]),
        (5, [2**30, 2**30 + 1, 7]),
        (6, [2**30 + 1, 2**30, 7]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None]), (9, [2**40])]
    df = make_df(spark, VECTORS_SCHEMA, *valid_rows, *valid_rows, *invalid_rows)
    for k in (1, 10):
        assert_rows_equal(
            top_k(df, df, k), brute_force_top_k(valid_rows, valid_rows, k)
        )
    assert top_k(df, df.limit(0), 3).isEmpty() and top_k(df.limit(0), df, 3).isEmpty()


def test_pruning_skips_most_components():
    class ReadCountingArray(np.ndarray):
        read = 0

        def __getitem__(self, index):
            result = super().__getitem__(index)
            if isinstance(index, np.integer):
                return result
            ReadCountingArray.read += result.size
            return np.asarray(result)

    rng = np.random.default_rng(0)
    columns = np.repeat(rng.integers(-100, 100, (64, 50)), 40, axis=1) + rng.integers(
        -9, 9, (64, 2000)
    )
    top_indices, _ = find_top_k_columns(
        columns[:, 0],
        columns.view(ReadCountingArray),
        (columns**2).sum(axis=0),
        np.arange(2000),
        10,
    )
    assert (
        top_indices.tolist()
        == np.argsort(-(columns[:, 0] @ columns), kind="stable")[:10].tolist()
    )
    assert ReadCountingArray.read < columns.size / 3


def test_quantize_floors_components_and_rejects_non_finite_values(spark):
    embeddings = [[0.5, -0.0001], [], [math.nan], [1.0, -math.inf], [None], None]
    df = make_df(spark, "number int, embedding array<float>", *enumerate(embeddings))
    assert_rows_equal(
        df.select("number", quantize(F.col("embedding"), 1024)),
        enumerate([[512, -1], [], *[None] * 4]),
    )
