"""Tests for graph algorithms and co-occurrence, checked against brute force on synthetic graphs and posts."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from postpulse.operators import cooccurrence, graphs
from postpulse.session import get_fixed_partition_count
from tests.support import assert_rows_equal, make_df, make_posts_df

EDGES_SCHEMA = "source bigint, target bigint"


def generate_tag_sets():
    rng = random.Random(6)
    tag_sets = [
        sorted(
            rng.sample([f"t{i}" for i in range(30)], rng.choice([1, 2, 3, 3, 8, 14]))
        )
        for _ in range(60)
    ]
    return tag_sets + tag_sets[:6]


def make_tagged_posts_df(spark, tag_sets):
    """Build one post per tag set, cycling through four authors. Every fifth post has a null author."""
    posts = [
        {"text": " #".join(["", *tags]), "author_id": i % 5 or None}
        for i, tags in enumerate(tag_sets)
    ]
    return make_posts_df(spark, *posts)


def count_subsets(tag_sets, size):
    return Counter(
        subset for tags in tag_sets for subset in itertools.combinations(tags, size)
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(7).sample(range(10, 510), 500)
    edges = make_df(
        spark, EDGES_SCHEMA, *itertools.pairwise(chain), (2, 1), (1, 2), (3, 3)
    )
    assert_rows_equal(
        graphs.connected_components(edges),
        [(node, 10) for node in chain] + [(1, 1), (2, 1), (3, 3)],
    )


def test_forest_roots_handles_deep_trees(spark):
    links = make_df(
        spark,
        "node bigint, parent bigint",
        *[(node, node - 1) for node in range(1, 3000)],
        (-1, -2),
    )
    assert_rows_equal(
        graphs.forest_roots(links),
        [(node, 0, node) for node in range(1, 3000)] + [(-1, -2, 1)],
    )


def test_bfs_picks_nearest_source_and_breaks_ties_by_lowest_id(spark):
    pairs = make_df(
        spark, EDGES_SCHEMA, *itertools.pairwise([9, 1, 2, 3, 5, 4, 3]), (7, 8)
    )
    edges = graphs.to_bidirectional_edges(pairs, "source", "target")
    visited = graphs.multi_source_bfs(
        edges, make_df(spark, "node bigint", (9,), (5,), (6,))
    )
    assert_rows_equal(
        visited,
        [(9, 0, 9), (5, 0, 5), (6, 0, 6), (1, 1, 9), (3, 1, 5), (4, 1, 5), (2, 2, 5)],
    )


def test_bfs_traverses_long_chain_through_salted_hub(spark):
    pairs = make_df(
        spark,
        EDGES_SCHEMA,
        *itertools.pairwise(range(13)),
        *[(7, leaf) for leaf in range(100, 120)],
    )
    sources = make_df(spark, "node bigint", (0,))
    visited = graphs.multi_source_bfs(
        graphs.to_bidirectional_edges(pairs, "source", "target"), sources, lane_edges=3
    )
    assert_rows_equal(
        visited,
        [(node, node, 0) for node in range(13)]
        + [(leaf, 8, 0) for leaf in range(100, 120)],
    )


def test_candidate_pairs_are_balanced_across_partitions_for_small_input(spark):
    baskets = spark.range(1000, numPartitions=1).selectExpr(
        "id AS basket", "1 AS weight", "sequence(1, 40) AS items"
    )
    partition_counts = (
        cooccurrence.Baskets(baskets)
        .candidate_pairs(2)
        .groupBy(F.spark_partition_id())
        .count()
    )
    expected_share = 1 / get_fixed_partition_count(spark)
    assert (
        partition_counts.selectExpr("max(count) / sum(count)").first()[0]
        < 1.2 * expected_share
    )


def test_page_rank_matches_power_iteration_with_salted_hubs(spark):
    weights = np.random.default_rng(8).integers(-2, 4, (12, 12)).clip(0)
    weights[0], weights[1], weights[:, 2] = 1, 0, 0
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(12, 1 / 12)
    for _ in range(4):
        scores = 0.15 / 12 + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    edges = [
        (source, target, int(weight))
        for (source, target), weight in np.ndenumerate(weights)
        if weight
    ]
    ranks = graphs.page_rank(
        make_df(spark, f"{EDGES_SCHEMA}, weight bigint", *edges), 4, 0.85, lane_edges=3
    )
    assert_rows_equal(
        ranks,
        zip(range(12), scores.tolist(), np.count_nonzero(weights, axis=0).tolist()),
    )


def test_hashtag_pairs_are_exact_when_large_baskets_are_pruned(spark):
    pairs = cooccurrence.hashtag_pairs(
        make_tagged_posts_df(spark, generate_tag_sets()), narrow_items=3
    )
    expected = [
        (*pair, n)
        for pair, n in count_subsets(generate_tag_sets(), 2).items()
        if n >= 2
    ]
    assert_rows_equal(pairs.select("hashtag_a", "hashtag_b", "n_both"), expected)


def test_hashtag_bundles_are_exact_when_large_baskets_are_pruned(spark):
    itemsets = cooccurrence.hashtag_bundles(
        make_tagged_posts_df(spark, generate_tag_sets()),
        min_share=Fraction(1, 20),
        narrow_items=3,
    )
    expected = [
        (
            " ".join(subset),
            size,
            n,
            len(
                {
                    i % 5
                    for i, tags in enumerate(generate_tag_sets())
                    if set(subset) <= set(tags)
                }
                - {0}
            ),
        )
        for size in (2, 3, 4)
        for subset, n in count_subsets(generate_tag_sets(), size).items()
        if n >= len(generate_tag_sets()) / 20
    ]
    assert {size for _, size, _, _ in expected} == {2, 3, 4}
    assert_rows_equal(itemsets, expected)


def test_candidate_pairs_avoids_pair_explosion_for_oversized_basket(spark):
    many_tags = sorted(f"t{i}" for i in range(50_000))
    baskets = make_df(
        spark,
        "basket bigint, weight bigint, items array<string>",
        (1, 1, many_tags),
        (2, 1, ["t1", "t2"]),
    )
    pairs = cooccurrence.Baskets(baskets).candidate_pairs(min_weight=2)
    assert_rows_equal(pairs, [(1, 1, "t1", "t2"), (2, 1, "t1", "t2")])
