"""Iterative graph algorithms implemented with joins and aggregations.

State is checkpointed to shared storage, so losing an executor costs at most a few iterations. A node's edges
are never collected in one task: aggregations combine them map-side, and joins split skewed nodes.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.frames import lookup_join, repartition_for_explode
from postpulse.sources.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    new_temp_folder,
)

JUMPS_PER_ITERATION = 3
SMOOTHING_STEPS_PER_CHECKPOINT = 4
HOPS_PER_CHECKPOINT = 4
EDGES_PER_SALT_BUCKET = 100_000


def to_bidirectional_edges(
    pairs: DataFrame, left_col: str, right_col: str, *extra_cols: str
) -> DataFrame:
    """Convert each undirected pair into two directed ``source``-to-``target`` edges, one in each direction."""
    return pairs.selectExpr(
        f"stack(2, {left_col}, {right_col}, {right_col}, {left_col}) AS (source, target)",
        *extra_cols,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``source``/``target`` edges with the smallest node in its ``component``.

    Large-star and small-star steps (Kiveris et al., SoCC 2014) alternate until every component is a star.
    The iteration count grows with the logarithm of the component's size, not with its diameter.
    """
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    checkpointer = IterationCheckpointer()
    while True:
        oriented_edges, _ = checkpointer.advance(
            _small_star(_large_star(oriented_edges))
        )
        if _is_star_forest(oriented_edges):
            return oriented_edges.selectExpr(
                "stack(2, source, target) AS node", "target AS component"
            ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node's edges all share one target. This check costs a fifth of an extra iteration."""
    endpoints = edges.selectExpr("stack(2, source, target) AS node", "target")
    return (
        not endpoints.groupBy("node")
        .agg(F.expr("min(target) < max(target) AS is_torn"))
        .filter("is_torn")
        .count()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        F.expr("least(source, min(target)) AS least")
    )
    return lookup_join(edges, min_neighbours, "source")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_with_min = _with_min_neighbour(
        to_bidirectional_edges(edges, "source", "target")
    )
    return edges_with_min.filter("target >= source").selectExpr(
        "target AS source", "least AS target"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.selectExpr(
        "if(target = least, source, target) AS source", "least AS target"
    ).distinct()


def multi_source_bfs(
    edges: DataFrame, start_nodes: DataFrame, lane_edges: int = EDGES_PER_SALT_BUCKET
) -> DataFrame:
    """Run a breadth-first search from all start nodes at once over bidirectional edges.

    Returns each reachable ``node`` with its ``hops`` and nearest ``start``, breaking ties by the smallest start.
    Edges are partitioned once, with those of high-degree nodes spread across salt buckets (``lane``). In an
    undirected graph, edges lead back at most one level, so older levels are never reread during the search.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy(F.col("source").alias("node")).agg(
            _salt_bucket_count("*", lane_edges)
        )
    )
    salted_edges = repartition_for_explode(
        _salt_edges(edges, nodes).select("source", "lane", "target", "target_lanes"),
        "source",
        "lane",
    )
    visited = start_nodes.join(nodes, "node", "left").selectExpr(
        "node", "lanes", "0 AS hops", "node AS start"
    )
    levels_dir = new_temp_folder(spark, "levels")
    salted_edges.persist()
    try:
        for completed_hops in itertools.count(0, HOPS_PER_CHECKPOINT):
            visited = visited.filter(F.col("hops") >= completed_hops - 1)
            for hops in range(completed_hops, completed_hops + HOPS_PER_CHECKPOINT):
                visited = _expand_frontier(visited, salted_edges, hops)
            visited, metrics = materialize_with_metrics(
                visited, levels_dir / f"from-{completed_hops}", farthest=F.max("hops")
            )
            if metrics["farthest"] != completed_hops + HOPS_PER_CHECKPOINT:
                break
    finally:
        salted_edges.unpersist()
    return (
        spark.read.schema(visited.schema)
        .parquet(levels_dir.path, recursiveFileLookup=True)
        .drop("lanes")
        .distinct()
    )


def _expand_frontier(
    visited: DataFrame, salted_edges: DataFrame, hops: int
) -> DataFrame:
    """Add the neighbours of nodes at distance ``hops``. Other nodes pass through with salt -1, matching no edges."""
    salted_nodes = visited.selectExpr(
        "*",
        f"explode(coalesce(if(hops = {hops}, sequence(0, lanes - 1), NULL), array(-1)))",
    )
    return (
        salted_nodes.toDF("source", "lanes", "hops", "start", "lane")
        .join(salted_edges, ["source", "lane"], "left")
        .selectExpr(
            "stack(2, source, lanes, hops, target, target_lanes, hops + 1) AS (node, lanes, hops)",
            "start",
        )
        .filter("node IS NOT NULL")
        .groupBy("node", "lanes")
        .agg(F.expr("min(struct(hops, start)) AS nearest"))
        .select("node", "lanes", "nearest.*")
    )


def _salt_bucket_count(edge_col: str, lane_edges: int) -> Column:
    return F.expr(f"int(ceil(count({edge_col}) / {lane_edges})) AS lanes")


def _salt_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the source node's columns, a salt bucket (``lane``) and the target's bucket count (``target_lanes``)."""
    return (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(nodes.selectExpr("node AS target", "lanes AS target_lanes"), "target")
        .withColumn("lane", F.expr("int(pmod(xxhash64(target), lanes))"))
    )


def forest_roots(parent_edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` that has a ``parent``. The graph must be acyclic.

    Uses pointer jumping, so the iteration count grows with the logarithm of the depth.
    """
    pointers = parent_edges.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS settled"
    )
    checkpointer = IterationCheckpointer()
    while True:
        pointers, metrics = checkpointer.advance(
            pointers, unsettled=F.expr("count_if(NOT settled)")
        )
        if metrics["unsettled"] == 0:
            return pointers.drop("settled")
        ancestors = pointers.toDF("root", "next_root", "next_depth", "next_settled")
        unresolved = pointers.filter("NOT settled")
        for _ in range(JUMPS_PER_ITERATION):
            unresolved = unresolved.join(ancestors, "root", "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_settled, true) AS settled",
            )
        pointers = pointers.filter("settled").unionByName(unresolved)


def smooth_over_neighbours(
    nodes: DataFrame, edges: DataFrame, iterations: int, own_weight: float
) -> DataFrame:
    """Add a ``score`` to each ``node`` that blends its ``own`` value with its neighbours' weighted mean score.

    Edges must be bidirectional and have a ``weight``. Isolated nodes keep their own value.
    """
    edges = materialize(edges.join(nodes.selectExpr("node AS target", "own"), "target"))
    smoothed_score = F.expr(
        f"{own_weight}D * max(own) + {1 - own_weight}D * sum(weight * score) / sum(weight) AS score"
    )
    checkpointer = IterationCheckpointer()
    scores = nodes.selectExpr("node AS source", "own AS score")
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(edges, scores, "source")
            .groupBy("target")
            .agg(smoothed_score)
            .toDF("source", "score")
        )
        if iteration % SMOOTHING_STEPS_PER_CHECKPOINT == 0:
            scores, _ = checkpointer.advance(scores)
    return nodes.join(scores.toDF("node", "score"), "node", "left").withColumn(
        "score", F.coalesce("score", "own")
    )


def _transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return the salted edges with their damped transition probability as ``share``."""
    return _salt_edges(edges, nodes).selectExpr(
        "source",
        "lane",
        "target AS node",
        "target_lanes AS lanes",
        f"{damping}D * weight / out_weight AS share",
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    lane_edges: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and the ``in_degree`` of each ``node`` in a directed graph.

    Edges are partitioned once, with those of high-degree nodes spread across salt buckets, and only scores are
    shuffled afterwards. Scores sum to one, so any rank not propagated along an edge is distributed uniformly.
    This handles both teleportation and dangling nodes with a single scalar per iteration.
    """
    edges = materialize(edges)
    nodes, metrics = materialize_with_metrics(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, out_weight)")
        .groupBy("node")
        .agg(
            F.expr("sum(out_weight) AS out_weight"),
            _salt_bucket_count("out_weight", lane_edges),
            F.expr("count_if(out_weight IS NULL) AS in_degree"),
        ),
        n=F.count("*"),
    )
    node_count = max(metrics["n"], 1)
    checkpointer = IterationCheckpointer()
    base_score = 1 / node_count
    incoming_scores = nodes.selectExpr("node", "lanes", "0D AS received").limit(0)
    transitions = repartition_for_explode(
        _transition_weights(edges, nodes, damping), "source", "lane"
    ).persist()
    try:
        for _ in range(iterations):
            salted_scores = incoming_scores.filter("lanes > 0").selectExpr(
                "node AS source", "explode(sequence(0, lanes - 1)) AS lane", "received"
            )
            # Apply the base score afterwards, so every iteration reuses the same generated code for the edges.
            contributions, totals = checkpointer.advance(
                transitions.join(salted_scores, ["source", "lane"], "left")
                .groupBy("node", "lanes")
                .agg(
                    F.expr("coalesce(sum(share * received), 0) AS passed_on"),
                    F.expr("sum(share) AS shares"),
                ),
                passed_on=F.expr("coalesce(sum(passed_on), 0)"),
                shares=F.expr("coalesce(sum(shares), 0)"),
            )
            incoming_scores = contributions.withColumn(
                "received", F.expr(f"passed_on + {base_score!r}D * shares")
            )
            base_score = (
                1 - totals["passed_on"] - base_score * totals["shares"]
            ) / node_count
    finally:
        transitions.unpersist()
    return nodes.join(incoming_scores, "node", "left").selectExpr(
        "node", f"{base_score!r}D + coalesce(received, 0) AS score", "in_degree"
    )
