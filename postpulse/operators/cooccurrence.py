"""Hashtag co-occurrence: pairs, frequent itemsets (bundles) and the co-occurrence graph.

Posts with the same hashtags are merged into one weighted basket first, so a viral post is exploded only once.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import NEGATIVE
from postpulse.functions.text import extract_distinct_hashtags
from postpulse.operators import graphs
from postpulse.operators.frames import (
    lookup_join,
    repartition_for_explode,
    union_all,
    with_computed,
)
from postpulse.operators.scoring import label_posts
from postpulse.operators.topics import Topic
from postpulse.operators.words import Lexicon
from postpulse.sources.workspace import materialize, materialize_with_metrics

MIN_PAIR_POSTS = 2

# A single task generates the pairs for a basket of up to this many items. Wider baskets are pruned and tiled.
MAX_NARROW_BASKET_ITEMS = 256


class Baskets:
    """Materialized rows of ``basket`` (an id), ``weight``, sorted ``items`` and any extra columns.

    Rows may share an id as long as their items are disjoint.
    """

    def __init__(self, rows: DataFrame, narrow_items: int = MAX_NARROW_BASKET_ITEMS):
        self.rows, metrics = materialize_with_metrics(
            rows, widest=F.max(F.size("items")), weight=F.sum("weight")
        )
        self.total_weight = metrics["weight"] or 0
        self._widest = metrics["widest"] or 0
        self._narrow_items = narrow_items
        self._carried = rows.drop("items").columns

    def members(self) -> DataFrame:
        """Explode the baskets into one row per basket and ``item``."""
        return self.rows.select(*self._carried, F.explode("items").alias("item"))

    def candidate_pairs(self, min_weight: int) -> DataFrame:
        """Return every occurrence of each (``first``, ``second``) pair whose total weight may reach ``min_weight``."""
        is_narrow = F.size("items") <= self._narrow_items
        narrow_pairs = self._ordered_pairs(
            repartition_for_explode(
                self.rows.filter(is_narrow & (F.size("items") > 1))
            ),
            "items",
            "items",
        )
        if self._widest <= self._narrow_items:
            return narrow_pairs
        return narrow_pairs.unionByName(
            self._wide_pairs(self.rows.filter(~is_narrow), narrow_pairs, min_weight)
        )

    def _ordered_pairs(
        self, rows: DataFrame, first_items_col: str, second_items_col: str
    ) -> DataFrame:
        return (
            rows.select(
                *self._carried,
                F.col(second_items_col).alias("_seconds"),
                F.explode(first_items_col).alias("first"),
            )
            .select(*self._carried, "first", F.explode("_seconds").alias("second"))
            .filter("first < second")
        )

    def _wide_pairs(
        self, wide_baskets: DataFrame, narrow_pairs: DataFrame, min_weight: int
    ) -> DataFrame:
        """Generate pairs from wide baskets, pruning those that lack the required support from another basket.

        A basket below ``min_weight`` cannot make a pair frequent on its own, so each item is excluded from
        the widest such basket that contains it. A frequent pair loses at most one occurrence this way. It is
        still generated from another basket, and a lookup then recovers the missing occurrence.
        """
        members = wide_baskets.selectExpr(
            *self._carried,
            "struct(size(items) AS width, basket, items[0] AS lead) AS row",
            "posexplode(items) AS (place, item)",
        )
        widest_per_item = (
            members.filter(F.col("weight") < min_weight)
            .groupBy("item")
            .agg(F.max("row").alias("widest"))
        )
        members = materialize(lookup_join(members, widest_per_item, "item", "left"))
        tiles = (
            members.filter("NOT row <=> widest")
            .groupBy(
                *self._carried, "row", F.expr(f"place div {self._narrow_items} AS tile")
            )
            .agg(F.collect_list("item").alias("firsts"))
        )
        right_tiles = tiles.selectExpr("row", "tile AS later_tile", "firsts AS seconds")
        tile_pairs = repartition_for_explode(
            tiles.join(right_tiles, "row").filter("tile <= later_tile"),
            "row",
            "tile",
            "later_tile",
        )
        generated_pairs = self._ordered_pairs(tile_pairs, "firsts", "seconds")
        recovered_pairs = (
            graphs.to_bidirectional_edges(
                narrow_pairs.unionByName(generated_pairs),
                "first",
                "second",
                "first",
                "second",
            )
            .join(
                members.filter("row = widest").selectExpr("item AS source", "basket"),
                "source",
            )
            .distinct()
            .join(members.withColumnRenamed("item", "target"), ["basket", "target"])
            .select(*generated_pairs.columns)
            .distinct()
        )
        return generated_pairs.unionByName(recovered_pairs)


def _posts_with_hashtags(posts: DataFrame) -> DataFrame:
    """Keep posts with at least one hashtag and add their distinct hashtags as ``items``."""
    candidates = posts.filter(F.col("text").contains("#"))
    return with_computed(candidates, items=extract_distinct_hashtags("text")).filter(
        "size(items) > 0"
    )


def _merge_identical_baskets(tagged_posts: DataFrame, *group_cols: str) -> DataFrame:
    """Merge distinct posts with the same items and ``group_cols`` values into one weighted basket."""
    return (
        tagged_posts.select("post_id", "items", *group_cols)
        .distinct()
        .groupBy("items", *group_cols)
        .agg(F.min("post_id").alias("basket"), F.count("*").alias("weight"))
    )


def _pair_counts(baskets: Baskets, min_posts: int) -> DataFrame:
    return (
        baskets.candidate_pairs(min_posts)
        .groupBy(F.col("first").alias("hashtag_a"), F.col("second").alias("hashtag_b"))
        .agg(F.sum("weight").alias("n_both"))
        .filter(F.col("n_both") >= min_posts)
    )


def _with_item_counts(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    item_counts = baskets.members().groupBy("item").agg(F.sum("weight"))
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_counts.toDF(f"hashtag_{side}", f"n_{side}"), f"hashtag_{side}"
        )
    return pairs


def hashtag_pairs(
    posts: DataFrame,
    min_posts: int = MIN_PAIR_POSTS,
    narrow_items: int = MAX_NARROW_BASKET_ITEMS,
) -> DataFrame:
    """Return hashtag pairs that co-occur in at least ``min_posts`` posts, with their Jaccard index and lift."""
    baskets = Baskets(
        _merge_identical_baskets(_posts_with_hashtags(posts)), narrow_items
    )
    return _with_item_counts(_pair_counts(baskets, min_posts), baskets).selectExpr(
        "hashtag_a",
        "hashtag_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / (n_a + n_b - n_both) AS jaccard",
        f"double(n_both) * {baskets.total_weight} / (double(n_a) * n_b) AS lift",
    )


def hashtag_bundles(
    posts: DataFrame,
    max_size: int = 4,
    min_posts: int = 3,
    min_share: Fraction = Fraction(1, 10_000),
    narrow_items: int = MAX_NARROW_BASKET_ITEMS,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` hashtags in at least ``min_posts`` and ``min_share`` of tagged posts.

    As in Apriori, itemsets grow one hashtag at a time by joining two frequent itemsets that differ only in their
    last item. Posts with the same hashtags are exploded once, regardless of how many authors they have.
    """
    author_baskets = materialize(
        _merge_identical_baskets(_posts_with_hashtags(posts), "author_id")
    )
    merged = author_baskets.groupBy("items").agg(
        F.min("basket").alias("basket"), F.sum("weight").alias("weight")
    )
    baskets = Baskets(merged, narrow_items)
    min_weight = max(min_posts, math.ceil(baskets.total_weight * min_share))
    itemsets = baskets.members().withColumn("stem", F.lit(""))
    frequent_itemsets = (
        itemsets.groupBy("item")
        .agg(F.sum("weight").alias("n_posts"))
        .filter(F.col("n_posts") >= min_weight)
    )
    frequent_by_size, occurrences = [], []
    for size in range(2, max_size + 1):
        prefix_groups = (
            lookup_join(itemsets, frequent_itemsets, "item", "left_semi")
            .groupBy("basket", "weight", "stem")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .filter("size(items) > 1")
        )
        itemsets = (
            Baskets(prefix_groups.drop("stem"), narrow_items)
            .candidate_pairs(min_weight)
            .withColumn(
                "item", F.expr("concat(first, ' ', substring_index(second, ' ', -1))")
            )
            .withColumnRenamed("first", "stem")
        )
        frequent_itemsets = materialize(
            itemsets.groupBy("item")
            .agg(
                F.sum("weight").alias("n_posts"),
                F.expr("bit_xor(xxhash64(basket)) AS support"),
            )
            .filter(F.col("n_posts") >= min_weight)
        )
        frequent_by_size.append(frequent_itemsets.withColumn("n_hashtags", F.lit(size)))
        occurrences.append(itemsets.select("item", "basket"))
    authors = lookup_join(
        author_baskets.select("items", "author_id"), baskets.rows, "items"
    ).select("basket", "author_id")
    bundles = _with_author_counts(
        union_all(frequent_by_size), union_all(occurrences), authors
    )
    return bundles.selectExpr("item AS bundle", "n_hashtags", "n_posts", "n_authors")


def _with_author_counts(
    bundles: DataFrame, occurrences: DataFrame, authors: DataFrame
) -> DataFrame:
    """Add ``n_authors``, computed once per ``support`` hash since bundles that share it occur in the same baskets."""
    representatives = materialize(
        bundles.groupBy("support").agg(F.min("item").alias("item"))
    )
    bundle_authors = occurrences.join(representatives, "item").join(authors, "basket")
    author_counts = bundle_authors.groupBy("support").agg(
        F.count_distinct("author_id").alias("n_authors")
    )
    return lookup_join(bundles, author_counts, "support")


def hashtag_communities(
    posts: DataFrame, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Find the connected components of pairs that meet ``min_jaccard``, each labelled by its smallest hashtag."""
    jaccard_condition = f"{min_jaccard.denominator} * n_both >= {min_jaccard.numerator} * (n_a + n_b - n_both)"
    edges = materialize(
        hashtag_pairs(posts)
        .filter(jaccard_condition)
        .selectExpr("hashtag_a AS source", "hashtag_b AS target")
    )
    members = graphs.connected_components(edges).toDF("hashtag", "community")
    sizes = members.groupBy("community").agg(F.count("*").alias("n_members"))
    degrees = (
        graphs.to_bidirectional_edges(edges, "source", "target")
        .groupBy("source")
        .count()
        .toDF("hashtag", "n_links")
    )
    return lookup_join(members.join(degrees, "hashtag"), sizes, "community").select(
        "hashtag", "community", "n_members", "n_links"
    )


def topic_expansion(posts: DataFrame, topic: Topic, min_lift: int = 2) -> DataFrame:
    """Return the hashtags reachable from the topic's phrases through high-lift pairs, with their hop distance."""
    baskets = Baskets(_merge_identical_baskets(_posts_with_hashtags(posts)))
    high_lift_pairs = _with_item_counts(
        _pair_counts(baskets, MIN_PAIR_POSTS), baskets
    ).filter(
        f"n_both::decimal(16, 0) * {baskets.total_weight}L >= n_a::decimal(16, 0) * (n_b * {min_lift})"
    )
    topic_hashtags = topic.phrase_table(posts.sparkSession).selectExpr(
        "replace(phrase, ' ', '') AS node"
    )
    start_nodes = (
        baskets.members()
        .selectExpr("item AS node")
        .distinct()
        .join(topic_hashtags, "node", "left_semi")
    )
    edges = graphs.to_bidirectional_edges(high_lift_pairs, "hashtag_a", "hashtag_b")
    return graphs.multi_source_bfs(edges, start_nodes).toDF(
        "hashtag", "hops", "start_hashtag"
    )


def propagate_negativity(
    posts: DataFrame, lexicon: Lexicon, iterations: int = 10
) -> DataFrame:
    """Return each hashtag's ``own`` share of Negative posts and a ``score`` blended 50/50 with its neighbours'."""
    labelled = label_posts(_posts_with_hashtags(posts), lexicon)
    baskets = Baskets(
        _merge_identical_baskets(
            labelled.withColumn("negative", F.col("sentiment") == NEGATIVE), "negative"
        )
    )
    negative_shares = materialize(
        baskets.members()
        .groupBy(F.col("item").alias("node"))
        .agg(F.expr("sum(if(negative, weight, 0)) / sum(weight) AS own"))
    )
    edges = graphs.to_bidirectional_edges(
        _pair_counts(baskets, MIN_PAIR_POSTS),
        "hashtag_a",
        "hashtag_b",
        "n_both AS weight",
    )
    return graphs.smooth_over_neighbours(
        negative_shares, edges, iterations, own_weight=0.5
    ).toDF("hashtag", "own", "score")
