"""Approximate counts from small mergeable sketches, for cases where exact counts are expensive or infeasible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import extract_hashtags
from postpulse.operators.rankings import frequency_order, dated_occurrences

# HyperLogLog sketches with 2 ** 14 registers: at most 8 KB each, with a standard error of 0.8 percent.
REGISTER_BITS = 14


def daily_vocabulary_sketches(terms: DataFrame) -> DataFrame:
    """Compute the term row count and a HyperLogLog ``sketch`` of distinct terms per posting day."""
    return (
        dated_occurrences(terms, "term")
        .groupBy("day")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("term", REGISTER_BITS).alias("sketch"),
        )
    )


def vocabulary_sizes(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct terms per day and over the trailing ``window_days``, using only the daily sketches.

    A day may have several sketches, so late-arriving terms can be sketched without reprocessing the day.
    """
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.expr("sum(n_rows) FILTER (WHERE age = 0) AS n_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age = 0)) AS terms_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS terms_week"),
        )
        .filter("n_rows > 0")
    )


def hashtag_reach(posts: DataFrame) -> DataFrame:
    """Estimate distinct authors per hashtag. Sketches ignore duplicates, so no deduplication is needed."""
    return (
        posts.filter("author_id IS NOT NULL AND contains(text, '#')")
        .select("author_id", F.explode(extract_hashtags("text")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("author_id", REGISTER_BITS)).alias(
                "reach"
            )
        )
    )


def with_total_rows(df: DataFrame, item_col: str) -> DataFrame:
    """Emit an extra null-item row per occurrence, so counting by item also yields the total under the null key."""
    return df.selectExpr(f"stack(2, {item_col}, NULL) AS {item_col}")


def merge_frequent_items(
    summary: DataFrame, counts: DataFrame, item_col: str, num_counters: int
) -> DataFrame:
    """Merge exact counts into a Misra-Gries summary (Agarwal et al., PODS 2012).

    Both inputs have ``item_col`` and ``freq``, and store their total under a null item. At most ``num_counters``
    items are retained, and each is undercounted by at most ``total / (num_counters + 1)``.
    """
    merged = (
        summary.unionByName(counts).groupBy(item_col).agg(F.sum("freq").alias("freq"))
    )
    limit = num_counters + 2
    return (
        merged.orderBy(*frequency_order(item_col))
        .limit(limit)
        .selectExpr(
            f"collect_list(struct({item_col}, freq)) AS leaders",
            f"if(count(*) = {limit}, min(freq), 0) AS cut",
        )
        .selectExpr("inline(leaders)", "cut")
        .selectExpr(item_col, f"if({item_col} IS NULL, freq, freq - cut) AS freq")
        .filter("freq > 0")
    )
