"""Scoring audits that measure how the labelling rule and each lexicon word affect the labels."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import (
    LABELS,
    label_compound,
    label_sentiment,
    percent,
    sums,
)
from postpulse.functions.polarity import MILLION, normalize_masses
from postpulse.operators.frames import literal_dataframe, union_all
from postpulse.operators.scoring import lexicon_hit_aggregates, lexicon_hits
from postpulse.operators.words import Lexicon
from postpulse.sources.workspace import materialize_with_metrics


def compare_label_rules(scored: DataFrame) -> DataFrame:
    """Cross-tabulate the largest-proportion label against the compound label, including all nine pairs."""
    label_pairs = itertools.product(LABELS, repeat=2)
    label_grid = literal_dataframe(
        scored.sparkSession, "sentiment string, compound_label string", label_pairs
    )
    observed = scored.select(
        "sentiment",
        label_compound(F.col("compound")).alias("compound_label"),
        F.lit(1).alias("n"),
    )
    counts, metrics = materialize_with_metrics(
        union_all([label_grid, observed]).groupBy(*label_grid.columns).agg(*sums("n")),
        total=F.sum("n"),
    )
    return counts.withColumn("pct", percent(F.col("n"), F.lit(metrics["total"])))


def _label_from_masses(neg: str, neu: str, pos: str) -> Column:
    return label_sentiment(
        *normalize_masses(*[f"({mass}) div copies" for mass in (neg, neu, pos)])
    )


def word_impact(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each lexicon word's hits, the posts containing it, and the labels that would change without it.

    A word's valence never affects another token's, so removing it only moves its own mass to neutral.
    Each post is therefore scored once, not once per word.
    """
    post_window = Window.partitionBy("post_id")
    label_changed = _label_from_masses("neg", "neu", "pos") != _label_from_masses(
        "neg - _neg", f"neu + opinions * {MILLION}", "pos - _pos"
    )
    per_post = (
        lexicon_hits(posts.select("post_id", "text"), "text", lexicon)
        .groupBy("post_id", F.col("_word").alias("word"))
        .agg(
            *lexicon_hit_aggregates(),
            F.expr("count(*) AS hits"),
            F.expr("count_if(_v != 0) AS opinions"),
        )
        .withColumns(
            {
                name: F.sum(f"_{name}").over(post_window)
                for name in ("neg", "neu", "pos", "copies")
            }
        )
        .filter("word IS NOT NULL")
        .withColumn("flips", label_changed)
        .selectExpr(
            "word", "hits div copies AS n_hits", "1 AS n_posts", "int(flips) AS n_flips"
        )
    )
    return (
        union_all([lexicon.valences, per_post])
        .groupBy("word")
        .agg(F.max("valence").alias("valence"), *sums("n_hits", "n_posts", "n_flips"))
    )
