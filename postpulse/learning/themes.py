"""Unsupervised theme discovery (topic modeling) based on the terms in each post.

A short post usually has a single topic, so the model is a mixture of unigrams (Nigam et al., Machine Learning 2000),
fitted by expectation-maximization (EM). Its parameters are a DataFrame with one row per term and one column per theme.

Texts are partitioned into blocks once and cached. Each iteration sends a block only the model rows for its own terms
and gets back one row per term. The model therefore need not fit on one machine, and its rows are shuffled once per
block rather than once per term occurrence.
"""

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import label_counts, net_sentiment, sums
from postpulse.operators.analysis import with_terms
from postpulse.operators.frames import lookup_join, repartition_for_explode
from postpulse.operators.ordering import top, top_per_group
from postpulse.operators.scoring import label_posts
from postpulse.operators.words import Lexicon, StopWords
from postpulse.sources.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

SMOOTHING = 0.5
TRIAL_PASSES = 8

# Theme ID for posts with no content terms.
UNASSIGNED = 0

# Approximate limits on term occurrences and distinct terms per block, and the number of texts a task processes at once.
BLOCK_USES = 10_000_000
BLOCK_TERMS = 250_000
TEXTS_PER_SLICE = 50_000

# Maximum document frequency for a term to serve as a partition key. More common terms could cause skew.
RARE_TEXTS = 1_000

# Maps the name of each concurrently fitted model to its theme columns.
ThemesByFit = Mapping[str, Sequence[str]]


class _TextBlocks(NamedTuple):
    """Texts in ``n_blocks`` partitions and each partition's distinct terms. Both DataFrames have a ``block`` column."""

    n_blocks: int
    texts: DataFrame
    terms: DataFrame


def _extract_content_terms(
    texts: DataFrame, lexicon: Lexicon, min_texts: int, max_texts: float
) -> DataFrame:
    """Return ``text_id``, ``term`` and ``n_texts`` rows, excluding rare, very common and sentiment lexicon terms."""
    uses = texts.selectExpr("text_id", "explode(terms) AS term").filter(
        "length(term) > 1"
    )
    vocabulary = (
        uses.groupBy("term")
        .agg(F.count("*").alias("n_texts"))
        .filter(F.col("n_texts").between(min_texts, max_texts))
        .join(lexicon.table.selectExpr("word AS term"), "term", "left_anti")
    )
    return lookup_join(uses, vocabulary, "term")


def _choose_block_count(uses: DataFrame) -> int:
    """Return a block count that uses every core and keeps each block small enough for one task.

    The count is kept low because every additional block duplicates the common terms.
    """
    cores = uses.sparkSession.sparkContext.defaultParallelism
    n_blocks = cores * max(1, math.ceil(uses.count() / (cores * BLOCK_USES)))
    # A term cannot appear in more blocks than texts, so this sum bounds the average number of terms per block.
    while (
        uses.selectExpr(f"sum(1 / greatest(n_texts, {n_blocks}))").first()[0] or 0
    ) > BLOCK_TERMS:
        n_blocks *= 2
    return n_blocks


@contextmanager
def _partition_into_blocks(uses: DataFrame) -> Iterator[_TextBlocks]:
    """Partition and cache texts, keyed by their rarest term where possible so few blocks need that term's model row."""
    n_blocks = _choose_block_count(uses)
    partition_hash = (
        f"if(rarest.n_texts <= {RARE_TEXTS}, xxhash64(rarest.term), xxhash64(text_id))"
    )
    texts = (
        repartition_for_explode(uses.filter("text_id IS NOT NULL"), "text_id")
        .groupBy("text_id")
        .agg(
            F.expr("sort_array(collect_list(term)) AS terms"),
            F.expr("min(struct(n_texts, term)) AS rarest"),
        )
        .selectExpr(
            f"int(pmod({partition_hash}, {n_blocks})) AS block", "text_id", "terms"
        )
        .repartitionById(n_blocks, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        yield _TextBlocks(
            n_blocks,
            texts,
            materialize(texts.selectExpr("block", "explode(terms) AS term").distinct()),
        )
    finally:
        texts.unpersist()


def _run_e_step(
    blocks: _TextBlocks,
    model: DataFrame,
    fits: ThemesByFit,
    mode: Literal["start", "improve", "assign"],
) -> DataFrame:
    """Run one E-step, computing each text's theme responsibilities and log-likelihood per term.

    In ``start`` mode, responsibilities are the mean of the model rows for the text's terms. Otherwise they are
    proportional to the text's likelihood under each theme. Returns per-block sums for each ``term``, or, in
    ``assign`` mode, each text's most likely theme ``number``.
    """
    theme_cols = [theme for themes in fits.values() for theme in themes]
    slice_size = TEXTS_PER_SLICE

    def score_texts(
        texts: pa.Table, params: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
        """Yield term indices into ``params``, text lengths and scores by column for each slice of texts."""
        terms = params["term"].combine_chunks()
        weights = {theme: params[theme].to_numpy() for theme in theme_cols}
        for start in range(0, len(texts), slice_size):
            term_lists = texts["terms"].slice(start, slice_size)
            indices = (
                pc.index_in(pc.list_flatten(term_lists), terms)
                .to_numpy()
                .astype(np.intp)
            )
            lengths = pc.list_value_length(term_lists).to_numpy()
            offsets, scores = np.cumsum(lengths) - lengths, {}
            for fit, themes in fits.items():
                weight_sums = np.stack(
                    [
                        np.add.reduceat(weights[theme].take(indices), offsets)
                        for theme in themes
                    ]
                )
                if mode == "start":
                    responsibilities, scores[fit] = weight_sums / lengths, np.zeros(
                        len(lengths)
                    )
                else:
                    max_log_prob = weight_sums.max(axis=0)
                    scaled_probs = np.exp(weight_sums - max_log_prob)
                    total = scaled_probs.sum(axis=0)
                    responsibilities, scores[fit] = (
                        scaled_probs / total,
                        (max_log_prob + np.log(total)) / lengths,
                    )
                scores.update(zip(themes, responsibilities))
            yield indices, lengths, scores

    def sum_per_term(texts: pa.Table, params: pa.Table) -> pa.Table:
        totals = {column: np.zeros(len(params)) for column in [*theme_cols, *fits]}
        for term_indices, lengths, scores in score_texts(texts, params):
            text_indices = np.repeat(np.arange(len(lengths)), lengths)
            for column, values in scores.items():
                totals[column] += np.bincount(
                    term_indices, values.take(text_indices), len(params)
                )
        return pa.table({"term": params["term"], **totals})

    def predict_themes(texts: pa.Table, params: pa.Table) -> pa.Table:
        theme_ids = [
            np.argmax([scores[c] for c in theme_cols], axis=0) + 1
            for *_, scores in score_texts(texts, params)
        ]
        return pa.table(
            {
                "text_id": texts["text_id"],
                "number": pa.chunked_array(theme_ids, pa.int64()),
            }
        )

    block_params = blocks.terms.join(
        model.select("term", *theme_cols), "term"
    ).repartitionById(blocks.n_blocks, "block")
    cogrouped = blocks.texts.groupBy("block").cogroup(block_params.groupBy("block"))
    if mode == "assign":
        return cogrouped.applyInArrow(
            predict_themes,
            f"text_id {dict(blocks.texts.dtypes)['text_id']}, number bigint",
        )
    return cogrouped.applyInArrow(
        sum_per_term,
        "term string, " + ", ".join(f"{c} double" for c in [*theme_cols, *fits]),
    )


def _run_m_step(
    block_sums: DataFrame, fits: ThemesByFit, checkpointer: IterationCheckpointer
) -> tuple[DataFrame, dict[str, float]]:
    """Run one M-step, returning each term's log-probability under each theme and each fit's log-likelihood."""
    theme_cols = [theme for themes in fits.values() for theme in themes]
    term_sums = block_sums.groupBy("term").sum(*theme_cols, *fits)
    counts, metrics = checkpointer.advance(
        term_sums.toDF("term", *theme_cols, *fits),
        totals=F.expr(
            "array("
            + ", ".join(f"sum({theme} + {SMOOTHING}D)" for theme in theme_cols)
            + ")"
        ),
        **{fit: F.expr(f"coalesce(sum({fit}), 0D)") for fit in fits},
    )
    totals = zip(theme_cols, metrics.pop("totals"))
    log_prob_exprs = [
        f"ln(({theme} + {SMOOTHING}D) / {total or 1}D) AS {theme}"
        for theme, total in totals
    ]
    return counts.selectExpr("term", *log_prob_exprs), metrics


def _assign_themes(
    blocks: _TextBlocks, k: int, n_starts: int, tolerance: float, seed: int
) -> DataFrame:
    """Return each text's most likely theme ``number`` under the best of ``n_starts`` random initializations.

    Each initialization randomly assigns terms to themes and derives a text's responsibilities from its terms.
    Randomly assigning texts would scale poorly: the larger the corpus, the more similar the initial themes and the
    longer they take to separate. All initializations share the trial passes over the data. After that, only the fit
    with the highest likelihood continues until convergence.
    """
    fits = {
        f"fit_{start}": [f"theme_{start}_{theme_idx}" for theme_idx in range(k)]
        for start in range(n_starts)
    }
    init_exprs = [
        f"double(pmod(xxhash64(term, {seed}, '{fit}'), {k}) = {theme_idx}) AS {theme}"
        for fit, themes in fits.items()
        for theme_idx, theme in enumerate(themes)
    ]
    block_sums = _run_e_step(
        blocks,
        blocks.terms.select("term").distinct().selectExpr("term", *init_exprs),
        fits,
        "start",
    )
    checkpointer = IterationCheckpointer()
    prev_log_likelihoods = {}
    for iteration in itertools.count():
        model, log_likelihoods = _run_m_step(block_sums, fits, checkpointer)
        if iteration >= TRIAL_PASSES:
            best_fit = max(fits, key=log_likelihoods.get)
            fits = {best_fit: fits[best_fit]}
            if log_likelihoods[best_fit] - prev_log_likelihoods[
                best_fit
            ] <= tolerance * abs(log_likelihoods[best_fit]):
                break
        block_sums = _run_e_step(blocks, model, fits, "improve")
        prev_log_likelihoods = log_likelihoods
    return _run_e_step(blocks, model, fits, "assign")


def _get_top_terms(uses: DataFrame, assignments: DataFrame, n_terms: int) -> DataFrame:
    """Return each theme's top terms, ranked by in-theme count times the theme's share of the term's occurrences."""
    counts = uses.join(assignments, "text_id").groupBy("number", "term").count()
    weighted = counts.withColumn(
        "weight", F.expr("count * (count / sum(count) OVER (PARTITION BY term))")
    )
    return (
        top_per_group(weighted, ["number"], [F.desc("weight"), "term"], n_terms)
        .groupBy("number")
        .agg(F.expr("sort_array(collect_list(struct(place, term))).term AS top_terms"))
    )


def discover_themes(
    posts: DataFrame,
    stop_words: StopWords,
    lexicon: Lexicon,
    k: int = 12,
    n_terms: int = 10,
    n_starts: int = 4,
    tolerance: float = 2e-4,
    min_texts: int = 5,
    max_share: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` themes, largest first, with their ``top_terms``, post counts and sentiment label counts.

    Posts with identical terms are deduplicated for fitting, so a viral post cannot create its own theme, but they all
    count toward theme sizes. A post whose terms all occur in fewer than ``min_texts`` texts, or in more than
    ``max_share`` of the posts, is assigned to theme 0, which has no terms. Theme sizes therefore sum to the number of
    distinct posts with non-null text. Fitting stops when the relative log-likelihood gain is at most ``tolerance``.
    """
    labelled, metrics = materialize_with_metrics(
        label_posts(
            with_terms(posts.filter("text IS NOT NULL"), "text", stop_words), lexicon
        )
        .selectExpr(
            "post_id", "sentiment", "sort_array(array_distinct(terms)) AS terms"
        )
        .distinct()
        .groupBy("terms")
        .agg(
            F.min("post_id").alias("text_id"),
            F.count("*").alias("n_posts"),
            *label_counts(),
        ),
        n_posts=F.sum("n_posts"),
    )
    uses = materialize(
        _extract_content_terms(
            labelled, lexicon, min_texts, max_share * (metrics["n_posts"] or 0)
        )
    )
    with _partition_into_blocks(uses) as blocks:
        assignments = materialize(_assign_themes(blocks, k, n_starts, tolerance, seed))
    count_cols = labelled.drop("terms", "text_id").columns
    sizes = materialize(
        labelled.join(assignments, "text_id", "left")
        .groupBy("number")
        .agg(*sums(*count_cols))
    )
    ranked_themes = top(
        sizes.join(_get_top_terms(uses, assignments, n_terms), "number"),
        "n_posts",
        "number",
        k,
    )
    unassigned = sizes.filter("number IS NULL").selectExpr(
        str(UNASSIGNED), "array()", *count_cols
    )
    themes = ranked_themes.selectExpr("place AS theme", "top_terms", *count_cols).union(
        unassigned
    )
    return themes.withColumn("net", net_sentiment("n_posts"))
