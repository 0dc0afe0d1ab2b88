"""Score texts with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) and a unigram baseline.

Each byte is predicted as eight binary decisions. Each decision has a context tree over the preceding bytes, and each
node holds a Krichevsky-Trofimov estimate from the bits that followed its context in training. A node's weighted
probability is the mean of its own estimate and the product of its children's probabilities, which mixes all depths.

These probabilities depend only on counts, so the corpus is aggregated into distinct byte n-grams and the trees are
weighted bottom-up in *tiers* of two depths. Each group in a tier is one context with at most 256 x 256 rows. The
model is frozen after training, so scores don't depend on the order in which texts are scored.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.core.hashing import byte_grams, split_words
from postpulse.llm.core.key_tables import (
    BROADCAST_KEYS,
    KeyTable,
    count_keys,
    sum_over_keys,
)
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.tasks import Columns, map_groups, text_bytes
from postpulse.session import run_in_parallel
from postpulse.sources.folders import Folder
from postpulse.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

DEPTH, MAX_DEPTH = 4, 6
BITS = range(8)

# Additive smoothing constant for the baseline's word counts.
SMOOTHING = 0.1
END_TOKEN = 0

TRAINING, HELD_OUT = 0, 1

# A bit's probability is "own + deferred * (its probability from the deeper tiers)". "evidence" is the log of the
# weighted probability of the tier's top node, divided evenly among that node's rows.
TIER_SCHEMA = "key bigint, n bigint, own array<double>, deferred array<double>, evidence array<double>"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, and score all rows.

    ``score`` is the log10 probability of the text's UTF-8 bytes, with ASCII letters lowercased, plus an end marker.
    ``bits_per_byte`` expresses it as a code length, counting the end marker as a byte. The baseline's tokens are
    whitespace-separated words plus an end token: ``n_tokens`` counts them, ``n_known`` counts those seen in training,
    and ``base_score`` is their log10 probability. ``train_tokens`` is the total number of training tokens.

    Null texts are treated as empty, texts are never truncated, and identical texts get identical scores. Rows where
    ``held_out`` is null are held out. Rows are not deduplicated for training or scoring, regardless of ``doc_id``.
    Other columns are ignored. With no training data, each byte costs eight bits. Empty input gives an empty result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(
            f"the depth must lie between 0 and {MAX_DEPTH}, unlike {depth}"
        )
    spark = docs.sparkSession
    split_col = F.when(~held_out, TRAINING).otherwise(HELD_OUT).alias("kind")
    texts = docs.select(F.col("doc_id").cast("bigint"), split_col, text_bytes())
    with scratch_folder(spark) as scratch:
        byte_model, (word_model, train_tokens) = run_in_parallel(
            spark,
            [
                partial(_fit_byte_model, texts, depth, scratch),
                partial(_fit_word_model, texts, scratch),
            ],
        )
        doc_totals = sum_over_keys(
            texts.withColumn("n_bytes", F.length("text") + 1),
            [byte_model, word_model],
            broadcast_keys,
        )
    return doc_totals.selectExpr(
        "doc_id",
        f"kind = {HELD_OUT} AS held_out",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "-score * log2(10) / n_bytes AS bits_per_byte",
    )


def _tokens(column: pa.Array) -> Ragged:
    words = split_words(column).hashes
    return Ragged.of_lengths(
        np.insert(words.values, words.offsets[1:], END_TOKEN), words.lengths + 1
    )


def _fit_word_model(texts: DataFrame, scratch: Folder) -> tuple[KeyTable, int]:
    counts, metrics = materialize_with_metrics(
        count_keys(texts, _tokens, n=TRAINING),
        scratch / "words",
        total=F.expr("coalesce(sum(n), 0)"),
        distinct=F.expr("count_if(n > 0)"),
    )
    smoothed_total = metrics["total"] + SMOOTHING * (metrics["distinct"] + 1)
    base_score_sql = f"log10((n + {SMOOTHING}D) / {smoothed_total!r}D) AS base_score"
    scores = counts.selectExpr(
        "key", "uses", "1D AS n_tokens", "double(n > 0) AS n_known", base_score_sql
    )
    return KeyTable(_tokens, scores), metrics["total"]


def _per_bit_array_sql(template: str) -> str:
    return "array(" + ", ".join(template.format(bit=bit) for bit in BITS) + ")"


def _fit_byte_model(texts: DataFrame, depth: int, scratch: Folder) -> KeyTable:
    """Compute the log10 probability of the last byte of each n-gram in the texts, even if unseen in training."""
    extract_ngrams = partial(byte_grams, order=depth)
    counts = materialize(
        count_keys(texts, extract_ngrams, n=TRAINING), scratch / "grams"
    )
    scores = _mix_context_depths(counts.select("key", "n"), depth, scratch).selectExpr(
        "key", " + ".join(f"log10(own[{bit}])" for bit in BITS) + " AS score"
    )
    return KeyTable(
        extract_ngrams,
        materialize(
            counts.select("key", "uses").join(scores, "key"), scratch / "scores"
        ),
    )


def _mix_context_depths(ngrams: DataFrame, depth: int, scratch: Folder) -> DataFrame:
    """Compute ``own`` and ``deferred`` for n-grams with contexts of ``depth``, mixing all depths up to the root."""
    top = max(depth - 1, 0)
    with_context = ngrams.withColumn(
        "context", F.expr(f"(key & {(1 << 8 * depth) - 1}L) >> {8 * (depth - top)}")
    )
    tier = materialize(
        map_groups(
            with_context,
            "context",
            partial(_weight_context_nodes, depth, top),
            TIER_SCHEMA,
        ),
        scratch / f"tier-{depth}",
    )
    if top == 0:
        return tier
    tier = tier.withColumn("shorter", F.expr("key >> 16"))
    parent_ngrams = tier.groupBy(F.col("shorter").alias("key")).agg(
        F.expr("sum(n) AS n"),
        F.expr(_per_bit_array_sql("sum(evidence[{bit}])") + " AS evidence"),
    )
    parent_tier = _mix_context_depths(parent_ngrams, top - 1, scratch).selectExpr(
        "key AS shorter", "struct(own, deferred) AS above"
    )
    return tier.join(parent_tier, "shorter").selectExpr(
        "key",
        _per_bit_array_sql("above.own[{bit}] + above.deferred[{bit}] * own[{bit}]")
        + " AS own",
        _per_bit_array_sql("above.deferred[{bit}] * deferred[{bit}]") + " AS deferred",
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques])[codes]


def _log_kt(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of an entire bit sequence."""
    return (
        _log_gamma(ones + 0.5)
        + _log_gamma(total - ones + 0.5)
        - _log_gamma(total + 1)
        - math.log(math.pi)
    )


def _weight_context_nodes(depth: int, top: int, batch: pa.RecordBatch) -> Columns:
    """Weight the context-tree nodes from ``depth`` up to ``top``. Rows without child ``evidence`` are leaves."""
    keys = batch["key"].to_numpy()
    counts = batch["n"].to_numpy()
    symbols = keys >> 8 * depth
    contexts = keys & ((1 << 8 * depth) - 1)
    shape = (len(BITS), len(keys))
    has_children = "evidence" in batch.column_names
    own = np.zeros(shape)
    deferred = np.ones(shape)
    evidence = np.zeros(shape)
    if has_children:
        evidence[:] = batch["evidence"].flatten().to_numpy().reshape(-1, len(BITS)).T
    for level in range(depth, top - 1, -1):
        for bit in BITS:
            node_ids = pd.factorize(
                (contexts >> 8 * (depth - level)) << 8 | symbols >> (8 - bit)
            )[0]
            is_one = (symbols >> (7 - bit)) & 1
            ones = np.bincount(node_ids, counts * is_one)
            total = np.bincount(node_ids, counts)
            log_weighted = log_estimate = _log_kt(ones, total)
            weight = 1.0
            if has_children:
                log_sum = np.logaddexp(
                    log_estimate, np.bincount(node_ids, evidence[bit])
                )
                log_weighted = log_sum - math.log(2)
                weight = np.exp(log_estimate - log_sum)[node_ids]
            bit_prob = (
                np.where(is_one, ones[node_ids], (total - ones)[node_ids]) + 0.5
            ) / (total[node_ids] + 1)
            own[bit] = weight * bit_prob + (1 - weight) * own[bit]
            deferred[bit] *= 1 - weight
            evidence[bit] = (log_weighted / np.bincount(node_ids))[node_ids]
        has_children = True
    offsets = pa.array(np.arange(len(keys) + 1) * len(BITS), pa.int32())
    per_bit_columns = {"own": own, "deferred": deferred, "evidence": evidence}
    return {"key": keys, "n": counts} | {
        name: pa.ListArray.from_arrays(offsets, values.T.ravel())
        for name, values in per_bit_columns.items()
    }
