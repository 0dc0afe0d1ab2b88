"""Allow or block URLs by rule, falling back to the likelihood ratio of two character-level language models.

Rule verdicts and any additional examples label URLs as accepted or rejected. Each class trains a variable-order
Markov model with Witten-Bell smoothing, which gives more weight to the next shorter context when a context has more
distinct continuations. A URL's *ratio* is the per-character difference between its two log-likelihoods. A fifth of
the examples is held out from training and used to calibrate the ratio into a probability with Platt scaling.

The models lowercase A-Z and treat non-ASCII characters as their UTF-8 bytes, as percent-encoding does.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import fold_case
from postpulse.llm.core.hashing import byte_grams
from postpulse.llm.core.key_tables import (
    BROADCAST_KEYS,
    KeyTable,
    count_keys,
    sum_over_keys,
)
from postpulse.llm.core.tasks import text_bytes
from postpulse.operators.frames import broadcast_if_small, union_all
from postpulse.sources.workspace import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

ORDER, MAX_ORDER = 5, 6
SYMBOLS = 256
CALIBRATION_FOLDS = 5

# Histogram bin width for calibration. Ratios have a bounded range, so the number of bins is bounded too.
RATIO_BIN_WIDTH = 0.001

ACCEPTED, REJECTED, UNUSED = 0, 1, 2
CLASS_LABELS = ("accepted", "rejected")

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", HOST_AND_PATH, group), F.lit(""))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``page_id`` and ``url`` with its ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is lowercased; without that separator, host and path are empty. A rule
    matches its ``host`` and all subdomains when the URL path starts with its ``path``. The longest rule takes
    precedence, then the longer host, then block over allow. A null rule path is treated as empty, and rules without
    a host or a valid verdict are ignored. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        fold_case("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = (
        valid_rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    )
    domains = F.array_distinct(
        F.array([F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    parsed = pages.select(
        "page_id",
        "url",
        fold_case(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    match_expr = "if(startswith(path, prefix), struct(length(rule), length(domain), verdict, rule), NULL)"
    return (
        parsed.withColumn("domain", F.explode(domains))
        .join(
            broadcast_if_small(
                valid_rules.withColumn("rule", F.concat("domain", "prefix"))
            ),
            "domain",
            "left",
        )
        .groupBy(*parsed.columns)
        .agg(F.expr(f"max({match_expr}) AS best"))
        .select(*parsed.columns, "best.rule", "best.verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    examples: DataFrame | None = None,
    threshold: float = 0.5,
    order: int = ORDER,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Classify pages into ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``block_chance`` rows.

    See ``apply_rules`` for rule matching. ``examples`` optionally adds training rows of ``url`` and ``verdict``. A
    page with no matching rule is blocked if its probability exceeds the threshold. If the calibration set lacks
    either verdict, the probability is null and unmatched pages are allowed.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows count once, and a null ``page_id``
    is preserved. Other columns are ignored. Empty ``pages`` returns an empty result.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(
            f"the order must lie between 0 and {MAX_ORDER}, unlike {order}"
        )
    url_dfs = [apply_rules(pages, rules).withColumn("is_page", F.lit(True))]
    if examples is not None:
        url_dfs.append(
            examples.select("url", "verdict").filter(
                F.col("verdict").isin(ALLOW, BLOCK)
            )
        )
    is_train = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) != 0
    label = F.when(is_train & (F.col("verdict") == ALLOW), ACCEPTED).when(
        is_train & (F.col("verdict") == BLOCK), REJECTED
    )
    extract_ngrams = partial(byte_grams, order=order)
    with scratch_folder(pages.sparkSession) as scratch:
        texts = (
            union_all(url_dfs)
            .withColumns({"kind": label.otherwise(UNUSED), "text": text_bytes("url")})
            .drop("url")
        )
        texts = materialize(texts, scratch / "urls")
        counts = materialize(
            count_keys(texts, extract_ngrams, accepted=ACCEPTED, rejected=REJECTED),
            scratch / "counts",
        )
        model = KeyTable(
            extract_ngrams,
            materialize(_compute_log_ratios(counts, order), scratch / "model"),
        )
        scored = sum_over_keys(
            texts.withColumn("n_symbols", F.length("text") + 1), [model], broadcast_keys
        )
    scored = scored.withColumn("ratio", F.expr("log_ratio / n_symbols"))
    block_probability = _calibrate_block_probability(
        scored.filter(f"kind = {UNUSED} AND verdict IS NOT NULL")
    )
    verdict = F.coalesce(
        "verdict", F.when(block_probability > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.filter("is_page").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "ratio",
        block_probability.alias("block_chance"),
    )


def _compute_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the log-likelihood ratio (rejected vs. accepted) of each n-gram's last byte given its context."""
    suffixes = counts.withColumn(
        "level", F.expr(f"explode(sequence(0, {order}))")
    ).withColumn("gram", F.expr(f"key >> (8 * ({order} - level))"))
    ngrams = suffixes.groupBy("level", "gram").agg(
        *[F.sum(label).alias(label) for label in CLASS_LABELS]
    )
    # A context has at most 256 continuations, so window partitions stay small.
    context_window = Window.partitionBy(
        "level", F.expr("gram & (shiftleft(1L, 8 * level) - 1)")
    )
    statistics = [
        F.struct(
            F.col(label).alias("seen"),
            F.sum(label).over(context_window).alias("total"),
            F.count_if(F.col(label) > 0).over(context_window).alias("variety"),
        ).alias(label)
        for label in CLASS_LABELS
    ]
    log_likelihood = (
        "ln(aggregate(levels.{}, " + f"1D / {SYMBOLS}, "
        "(shorter, n) -> if(n.total = 0, shorter, (n.seen + n.variety * shorter) / (n.total + n.variety))))"
    )
    return (
        suffixes.drop(*CLASS_LABELS)
        .join(ngrams.select("level", "gram", *statistics), ["level", "gram"])
        .groupBy("key", "uses")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", *CLASS_LABELS))).alias(
                "levels"
            )
        )
        .selectExpr(
            "key",
            "uses",
            f"{log_likelihood.format('rejected')} - {log_likelihood.format('accepted')} AS log_ratio",
        )
    )


def _calibrate_block_probability(held_out: DataFrame) -> Column:
    """Fit Platt scaling on held-out rows and return the block probability as an expression over ``ratio``."""
    bins = (
        held_out.groupBy(
            (F.round(F.col("ratio") / RATIO_BIN_WIDTH) * RATIO_BIN_WIDTH).alias("ratio")
        )
        .agg(
            F.count_if(F.col("verdict") == ALLOW), F.count_if(F.col("verdict") == BLOCK)
        )
        .collect()
    )
    ratios, allowed, blocked = np.array(sorted(bins), float).reshape(-1, 3).T
    if not allowed.sum() or not blocked.sum():
        return F.lit(None).cast("double")
    slope, intercept = fit_sigmoid(ratios, allowed, blocked)
    return 1 / (1 + F.exp(-(slope * F.col("ratio") + intercept)))


def fit_sigmoid(
    values: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic slope and intercept to counts. Platt's target smoothing keeps them finite on separable data."""
    totals = negatives + positives
    inputs = np.stack((values, np.ones_like(values)), axis=1)
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )

    def loss(coefs: np.ndarray) -> float:
        return totals @ np.logaddexp(0, inputs @ coefs) - targets @ (inputs @ coefs)

    coefs = np.zeros(2)
    while True:
        probabilities = 0.5 + 0.5 * np.tanh(inputs @ coefs / 2)
        hessian = inputs.T @ (
            inputs * (totals * probabilities * (1 - probabilities))[:, None]
        )
        newton_step = (
            np.linalg.pinv(hessian) @ inputs.T @ (targets - totals * probabilities)
        )
        next_coefs = min(
            (coefs + newton_step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(coefs) - loss(next_coefs) <= 1e-12 * totals.sum():
            return float(coefs[0]), float(coefs[1])
        coefs = next_coefs
