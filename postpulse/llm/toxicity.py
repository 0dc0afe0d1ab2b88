"""A bag-of-subwords toxicity classifier, based on Joulin et al. (EACL 2017) and Bojanowski et al. (TACL 2017).

Each word is represented by its character n-grams plus the whole word, each hashed to a bucket. A text is the mean of
its subword embeddings, which a linear softmax layer classifies. The embeddings and the softmax are trained jointly. An
unseen misspelling shares most of its n-grams, and therefore most of its embeddings, with the original word.

Spark extracts and counts the subwords. Only buckets whose presence is informative about the label get an embedding;
the rest stay zero, which keeps the model small and limits overfitting.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.core.hashing import (
    PUNCTUATION_FOLD_TABLE,
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    SPACE,
    sliding_uint64,
    split_words,
)
from postpulse.llm.core.key_tables import count_keys
from postpulse.llm.core.ragged import Ragged
from postpulse.llm.core.tasks import (
    Columns,
    initialize_executors,
    map_slices,
    released_afterwards,
    slice_bounds,
    text_bytes,
)
from postpulse.sources.workspace import materialize_with_metrics, scratch_folder

# N-gram lengths in UTF-8 bytes, taken over the word padded with a space on each side.
NGRAM_BYTES = np.array([3, 4, 5, 6])
BUCKET_BITS = 22

THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training set limits and optimizer hyperparameters. Examples are sampled by hashing their ids."""

    max_examples: int = 40_000  # Maximum labelled documents, up to half per class.
    max_entries: int = (
        8_000_000  # Expected nonzero features across all examples; above this, they are downsampled.
    )
    max_buckets: int = 50_000  # Maximum buckets with an embedding.
    min_evidence: float = (
        20.0  # Minimum G statistic (presence vs. label) for a bucket to get an embedding.
    )
    min_odds_ratio: float = (
        4.0  # Odds ratio the bucket must also reach, in either direction.
    )
    dimensions: int = 8
    steps: int = 400
    batch_size: int = 1024
    learning_rate: float = 0.1
    seed: int = 0


def extract_subwords(column: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the subword buckets of each word id."""
    words = split_words(column, PUNCTUATION_FOLD_TABLE)
    word_ids, hashes = pd.factorize(words.hashes.values)
    occurrence = np.empty(len(hashes), np.int64)
    occurrence[word_ids] = np.arange(len(word_ids))
    spans = Ragged.of_ranges(
        words.starts[occurrence] - 1,
        words.ends[occurrence] - words.starts[occurrence] + 2,
    )
    word_bytes = np.frombuffer(words.folded, np.uint8).take(spans.values, mode="clip")
    word_bytes[spans.offsets[:-1]] = word_bytes[spans.offsets[1:] - 1] = SPACE
    windows = sliding_uint64(word_bytes.tobytes()).copy()
    bytes_left = spans.spread(spans.offsets[1:]) - np.arange(len(word_bytes))

    # One column per n-gram length, plus a final column with the whole-word bucket in each word's first row.
    buckets = np.empty((len(word_bytes), len(NGRAM_BYTES) + 1), np.int32)
    is_used = np.zeros(buckets.shape, bool)
    for i, size in enumerate(NGRAM_BYTES):
        buckets[:, i], is_used[:, i] = (
            windows & LOW_BYTE_MASKS[size]
        ) * GOLDEN_RATIO_64 >> (64 - BUCKET_BITS), bytes_left >= size
    buckets[spans.offsets[:-1], -1], is_used[spans.offsets[:-1], -1] = (
        hashes >> (64 - BUCKET_BITS),
        True,
    )
    counts = np.maximum(spans.lengths[:, None] - NGRAM_BYTES + 1, 0).sum(axis=1) + 1
    return words.hashes.holding(word_ids), Ragged.of_lengths(buckets[is_used], counts)


def _bag_sizes(texts: Ragged, bags: Ragged) -> np.ndarray:
    return np.maximum(texts.holding(bags.lengths[texts.values]).sums(), 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Embeddings of the selected ``buckets``, plus softmax ``weights`` and ``biases`` for clean and toxic."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @cached_property
    def _bucket_margins(self) -> np.ndarray:
        """Per-bucket margins. The output layer is linear, so it can be applied to each embedding before averaging."""
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.vectors @ (self.weights[1] - self.weights[0])
        return margins

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        texts, bags = extract_subwords(column)
        word_margins = (
            bags.holding(self._bucket_margins[bags.values]).sums().astype(np.float64)
        )
        means = texts.holding(word_margins[texts.values]).sums() / _bag_sizes(
            texts, bags
        )
        return _sigmoid(means + (self.biases[1] - self.biases[0]))

    def score(self, spark: SparkSession, text: str | Column = "text") -> Column:
        """Return a column with each full text's toxicity probability. Null or wordless text uses only the biases."""
        initialize_executors(spark)
        model = spark.sparkContext.broadcast(
            ToxicityModel(self.buckets, self.vectors, self.weights, self.biases)
        )

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            with released_afterwards():
                scores = [
                    model.value.probabilities(texts[start:end])
                    for start, end in slice_bounds(texts)
                ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return toxicity(text_bytes(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores strictly below the threshold, preserving all columns.

    Each row is scored independently on its full text, regardless of length, so duplicates and null ids need no
    special handling. Null text is treated as empty. Empty input returns an empty result.
    """
    return docs.where(model.score(docs.sparkSession) < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids, other label values and other columns are ignored. A document with both labels is treated as toxic. Null
    text is treated as empty, and duplicate ids resolve to the maximum text. With no training examples, the model
    classifies everything as clean. Training is deterministic, regardless of row order or partitioning.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        labelled = docs.select("doc_id", text_bytes()).join(
            F.broadcast(_sample_labels(labels, config)), "doc_id"
        )
        examples, class_counts = materialize_with_metrics(
            labelled.groupBy("doc_id", "kind").agg(F.max("text").alias("text")),
            scratch / "examples",
            clean=F.expr("count_if(kind = 0)"),
            toxic=F.expr("count_if(kind = 1)"),
        )
        bucket_stats = _select_informative_buckets(
            examples, class_counts, config
        ).toArrow()
        buckets = np.sort(bucket_stats["key"].to_numpy())
        sample_fraction = config.max_entries / max(
            bucket_stats["uses"].to_numpy().sum(), 1
        )
        bags = map_slices(
            examples.where(_hash_to_uniform(config.seed + 1) < sample_fraction),
            partial(_build_sparse_bags, buckets),
            "doc_id bigint, kind int, rows binary, shares binary",
        )
        return _run_gradient_descent(bags.toArrow().sort_by("doc_id"), buckets, config)


def _hash_to_uniform(seed: int) -> Column:
    """Hash ``doc_id`` to a deterministic value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)


def _sample_labels(labels: DataFrame, config: TrainingConfig) -> DataFrame:
    """Draw a stratified sample of at most ``max_examples`` ids, with the label in ``kind``."""
    non_null = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(toxic AS int) AS kind"
    ).dropna()
    labelled = (
        non_null.where("kind IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("kind").alias("kind"))
    )
    class_counts = dict(labelled.groupBy("kind").count().collect())
    clean_rate, toxic_rate = (
        config.max_examples / 2 / class_counts.get(label, 1) for label in (0, 1)
    )
    sample_key = _hash_to_uniform(config.seed) / F.when(
        F.col("kind") == 1, toxic_rate
    ).otherwise(clean_rate)
    return (
        labelled.where(sample_key < 1)
        .orderBy(sample_key, "doc_id")
        .limit(config.max_examples)
    )


def _distinct_buckets(column: pa.Array) -> Ragged:
    texts, bags = extract_subwords(column)
    return texts.distinct().expand(bags).distinct()


def _select_informative_buckets(
    examples: DataFrame, class_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Select buckets whose presence is associated with the label, using a G-test and a minimum odds ratio."""

    def x_log_x(*counts: str | int) -> str:
        return (
            "("
            + " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)
            + ")"
        )

    n_clean = class_counts["clean"]
    n_toxic = class_counts["toxic"]
    n_total = sum(class_counts.values())
    cells = x_log_x(
        "clean", "toxic", f"{n_clean} - clean", f"{n_toxic} - toxic", n_total
    )
    marginals = x_log_x("uses", f"{n_total} - uses", n_clean, n_toxic)
    odds_ratio = f"(toxic + 0.5D) / ({n_toxic} - toxic + 0.5D) * ({n_clean} - clean + 0.5D) / (clean + 0.5D)"
    return (
        count_keys(examples, _distinct_buckets, clean=0, toxic=1)
        .withColumn("evidence", F.expr(f"2 * ({cells} - {marginals})"))
        .where(
            f"evidence >= {config.min_evidence} AND abs(ln({odds_ratio})) >= ln({config.min_odds_ratio})"
        )
        .orderBy(F.desc("evidence"), "key")
        .limit(config.max_buckets)
    )


def _build_sparse_bags(buckets: np.ndarray, batch: pa.RecordBatch) -> Columns:
    """Encode each text as embedding indices (``rows``) and their counts divided by its total subwords (``shares``)."""
    texts, bags = extract_subwords(batch["text"])
    indices = pd.Index(buckets).get_indexer(bags.values)
    rows, counts = texts.expand(
        bags.holding(indices.astype("<i4")).keep(indices >= 0)
    ).counted()
    freqs = rows.holding((counts / rows.spread(_bag_sizes(texts, bags))).astype("<f4"))
    return {
        "doc_id": batch["doc_id"],
        "kind": batch["kind"],
        "rows": rows.to_binary(),
        "shares": freqs.to_binary(),
    }


class _Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015) that updates a single parameter array in place."""

    DECAY, SQUARE_DECAY, FLOOR = 0.9, 0.99, 1e-12

    def __init__(self, parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (1 - self.DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        denominator = (
            np.sqrt(self._square / (1 - self.SQUARE_DECAY**self._steps)) + self.FLOOR
        )
        self._parameters -= (
            learning_rate / (1 - self.DECAY**self._steps) * self._mean / denominator
        )


def _run_gradient_descent(
    bags: pa.Table, buckets: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimize cross-entropy jointly over the embeddings, weights and biases."""
    labels = bags["kind"].to_numpy()
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((len(buckets), config.dimensions))
    weights = rng.normal(size=(2, config.dimensions))
    biases = np.log(np.bincount(labels, minlength=2) + [1.0, 0.5])
    if not len(labels) or not len(buckets):
        return ToxicityModel(buckets, vectors, weights, biases)
    all_rows = Ragged.of_binary(bags["rows"], "<i4")
    all_freqs = Ragged.of_binary(bags["shares"], "<f4")
    optimizers = [_Adam(parameters) for parameters in (vectors, weights, biases)]
    # The two classes' errors differ only in sign, so only one needs to be backpropagated.
    signs = np.array([-1.0, 1.0])
    for step in range(config.steps):
        batch_indices = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        rows = all_rows.take(batch_indices)
        freqs = all_freqs.take(batch_indices).values
        weight_diff = signs @ weights
        margins = (
            rows.holding((vectors @ weight_diff)[rows.values] * freqs).sums()
            + signs @ biases
        )
        errors = (_sigmoid(margins) - labels[batch_indices]) / len(batch_indices)
        bucket_errors = np.bincount(
            rows.values, rows.spread(errors) * freqs, len(buckets)
        )
        gradients = (
            np.outer(bucket_errors, weight_diff),
            np.outer(signs, bucket_errors @ vectors),
            signs * errors.sum(),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient, config.learning_rate * (1 - step / config.steps))
    return ToxicityModel(buckets, vectors, weights, biases)
