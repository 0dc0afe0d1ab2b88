"""Learn a polarity weight for each common word by ridge regression of the stored labels on word features."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_tokens
from postpulse.operators.wording import labelled_statuses
from postpulse.sources.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# MLlib broadcasts its coefficients to every task, so cap the number of words it fits.
HEAD_WORDS = 1 << 18

# Feature value in a penalty row. It is large enough to make the intercept negligible there, leaving it unregularized.
PENALTY_SCALE = 1e6

# Maximum allowed distance between a weight and its optimal value.
TOLERANCE = 0.003


def learn_word_weights(
    statuses: DataFrame,
    penalty: float = 0.001,
    min_rows: int = 5,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Return ``word``, ``n_rows`` and ``weight`` for words that occur in at least ``min_rows`` labelled statuses.

    The weights and an unregularized intercept minimize the mean squared error against targets of -1, 0 and 1, plus
    ``penalty`` times the sum of the squared weights. MLlib fits the most frequent (head) words. Any remaining (tail)
    words stay in a table and are fitted with joins, alternating with the head until both converge to the joint minimum.
    """
    examples, example_metrics = materialize_with_metrics(
        _build_training_examples(statuses), n=F.sum("copies")
    )
    word_counts = (
        examples.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(F.sum("copies").alias("n_rows"))
    )
    vocabulary, vocab_metrics = materialize_with_metrics(
        word_counts.filter(F.col("n_rows") >= min_rows), n=F.count("*")
    )
    if vocab_metrics["n"] == 0:
        return vocabulary.withColumn("weight", F.lit(0.0))
    head_vocab = (
        vocabulary.orderBy(F.desc("n_rows"), "word")
        .limit(head_words)
        .select(F.array("word").alias("words"))
    )
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=head_words
    ).fit(head_vocab)
    if len(vectorizer.vocabulary) == vocab_metrics["n"]:
        weights = _extract_head_weights(
            examples, vectorizer, _fit_head(examples, vectorizer, penalty)
        )
    else:
        weights = _fit_coordinate_descent(
            examples, example_metrics["n"], vectorizer, vocabulary, penalty
        )
    return vocabulary.join(weights, "word")


def _build_training_examples(statuses: DataFrame) -> DataFrame:
    """Deduplicate statuses by ``target`` and ``words``, adding a ``row`` ID and ``copies`` as the sample weight."""
    target = F.expr(
        "CASE sentiment WHEN 'negative' THEN -1D WHEN 'positive' THEN 1D ELSE 0D END AS target"
    )
    words = F.sort_array(F.array_distinct(clean_tokens("status", min_length=2))).alias(
        "words"
    )
    examples = (
        labelled_statuses(statuses)
        .groupBy(target, words)
        .agg(F.count("*").alias("copies"))
    )
    return examples.withColumn("row", F.monotonically_increasing_id())


def _fit_head(
    examples: DataFrame, vectorizer: CountVectorizerModel, penalty: float
) -> LinearRegressionModel:
    """Fit ridge regression as augmented least squares, with one penalty row per word to shrink its weight.

    MLlib scales each feature by its standard deviation. With the built-in regularization, this makes the iteration
    count grow with word rarity, and therefore with data size. Penalty rows avoid this because they contribute to
    the standard deviation.
    """
    n_rows, target_mean = examples.selectExpr(
        "sum(copies)", "sum(copies * target) / sum(copies)"
    ).first()
    words = pa.table({"words": [[word] for word in vectorizer.vocabulary]})
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense([PENALTY_SCALE] * words.num_rows),
        inputCol="features",
        outputCol="repeated",
    )
    penalty_rows = scaler.transform(
        vectorizer.transform(examples.sparkSession.createDataFrame(words).coalesce(1))
    ).selectExpr(
        "repeated AS features",
        f"{target_mean!r}D AS target",
        f"{penalty * n_rows / PENALTY_SCALE**2!r}D AS copies",
    )
    # The solver stops at a gradient of about ``tol / 4``, and each weight's distance from its optimum is
    # bounded by the gradient divided by the penalty.
    regression = LinearRegression(
        labelCol="target",
        weightCol="copies",
        solver="l-bfgs",
        tol=4 * TOLERANCE * penalty,
        maxIter=10_000,
    )
    return regression.fit(
        vectorizer.transform(examples)
        .select(*penalty_rows.columns)
        .unionByName(penalty_rows)
    )


def _extract_head_weights(
    examples: DataFrame, vectorizer: CountVectorizerModel, model: LinearRegressionModel
) -> DataFrame:
    weights = pa.table(
        {"word": vectorizer.vocabulary, "weight": model.coefficients.toArray()}
    )
    return examples.sparkSession.createDataFrame(weights)


def _fit_coordinate_descent(
    examples: DataFrame,
    n_rows: int,
    vectorizer: CountVectorizerModel,
    vocabulary: DataFrame,
    penalty: float,
) -> DataFrame:
    """Fit the head and tail word weights by block coordinate descent.

    All tail weights are updated simultaneously. Each step is scaled down by the number of tail words in the same
    examples, which guarantees that the loss decreases.
    """
    model = _fit_head(examples, vectorizer, penalty)
    tail_weights = materialize(
        vocabulary.join(
            _extract_head_weights(examples, vectorizer, model), "word", "left_anti"
        ).selectExpr("word", "0D AS weight")
    )
    occurrences = materialize(
        examples.select("row", F.explode("words").alias("word")).join(
            tail_weights, "word", "left_semi"
        )
    )
    tail_checkpointer = IterationCheckpointer()
    residual_checkpointer = IterationCheckpointer()
    residuals, _ = residual_checkpointer.advance(
        _compute_tail_residuals(examples, occurrences, tail_weights)
    )
    while True:
        errors = model.transform(vectorizer.transform(residuals)).selectExpr(
            "row",
            "copies * (target - prediction) AS error",
            "copies * n_tail AS n_tail",
        )
        shrinkage = f"{penalty * n_rows}D"
        tail_weights, metrics = tail_checkpointer.advance(
            occurrences.join(errors, "row")
            .groupBy("word")
            .agg(F.sum("error").alias("error"), F.sum("n_tail").alias("crowding"))
            .join(tail_weights, "word")
            .withColumn("pull", F.expr(f"error - {shrinkage} * weight"))
            .selectExpr(
                "word", f"weight + pull / (crowding + {shrinkage}) AS weight", "pull"
            ),
            distance=F.expr(f"max(abs(pull)) / {shrinkage}"),
        )
        if metrics["distance"] < TOLERANCE:
            return _extract_head_weights(examples, vectorizer, model).unionByName(
                tail_weights.drop("pull")
            )
        residuals, _ = residual_checkpointer.advance(
            _compute_tail_residuals(examples, occurrences, tail_weights)
        )
        model = _fit_head(residuals, vectorizer, penalty)


def _compute_tail_residuals(
    examples: DataFrame, occurrences: DataFrame, tail_weights: DataFrame
) -> DataFrame:
    """Subtract the tail words' contribution from each example's ``target``."""
    contributions = (
        occurrences.join(tail_weights, "word")
        .groupBy("row")
        .agg(F.sum("weight").alias("part"), F.count("*").alias("n_tail"))
    )
    return examples.join(contributions, "row", "left").withColumn(
        "target", F.expr("target - coalesce(part, 0)")
    )
