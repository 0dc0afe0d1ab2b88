"""A naive Bayes text classifier trained on the stored labels.

Training is a single aggregation and the model is a table, so neither the corpus nor the vocabulary has a size limit.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.labels import REPORT_LABELS, label_counts
from postpulse.functions.text import clean_tokens
from postpulse.operators.frames import with_computed
from postpulse.operators.wording import labelled_statuses
from postpulse.sources.folders import Folder
from postpulse.sources.word_lists import NEGATORS
from postpulse.sources.workspace import materialize_with_metrics

_LABELS = sorted(REPORT_LABELS)

# This feature is added to every text, so its row in the model holds the class priors.
_PRIOR_FEATURE = "''"


def _argmax_label_sql() -> str:
    """Build a SQL expression for the label whose column has the highest value. Ties are broken alphabetically."""
    cases = " ".join(f"WHEN {label} THEN '{label}'" for label in _LABELS)
    return f"CASE greatest({', '.join(_LABELS)}) {cases} END"


def _extract_features(texts: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Return one row per distinct ``feature`` of a status. Words up to two tokens after a negator are prefixed."""
    features_sql = f"""transform(tokens, (token, i) ->
        if(get(tokens, i - 1) IN {NEGATORS} OR get(tokens, i - 2) IN {NEGATORS}, concat('not ', token), token))"""
    tokenized = with_computed(texts, tokens=clean_tokens("status", min_length=2))
    return tokenized.selectExpr(
        *passthrough_exprs,
        f"explode(array_union({features_sql}, array({_PRIOR_FEATURE}))) AS feature",
    )


def split_by_time(
    statuses: DataFrame, holdout_hours: int = 168
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct texts, with their label counts, into training and holdout sets.

    The holdout set covers the last ``holdout_hours`` and excludes texts that also appear in the training set.
    """
    latest_micros = statuses.agg(F.unix_micros(F.max("process_time"))).first()[0] or 0
    is_training = (
        F.unix_micros("process_time") < latest_micros - holdout_hours * 3_600_000_000
    )
    labelled = labelled_statuses(statuses)
    training, holdout = (
        labelled.filter(condition)
        .groupBy("status")
        .agg(*label_counts(_LABELS, prefix=""))
        for condition in (is_training, ~is_training)
    )
    return training, holdout.join(training, "status", "left_anti")


def train(texts: DataFrame, target: Folder, min_texts: int = 3) -> None:
    """Train a model on texts and their label counts, and save it. Texts have equal weight regardless of reposts."""
    label_weights = [
        f"{label} / ({' + '.join(_LABELS)}) AS {label}" for label in _LABELS
    ]
    counts, totals = materialize_with_metrics(
        _extract_features(texts, *label_weights)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_texts"),
            *[F.expr(f"sum({label}) + 1 AS {label}") for label in _LABELS],
        )
        .filter(f"n_texts >= {min_texts} OR feature = {_PRIOR_FEATURE}"),
        **{
            label: F.expr(f"sum(if(feature = {_PRIOR_FEATURE}, 0, {label}))")
            for label in _LABELS
        },
    )
    model = counts.selectExpr(
        "feature",
        *[
            f"ln({label}) - if(feature = {_PRIOR_FEATURE}, 0, {math.log(totals[label] or 1)}D) AS {label}"
            for label in _LABELS
        ],
    )
    target.publish(lambda staging_dir: model.write.parquet(staging_dir.path))


def load(folder: Folder) -> DataFrame:
    """Load a saved model, which holds each feature's log-likelihood under each label."""
    schema = ", ".join(["feature string", *[f"{label} double" for label in _LABELS]])
    return folder.spark.read.schema(schema).parquet(folder.path)


def predict(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``. Input rows must be unique by ``status``."""
    keyed = texts.withColumn("text_key", F.sha2("status", 256))
    normalizer_sql = " + ".join(
        f"exp({label} - greatest({', '.join(_LABELS)}))" for label in _LABELS
    )
    predictions = (
        _extract_features(keyed, "text_key")
        .join(model, "feature", "left")
        .groupBy("text_key")
        .agg(*[F.expr(f"coalesce(sum({label}), 0) AS {label}") for label in _LABELS])
        .selectExpr(
            "text_key",
            f"{_argmax_label_sql()} AS predicted",
            f"1 / ({normalizer_sql}) AS confidence",
        )
    )
    return keyed.join(predictions, "text_key").drop("text_key")


def train_and_test(statuses: DataFrame, target: Folder) -> DataFrame:
    """Train on all but the last week, and return predicted and actual labels for that week's unseen texts."""
    training, holdout = split_by_time(statuses)
    train(training, target)
    return predict(
        holdout.selectExpr("status", f"{_argmax_label_sql()} AS actual"), load(target)
    )
