"""Queries that train a model and apply it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.learning import classifier, forecast, themes, word_weights
from postpulse.learning.related_terms import find_nearest_terms
from postpulse.operators.feed import filter_language
from postpulse.sources.tables import TableReader
from postpulse.sources.workspace import materialize, new_temp_folder


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on earlier weeks and predict labels for the last week's unseen texts.

    The model can label new posts consistently with historical data when the original scorer is unavailable.

    Columns: status, actual, predicted, confidence
    """
    return classifier.train_and_test(
        TableReader(spark, data_dir).read("stored_statuses"),
        new_temp_folder(spark, "classifier"),
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and materialize word weights, flagging words that are already in the lexicon.

    A large weight for a word missing from the lexicon suggests slang worth adding.

    Columns: word, n_rows, in_lexicon, weight
    """
    tables = TableReader(spark, data_dir)
    weights_df = word_weights.learn_word_weights(tables.texts("stored_statuses"))
    joined_df = weights_df.join(tables.read("lexicon"), "word", "left").withColumn(
        "in_lexicon", F.isnotnull("valence")
    )
    return materialize(
        joined_df.select("word", "n_rows", "in_lexicon", "weight"),
        new_temp_folder(spark, "word-weights"),
    )


def arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly message count forecast on the last two days, training on earlier days.

    The error on these held-out hours indicates how reliable ``arrival_outlook`` is for sizing the analyzer.

    Columns: hour_ms, actual, predicted
    """
    return forecast.forecast_arrivals(
        TableReader(spark, data_dir).read("messages"), backtest=True
    )


def arrival_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly message counts for the two days after the last arrival.

    Columns: hour_ms, predicted
    """
    return forecast.forecast_arrivals(TableReader(spark, data_dir).read("messages"))


def _read_posts_by_language(
    tables: TableReader, languages: Sequence[str] | None
) -> DataFrame:
    return (
        tables.texts("posts")
        if languages is None
        else filter_language(tables.texts("posts"), languages)
    )


def theme_discovery(
    spark: SparkSession, data_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Group posts into themes and return each theme's top terms, post count and sentiment distribution.

    This surfaces subjects beyond the tracked phrases and shows which skew negative. All posts with text are included,
    optionally filtered by ``languages``. Posts with no informative terms are assigned to theme 0.

    Columns: theme, top_terms, n_posts, n_negative, n_neutral, n_positive, net
    """
    tables = TableReader(spark, data_dir)
    return themes.discover_themes(
        _read_posts_by_language(tables, languages),
        tables.stop_words(),
        tables.lexicon(),
    )


def related_terms(
    spark: SparkSession, data_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Find the terms most similar to each tracked phrase, optionally filtering posts by ``languages``.

    Terms are similar if they share many context words, which makes them candidates for tracking.

    Columns: anchor, phrase, place, term, similarity, n_contexts
    """
    tables = TableReader(spark, data_dir)
    return find_nearest_terms(
        _read_posts_by_language(tables, languages), tables.topics(), tables.stop_words()
    )
