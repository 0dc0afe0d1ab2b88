"""Queries on the text of each post: cleaning, extraction and sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text, times
from postpulse.operators import analysis, full_rules, scoring, scoring_audits
from postpulse.operators.frames import with_computed
from postpulse.operators.messages import decode_messages
from postpulse.operators.words import Idioms
from postpulse.sources.tables import TableReader
from postpulse.sources.word_lists import build_english_idioms, build_english_stop_words


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        TableReader(spark, data_dir)
        .texts("posts")
        .select("post_id", "text")
        .filter("text IS NOT NULL")
    )


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the ASCII letters in each post.

    Columns: post_id, status
    """
    return _texts(spark, data_dir).select(
        "post_id", text.fold_case("text").alias("status")
    )


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the mentions, URLs and punctuation in each post with spaces.

    Columns: post_id, stripped
    """
    return _texts(spark, data_dir).select(
        "post_id", text.strip_markup("text").alias("stripped")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post's text on whitespace.

    Columns: post_id, tokens
    """
    return _texts(spark, data_dir).select(
        "post_id", text.tokenize("text").alias("tokens")
    )


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an array of hashtags from each post.

    Columns: post_id, hashtags
    """
    return _texts(spark, data_dir).select(
        "post_id", text.extract_hashtags("text").alias("hashtags")
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's event time truncated to seconds, or null if its timestamp is invalid.

    Columns: post_id, status_time
    """
    posts = TableReader(spark, data_dir).read("posts")
    return posts.select(
        "post_id", times.event_time(times.epoch_ms("timestamp_ms")).alias("status_time")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text of each valid message.

    Columns: message_id, clean
    """
    decoded = decode_messages(TableReader(spark, data_dir).texts("messages"))
    return decoded.select("message_id", text.clean_text("text").alias("clean"))


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text and token count of each post.

    Cleaning removes mentions, URLs, punctuation and the markers 're' and 'rt'. The result is the input to both term
    extraction and sentiment scoring.

    Columns: post_id, clean, n_tokens
    """
    cleaned = with_computed(_texts(spark, data_dir), tokens=text.clean_tokens("text"))
    return cleaned.selectExpr(
        "post_id", "array_join(tokens, ' ') AS clean", "size(tokens) AS n_tokens"
    ).distinct()


def hashtag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence, numbered within its post.

    Hashtags are extracted from the raw text, so URL fragments also match.

    Columns: post_id, place, hashtag
    """
    candidate_posts = _texts(spark, data_dir).filter(F.col("text").contains("#"))
    post_hashtags = (
        with_computed(candidate_posts, hashtags=text.extract_hashtags("text"))
        .drop("text")
        .distinct()
    )
    return analysis.explode_with_position(post_hashtags, "hashtags", "hashtag")


def term_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per term occurrence, numbered within its post.

    A term is a cleaned token that is not a stop word. Numbers and repeated terms are kept, and no stemming is applied.

    Columns: post_id, place, term
    """
    post_terms = analysis.with_terms(
        _texts(spark, data_dir), "text", TableReader(spark, data_dir).stop_words()
    )
    return analysis.explode_with_position(
        post_terms.drop("text").distinct(), "terms", "term"
    )


def drop_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the built-in English stop words out of the stored terms.

    Columns: process_time, status_time, term
    """
    return build_english_stop_words(spark).drop(
        TableReader(spark, data_dir).read("stored_terms"), "term"
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment scores and label of each post.

    ``neg``, ``neu`` and ``pos`` are the weighted proportions of negative, neutral and positive tokens, and the largest
    determines the label. ``compound`` is the sum of the valences, normalized to [-1, 1].

    Columns: post_id, neg, neu, pos, compound, sentiment
    """
    return scoring.score_distinct(
        _texts(spark, data_dir), "text", TableReader(spark, data_dir).lexicon()
    )


def sentiment_scores_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post with the full rule set, once per ``form`` ('raw' and 'clean').

    Comparing the two shows how much sentiment is lost when cleaning removes capitalization, emoticons and punctuation.

    Columns: post_id, form, neg, neu, pos, compound, sentiment
    """
    posts = _texts(spark, data_dir).withColumn("clean", text.clean_text("text"))
    unpivoted = posts.selectExpr(
        "post_id", "stack(2, 'raw', text, 'clean', clean) AS (form, text)"
    )
    scored = full_rules.score_with_full_rules(
        unpivoted,
        "text",
        TableReader(spark, data_dir).lexicon(),
        build_english_idioms(spark),
    )
    return scored.drop("text").distinct()


def emphatic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the emphatic posts with the full rule set and idioms table, alongside the analyzer's baseline result.

    Differences come from idioms, capitalization, emoticons or punctuation, which the analyzer ignores.

    Columns: post_id, plain_compound, plain_sentiment, neg, neu, pos, compound, sentiment
    """
    tables = TableReader(spark, data_dir)
    lexicon = tables.lexicon()
    baseline_scores = scoring.score_sentiment(
        tables.texts("emphatic_posts"), "text", lexicon
    ).selectExpr(
        "post_id", "text", "compound AS plain_compound", "sentiment AS plain_sentiment"
    )
    return full_rules.score_with_full_rules(
        baseline_scores, "text", lexicon, Idioms(tables.read("idioms"))
    ).drop("text")


def _scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return scoring.score_sentiment(
        decode_messages(tables.texts("messages")), "text", tables.lexicon()
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four sentiment scores of each valid message.

    Columns: message_id, neg, neu, pos, compound
    """
    return _scored_messages(spark, data_dir).select("message_id", *scoring.SCORES)


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sentiment label to each valid message.

    Columns: message_id, sentiment
    """
    return _scored_messages(spark, data_dir).select("message_id", "sentiment")


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the messages' labels against labels derived from their compound scores.

    Few texts consist mostly of sentiment words, so many opinionated messages are labeled Neutral. The result includes
    all nine label pairs.

    Columns: sentiment, compound_label, n, pct
    """
    return scoring_audits.compare_label_rules(_scored_messages(spark, data_dir))


def lexicon_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lexicon word's occurrences in the English posts and the labels that depend on it.

    ``n_flips`` counts the posts whose label would change if that word had zero valence. Words with high counts should
    be reviewed.

    Columns: word, valence, n_hits, n_posts, n_flips
    """
    tables = TableReader(spark, data_dir)
    return scoring_audits.word_impact(tables.english_posts(), tables.lexicon())
