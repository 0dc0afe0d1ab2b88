"""Lexicon-based sentiment scores and labels, with booster, negation and contrast rules.

The same rules have two implementations. ``score_sentiment`` works row by row, so it suits streaming and cases where
the text must be retained, and only shuffles for a very large lexicon. ``score_distinct`` joins tokens to the lexicon
and aggregates them. It uses about a third less CPU time and shares the shuffle already needed to deduplicate posts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import polarity
from postpulse.functions.labels import label_sentiment
from postpulse.functions.polarity import MASS_CHANGES, MILLION
from postpulse.functions.text import clean_tokens
from postpulse.operators.frames import lookup_join, with_computed
from postpulse.operators.words import Lexicon

SCORES = ("neg", "neu", "pos", "compound")
MIN_TOKEN_LENGTH = 2


def _tokenize(df: DataFrame, text_col: str) -> DataFrame:
    df = with_computed(df, _tokens=clean_tokens(text_col, min_length=MIN_TOKEN_LENGTH))
    return with_computed(
        df, _contrast=F.array_position("_tokens", polarity.CONTRAST_WORD)
    )


def with_scores(df: DataFrame, neg: str, neu: str, pos: str, balance: str) -> DataFrame:
    """Add the four scores and the label, given SQL expressions for the three sentiment masses and the valence sum."""
    scored = with_computed(
        df, **dict(zip(SCORES, polarity.normalize_masses(neg, neu, pos)))
    )
    label = F.when(
        F.isnotnull("neu"), label_sentiment(F.col("neg"), F.col("neu"), F.col("pos"))
    )
    return scored.withColumns(
        {"compound": polarity.compound(balance), "sentiment": label}
    )


def score_sentiment(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos``, ``compound`` and ``sentiment``, all null where the text is null.

    The text is cleaned first. The first three scores are the proportions of negative, neutral and positive tokens,
    and the largest determines the label. Rows are scored independently and are never dropped or deduplicated.
    """
    masses_sql = polarity.sentiment_masses_sql(
        polarity.token_valences_sql("entries", "_contrast"), "size(entries)"
    )
    with_masses = lexicon.look_up(
        _tokenize(df, text_col), "_tokens", "_mass", masses_sql
    )
    scored = with_scores(
        with_masses, **{name: f"_mass.{name}" for name in MASS_CHANGES}
    )
    return scored.drop("_tokens", "_contrast", "_mass")


def with_sentiment(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Add the ``sentiment`` label from ``score_sentiment`` without the score columns."""
    return score_sentiment(df, text_col, lexicon).drop(*SCORES)


def lexicon_hits(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Explode each text into one row per lexicon hit, with its ``_word`` and rule-adjusted valence ``_v``.

    Every text also has a row at ``_index`` 0, where ``_word`` is null unless the first token is a hit.
    """
    boosts = polarity.get_boosts_by_distance()
    preceding_tokens = {
        f"_before_{distance}": F.expr(f"get(_tokens, _index - {distance})")
        for distance, _ in boosts
    }
    valences = lexicon.joinable(
        lexicon.opinions.selectExpr("word AS _word", "valence AS _v")
    )
    modifiers = lexicon.joinable(
        lexicon.modifiers.selectExpr(
            "word AS _modifier", "struct(push, percent) AS _effect"
        )
    )
    hits = (
        _tokenize(df, text_col)
        .selectExpr(
            "*",
            "array_size(_tokens) AS _n_tokens",
            "posexplode_outer(_tokens) AS (_index, _token)",
        )
        .withColumns({"_index": F.expr("coalesce(_index, 0)"), **preceding_tokens})
        .drop(text_col, "_tokens")
        .join(valences, F.expr("_word = _token"), "left")
        .filter("_word IS NOT NULL OR _index = 0")
        .withColumn("_v", F.expr(f"coalesce(_v, 0) * {MILLION}"))
    )
    for distance, boost in boosts:
        hits = (
            hits.join(modifiers, F.expr(f"_modifier = _before_{distance}"), "left")
            .withColumn("_v", F.expr(polarity.apply_modifier_sql("_effect", boost)))
            .drop("_modifier", "_effect")
        )
    return hits.withColumn("_v", F.expr(polarity.settled("_index", "_contrast")))


def lexicon_hit_aggregates() -> list[Column]:
    """Return aggregates for ``lexicon_hits``: the masses (``_neg`` etc.) and ``_copies``, the input row count."""
    mass_deltas = MASS_CHANGES | {
        "neu": f"{MASS_CHANGES['neu']} + if(_index = 0, _n_tokens * {MILLION}L, 0)"
    }
    masses = [F.expr(f"sum({delta}) AS _{name}") for name, delta in mass_deltas.items()]
    return [*masses, F.expr("count_if(_index = 0) AS _copies")]


def score_distinct(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Deduplicate and score rows, replacing the text with the output columns of ``score_sentiment``.

    The other columns must uniquely identify the text, e.g. a post ID. They are copied to every hit, so keep them small.
    """
    key_cols = df.drop(text_col).columns
    aggregated = (
        lexicon_hits(df, text_col, lexicon)
        .groupBy(*key_cols)
        .agg(*lexicon_hit_aggregates())
    )
    masses_per_copy = {
        name: f"if(_neu IS NULL, NULL, _{name} div _copies)" for name in MASS_CHANGES
    }
    return with_scores(aggregated, **masses_per_copy).select(
        *key_cols, *SCORES, "sentiment"
    )


def label_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Label a batch of posts as in ``with_sentiment``. ``post_id`` must be non-null and identify the ``text``.

    A large lexicon is joined to the tokens, so only the hits are re-aggregated rather than entire token lists.
    """
    if lexicon.is_small:
        return with_sentiment(posts, "text", lexicon)
    labels = score_distinct(posts.select("post_id", "text"), "text", lexicon).select(
        "post_id", "sentiment"
    )
    return lookup_join(posts.drop("sentiment", *SCORES), labels, "post_id")
