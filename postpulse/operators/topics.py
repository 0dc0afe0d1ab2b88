"""Topic definitions and matching of posts to topics.

A topic is an anchor keyword with a list of phrases. A post matches a phrase if its lowercased text contains
both the anchor and the phrase as plain substrings.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import extract_longest_matches, contains_keyword
from postpulse.operators.frames import (
    nested_literal,
    literal_dataframe,
    collect_if_small,
    with_computed,
)
from postpulse.operators.lookups import with_lookup_entries

# Maximum number of phrases to inline as literals in the query plan. Larger tables are joined.
MAX_INLINE_PHRASES = 5_000

# A word can only occur where its prefix does, so substring search becomes an equi-join on the prefix.
# Prefix lengths are tried longest first.
JOIN_KEY_LENGTHS = (8, 4, 2, 1, 0)

_PHRASES_BY_ANCHOR_TYPE = "map<string, array<string>>"


def _join_key(word_col: str) -> Column:
    length_cases = " ".join(
        f"WHEN length({word_col}) >= {length} THEN {length}"
        for length in JOIN_KEY_LENGTHS
    )
    return F.expr(f"left({word_col}, CASE {length_cases} END)")


def _candidate_join_keys(
    lower_text_col: str, table: DataFrame, word_col: str
) -> Column:
    """Return the text's distinct character n-grams for each join key length used in ``table``."""
    key_lengths = (
        table.agg(F.collect_set(F.length(_join_key(word_col)))).first()[0]
        or JOIN_KEY_LENGTHS[:1]
    )
    ngrams = [
        F.regexp_extract_all(lower_text_col, F.lit(f"(?s)(?=(.{{{length}}})).?"), 1)
        for length in key_lengths
    ]
    return F.array_distinct(F.concat(*ngrams))


def _with_joined_phrases(
    df: DataFrame, lower_text_col: str, table: DataFrame, *join_cols: str
) -> DataFrame:
    """Add the ``phrases`` found in each text, considering only rows of ``table`` that match on ``join_cols``."""
    keys = F.transform(
        _candidate_join_keys(lower_text_col, table, "phrase"),
        lambda ngram: F.xxhash64(*join_cols, ngram),
    )
    entries = table.select(
        F.xxhash64(*join_cols, _join_key("phrase")).alias("key"),
        F.col("phrase").alias("entry"),
    )
    joined = with_lookup_entries(
        with_computed(df, _keys=keys), "_keys", entries.distinct(), "_listed"
    )
    return with_computed(
        joined, phrases=F.sort_array(_matching_phrases("_listed", lower_text_col))
    ).drop("_keys", "_listed")


def _matching_phrases(phrases: Column | str, lower_text_col: str) -> Column:
    return F.filter(phrases, lambda phrase: F.contains(lower_text_col, phrase))


@dataclass(frozen=True)
class Topic:
    """A lowercase anchor and its phrases, given as a tuple or as a DataFrame of any size with a ``phrase`` column."""

    anchor: str
    phrases: tuple[str, ...] | DataFrame

    def phrase_table(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.phrases, DataFrame):
            return self.phrases.select("phrase")
        return literal_dataframe(spark, "phrase string", zip(self.phrases))

    def is_named(self, lower_text: Column) -> Column:
        """Check whether the text contains the anchor as a whole word."""
        return contains_keyword(lower_text, F.lit(self.anchor))

    def with_phrases(self, df: DataFrame, lower_text_col: str) -> DataFrame:
        """Add the distinct ``phrases`` found in the lowercased text, or null for null text. Supports streaming."""
        if isinstance(self.phrases, DataFrame):
            return _with_joined_phrases(df, lower_text_col, self.phrases)
        candidates = nested_literal(sorted(set(self.phrases)), "array<string>")
        return with_computed(
            df,
            phrases=F.when(
                F.isnotnull(lower_text_col),
                _matching_phrases(candidates, lower_text_col),
            ),
        )

    def mentions(self, posts: DataFrame) -> DataFrame:
        """Return posts whose ``text`` contains the anchor, with a possibly empty array of matching ``phrases``."""
        anchor_matches = with_computed(posts, _lowered=F.lower("text")).filter(
            F.col("_lowered").contains(self.anchor)
        )
        return self.with_phrases(anchor_matches, "_lowered").drop("_lowered")


class TopicTable:
    """A collection of topics backed by a table of ``anchor`` and ``phrase``. Duplicate rows are ignored."""

    def __init__(self, table: DataFrame, inline_limit: int = MAX_INLINE_PHRASES):
        self.table = table.select("anchor", "phrase")
        self._inline_limit = inline_limit

    @cached_property
    def _rows(self) -> list[Row] | None:
        return collect_if_small(self.table, self._inline_limit)

    def topic(self, anchor: str) -> Topic:
        """Return the topic with the given anchor, for jobs that track a single topic."""
        phrases = self.table.filter(F.col("anchor") == anchor).select("phrase")
        rows = collect_if_small(phrases, self._inline_limit)
        return Topic(
            anchor,
            phrases if rows is None else tuple(sorted({row.phrase for row in rows})),
        )

    def mentions(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and anchor in its ``text``, with a possibly empty array of matching ``phrases``.

        This is stateless, so it also supports streaming DataFrames.
        """
        lowercased = with_computed(posts, _lowered=F.lower("text"))
        if self._rows is None:
            matched = _with_joined_phrases(
                self._anchors_by_join(lowercased), "_lowered", self.table, "anchor"
            )
        else:
            matched = with_computed(
                self._anchors_inline(lowercased),
                phrases=_matching_phrases("_listed", "_lowered"),
            )
        return matched.select(*posts.columns, "anchor", "phrases")

    def members(self, posts: DataFrame) -> DataFrame:
        """Return the rows of ``mentions`` that match at least one phrase."""
        return self.mentions(posts).filter("size(phrases) > 0")

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one row per post, anchor and matching ``phrase``."""
        return self.mentions(posts).select(
            *posts.columns, "anchor", F.explode("phrases").alias("phrase")
        )

    def _anchors_inline(self, lowercased: DataFrame) -> DataFrame:
        """Find the longest anchor at each position in one scan, then add the anchors that are prefixes of it."""
        phrase_map: dict[str, list[str]] = {}
        for anchor, phrase in sorted(set(self._rows)):
            phrase_map.setdefault(anchor, []).append(phrase)
        prefix_map = nested_literal(
            {
                anchor: [
                    anchor[:end]
                    for end in range(len(anchor) + 1)
                    if anchor[:end] in phrase_map
                ]
                for anchor in phrase_map
            },
            _PHRASES_BY_ANCHOR_TYPE,
        )
        anchors = F.transform(
            extract_longest_matches("_lowered", phrase_map),
            lambda anchor: prefix_map[anchor],
        )
        exploded = lowercased.withColumn(
            "anchor", F.explode(F.array_distinct(F.flatten(anchors)))
        )
        return exploded.withColumn(
            "_listed",
            nested_literal(phrase_map, _PHRASES_BY_ANCHOR_TYPE)[F.col("anchor")],
        )

    def _anchors_by_join(self, lowercased: DataFrame) -> DataFrame:
        anchors = self.table.select(
            "anchor", _join_key("anchor").alias("_start")
        ).distinct()
        candidates = lowercased.withColumn(
            "_start", F.explode(_candidate_join_keys("_lowered", self.table, "anchor"))
        )
        return candidates.join(anchors, "_start").filter(
            F.contains("_lowered", "anchor")
        )


def filter_topic(posts: DataFrame, topic: Topic) -> DataFrame:
    """Return one row per post that matches the topic, with the number of matching phrases as ``n_phrases``."""
    return (
        topic.mentions(posts)
        .withColumn("n_phrases", F.size("phrases"))
        .filter("n_phrases > 0")
        .drop("phrases")
    )


def match_phrases(posts: DataFrame, topic: Topic) -> DataFrame:
    """Return one row per post and matching ``phrase`` of the topic."""
    return (
        topic.mentions(posts).withColumn("phrase", F.explode("phrases")).drop("phrases")
    )


def tracked_keywords(posts: DataFrame, topics: TopicTable) -> DataFrame:
    """Return distinct posts that contain an anchor as a whole word, with those anchors as sorted ``keywords``."""
    return (
        topics.mentions(posts)
        .filter(contains_keyword(F.lower("text"), F.col("anchor")))
        .groupBy(*posts.columns)
        .agg(F.sort_array(F.collect_set("anchor")).alias("keywords"))
    )
