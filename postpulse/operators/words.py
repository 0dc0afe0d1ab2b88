"""Token lookup tables for the sentiment lexicon, idioms and stop words."""

import zlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.polarity import MILLION, NEGATION_PERCENT
from postpulse.operators.frames import (
    nested_literal,
    has_at_most_rows,
    collect_if_small,
    union_all,
    with_computed,
)
from postpulse.operators.lookups import with_lookup_entries

# Tables with up to this many words are inlined in the query plan. Larger tables are joined.
MAX_INLINE_WORDS = 50_000

# Spark map lookups are linear scans, so words are hashed into buckets of about this size.
WORDS_PER_MAP = 6

_VALENCE_MILLIONTHS_SQL = (
    f"bigint(try_cast(valence AS decimal(12, 6)) * {MILLION}) AS valence"
)


class WordTable:
    """A lookup table keyed by ``word``, whose remaining columns form the word's entry.

    Rows with the same word populate different fields of a single entry.
    """

    def __init__(self, table: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        self.table = table
        self._inline_limit = inline_limit
        self._fields = [column for column in table.columns if column != "word"]

    @cached_property
    def _rows(self) -> list[Row] | None:
        return collect_if_small(
            self.table.select("word", *self._fields), self._inline_limit
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return has_at_most_rows(self.table, self._inline_limit)

    def joinable(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``df``, a subset of this table, if the table is small."""
        return F.broadcast(df) if self.is_small else df

    def look_up(
        self,
        df: DataFrame,
        tokens_col: str,
        output_col: str,
        result_sql: str = "entries",
    ) -> DataFrame:
        """Add ``output_col`` by evaluating ``result_sql``, in which ``entries`` holds each token's entry.

        Unmatched tokens have a null entry. The lookup is stateless, so it supports streaming DataFrames.
        Small tables require no shuffle.
        """
        if self._rows is None:
            entries_df = with_lookup_entries(
                df, tokens_col, self._entry_table(), "_found"
            )
        else:
            entries_df = df.withColumn(
                "_found", F.transform(tokens_col, self._entry_of)
            )
        # Bind the entries in a lambda so they are evaluated once, however often result_sql references them.
        result_df = entries_df.withColumn(
            "_found", F.expr(f"transform(array(_found), entries -> {result_sql})")
        )
        return result_df.withColumn(output_col, F.explode_outer("_found")).drop(
            "_found"
        )

    def _entries(self) -> dict[str, tuple]:
        """Return a mapping from word to entry, merging rows with the same word."""
        entries: dict[str, tuple] = {}
        for word, *values in self._rows:
            existing = entries.get(word, values)
            entries[word] = tuple(
                old if new is None else new for old, new in zip(existing, values)
            )
        return entries

    @cached_property
    def _entry_of(self) -> Callable[[Column], Column]:
        """A function that maps a token to its entry. Entries are deduplicated to keep each task's plan small."""
        entries = self._entries()
        entry_ids = {
            entry: index for index, entry in enumerate(dict.fromkeys(entries.values()))
        }
        buckets = [{} for _ in range(len(entries) // WORDS_PER_MAP + 1)]
        for word, entry in entries.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = entry_ids[entry]
        entry_type = StructType(
            [self.table.schema[field] for field in self._fields]
        ).simpleString()
        entry_array = nested_literal(
            [dict(zip(self._fields, entry)) for entry in entry_ids],
            f"array<{entry_type}>",
        )
        bucket_array = nested_literal(buckets, "array<map<string, int>>")
        return lambda token: F.get(
            entry_array,
            F.get(bucket_array, (F.crc32(token) % len(buckets)).cast("int"))[token],
        )

    def _entry_table(self) -> DataFrame:
        entry = F.struct(*[F.max(field).alias(field) for field in self._fields])
        return self.table.groupBy(F.col("word").alias("key")).agg(entry.alias("entry"))


class Lexicon(WordTable):
    """Word valences and modifiers used for sentiment scoring.

    ``valences`` has ``word`` and ``valence``. ``modifiers`` has ``word`` and ``kind``, which is booster,
    dampener or negator. An entry holds the valence in millionths and, for a modifier, the direction of the
    intensity adjustment and the scaling percentage applied to subsequent words.
    """

    def __init__(
        self,
        valences: DataFrame,
        modifiers: DataFrame,
        inline_limit: int = MAX_INLINE_WORDS,
    ):
        self.valences = valences
        self.opinions = valences.selectExpr("word", _VALENCE_MILLIONTHS_SQL)
        self.modifiers = modifiers.selectExpr(
            "word",
            "CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END AS push",
            f"if(kind = 'negator', {NEGATION_PERCENT}, 100) AS percent",
        )
        super().__init__(union_all([self.opinions, self.modifiers]), inline_limit)


class Idioms(WordTable):
    """An idiom lookup table, built from lowercase ``phrase`` and ``valence`` columns.

    A phrase's entry holds its valence in millionths. The entry for its first word holds the word count of the
    longest phrase starting with that word.
    """

    def __init__(self, idioms: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        phrases = idioms.selectExpr("phrase AS word", _VALENCE_MILLIONTHS_SQL)
        first_word = F.substring_index("phrase", " ", 1).alias("word")
        max_lengths = idioms.groupBy(first_word).agg(
            F.expr("max(size(split(phrase, ' '))) AS longest")
        )
        super().__init__(union_all([phrases, max_lengths]), inline_limit)

    def find(self, df: DataFrame, words: str, output_col: str) -> DataFrame:
        """Add an array with the ``start``, ``end`` and ``valence`` of each idiom in the lowercase ``words`` array.

        Overlapping matches are resolved by earliest start, then by longest match.
        """
        spans_sql = """flatten(transform(entries, (entry, start) -> if(entry.longest IS NULL, array(),
            transform(sequence(start + entry.longest, start + 1), end -> struct(start AS start, end AS end)))))"""
        text_sql = f"transform(_spans, span -> array_join(slice({words}, span.start + 1, span.end - span.start), ' '))"
        matches_sql = """aggregate(
            zip_with(_spans, entries, (span, entry) -> struct(span.start, span.end, entry.valence)),
            cast(array() AS array<struct<start: int, end: int, valence: bigint>>),
            (found, next) -> if(next.valence IS NULL OR next.start < try_element_at(found, -1).end,
                found, array_append(found, next)))"""
        candidates = with_computed(
            self.look_up(df, words, "_spans", spans_sql), _spelled=F.expr(text_sql)
        )
        return self.look_up(candidates, "_spelled", output_col, matches_sql).drop(
            "_spans", "_spelled"
        )


class StopWords(WordTable):
    """Words excluded from term extraction, built from a table with a ``word`` column."""

    def __init__(self, words: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        super().__init__(words.selectExpr("word", "true AS listed"), inline_limit)

    def drop(self, df: DataFrame, token_col: str) -> DataFrame:
        """Remove rows whose token is null, empty or a stop word (case-insensitive)."""
        stop_words = self.joinable(self.table.selectExpr("word AS _stop"))
        return df.filter(F.col(token_col) != "").join(
            stop_words, F.lower(token_col) == F.col("_stop"), "left_anti"
        )

    def sift(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, containing the lowercase ``tokens_col`` array with stop words removed."""
        if self._rows is None:
            return self.look_up(
                df,
                tokens_col,
                output_col,
                f"filter({tokens_col}, (token, i) -> entries[i] IS NULL)",
            )
        return with_computed(
            df,
            **{
                output_col: F.filter(
                    tokens_col, lambda token: self._entry_of(token).isNull()
                )
            },
        )

    def blank(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Like ``sift``, but replace stop words with nulls to preserve token positions."""
        masked_sql = f"transform({tokens_col}, (token, i) -> if(entries[i] IS NULL, token, NULL))"
        return self.look_up(df, tokens_col, output_col, masked_sql)
