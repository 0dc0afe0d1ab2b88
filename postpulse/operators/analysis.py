"""Per-batch analyzer transformations: label messages with sentiment and build the four result tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_tokens, extract_hashtags
from postpulse.operators.frames import union_all, with_computed
from postpulse.operators.messages import decode_messages
from postpulse.operators.scoring import with_sentiment
from postpulse.operators.words import Lexicon, StopWords

BATCH_SECONDS = 5


class ResultTables(NamedTuple):
    """Tables the analyzer appends to and the dashboard reads. They have no keys, and duplicate rows are meaningful."""

    statuses: DataFrame
    hashtags: DataFrame
    terms: DataFrame
    summary: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return (name, table) pairs in write order."""
        return list(zip(self._fields, self))

    def stacked(self) -> DataFrame:
        """Union all four tables into one DataFrame with a ``table_name`` column."""
        return union_all(
            df.withColumn("table_name", F.lit(name)) for name, df in self.items()
        )


def analyze(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decode and label valid messages. Supports streaming and needs no shuffle when the lexicon is small."""
    return with_sentiment(decode_messages(messages), "text", lexicon)


def add_process_time(df: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add ``process_time``, defaulting to the current timestamp truncated to seconds.

    In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
    """
    now = F.timestamp_seconds(F.unix_seconds(F.current_timestamp()))
    return df.withColumn("process_time", now if timestamp is None else timestamp)


def build_status_rows(labelled: DataFrame) -> DataFrame:
    """Return one row per message with both timestamps, the folded but uncleaned text, and the sentiment label."""
    return labelled.select("process_time", "status_time", "status", "sentiment")


def explode_hashtags(df: DataFrame, text_col: str) -> DataFrame:
    """Explode the text into one row per ``hashtag`` occurrence and drop the text column."""
    return df.withColumn("hashtag", F.explode(extract_hashtags(text_col))).drop(
        text_col
    )


def explode_terms(df: DataFrame, text_col: str, stop_words: StopWords) -> DataFrame:
    """Explode the text into one ``term`` row per cleaned token, excluding stop words, and drop the text column."""
    return stop_words.drop(
        df.withColumn("term", F.explode(clean_tokens(text_col))).drop(text_col), "term"
    )


def with_terms(df: DataFrame, text_col: str, stop_words: StopWords) -> DataFrame:
    """Add a ``terms`` array column, preserving token order."""
    return stop_words.sift(
        with_computed(df, _words=clean_tokens(text_col)), "_words", "terms"
    ).drop("_words")


def explode_with_position(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Replace an array column with one row per element, storing its 1-based position in ``place``."""
    exploded = df.select("*", F.posexplode(array_col).alias("place", element_col)).drop(
        array_col
    )
    return exploded.withColumn("place", F.col("place") + 1)


def summarize_batches(messages: DataFrame) -> DataFrame:
    """Count the messages in each batch, identified by ``process_time``."""
    return messages.groupBy("process_time").agg(F.count("*").alias("status_count"))


def build_result_tables(
    messages: DataFrame, lexicon: Lexicon, stop_words: StopWords
) -> ResultTables:
    """Build the rows to append to each result table from decoded messages with a ``process_time``."""
    texts = messages.select("process_time", "status_time", "status")
    return ResultTables(
        statuses=build_status_rows(with_sentiment(texts, "status", lexicon)),
        hashtags=explode_hashtags(texts, "status"),
        terms=explode_terms(texts, "status", stop_words),
        summary=summarize_batches(texts),
    )
