"""Incrementally updated counts that accept arbitrarily late data.

All are streaming aggregations, so partial aggregation before the shuffle limits skew from hot keys.
Each batch writes only the keys that it changed.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.labels import LABELS, label_counts, percent, sums
from postpulse.functions.times import HOUR_MS, floor_to, has_known_time
from postpulse.operators.feed import ENGLISH, extract_posts, filter_language
from postpulse.operators.frames import union_all
from postpulse.operators.rankings import occurrences
from postpulse.operators.scoring import with_sentiment
from postpulse.operators.sentiment import hourly_sentiment
from postpulse.operators.topics import TopicTable
from postpulse.operators.words import Lexicon
from postpulse.schemas import parse_column_types
from postpulse.sources.folders import Folder
from postpulse.sources.logs import UpsertTable
from postpulse.streaming.job import StreamJob


class LiveCounts(StreamJob):
    """Upserts an aggregation of the stream into a table that can be read after every batch."""

    keys: str
    values: str

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._table = UpsertTable(
            folder / "counts",
            f"{self.keys}, {self.values}",
            list(parse_column_types(self.keys)),
        )

    @abstractmethod
    def _aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream into the columns declared in ``keys`` and ``values``."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self._aggregate(stream).writeStream.outputMode("update")
        return {
            "counts": writer.foreachBatch(
                lambda df, batch_id: self._table.upsert(batch_id, df)
            )
        }

    def current(self) -> DataFrame:
        """Return the aggregates as of the last completed batch."""
        return self._table.read()


class LiveHourlySentiment(LiveCounts):
    """Counts statuses by posting hour and sentiment label."""

    keys = "hour_ms bigint, sentiment string"
    values = "n bigint"

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return hourly_sentiment(stream)


class LiveItemCounts(LiveCounts):
    """Tracks the all-time count of each term or hashtag, with its first and last known event times."""

    values = "freq bigint, first_seen timestamp, last_seen timestamp"

    def __init__(self, folder: Folder, item_col: str):
        self._item = item_col
        self.keys = f"{item_col} string"
        super().__init__(folder)

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        event_time = F.when(has_known_time(), F.col("status_time"))
        return (
            occurrences(stream, self._item)
            .groupBy(self._item)
            .agg(
                F.count("*").alias("freq"),
                F.min(event_time).alias("first_seen"),
                F.max(event_time).alias("last_seen"),
            )
        )


class LiveTopicSentiment(LiveCounts):
    """Computes label percentages per topic from raw feed lines. A post counts once per topic that it matches."""

    keys = "anchor string"
    values = "n bigint, n_negative bigint, n_neutral bigint, n_positive bigint"

    def __init__(
        self,
        folder: Folder,
        topics: TopicTable,
        lexicon: Lexicon,
        languages: Sequence[str] = ENGLISH,
    ):
        super().__init__(folder)
        self._lexicon = lexicon
        self._topics = topics
        self._languages = languages

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        matched_posts = self._topics.members(
            filter_language(extract_posts(stream), self._languages).select("text")
        )
        labelled = with_sentiment(matched_posts.drop("phrases"), "text", self._lexicon)
        return labelled.groupBy("anchor").agg(F.count("*").alias("n"), *label_counts())

    def current(self) -> DataFrame:
        pct_cols = [
            percent(F.col(f"n_{label}"), F.col("n")).alias(f"pct_{label}")
            for label in map(str.lower, LABELS)
        ]
        all_topics = union_all([super().current(), self._topics.table.select("anchor")])
        return (
            all_topics.groupBy("anchor")
            .agg(*sums(*parse_column_types(self.values)))
            .select("anchor", "n", *pct_cols)
        )


class LiveSlidingHashtags(LiveCounts):
    """Counts hashtags in sliding windows.

    The state holds one count per slide interval (step), not per window, so each row is counted once regardless
    of how many windows contain it. Steps are summed into windows at read time.
    """

    keys = "step_ms bigint, hashtag string"
    values = "freq bigint"

    def __init__(
        self,
        folder: Folder,
        step_ms: int = HOUR_MS // 4,
        steps_per_window: int = 4,
        min_freq: int = 3,
    ):
        super().__init__(folder)
        self._step_ms = step_ms
        self._steps_per_window = steps_per_window
        self._min_freq = min_freq

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        step = floor_to(F.unix_millis("status_time"), self._step_ms).alias("step_ms")
        hashtags = occurrences(stream.filter(has_known_time()), "hashtag")
        return hashtags.groupBy(step, "hashtag").agg(F.count("*").alias("freq"))

    def current(self) -> DataFrame:
        lookback_ms = (self._steps_per_window - 1) * self._step_ms
        return (
            super()
            .current()
            .withColumn(
                "window_ms",
                F.expr(
                    f"explode(sequence(step_ms - {lookback_ms}, step_ms, {self._step_ms}))"
                ),
            )
            .groupBy("window_ms", "hashtag")
            .agg(*sums("freq"))
            .filter(F.col("freq") >= self._min_freq)
        )


class LiveHashtagBursts(LiveCounts):
    """Sessionizes each hashtag's occurrences into bursts with no gap longer than ``max_gap_seconds``.

    Rows in a time bucket of that length always belong to the same burst, so the state holds one interval per
    bucket. Intervals are merged at read time, which lets a late row connect two bursts. Even a hot hashtag has
    at most one state row per bucket.
    """

    keys = "hashtag string, slot bigint"
    values = "first_time timestamp, last_time timestamp, freq bigint"

    def __init__(self, folder: Folder, max_gap_seconds: int = 1800, min_freq: int = 5):
        super().__init__(folder)
        self._max_gap_seconds = max_gap_seconds
        self._min_freq = min_freq

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            occurrences(stream.filter(has_known_time()), "hashtag")
            .groupBy(
                "hashtag",
                floor_to(F.unix_seconds("status_time"), self._max_gap_seconds).alias(
                    "slot"
                ),
            )
            .agg(
                F.min("status_time").alias("first_time"),
                F.max("status_time").alias("last_time"),
                F.count("*").alias("freq"),
            )
        )

    def current(self) -> DataFrame:
        hashtag_window = Window.partitionBy("hashtag").orderBy("slot")
        gap_micros = F.unix_micros("first_time") - F.unix_micros(
            F.lag("last_time").over(hashtag_window)
        )
        return (
            super()
            .current()
            .withColumn("opens", gap_micros > self._max_gap_seconds * 1_000_000)
            .withColumn("burst", F.count_if("opens").over(hashtag_window))
            .groupBy("hashtag", "burst")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                *sums("freq"),
            )
            .filter(F.col("freq") >= self._min_freq)
            .drop("burst")
        )
