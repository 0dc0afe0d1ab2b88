"""Frequent items in a stream: exact top-k, and approximate heavy hitters with fixed-size state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.operators.analysis import explode_hashtags
from postpulse.operators.messages import decode_messages
from postpulse.operators.ordering import top
from postpulse.operators.rankings import TOP_K, frequency_order, occurrences
from postpulse.operators.sketches import merge_frequent_items, with_total_rows
from postpulse.sources.folders import Folder
from postpulse.sources.logs import SnapshotTable
from postpulse.streaming.job import StreamJob


def _count_items_with_total(df: DataFrame, item_col: str) -> DataFrame:
    return (
        with_total_rows(df, item_col).groupBy(item_col).agg(F.count("*").alias("freq"))
    )


def _with_total_column(snapshot: DataFrame, item_col: str) -> DataFrame:
    """Move a snapshot's total from its own row to the column ``total``."""
    return snapshot.withColumn("total", snapshot.agg(F.max("freq")).scalar()).filter(
        F.isnotnull(item_col)
    )


class LiveTopHashtags(StreamJob):
    """Publishes the exact all-time top ``k`` hashtags of a message stream after every batch.

    Counts only increase, so the only candidates are the previous top ``k`` and the hashtags updated in the
    batch. This avoids ranking the whole vocabulary.
    """

    def __init__(self, folder: Folder, k: int = TOP_K):
        super().__init__(folder)
        self._k = k
        self._leaders = SnapshotTable(folder / "leaders", "hashtag string, freq bigint")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = _count_items_with_total(
            explode_hashtags(decode_messages(stream), "text"), "hashtag"
        )
        return {
            "leaders": counts.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def _publish(self, updated_counts: DataFrame, batch_id: int) -> None:
        candidates = self._leaders.before(batch_id).unionByName(updated_counts)
        latest_counts = candidates.groupBy("hashtag").agg(F.max("freq").alias("freq"))
        self._leaders.write(
            batch_id,
            latest_counts.orderBy(*frequency_order("hashtag")).limit(self._k + 1),
        )

    def current(self) -> DataFrame:
        top_hashtags = top(
            _with_total_column(self._leaders.read(), "hashtag"),
            "freq",
            "hashtag",
            self._k,
        )
        return top_hashtags.selectExpr(
            "place", "hashtag", "freq", "100D * freq / total AS pct"
        )


class LiveHeavyTerms(StreamJob):
    """Tracks heavy-hitter terms with a fixed number of counters, regardless of vocabulary size.

    A reported term accounts for at least ``1 / one_in`` of all rows, and any term at twice that threshold is
    always reported. Counts are never overestimated, and are underestimated by less than half the threshold.
    """

    def __init__(self, folder: Folder, one_in: int = 1000):
        super().__init__(folder)
        self._one_in = one_in
        self._summary = SnapshotTable(folder / "summary", "term string, freq bigint")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "summary": occurrences(stream, "term")
            .select("term")
            .writeStream.foreachBatch(self._fold)
        }

    def _fold(self, terms: DataFrame, batch_id: int) -> None:
        counts = _count_items_with_total(terms, "term")
        self._summary.write(
            batch_id,
            merge_frequent_items(
                self._summary.before(batch_id), counts, "term", 2 * self._one_in
            ),
        )

    def current(self) -> DataFrame:
        return _with_total_column(self._summary.read(), "term").filter(
            f"freq * {self._one_in} >= total"
        )
