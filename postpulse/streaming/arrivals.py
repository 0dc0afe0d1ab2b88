"""Deduplicating jobs that process each post once, in the micro-batch where it first arrives.

State is kept in a streaming aggregation. Unlike ``dropDuplicates`` or a stream-stream join, this partially
aggregates hot keys within each task, so many duplicates of a post or replies to it do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.labels import LABELS
from postpulse.functions.times import HOUR_MS
from postpulse.operators.feed import filter_valid_timestamps
from postpulse.operators.messages import decode_messages
from postpulse.operators.scoring import with_sentiment
from postpulse.operators.words import Lexicon
from postpulse.sources.folders import Folder
from postpulse.sources.logs import AppendLog, format_batch_name
from postpulse.sources.workspace import materialize_with_metrics, scratch_folder
from postpulse.streaming.job import StreamJob


def _with_batch_timestamp(stream: DataFrame) -> DataFrame:
    return stream.withColumn("now", F.current_timestamp())


def _arrival_time_aggregates(condition: str = "true") -> list[Column]:
    """Return aggregates for a key's first and last batch timestamps, over rows matching ``condition``."""
    arrival_time = f"if({condition}, now, NULL)"
    return [
        F.expr(f"min({arrival_time}) AS first_arrival"),
        F.expr(f"max({arrival_time}) AS last_arrival"),
    ]


def _is_new_key() -> Column:
    """Return whether a key has arrived only in the current batch. A retried batch keeps its timestamp."""
    return F.expr(
        "first_arrival <=> current_timestamp() AND last_arrival <=> current_timestamp()"
    )


class LiveDistinctMessages(StreamJob):
    """Deduplicates a message stream by post time and text, and appends each distinct post to a log."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.log = AppendLog(folder / "posts", "posted_ms bigint, text string")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        posts = (
            _with_batch_timestamp(decode_messages(stream))
            .groupBy("posted_ms", "text")
            .agg(*_arrival_time_aggregates())
        )
        writer = posts.filter(_is_new_key()).writeStream.outputMode("update")
        return {
            "posts": writer.foreachBatch(
                lambda df, batch_id: self.log.append(format_batch_name(batch_id), df)
            )
        }


class LiveReplyPairs(StreamJob):
    """Joins each reply posted within ``max_delay_ms`` to its parent once both have arrived, in either order.

    The state has one row per post id. A reply updates its parent's row, so that row is emitted in the same batch.
    Unmatched replies are buffered in a log, which is read only when a previously missing parent arrives.
    """

    def __init__(self, folder: Folder, lexicon: Lexicon, max_delay_ms: int = HOUR_MS):
        super().__init__(folder)
        self._lexicon = lexicon
        self._max_delay_ms = max_delay_ms
        self._waiting = AppendLog(
            folder / "waiting",
            "reply_id bigint, parent_id bigint, reply_ms bigint, reply_label int, since bigint",
        )
        self.log = AppendLog(
            folder / "pairs",
            "reply_id bigint, parent_id bigint, delay_ms bigint, reply_sentiment string, parent_sentiment string",
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        posts = filter_valid_timestamps(stream.filter("text IS NOT NULL")).select(
            "post_id", "reply_to_id", "posted_ms", "text"
        )
        state_updates = (
            with_sentiment(posts, "text", self._lexicon)
            .withColumn("answers", F.nullif("reply_to_id", "post_id"))
            .withColumn(
                "label",
                F.array_position(F.lit(list(LABELS)), F.col("sentiment")).cast("int"),
            )
            .selectExpr(
                "stack(2, post_id, posted_ms, label, answers, answers, NULL, NULL, NULL)"
            )
            .toDF("id", "ms", "label", "answers")
            .filter("id IS NOT NULL")
        )
        post_state = (
            _with_batch_timestamp(state_updates)
            .groupBy("id")
            .agg(
                *[F.max(column).alias(column) for column in ("ms", "label", "answers")],
                F.expr("min(unix_millis(now)) AS first_touch"),
                *_arrival_time_aggregates("ms IS NOT NULL"),
            )
        )
        updated_posts = post_state.filter("ms IS NOT NULL").withColumn(
            "is_new", _is_new_key()
        )
        return {
            "pairs": updated_posts.writeStream.outputMode("update").foreachBatch(
                self._write_batch
            )
        }

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.folder.spark
        pending_since_ms = F.expr(
            "min(if(is_new AND first_touch != unix_millis(first_arrival), first_touch, NULL))"
        )
        with scratch_folder(spark) as scratch:
            _, metrics = materialize_with_metrics(
                batch_df, scratch, awaited_since=pending_since_ms
            )
            # AQE is disabled in a stateful stream's own session, but the joins need it to split skewed parent keys.
            materialized_df = spark.read.schema(batch_df.schema).parquet(scratch.path)
            self._pair_up(
                materialized_df, metrics["awaited_since"], format_batch_name(batch_id)
            )

    def _pair_up(
        self, updated_posts: DataFrame, pending_since_ms: int | None, batch_name: str
    ) -> None:
        parents = updated_posts.selectExpr(
            "id AS parent_id", "ms AS parent_ms", "label AS parent_label", "is_new"
        )
        replies = updated_posts.filter("is_new AND answers IS NOT NULL").selectExpr(
            "id AS reply_id",
            "answers AS parent_id",
            "ms AS reply_ms",
            "label AS reply_label",
            "unix_millis(first_arrival) AS since",
        )
        pairs = replies.join(parents, "parent_id")
        if pending_since_ms is not None:
            pending_replies = self._waiting.read().filter(
                F.col("since") >= pending_since_ms
            )
            pairs = pairs.unionByName(
                pending_replies.join(parents.filter("is_new"), "parent_id")
            )
        self.log.append(batch_name, self._quick(pairs))
        self._waiting.append(
            batch_name, replies.join(parents, "parent_id", "left_anti")
        )

    def _quick(self, pairs: DataFrame) -> DataFrame:
        labels = F.lit(list(LABELS))
        return pairs.select(
            "reply_id",
            "parent_id",
            F.expr("reply_ms - parent_ms AS delay_ms"),
            F.element_at(labels, F.col("reply_label")).alias("reply_sentiment"),
            F.element_at(labels, F.col("parent_label")).alias("parent_sentiment"),
        ).filter(f"delay_ms BETWEEN 0 AND {self._max_delay_ms}")
