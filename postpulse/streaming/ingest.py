"""Crawler and relay jobs that ingest posts from the provider's feed into the analyzer's topic.

They can publish to any Spark sink. For file sinks, the commit log guarantees exactly-once output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.operators.feed import ENGLISH, crawl, queue_entries_to_messages
from postpulse.operators.frames import conform_to_schema
from postpulse.operators.topics import Topic
from postpulse.schemas import QUEUE_ENTRIES
from postpulse.sources.feeds import (
    Channel,
    create_message_writer,
    read_messages,
    read_source,
)
from postpulse.sources.folders import Folder
from postpulse.sources.logs import AppendLog, format_batch_name
from postpulse.streaming.job import StreamJob

# An entry id packs the batch id, the task's partition id and the row index. These are the bit widths of the last two.
TASK_BITS, ROW_BITS = 13, 23


class Crawler(StreamJob):
    """Converts feed lines into messages for one topic, written by default to a text log in the job's folder."""

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        languages: Sequence[str] = ENGLISH,
        channel: Channel = Channel("text"),
    ):
        super().__init__(folder)
        self._topic = topic
        self._languages = languages
        self._channel = channel.defaulting_to(folder / "messages")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = crawl(stream, self._topic, self._languages)
        return {
            "messages": create_message_writer(
                messages, self._channel.format, self._channel.publishing
            )
        }

    def messages(self, streaming: bool = False) -> DataFrame:
        """Return the ``payload`` of each published message."""
        return read_messages(
            self.folder.spark,
            self._channel.format,
            self._channel.subscribing,
            streaming,
        )


class QueueingCrawler(StreamJob):
    """A crawler that appends entries with unique ids to a relay's ``queue``, named after the topic's anchor.

    Ids are persisted with their messages, so they are stable across restarts. They increase from batch to batch.
    """

    def __init__(
        self, folder: Folder, topic: Topic, languages: Sequence[str] = ENGLISH
    ):
        super().__init__(folder)
        self._topic = topic
        self._languages = languages
        self.queue = AppendLog(folder / "queue", QUEUE_ENTRIES)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"queue": stream.writeStream.foreachBatch(self._enqueue)}

    def _enqueue(self, lines: DataFrame, batch_id: int) -> None:
        messages = crawl(lines, self._topic, self._languages).coalesce(1 << TASK_BITS)
        # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
        indexed = messages.withColumn(
            "row", F.monotonically_increasing_id() % (1 << 33)
        )
        entry_id = F.expr(f"""
            shiftleft(shiftleft({batch_id}L, {TASK_BITS}) + spark_partition_id(), {ROW_BITS})
            + if(row < {1 << ROW_BITS}, row, raise_error('a task has too many messages to number; use smaller splits'))
        """)
        entries = conform_to_schema(
            indexed,
            QUEUE_ENTRIES,
            {"entry_id": entry_id, "queue_name": F.lit(self._topic.anchor)},
        )
        self.queue.append(format_batch_name(batch_id), entries)


def sanitize_topic_name(topic: Column) -> Column:
    """Build a short folder or table name. A hash distinguishes topics that differ only in case or punctuation."""
    slug = F.left(F.lower(F.regexp_replace(topic, r"\W", "_")), F.lit(24))
    return F.format_string("t_%s_%016x", slug, F.xxhash64(topic))


class Relay(StreamJob):
    """Publishes a stream of queue entries as valid text, by default to one Parquet log per topic.

    Each record has the ``topic``, ``key`` and ``value`` columns that message brokers expect. The key is the entry id.
    """

    _RECORD = "topic string, key string, value string, repaired boolean"

    def __init__(self, folder: Folder, channel: Channel = Channel("parquet")):
        super().__init__(folder)
        self._channel = channel.defaulting_to(folder / "topics")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        records = queue_entries_to_messages(stream).selectExpr(
            "topic", "string(entry_id) AS key", "message AS value", "repaired"
        )
        writer = records.writeStream
        if self._channel.is_files:
            writer = records.withColumn(
                "log", sanitize_topic_name(F.col("topic"))
            ).writeStream.partitionBy("log")
        return {
            "topics": writer.format(self._channel.format).options(
                **self._channel.publishing
            )
        }

    def _entries(self, topic: str | None, streaming: bool, **options: str) -> DataFrame:
        options = {**self._channel.subscribing, **options}
        schema = f"{self._RECORD}, log string"
        records = read_source(
            self.folder.spark, self._channel.format, options, schema, streaming
        )
        if topic is not None:
            records = records.filter(F.col("topic") == topic)
            if self._channel.is_files:
                records = records.filter(
                    F.col("log") == sanitize_topic_name(F.lit(topic))
                )
        typed_records = conform_to_schema(records, self._RECORD)
        return typed_records.selectExpr(
            "try_cast(key AS bigint) AS entry_id",
            "topic",
            "value AS message",
            "repaired",
        )

    def published(self, topic: str | None = None) -> DataFrame:
        """Return the published messages for one or all topics. ``entry_id`` defines their order."""
        return self._entries(topic, streaming=False)

    def subscribe(self, topic: str | None = None, **options: str) -> DataFrame:
        """Stream messages for one or all topics in the analyzers' input schema. Options are passed to the source."""
        return self._entries(topic, True, **options).selectExpr(
            "topic", "entry_id AS message_id", "message AS payload"
        )
