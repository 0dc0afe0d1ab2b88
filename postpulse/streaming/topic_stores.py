"""A multi-topic job that relays and analyzes every queue, writing four result tables per topic."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.functions.labels import label_counts
from postpulse.operators.analysis import build_result_tables, add_process_time
from postpulse.operators.frames import conform_to_schema, union_all
from postpulse.operators.messages import validate_for_storage, split_invalid
from postpulse.operators.ordering import top_per_group
from postpulse.operators.rankings import TOP_K
from postpulse.operators.words import Lexicon, StopWords
from postpulse.session import run_in_parallel
from postpulse.sources.feeds import Channel
from postpulse.sources.folders import Folder
from postpulse.sources.logs import AppendLog
from postpulse.sources.store import ParquetStore, ResultStore
from postpulse.sources.workspace import scratch_folder
from postpulse.streaming.analyzer import shared_batch_name
from postpulse.streaming.ingest import Relay, sanitize_topic_name
from postpulse.streaming.job import StreamJob

_WRITTEN_ROWS_SCHEMA = "topic string, table_name string, sentiment string, hashtag string, term string, status_count bigint"


class TopicStores(StreamJob):
    """Relays a stream of queue entries and subscribes to all topics, creating a topic's tables on its first message.

    ``store_for`` returns the store for a table name prefix. The default writes Parquet to the job's folder;
    for a shared database, pass ``lambda prefix: DatabaseStore(spark, url, prefix=prefix)``. As with ``Analyzer``,
    writes are idempotent: a retried batch skips the tables it has already written.
    """

    def __init__(
        self,
        folder: Folder,
        lexicon: Lexicon,
        stop_words: StopWords,
        channel: Channel = Channel("parquet"),
        store_for: Callable[[str], ResultStore] | None = None,
    ):
        super().__init__(folder)
        self._lexicon = lexicon
        self._stop_words = stop_words
        self._store_for = store_for or partial(ParquetStore, folder / "store")
        self._topics = AppendLog(
            folder / "topics",
            "topic string, prefix string",
            sift=lambda df: df.distinct(),
        )
        self.relay = Relay(folder / "relay", channel)
        self.rejects = AppendLog(
            folder / "rejects",
            "topic string, entry_id bigint, payload string, reason string",
        )

    def launch(self, stream: DataFrame, **trigger: object) -> Iterator[StreamingQuery]:
        yield from self.relay.launch(stream, **trigger)
        yield from super().launch(self.relay.subscribe(), **trigger)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = stream.withColumnRenamed("message_id", "entry_id")
        prefixed_df = messages.withColumn(
            "prefix", F.concat(sanitize_topic_name(F.col("topic")), F.lit("_"))
        )
        return {
            "results": add_process_time(prefixed_df).writeStream.foreachBatch(
                self._write_batch
            )
        }

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.folder.spark
        batch_name = shared_batch_name(batch_df, batch_id)
        decoded = validate_for_storage(batch_df)
        with scratch_folder(spark) as scratch:
            # Decode once and partition by prefix, so that each topic reads only its own partition.
            decoded.write.partitionBy("prefix").parquet(scratch.path)
            materialized_df = spark.read.schema(decoded.schema).parquet(scratch.path)
            valid, rejected = split_invalid(materialized_df)
            topics = materialized_df.groupBy("topic", "prefix").agg(
                F.expr("any(reason IS NULL) AS has_valid")
            )
            writes = [partial(self.rejects.append, batch_name, rejected)]
            for topic in topics.collect():
                # Create tables sequentially, since concurrent DDL can deadlock a database's catalog.
                store = self._store_for(topic.prefix)
                store.create_tables()
                if topic.has_valid:
                    results = build_result_tables(
                        valid.filter(F.col("prefix") == topic.prefix),
                        self._lexicon,
                        self._stop_words,
                    )
                    writes.append(partial(store.append_all, batch_name, results))
            run_in_parallel(spark, writes)
            self._topics.append(batch_name, topics)

    def stores(self) -> dict[str, ResultStore]:
        """Return the result store for each topic that has received a message."""
        return {
            topic: self._store_for(prefix)
            for topic, prefix in self._topics.read().distinct().collect()
        }

    def overview(self, k: int = TOP_K) -> DataFrame:
        """Return one row per topic with its output row counts and its top ``k`` hashtags and terms."""
        log_dfs = [
            self._topics.read(),
            self.rejects.read().withColumn("table_name", F.lit("rejected")),
        ]
        result_dfs = [
            store.read().stacked().withColumn("topic", F.lit(topic))
            for topic, store in self.stores().items()
        ]
        combined_df = conform_to_schema(
            union_all(log_dfs + result_dfs), _WRITTEN_ROWS_SCHEMA
        ).withColumn("item", F.coalesce("hashtag", "term"))

        def build_row_count_exprs(*tables: str) -> list:
            return [
                F.expr(f"count_if(table_name = '{table}') AS n_{table}")
                for table in tables
            ]

        counts = combined_df.groupBy("topic").agg(
            *build_row_count_exprs("rejected", "statuses"),
            *label_counts(),
            *build_row_count_exprs("hashtags", "terms"),
            F.expr("coalesce(sum(status_count), 0) AS summary_total"),
        )
        item_counts = (
            combined_df.filter("item IS NOT NULL")
            .groupBy("topic", "table_name", "item")
            .count()
        )
        top_items = (
            top_per_group(
                item_counts, ["topic", "table_name"], [F.desc("count"), "item"], k
            )
            .groupBy("topic")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(table_name, place, item))) AS leaders"
                )
            )
        )
        top_item_exprs = [
            f"coalesce(filter(leaders, leader -> leader.table_name = '{table}').item, array()) AS top_{table}"
            for table in ("hashtags", "terms")
        ]
        return counts.join(top_items, "topic", "left").selectExpr(
            *counts.columns, *top_item_exprs
        )
