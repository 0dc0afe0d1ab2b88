"""Queries that run the analyzer in streaming or backfill mode and read back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import hour_key, slot_end
from postpulse.jobs.backfill import backfill
from postpulse.operators import analysis, upkeep
from postpulse.operators.analysis import BATCH_SECONDS, ResultTables
from postpulse.operators.messages import decode_messages
from postpulse.operators.report import report_rows
from postpulse.plans import DEFAULT_ANCHOR
from postpulse.schemas import REJECTS
from postpulse.sources import feeds
from postpulse.sources.database import DatabaseStore, embedded_database
from postpulse.sources.logs import AppendLog
from postpulse.sources.store import ParquetStore, ResultStore
from postpulse.sources.tables import TableReader
from postpulse.sources.workspace import materialize, new_temp_folder
from postpulse.streaming.analyzer import Analyzer
from postpulse.streaming.counts import LiveHourlySentiment
from postpulse.streaming.drill import run_recovery_drill
from postpulse.streaming.monitor import Monitor
from postpulse.streaming.replay import Replay
from postpulse.streaming.topic_stores import TopicStores

_ROW_COUNTS = ("n_negative", "n_neutral", "n_positive", "n_hashtags", "n_terms")


def _create_analyzer(reader: TableReader, store: ResultStore | None = None) -> Analyzer:
    return Analyzer(
        new_temp_folder(reader.spark, "analyzer"),
        reader.lexicon(),
        reader.stop_words(),
        store,
    )


def _replay_messages(reader: TableReader) -> Replay:
    return Replay(reader.read("messages"), "arrived_at", "message_id")


def _stamp_arrival_batches(messages: DataFrame) -> DataFrame:
    return analysis.add_process_time(messages, slot_end("arrived_at", BATCH_SECONDS))


def _row_counts_per_batch(tables: ResultTables) -> DataFrame:
    return upkeep.count_rows_by_key(tables, F.col("process_time")).select(
        "process_time", "status_count", *_ROW_COUNTS
    )


def _row_counts_per_hour(tables: ResultTables) -> DataFrame:
    summary_total = (
        tables.summary.agg(F.sum("status_count")).scalar().alias("summary_total")
    )
    hourly_counts = upkeep.count_rows_by_key(
        tables, hour_key("status_time").alias("hour_ms")
    ).filter("n_statuses > 0")
    return hourly_counts.select("hour_ms", "n_statuses", *_ROW_COUNTS, summary_total)


def analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message and label its sentiment.

    Columns: message_id, status_time, status, sentiment
    """
    reader = TableReader(spark, data_dir)
    labelled = analysis.analyze(reader.texts("messages"), reader.lexicon())
    return labelled.select("message_id", "status_time", "status", "sentiment")


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message the processing time of the five-second batch in which it arrived.

    Columns: message_id, process_time
    """
    return _stamp_arrival_batches(TableReader(spark, data_dir).read("messages")).select(
        "message_id", "process_time"
    )


def status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statuses table rows from the messages.

    Columns: process_time, status_time, status, sentiment
    """
    reader = TableReader(spark, data_dir)
    return analysis.build_status_rows(
        analysis.analyze(
            _stamp_arrival_batches(reader.texts("messages")), reader.lexicon()
        )
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table rows from the messages.

    Columns: process_time, status_count
    """
    return analysis.summarize_batches(
        decode_messages(
            _stamp_arrival_batches(TableReader(spark, data_dir).texts("messages"))
        )
    )


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer's batch step once on all messages and return stored row counts per arrival day.

    Columns: process_time, status_count, n_negative, n_neutral, n_positive, n_hashtags, n_terms
    """
    reader = TableReader(spark, data_dir)
    analyzer = _create_analyzer(reader)
    analyzer.fan_out(
        analysis.add_process_time(
            reader.texts("messages"), slot_end("arrived_at", 86_400)
        ),
        "retained",
    )
    return _row_counts_per_batch(analyzer.store.read())


def analyze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through the analyzer and return all stored status, hashtag and term rows.

    Each batch appends statuses, hashtags and terms, followed by its summary row. Invalid messages are quarantined
    without affecting other messages.

    Columns: table_name, status_time, content, sentiment
    """
    reader = TableReader(spark, data_dir)
    analyzer = _create_analyzer(reader)
    _replay_messages(reader).play(analyzer)
    df = analyzer.store.read().stacked().filter("table_name != 'summary'")
    return df.selectExpr(
        "table_name",
        "status_time",
        "coalesce(status, hashtag, term) AS content",
        "sentiment",
    )


def analyze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's hourly row counts after the analyzer fails between two writes and restarts.

    The counts must match those of an uninterrupted run, which verifies that a file system supports recovery.

    Columns: hour_ms, n_statuses, n_negative, n_neutral, n_positive, n_hashtags, n_terms, summary_total
    """
    reader = TableReader(spark, data_dir)
    folder = new_temp_folder(spark, "analyzer")
    return _row_counts_per_hour(
        run_recovery_drill(
            _replay_messages(reader), folder, reader.lexicon(), reader.stop_words()
        ).read()
    )


def run_stream(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Stream the analyzer's output to a database (embedded if ``url`` is omitted) and return hourly row counts.

    Columns: hour_ms, n_statuses, n_negative, n_neutral, n_positive, n_hashtags, n_terms, summary_total
    """
    if url is None:
        with embedded_database(spark) as embedded_url:
            return materialize(run_stream(spark, data_dir, embedded_url))
    reader = TableReader(spark, data_dir)
    analyzer = _create_analyzer(reader, DatabaseStore(spark, url))
    _replay_messages(reader).play(analyzer)
    return _row_counts_per_hour(analyzer.store.read())


def resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly counts from the analyzer's store, stopping and resuming both jobs.

    Columns: hour_ms, sentiment, n
    """
    reader = TableReader(spark, data_dir)
    replay = _replay_messages(reader)
    store = ParquetStore(new_temp_folder(spark, "store"))
    analyzer = _create_analyzer(reader, store)
    hourly_job = LiveHourlySentiment(new_temp_folder(spark, "hourly"))
    for deliveries in (1, None):
        replay.play(analyzer, deliveries)
        hourly_job.run(store.follow().statuses)
    return hourly_job.current()


def analyze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from the retained messages and return row counts per five-second batch.

    This runs as a single batch job, so a lost store can be rebuilt without replaying the log as a stream.

    Columns: process_time, status_count, n_negative, n_neutral, n_positive, n_hashtags, n_terms
    """
    reader = TableReader(spark, data_dir)
    folder = new_temp_folder(spark, "backfill")
    store = ParquetStore(folder / "store")
    rejects = AppendLog(folder / "rejects", REJECTS)
    backfill(
        reader.texts("messages"), reader.lexicon(), reader.stop_words(), store, rejects
    )
    return _row_counts_per_batch(store.read())


def feed_to_report(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Run the raw feed through the crawler, relay and analyzer, and return the report metrics.

    The two batch statistics depend on wall-clock time and are omitted here; the written report includes them.

    Columns: section, item, place, hour_ms, n, pct
    """
    reader = TableReader(spark, data_dir)
    topic = reader.topics().topic(anchor)
    monitor = Monitor(
        new_temp_folder(spark, "monitor"), topic, reader.lexicon(), reader.stop_words()
    )
    landing_dir = new_temp_folder(spark, "feed")
    feeds.normalize_payload_lines(
        reader.texts("feed_lines").select("payload")
    ).write.text(landing_dir.path)
    monitor.run(feeds.read_lines(spark, landing_dir.path, streaming=True))
    return report_rows(monitor.refresh_report()).filter(
        "section != 'stats' OR item = 'num_processed'"
    )


def topic_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay and analyze all queues together across a restart, then summarize each queue's topic.

    Each topic has its own four tables in a shared store. Topics with no valid messages get zeros and empty lists.

    Columns: topic, n_rejected, n_statuses, n_negative, n_neutral, n_positive, n_hashtags, n_terms, summary_total,
    top_hashtags, top_terms
    """
    reader = TableReader(spark, data_dir)
    job = TopicStores(
        new_temp_folder(spark, "topics"), reader.lexicon(), reader.stop_words()
    )
    Replay(
        reader.read("queue_entries"), "entry_id", min_deliveries=2
    ).play_with_restart(job)
    return job.overview()
