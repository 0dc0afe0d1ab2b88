"""CLI commands for the streaming jobs. Each processes the available input and exits, unless ``--live`` is set."""

import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postpulse.cli import arguments
from postpulse.cli.arguments import Commands
from postpulse.operators.feed import ENGLISH
from postpulse.operators.topics import Topic, TopicTable
from postpulse.schemas import FEED_LINES, MESSAGES, QUEUE_ENTRIES, TOPIC_PHRASES
from postpulse.sources import feeds
from postpulse.sources.feeds import Channel
from postpulse.sources.folders import Folder
from postpulse.streaming.alerts import AlertRule, LiveNegativeAlerts
from postpulse.streaming.analyzer import Analyzer
from postpulse.streaming.archive import PostArchive
from postpulse.streaming.ingest import Crawler, Relay
from postpulse.streaming.job import LIVE_TRIGGER_INTERVAL, Runnable
from postpulse.streaming.monitor import Monitor
from postpulse.streaming.topic_stores import TopicStores

REPORT_EVERY_SECONDS = 30
NO_FOLDER = "-"


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so the signal doesn't interrupt a running call."""
    stop_requested = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_requested.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _run_live(
    job: Runnable, stream_df: DataFrame, interval: str, refresh: Callable
) -> None:
    with _trap_stop_signals() as stop_requested:
        queries = job.start(stream_df, interval)
        try:
            while not stop_requested.wait(REPORT_EVERY_SECONDS):
                # awaitTermination re-raises the exception of a failed query.
                if any(query.awaitTermination(0.01) for query in queries):
                    break
                refresh()
        finally:
            for query in queries:
                query.stop()


def _run_stream_job(
    job: Runnable,
    stream_df: DataFrame,
    args: Namespace,
    refresh: Callable = lambda: None,
) -> None:
    """Process all available input or, with ``--live``, run until a query fails or a stop signal is received."""
    if args.live:
        _run_live(job, stream_df, args.interval, refresh)
    else:
        job.run(stream_df)
    refresh()


def _topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.phrases:
        return Topic(
            args.anchor.lower(), tuple(phrase.lower() for phrase in args.phrases)
        )
    return TopicTable(
        spark.read.schema(TOPIC_PHRASES).parquet(args.phrase_table)
    ).topic(args.anchor.lower())


def _get_source_options(args: Namespace) -> dict[str, str]:
    return (
        dict(args.option)
        if args.input == NO_FOLDER
        else dict(args.option, path=args.input)
    )


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format in (None, "text"):
        return feeds.read_lines(spark, args.input, streaming=True, **dict(args.option))
    return feeds.read_messages(
        spark, args.format, _get_source_options(args), streaming=True
    )


def _rows(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return feeds.read_source(
        spark,
        args.format or "parquet",
        _get_source_options(args),
        schema,
        streaming=True,
    )


def _channel(args: Namespace, default_format: str) -> Channel:
    return Channel(
        args.publish_format or default_format,
        dict(args.publish_option),
        dict(args.subscribe_option),
    )


def _build_analysis_kwargs(
    spark: SparkSession, args: Namespace, default_store: str
) -> dict[str, object]:
    return {
        "lexicon": arguments.lexicon(spark, args),
        "stop_words": arguments.stop_words(spark, args),
        "store": arguments.store(
            spark, args.store or f"{args.out}/{default_store}", args
        ),
    }


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the crawler, relay, analyzer and report over a feed, and print the report."""
    folder = Folder(spark, args.out)
    job_kwargs = _build_analysis_kwargs(spark, args, "analyzer/store")
    job = Monitor(
        folder,
        _topic(spark, args),
        languages=args.languages,
        keep_counts=args.keep_counts,
        **job_kwargs,
    )
    _run_stream_job(job, _read_message_stream(spark, args), args, job.refresh_report)
    print(job.board.document())


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Filter a feed by topic and publish the matches. The feed defaults to a folder of JSON Lines files."""
    job = Crawler(
        Folder(spark, args.out),
        _topic(spark, args),
        args.languages,
        _channel(args, "text"),
    )
    _run_stream_job(job, _read_message_stream(spark, args), args)


def relay(spark: SparkSession, args: Namespace) -> None:
    """Publish each queue entry to the topic named after its queue. The source and sink default to Parquet."""
    _run_stream_job(
        Relay(Folder(spark, args.out), _channel(args, "parquet")),
        _rows(spark, args, QUEUE_ENTRIES),
        args,
    )


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Label a message log by sentiment and append to the four result tables.

    The input defaults to a folder of text files with one message per line, such as the crawler's log. With
    --topic, it is the output folder of a relay.
    """
    if args.topic is None:
        messages = feeds.read_messages(
            spark, args.format or "text", _get_source_options(args), streaming=True
        )
    else:
        channel = Channel(args.format or "parquet", subscribing=dict(args.option))
        messages = Relay(Folder(spark, args.input), channel).subscribe(args.topic)
    _run_stream_job(
        Analyzer(
            Folder(spark, args.out), **_build_analysis_kwargs(spark, args, "store")
        ),
        messages,
        args,
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Relay and analyze all queues, write four result tables per topic, and print a per-topic summary."""
    location = args.store or f"{args.out}/store"
    job = TopicStores(
        Folder(spark, args.out),
        arguments.lexicon(spark, args),
        arguments.stop_words(spark, args),
        _channel(args, "parquet"),
        lambda prefix: arguments.store(spark, location, args, prefix),
    )
    _run_stream_job(job, _rows(spark, args, QUEUE_ENTRIES), args)
    job.overview().orderBy("topic").show(len(job.stores()), truncate=False)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Maintain an archive of posts from numbered feed lines, and optionally export it as a table."""
    job = PostArchive(Folder(spark, args.out))
    _run_stream_job(job, _rows(spark, args, FEED_LINES), args)
    if args.export:
        job.current().write.parquet(args.export)


def alert(spark: SparkSession, args: Namespace) -> None:
    """Monitor messages for phrases whose sentiment turns negative, and print the open alerts.

    Files are processed oldest first, so they must have been written in message arrival order.
    """
    rule = AlertRule(args.span, args.raise_at, args.clear_at)
    job = LiveNegativeAlerts(
        Folder(spark, args.out),
        _topic(spark, args),
        arguments.lexicon(spark, args),
        rule,
    )

    def show_open_alerts() -> None:
        job.still_open().show(job.still_open().count(), truncate=False)

    _run_stream_job(job, _rows(spark, args, MESSAGES), args, show_open_alerts)


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help=help_text,
    )


def _add_stream_command(registry: Commands, action: Callable) -> ArgumentParser:
    parser = registry.add(action)
    parser.add_argument(
        "input",
        help=f"the folder in which the input arrives, or {NO_FOLDER} for another source",
    )
    parser.add_argument(
        "out", help="the folder for output and progress; reuse it to resume"
    )
    parser.add_argument(
        "--live", action="store_true", help="keep running when the input is used up"
    )
    parser.add_argument(
        "--interval", default=LIVE_TRIGGER_INTERVAL, help="time between live batches"
    )
    parser.add_argument(
        "--format", help="the Spark format of the input, such as json, orc or kafka"
    )
    _add_key_value_option(
        parser, "--option", "an option of the source, such as maxBytesPerTrigger 10g"
    )
    parser.set_defaults(subscribe_option=[])
    return parser


def add_commands(registry: Commands) -> None:
    (
        monitor_parser,
        crawl_parser,
        relay_parser,
        analyze_parser,
        serve_parser,
        archive_parser,
        alert_parser,
    ) = (
        _add_stream_command(registry, action)
        for action in (monitor, crawl, relay, analyze, serve, archive, alert)
    )
    for parser in (monitor_parser, crawl_parser, alert_parser):
        parser.add_argument(
            "--anchor", required=True, help="the keyword that names the topic"
        )
        phrase_group = parser.add_mutually_exclusive_group(required=True)
        phrase_group.add_argument(
            "--phrases", nargs="+", help="a post must contain one of them"
        )
        phrase_group.add_argument(
            "--phrase-table", help="a Parquet table of anchor and phrase, of any size"
        )
    for parser in (monitor_parser, crawl_parser):
        parser.add_argument(
            "--languages", default=ENGLISH, nargs="+", help="language tags to keep"
        )
    for parser in (crawl_parser, relay_parser, serve_parser):
        parser.add_argument(
            "--publish-format", help="the Spark format in which messages are published"
        )
        _add_key_value_option(
            parser,
            "--publish-option",
            "an option of that sink; files go to the output folder by default",
        )
    for parser in (monitor_parser, analyze_parser, serve_parser, alert_parser):
        arguments.add_lexicon_option(parser)
    for parser in (monitor_parser, analyze_parser, serve_parser):
        arguments.add_stop_words_option(parser)
        parser.add_argument("--store", help=arguments.STORE_HELP)
        arguments.add_store_options(parser)
    _add_key_value_option(
        serve_parser,
        "--subscribe-option",
        "an option of the source through which the topics are read back",
    )
    monitor_parser.add_argument(
        "--keep-counts",
        action="store_true",
        help="report from live counts, not by rescans",
    )
    analyze_parser.add_argument(
        "--topic", help="subscribe to this topic of a relay's output folder"
    )
    archive_parser.add_argument(
        "--export",
        help="a new folder for the archive as plain Parquet, without any deleted text",
    )
    alert_parser.add_argument(
        "--span",
        type=int,
        default=AlertRule.span,
        help="how many recent messages count",
    )
    alert_parser.add_argument(
        "--raise-at",
        type=int,
        default=AlertRule.raise_at,
        help="Negative ones that raise an alert",
    )
    alert_parser.add_argument(
        "--clear-at",
        type=int,
        default=AlertRule.clear_at,
        help="Negative ones that clear it",
    )
