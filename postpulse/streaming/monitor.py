"""The end-to-end pipeline from feed lines to the dashboard: crawler, relay, analyzer and report."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.jobs.board import ReportStore
from postpulse.operators.feed import ENGLISH
from postpulse.operators.report import report
from postpulse.operators.topics import Topic
from postpulse.operators.words import Lexicon, StopWords
from postpulse.sources.folders import Folder
from postpulse.sources.store import ParquetStore, ResultStore
from postpulse.streaming.analyzer import Analyzer
from postpulse.streaming.ingest import QueueingCrawler, Relay
from postpulse.streaming.job import Runnable
from postpulse.streaming.live_report import LiveReport


class Monitor(Runnable):
    """Monitors one topic. Stages pass data through persisted logs, and each resumes from its own checkpoint.

    With ``keep_counts``, an additional stage streams from the store, which must be Parquet, and reports are built
    from its incremental counts instead of a full history scan.
    """

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        lexicon: Lexicon,
        stop_words: StopWords,
        languages: Sequence[str] = ENGLISH,
        store: ResultStore | None = None,
        keep_counts: bool = False,
    ):
        if keep_counts and not isinstance(store, ParquetStore | None):
            raise ValueError("only a Parquet store can be followed as a stream")
        self._anchor = topic.anchor
        self.crawler = QueueingCrawler(folder / "crawler", topic, languages)
        self.relay = Relay(folder / "relay")
        self.analyzer = Analyzer(folder / "analyzer", lexicon, stop_words, store)
        self.counts = LiveReport(folder / "counts") if keep_counts else None
        self.board = ReportStore(folder / "reports")

    def launch(self, stream: DataFrame, **trigger: object) -> Iterator[StreamingQuery]:
        yield from self.crawler.launch(stream, **trigger)
        yield from self.relay.launch(self.crawler.queue.read(streaming=True), **trigger)
        yield from self.analyzer.launch(self.relay.subscribe(self._anchor), **trigger)
        if self.counts:
            yield from self.counts.launch(
                self.analyzer.store.follow().stacked(), **trigger
            )

    def refresh_report(self) -> DataFrame:
        """Publish and return a report on all results stored so far."""
        store = self.analyzer.store
        report_df = (
            self.counts.report(store.read_table("summary"))
            if self.counts
            else report(store.read())
        )
        return self.board.publish(report_df)
