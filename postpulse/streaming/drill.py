"""Fault injection to verify that the analyzer recovers from a partial batch write on a given file system."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from postpulse.operators.messages import decode_messages
from postpulse.operators.words import Lexicon, StopWords
from postpulse.sources.folders import Folder
from postpulse.sources.store import ParquetStore, ResultStore
from postpulse.streaming.analyzer import Analyzer
from postpulse.streaming.replay import Replay


class _FailOnceStore(ParquetStore):
    """Fails once, after writing a batch's statuses and before writing its summary row."""

    outage_due = False
    has_failed = False

    def _append(self, table: str, batch_name: str, df: DataFrame, bulk: bool) -> None:
        if table == "summary" and self.outage_due and not self.has_failed:
            self.has_failed = True
            raise OSError("planned outage of a recovery drill")
        super()._append(table, batch_name, df, bulk)


def run_recovery_drill(
    replay: Replay, folder: Folder, lexicon: Lexicon, stop_words: StopWords
) -> ResultStore:
    """Run the analyzer on the replay, inject a mid-batch failure, restart, and return the store.

    The failure is injected after the first batch, unless no later batch has a valid message. A final restart
    verifies that the job writes nothing when there is no new input.
    """
    store = _FailOnceStore(folder / "store")
    if not decode_messages(replay.after_next_delivery()).isEmpty():
        replay.play(Analyzer(folder, lexicon, stop_words, store), deliveries=1)
    store.outage_due = True
    try:
        replay.play(Analyzer(folder, lexicon, stop_words, store))
    except StreamingQueryException:
        if not store.has_failed:
            raise
    else:
        if not store.read_table("statuses").isEmpty():
            raise RuntimeError(
                "the analyzer never stopped, so the drill has proved nothing"
            )
    restarted_analyzer = Analyzer(folder, lexicon, stop_words)
    replay.play(restarted_analyzer)
    size_after_recovery = store.folder.size_in_bytes()
    replay.play(restarted_analyzer)
    if store.folder.size_in_bytes() != size_after_recovery:
        raise RuntimeError("a restart without new input wrote to the store")
    return restarted_analyzer.store
