"""Batch job that rebuilds the result tables from a retained message log."""

from functools import partial

from pyspark.sql import DataFrame

from postpulse.functions.times import slot_end
from postpulse.jobs.digests import content_checksum, digest
from postpulse.operators.analysis import (
    BATCH_SECONDS,
    build_result_tables,
    add_process_time,
)
from postpulse.operators.messages import validate_for_storage, split_invalid
from postpulse.operators.words import Lexicon, StopWords
from postpulse.session import run_in_parallel
from postpulse.sources.logs import AppendLog
from postpulse.sources.store import ResultStore
from postpulse.sources.workspace import materialize_with_metrics, scratch_folder


def backfill(
    messages: DataFrame,
    lexicon: Lexicon,
    stop_words: StopWords,
    store: ResultStore,
    rejects_log: AppendLog,
    name: str = "backfill",
    batch_seconds: int = BATCH_SECONDS,
) -> None:
    """Analyze all messages, using the end of each message's arrival window as its processing time.

    The store records a digest of the messages, lexicon and stop words used for ``name``. A rerun with the same
    inputs writes only the missing output. A rerun with different inputs is rejected because it could duplicate
    messages, so each additional range of the log needs its own name.
    """
    spark = messages.sparkSession
    store.create_tables()
    with scratch_folder(spark) as scratch:
        validated_df = validate_for_storage(
            add_process_time(messages, slot_end("arrived_at", batch_seconds))
        )
        validated_df, metrics = materialize_with_metrics(
            validated_df, scratch, content=content_checksum(validated_df)
        )
        batch_id = f"{name}~{digest(lexicon.table, stop_words.table, measured=metrics['content'])}"
        if not store.holds_only(batch_id, among=f"{name}~"):
            raise ValueError(
                f"the store has a backfill {name!r} of other messages or word tables; use another name"
            )
        valid_df, rejected_df = split_invalid(validated_df)
        tables = build_result_tables(valid_df, lexicon, stop_words)
        run_in_parallel(
            spark,
            [
                partial(rejects_log.append, batch_id, rejected_df),
                partial(store.append_all, batch_id, tables, bulk=True),
            ],
        )
