"""Maintenance jobs that write a repaired, relabelled or compacted copy of the stored tables.

No job modifies its input. Each is safe to rerun after a failure and rejects a target that was built from
different inputs.
"""

from functools import partial

from pyspark.sql import DataFrame

from postpulse.jobs.digests import digest
from postpulse.operators import upkeep
from postpulse.operators.analysis import ResultTables
from postpulse.operators.words import Lexicon, StopWords
from postpulse.schemas import RESULT_TABLES, STATUSES
from postpulse.session import run_in_parallel
from postpulse.sources.folders import Folder
from postpulse.sources.logs import ROWS_PER_FILE
from postpulse.sources.store import ParquetStore, ResultStore
from postpulse.sources.workspace import materialize


def repair(
    tables: ResultTables, stop_words: StopWords, target: ResultStore
) -> DataFrame:
    """Copy the tables to ``target``, backfill rows missed by interrupted batches, and return the missing rows."""
    target.create_tables()
    batch_id = f"repair-{digest(*tables, stop_words.table)}"
    if not target.holds_only(batch_id):
        raise ValueError(
            "a repair writes a whole copy, so it needs a target of its own"
        )
    missing = materialize(upkeep.count_missing_rows(tables, stop_words))
    target.append_all(batch_id, upkeep.repaired(tables, missing), bulk=True)
    return missing


def relabel_history(statuses: DataFrame, lexicon: Lexicon, target: Folder) -> DataFrame:
    """Write and return the relabelled statuses, preserving the previous label in ``old_label``."""
    input_digest = digest(statuses, lexicon.table)

    def write(staging_dir: Folder) -> None:
        upkeep.relabel(statuses, lexicon).write.parquet(staging_dir.path)
        (staging_dir / "_made_from").write_text(input_digest)

    target.publish(write)
    if (
        not (target / "_made_from").exists()
        or (target / "_made_from").read_text() != input_digest
    ):
        raise ValueError(
            f"{target} wasn't made from these statuses and this lexicon; choose a new folder"
        )
    return target.spark.read.schema(f"{STATUSES}, old_label string").parquet(
        target.path
    )


def _check_row_counts(source: ResultTables, target: ParquetStore) -> None:
    def count_rows(tables: ResultTables) -> dict[str, int]:
        count_exprs = [
            f"count_if(table_name = '{name}') AS {name}" for name in RESULT_TABLES
        ]
        return tables.stacked().selectExpr(*count_exprs).first().asDict()

    expected, actual = run_in_parallel(
        target.folder.spark,
        [partial(count_rows, source), partial(count_rows, target.read())],
    )
    if actual != expected:
        raise RuntimeError(
            f"{target.folder} holds {actual} rows, but its source holds {expected}"
        )


def compact(
    tables: ResultTables,
    target: Folder,
    rows_per_file: int = ROWS_PER_FILE,
    prefix: str = "",
) -> ParquetStore:
    """Compact the tables into a new store with a few files per daily partition, which an analyzer can append to.

    The store is published only after its row counts are validated against the source.
    """

    def write(staging_dir: Folder) -> None:
        staging_store = ParquetStore(staging_dir, prefix, rows_per_file)
        staging_store.create_tables()
        load_tasks = [
            partial(staging_store.append, name, "compacted", df, bulk=True)
            for name, df in tables.items()
        ]
        run_in_parallel(target.spark, load_tasks)
        _check_row_counts(tables, staging_store)

    store = ParquetStore(target, prefix)
    if not target.publish(write):
        _check_row_counts(tables, store)
    return store
