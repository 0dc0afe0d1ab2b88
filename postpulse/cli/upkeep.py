"""CLI commands that rebuild, validate and repair the result tables. Each is safe to rerun after a failure."""

from argparse import Namespace

from pyspark.sql import SparkSession

from postpulse.cli import arguments
from postpulse.cli.arguments import Commands
from postpulse.functions.labels import sums
from postpulse.jobs import backfill as backfilling
from postpulse.jobs import maintenance
from postpulse.operators import upkeep
from postpulse.schemas import MESSAGES, REJECTS
from postpulse.sources.folders import Folder
from postpulse.sources.logs import AppendLog
from postpulse.sources.store import ParquetStore, ResultStore
from postpulse.sources.workspace import materialize


def _source(spark: SparkSession, args: Namespace) -> ResultStore:
    return arguments.store(spark, args.store, args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the result tables from a Parquet message log, batched by arrival time."""
    folder = Folder(spark, args.out)
    backfilling.backfill(
        spark.read.schema(MESSAGES).parquet(args.messages),
        arguments.lexicon(spark, args),
        arguments.stop_words(spark, args),
        arguments.store(spark, args.store or (folder / "store").path, args),
        AppendLog(folder / "rejects", REJECTS),
        args.name,
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Check a store's four tables for consistency. Fails if a batch is partially written or duplicated."""
    inconsistent_df = materialize(
        upkeep.reconcile(_source(spark, args).read()).filter("verdict != 'ok'")
    )
    if count := inconsistent_df.count():
        inconsistent_df.orderBy("process_time").show()
        raise SystemExit(f"batch times at which the tables disagree: {count}")
    print("the tables agree")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Copy a store, adding the hashtag, term and summary rows missing from interrupted batches."""
    tables = _source(spark, args).read()
    added_counts = maintenance.repair(
        tables,
        arguments.stop_words(spark, args),
        arguments.store(spark, args.out, args),
    )
    added_counts.groupBy("table_name").agg(*sums("n_added")).show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store into a new Parquet store, partitioned by day."""
    maintenance.compact(
        _source(spark, args).read(),
        Folder(spark, args.out),
        args.rows_per_file,
        args.table_prefix,
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a Parquet store that were superseded by later compactions. Nothing is deleted."""
    for folder in ParquetStore(
        Folder(spark, args.store), args.table_prefix
    ).superseded():
        print(folder)


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Copy a store's statuses, relabelled with another lexicon, and print the label transition counts."""
    statuses = _source(spark, args).read_table("statuses")
    relabelled = maintenance.relabel_history(
        statuses, arguments.lexicon(spark, args), Folder(spark, args.out)
    )
    upkeep.count_label_transitions(relabelled).groupBy("old_label", "new_label").agg(
        *sums("n")
    ).sort("n", ascending=False).show()


def add_commands(registry: Commands) -> None:
    parsers = [
        registry.add(action)
        for action in (backfill, reconcile, repair, compact, relabel, superseded)
    ]
    (
        backfill_parser,
        reconcile_parser,
        repair_parser,
        compact_parser,
        relabel_parser,
        superseded_parser,
    ) = parsers
    for parser in parsers:
        arguments.add_store_options(parser)
    backfill_parser.add_argument("messages", help="the Parquet log of messages")
    backfill_parser.add_argument(
        "out",
        help="the folder for the rejected messages and, by default, the result tables",
    )
    backfill_parser.add_argument("--store", help=arguments.STORE_HELP)
    backfill_parser.add_argument(
        "--name",
        default="backfill",
        help="a name stands for one log; another is refused",
    )
    for parser in (
        reconcile_parser,
        repair_parser,
        compact_parser,
        relabel_parser,
        superseded_parser,
    ):
        parser.add_argument("store", help=arguments.STORE_HELP)
    for parser in (repair_parser, compact_parser, relabel_parser):
        parser.add_argument("out", help="a new place for the copy")
    for parser in (backfill_parser, relabel_parser):
        arguments.add_lexicon_option(parser)
    for parser in (backfill_parser, repair_parser):
        arguments.add_stop_words_option(parser)
    compact_parser.add_argument(
        "--rows-per-file",
        type=int,
        default=maintenance.ROWS_PER_FILE,
        help="a file's most rows",
    )
