"""CLI commands for the dashboard report and named queries."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from postpulse.cli import arguments
from postpulse.cli.arguments import Commands
from postpulse.jobs.board import ReportStore
from postpulse.operators import report as reporting
from postpulse.operators.rankings import TOP_K
from postpulse.operators.upkeep import filter_date_range
from postpulse.plans.catalog import named_queries
from postpulse.sources.folders import Folder


def report(spark: SparkSession, args: Namespace) -> None:
    """Publish and print the dashboard's JSON report for a result store."""
    store = arguments.store(spark, args.store, args)
    tables = (
        filter_date_range(store.read_with_days(), *args.days)
        if args.days
        else store.read()
    )
    report_store = ReportStore(Folder(spark, args.out))
    report_store.publish(reporting.report(tables, args.top))
    print(report_store.document())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    query_fn = named_queries()[args.name]
    topic_kwargs = {} if args.anchor is None else {"anchor": args.anchor.lower()}
    if topic_kwargs and "anchor" not in inspect.signature(query_fn).parameters:
        raise SystemExit(
            f"{args.name} doesn't follow a single topic, so it takes no --anchor"
        )
    result_df = query_fn(spark, args.data_dir, **topic_kwargs)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=80)


def describe(_: SparkSession, args: Namespace) -> None:
    """Print a named query's description and output columns."""
    print(inspect.getdoc(named_queries()[args.name]))


def add_commands(registry: Commands) -> None:
    parser = registry.add(report)
    parser.add_argument("store", help=arguments.STORE_HELP)
    parser.add_argument("out", help="the folder of numbered reports")
    parser.add_argument(
        "--top",
        type=int,
        default=TOP_K,
        help="the length of the hashtag and term lists",
    )
    parser.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="UTC dates",
    )
    arguments.add_store_options(parser)

    summaries = {
        name: inspect.getdoc(query_fn).splitlines()[0]
        for name, query_fn in named_queries().items()
    }
    query_help = "\n".join(
        f"  {name:28} {summary}" for name, summary in summaries.items()
    )
    parser = registry.add(query, epilog=f"queries:\n{query_help}")
    parser.add_argument("name", choices=summaries, metavar="name")
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--anchor", help="the topic, for a query that follows a single one"
    )
    parser.add_argument(
        "--out", help="write the result here as Parquet instead of showing it"
    )
    registry.add(describe).add_argument("name", choices=summaries, metavar="name")
