"""Shared CLI arguments and helpers that build objects from their parsed values."""

import inspect
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import SparkSession

from postpulse.operators.words import Lexicon, StopWords
from postpulse.sources import word_lists
from postpulse.sources.database import CONNECTIONS, DatabaseStore
from postpulse.sources.folders import Folder
from postpulse.sources.store import ParquetStore, ResultStore

STORE_HELP = "the result tables: a folder, or a jdbc: address"
CREDENTIAL_VARIABLES = {
    "user": "POSTPULSE_DB_USER",
    "password": "POSTPULSE_DB_PASSWORD",
}


class Commands:
    """Registry of CLI subcommands. Each takes its name from a function and its help from that function's docstring."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self,
        action: Callable[[SparkSession, Namespace], None],
        epilog: str | None = None,
    ) -> ArgumentParser:
        description = inspect.getdoc(action)
        parser = self._parsers.add_parser(
            action.__name__,
            help=description.splitlines()[0],
            description=description,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.set_defaults(action=action)
        return parser


def add_lexicon_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lexicon",
        help="tab-separated words and valences; by default a small starter list",
    )


def lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return (
        word_lists.read_lexicon(spark, args.lexicon)
        if args.lexicon
        else word_lists.build_starter_lexicon(spark)
    )


def add_stop_words_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        help="a file with one word on each line; by default common English words",
    )


def stop_words(spark: SparkSession, args: Namespace) -> StopWords:
    if args.stop_words:
        return word_lists.read_stop_words(spark, args.stop_words)
    return word_lists.build_english_stop_words(spark)


def add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table-prefix",
        default="",
        help="the start of the table names, such as acme_ for one topic",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="tasks that use a database at once",
    )


def store(
    spark: SparkSession, location: str, args: Namespace, topic_prefix: str = ""
) -> ResultStore:
    """Return the Parquet or JDBC result store at ``location``. Database credentials come from the environment."""
    prefix = args.table_prefix + topic_prefix
    if not location.startswith("jdbc:"):
        return ParquetStore(Folder(spark, location), prefix)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return DatabaseStore(spark, location, credentials, prefix, args.connections)
