"""Track a topic in a feed of posts, report on it, maintain its result tables, or run a named query."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postpulse.cli import reports, streams, upkeep
from postpulse.cli.arguments import Commands
from postpulse.session import build_session
from postpulse.sources.workspace import release_working_storage


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__)
    registry = Commands(parser)
    for module in (streams, reports, upkeep):
        module.add_commands(registry)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or create a session and clean it up afterwards."""
    args = _build_parser().parse_args(argv)
    if spark is not None:
        args.action(spark, args)
        return
    with build_session() as session:
        try:
            args.action(session, args)
        finally:
            release_working_storage(session)
