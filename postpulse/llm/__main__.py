"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postpulse.llm.queries import QUERIES
from postpulse.session import build_session
from postpulse.sources.workspace import release_working_storage


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    query_help = "\n".join(
        f"  {name:27} {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m postpulse.llm",
        description=__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("out", help="a new folder for the result")
    return parser.parse_args(argv)


def write_result(spark: SparkSession, args: argparse.Namespace) -> None:
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session() as session:
        try:
            write_result(session, arguments)
        finally:
            release_working_storage(session)
