"""Run one of the named corpus queries and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from voltyard.llm.queries import QUERIES
from voltyard.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m voltyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument(
            "--corpus", required=True, help="folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder to write the result to"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
