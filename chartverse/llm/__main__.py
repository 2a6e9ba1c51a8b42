"""Run one corpus operator over its whole table."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chartverse.llm import queries
from chartverse.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m chartverse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data", help="folder of input tables, each named <table>.parquet"
            )
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
