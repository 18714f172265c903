"""Command-line interface for the corpus operators: runs a predefined report and writes it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fairweather.llm import queries
from fairweather.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="fairweather.llm", description="Reports of the corpus operators."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            report_parser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            report_parser.add_argument(
                "data", help="folder that holds documents.parquet"
            )
            report_parser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
            report_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)
