"""Command-line interface for the corpus operators: ``python -m tallyweek.llm QUERY DATA_DIR OUTPUT``.

Writes the query result to a new Parquet table, removes intermediate files and prints a one-line JSON summary.
"""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyweek.llm import queries
from tallyweek.storage.filesystem import Location
from tallyweek.storage.workspace import scratch

type Query = Callable[[SparkSession, str], DataFrame]

_QUERIES = (
    queries.benchmark_leaks,
    queries.repeated_substrings,
    queries.archived_pages,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.document_languages,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.piece_tokens,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "tallyweek.llm", description="Prepare text corpora for training on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        _add_path_arguments(
            subparsers.add_parser(
                query.__name__, help=query.__doc__, description=query.__doc__
            ),
            query,
        )
    return _write_result(**vars(parser.parse_args(argv)))


def run_query_cli(query: Query, argv: Sequence[str] | None = None) -> int:
    """Parse ``DATA_DIR OUTPUT`` arguments and run a single query, for use in standalone scripts."""
    parser = argparse.ArgumentParser(description=query.__doc__)
    _add_path_arguments(parser, query)
    return _write_result(**vars(parser.parse_args(argv)))


def _add_path_arguments(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument("data_dir", help="the folder with the Parquet tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.set_defaults(query=query)


def _write_result(query: Query, data_dir: str, output: str) -> int:
    """Run the query and write its result. Fail fast if the output exists, since most operators execute eagerly."""
    spark = SparkSession.builder.appName(f"tallyweek {query.__name__}").getOrCreate()
    if Location(spark, output).exists():
        raise FileExistsError(f"{output} already exists")
    with scratch(spark):
        query(spark, data_dir).write.parquet(output)
    print(json.dumps({"output": output, "rows": spark.read.parquet(output).count()}))
    return 0
