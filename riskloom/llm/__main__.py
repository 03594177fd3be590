"""Run a corpus query over a directory of tables, and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.llm import queries
from riskloom.runtime import build_session

_QUERIES = (
    queries.nearest_vectors,
    queries.line_dedup,
    queries.html_extraction,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.piece_round_trip,
    queries.language_model_scores,
    queries.quality_scores,
    queries.exact_dedup,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line and run the selected query, creating a Spark session if none is given."""
    parser = ArgumentParser(prog="python -m riskloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--tables", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)
    args.query(
        spark or build_session(f"riskloom {args.name}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
