"""CLI entry point: ``python -m zonecast.llm QUERY --data-dir tables/ --save result/``."""

import argparse
from collections.abc import Sequence

from zonecast.llm import queries
from zonecast.session import session_builder

QUERIES = (
    queries.document_token_counts,
    queries.exact_copies,
    queries.documents_without_repeated_lines,
    queries.near_copies,
    queries.encoded_documents,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.document_languages,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query and show or save the result."""
    parser = argparse.ArgumentParser(
        prog="zonecast.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--data-dir", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write to a new Parquet folder"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = session_builder(f"zonecast {args.query.__name__}").getOrCreate()
    result = args.query(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
