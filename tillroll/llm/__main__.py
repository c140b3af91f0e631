"""Command-line entry point: ``python -m tillroll.llm QUERY --data FOLDER``."""

import argparse
from collections.abc import Sequence

from tillroll.llm.queries import QUERIES
from tillroll.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillroll.llm", description="Prepare documents for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder that holds each table as NAME.parquet"
        )
        subparser.add_argument(
            "--out",
            help="new folder for the result as Parquet (default: show its first rows)",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result_df = args.query(build_session(f"tillroll {args.query.__name__}"), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()
