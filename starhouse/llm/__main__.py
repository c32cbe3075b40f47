"""Run a corpus query over a folder of Parquet tables, and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from starhouse.registry import discover_queries
from starhouse.session import build_session
from starhouse.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the query."""
    queries = discover_queries(["llm"])
    parser = argparse.ArgumentParser(
        prog="python -m starhouse.llm", description=__doc__
    )
    parser.add_argument("name", choices=queries)
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    write_table(queries[args.name](build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
