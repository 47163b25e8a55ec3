"""Run a corpus query from the command line: ``python -m rollbook.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rollbook.llm import queries
from rollbook.session import build_session

QUERIES = {
    name: query_fn
    for name, query_fn in inspect.getmembers(queries, inspect.isfunction)
    if query_fn.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"  {name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m rollbook.llm",
        description="Apply a corpus operator to stored tables.",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="the new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
