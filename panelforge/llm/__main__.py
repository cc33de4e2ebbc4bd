"""Write a corpus query's result: ``python -m panelforge.llm <query> --data DATA --out OUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from panelforge.llm import queries
from panelforge.session import get_session
from panelforge.sources.tables import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and write the query's result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    module_functions = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    public_queries = {
        name: query
        for name, query in module_functions.items()
        if not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="panelforge.llm")
    parser.add_argument("query", choices=public_queries)
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    write_parquet(public_queries[args.query](get_session(), args.data), args.out).show()


if __name__ == "__main__":
    main()
