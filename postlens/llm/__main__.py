"""Command-line entry point: ``python -m postlens.llm QUERY --data TABLES --output FOLDER``."""

import inspect
import warnings
from argparse import ArgumentParser
from collections.abc import Sequence

from postlens.llm import queries
from postlens.session import get_session
from postlens.sources.versions import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if inspect.getfullargspec(query).args == ["spark", "data_dir"]
    }
    parser = ArgumentParser(
        prog="postlens.llm",
        description="Run a training-data query and write it as Parquet.",
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    with warnings.catch_warnings(action="error", category=queries.DemoKeyWarning):
        output_table = publish_table(
            queries_by_name[args.query](get_session(), args.data), args.output
        )
    print(f"rows: {output_table.read().count()}\noutputs: {args.output}")


if __name__ == "__main__":
    main()
