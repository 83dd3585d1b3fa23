"""Run one corpus operator on a folder of tables, and store or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from shelfwatch.llm import queries
from shelfwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="shelfwatch.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", help="a new folder for the result as Parquet")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)

    result = queries_by_name[args.name](build_session(args.name, args.local), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
