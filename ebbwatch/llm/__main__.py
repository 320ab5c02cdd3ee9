"""Run one corpus query: `python -m ebbwatch.llm <name> <data_dir> <output>`."""

import argparse
import inspect
from collections.abc import Sequence

from ebbwatch.llm import queries
from ebbwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    catalog = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    summaries = (
        f"  {name}\n      {catalog[name].__doc__.splitlines()[0]}" for name in catalog
    )
    parser = argparse.ArgumentParser(
        prog="ebbwatch.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=catalog, metavar="name", help="a query from the list below"
    )
    parser.add_argument("data_dir", help="folder that holds the Parquet tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    catalog[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
