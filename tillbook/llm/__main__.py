"""Run a built-in corpus query: `python -m tillbook.llm NAME DATA_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from tillbook.catalog import discover_queries
from tillbook.llm import queries
from tillbook.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and show the result, or write it as Parquet to the `--save` path."""
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m tillbook.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name:22}{inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--save", help="a new folder for the result (default: show 20 rows)"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](
        session_builder().getOrCreate(), args.data_dir
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
