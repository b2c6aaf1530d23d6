"""Run a corpus query on a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from fragboard.llm import queries
from fragboard.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    registry = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="fragboard.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=registry, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="the folder of the tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--memory", default="4g", help="Spark's heap, unless spark-submit set it"
    )
    options = parser.parse_args(argv)
    spark = get_session(settings={"spark.driver.memory": options.memory})
    registry[options.name](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
