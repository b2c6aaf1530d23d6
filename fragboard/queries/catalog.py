"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fragboard.queries import (
    boards,
    daily_runs,
    game_stats,
    logs,
    models,
    profiles,
    quality,
    stored_boards,
    streams,
    synthetic,
)

_QUERY_MODULES = (
    daily_runs,
    logs,
    boards,
    stored_boards,
    profiles,
    quality,
    game_stats,
    synthetic,
    streams,
    models,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
