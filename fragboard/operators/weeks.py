"""Date filters and weekly windows for logs.

A rolling week is the latest seven days that have data, so gaps extend its calendar span. Date lists
are small, so they are kept on the driver and inlined in query plans as literals, which enables
partition and row group pruning.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    lit,
    split,
    unix_date,
)

from fragboard.game import WEEK_DAYS
from fragboard.session import run_concurrently


def get_logged_days(df: DataFrame, date_col: str = "log_date") -> list[date]:
    """Return the distinct dates in ``df``, in ascending order."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def latest_days(
    df: DataFrame, candidates: Sequence[date], num_days: int = WEEK_DAYS
) -> list[date]:
    """Return the latest ``num_days`` of the ascending ``candidates`` on which ``df`` has data.

    Only the most recent days are checked, and each check stops at the first row. This is much
    cheaper than `get_logged_days` when ``df`` is a large archive with an expensive filter.
    """
    found_days = []
    while candidates and len(found_days) < num_days:
        num_missing = num_days - len(found_days)
        candidates, batch = candidates[:-num_missing], candidates[-num_missing:]
        empty_flags = run_concurrently(
            df.sparkSession, *[filter_by_days(df, [day]).isEmpty for day in batch]
        )
        found_days += [
            day
            for day, is_empty in zip(batch, empty_flags, strict=True)
            if not is_empty
        ]
    return sorted(found_days)


def filter_by_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to rows whose ``log_date`` is in ``days``."""
    return df.filter(col("log_date").isin(list(days)))


def filter_calendar_week(
    df: DataFrame, end_date: date, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Filter to the ``window_days`` calendar days ending on ``end_date``, inclusive."""
    return df.filter(
        col("log_date").between(end_date - timedelta(window_days - 1), end_date)
    )


def trailing_week_window(
    *partition_cols: str, window_days: int = WEEK_DAYS
) -> WindowSpec:
    """Return a window over the ``window_days`` calendar days ending on each row's date."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("log_date"))
        .rangeBetween(1 - window_days, 0)
    )


def day_array(days: Sequence[date]) -> Column:
    """Return ``days`` as a constant ``array<date>`` column."""
    if not days:
        return array().cast("array<date>")
    return split(lit(",".join(map(str, days))), ",").cast("array<date>")


def explode_rolling_weeks(
    df: DataFrame, days: Sequence[date], window_days: int = WEEK_DAYS
) -> DataFrame:
    """Replicate each row for every ``as_of`` date whose rolling week contains the row's date.

    ``days`` lists all dates that count toward a week, in ascending order, and must include every
    date in ``df``.
    """
    all_days = day_array(days)
    position = array_position(all_days, col("log_date")).cast("int")
    return df.withColumn("as_of", explode(F.slice(all_days, position, window_days)))
