"""Format ranked leaderboards as lines of the operator and match text reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    row_number,
    sort_array,
    struct,
)

from fragboard.functions.cells import format_decimal


def operator_report_lines(board: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format one line per operator, by ascending id: ``operator_id|match_id:mean,...``."""
    entry = concat_ws(":", "match_id", format_decimal(col("nb_kills")))
    operator_entries = board.groupBy(*by, "operator_id").agg(
        sort_array(collect_list(struct("place", entry.alias("text")))).alias("entries")
    )
    return operator_entries.select(
        *by,
        row_number()
        .over(Window.partitionBy(*by).orderBy("operator_id"))
        .alias("line_no"),
        concat_ws("|", "operator_id", array_join("entries.text", ",")).alias("line"),
    )


def match_report_lines(board: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format one line per leaderboard entry, numbered by rank: ``match_id:kills``."""
    return board.select(
        *by,
        col("place").alias("line_no"),
        concat_ws(":", "match_id", "nb_kills").alias("line"),
    )
