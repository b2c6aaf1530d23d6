"""Validation rules for log rows. Invalid rows are dropped or quarantined, never repaired."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from fragboard.functions.ids import is_uuid_v4
from fragboard.game import KILL_COUNTS, LOG_COLUMNS
from fragboard.sources.logs import parse_lines
from fragboard.sources.roster import DEFAULT_ROSTER, Roster

# The game writes both numeric fields as unsigned bytes.
_MAX_CELL_VALUE = 255


def is_complete() -> Column:
    """Check that none of the four log columns is null."""
    return reduce(operator.and_, [col(name).isNotNull() for name in LOG_COLUMNS])


def has_valid_ids() -> Column:
    """Check that both ids fully match the lowercase UUID v4 format."""
    return is_uuid_v4(col("player_id")) & is_uuid_v4(col("match_id"))


def has_known_operator(roster: Roster) -> Column:
    """Check that the operator is on the roster."""
    return roster.contains(col("operator_id"))


def has_valid_kill_count(kills: range = KILL_COUNTS) -> Column:
    """Check that the kill count is within the range allowed for a single row."""
    return col("nb_kills").between(kills[0], kills[-1])


def is_valid(roster: Roster = DEFAULT_ROSTER, kills: range = KILL_COUNTS) -> Column:
    """Check all four rules. The result is never null, and the expensive id check runs last."""
    cheap_checks = (
        is_complete() & has_valid_kill_count(kills) & has_known_operator(roster)
    )
    return cheap_checks & has_valid_ids()


def valid_rows(
    log: DataFrame, roster: Roster = DEFAULT_ROSTER, kills: range = KILL_COUNTS
) -> DataFrame:
    """Filter a log to its valid rows, without deduplicating."""
    return log.filter(is_valid(roster, kills))


def null_if_out_of_range(col_name: str) -> Column:
    """Return a numeric column with values outside the unsigned byte range replaced by null."""
    return when(col(col_name).between(0, _MAX_CELL_VALUE), col(col_name))


def validate_lines(lines: DataFrame, roster: Roster = DEFAULT_ROSTER) -> DataFrame:
    """Parse lines and add ``reason``: the first failed rule, or null if the row is valid."""
    fields = [col("player_id"), col("match_id")]
    fields += [null_if_out_of_range("operator_id"), null_if_out_of_range("nb_kills")]
    reason = (
        when(is_valid(roster), None)
        .when(
            reduce(operator.or_, [field.isNull() for field in fields]), "missing_value"
        )
        .when(~is_uuid_v4(col("player_id")), "bad_player_id")
        .when(~is_uuid_v4(col("match_id")), "bad_match_id")
        .when(~has_known_operator(roster), "unknown_operator")
        .otherwise("kills_out_of_range")
    )
    return parse_lines(lines).withColumn("reason", reason)
