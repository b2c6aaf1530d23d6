"""Data quality reports on corrupt, duplicate, late-arriving, redelivered and missing log data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from fragboard.functions.ids import is_uuid_v4
from fragboard.functions.packing import with_packed_ids
from fragboard.game import LOG_COLUMNS
from fragboard.operators.boards import union_all
from fragboard.operators.validation import (
    has_known_operator,
    has_valid_kill_count,
    has_valid_ids,
    is_complete,
    is_valid,
)
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.workspace import materialize


def daily_quality(log: DataFrame, roster: Roster = DEFAULT_ROSTER) -> DataFrame:
    """Count, per day, the rows failing each validation rule and the matches with invalid rows.

    A row counts towards every rule it fails. A null value fails only the completeness rule.
    """
    checks = log.select(
        "log_date",
        "match_id",
        is_complete().alias("complete"),
        has_valid_ids().alias("good_ids"),
        (col("operator_id").isNull() | has_known_operator(roster)).alias(
            "known_operator"
        ),
        has_valid_kill_count().alias("good_kills"),
    )
    valid = (
        checks.complete & checks.good_ids & checks.known_operator & checks.good_kills
    )
    affected_match_id = when(~valid & is_uuid_v4(checks.match_id), checks.match_id)
    return checks.groupBy("log_date").agg(
        count("*").alias("nb_rows"),
        count_if(valid).alias("nb_valid"),
        count_if(~checks.complete).alias("nb_null"),
        count_if(~checks.good_ids).alias("nb_bad_id"),
        count_if(~checks.known_operator).alias("nb_unknown_operator"),
        count_if(~checks.good_kills).alias("nb_bad_kills"),
        count_distinct(affected_match_id).alias("nb_damaged_matches"),
    )


def unknown_operators(log: DataFrame, roster: Roster = DEFAULT_ROSTER) -> DataFrame:
    """List operator ids missing from the roster and the rows and players adding each recovers."""
    unknown_rows = log.filter(
        col("operator_id").isNotNull() & ~has_known_operator(roster)
    )
    is_recoverable = has_valid_kill_count() & has_valid_ids()
    flagged = unknown_rows.withColumn(
        "saved_player", when(is_recoverable, col("player_id"))
    )
    return flagged.groupBy("operator_id").agg(
        count("*").alias("nb_rows"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        count("saved_player").alias("nb_recoverable"),
        count_distinct("saved_player").alias("nb_players"),
    )


@with_packed_ids()
def repeated_rows(rows: DataFrame) -> DataFrame:
    """Find matches with same-day duplicate rows, with top scores before and after deduplication."""
    match_keys = ["log_date", "match_id"]
    row_counts = rows.groupBy("log_date", *LOG_COLUMNS).agg(
        count("*").alias("nb_copies")
    )
    player_totals = row_counts.groupBy(*match_keys, "player_id").agg(
        F.sum("nb_copies").alias("nb_rows"),
        count("*").alias("nb_distinct"),
        F.sum(col("nb_copies") * col("nb_kills")).alias("total"),
        F.sum("nb_kills").alias("total_distinct"),
        F.min("nb_copies").alias("fewest_copies"),
    )
    match_totals = player_totals.groupBy(*match_keys).agg(
        F.sum("nb_rows").alias("nb_rows"),
        F.sum("nb_distinct").alias("nb_distinct"),
        F.max("total").alias("best_total"),
        F.max("total_distinct").alias("best_total_distinct"),
        (F.min("fewest_copies") > 1).alias("looks_doubled"),
    )
    return match_totals.filter(col("nb_rows") > col("nb_distinct"))


@with_packed_ids()
def late_rows(rows: DataFrame) -> DataFrame:
    """Count rows by arrival delay, measured in days since their match was first logged."""
    match_days = rows.groupBy("match_id", "log_date").agg(count("*").alias("nb_rows"))
    delays = (
        match_days.withColumn(
            "first_date", F.min("log_date").over(Window.partitionBy("match_id"))
        )
        .groupBy("first_date", datediff("log_date", "first_date").alias("days_late"))
        .agg(F.sum("nb_rows").alias("nb_rows"), count("*").alias("nb_matches"))
    )
    first_date_window = Window.partitionBy("first_date")
    cumulative_rows = F.sum("nb_rows").over(first_date_window.orderBy("days_late"))
    return delays.withColumn(
        "arrived_share", cumulative_rows / F.sum("nb_rows").over(first_date_window)
    )


def diff_deliveries(original: DataFrame, resent: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two deliveries of the same days."""
    combined = union_all(
        rows.withColumn("is_resent", lit(is_resent))
        for rows, is_resent in ((original, False), (resent, True))
    )
    counts = combined.groupBy("log_date", *LOG_COLUMNS).agg(
        count_if(~col("is_resent")).alias("nb_first"),
        count_if("is_resent").alias("nb_resent"),
    )
    change_type = (
        when(col("nb_first") == 0, "added")
        .when(col("nb_resent") == 0, "removed")
        .otherwise("recounted")
    )
    return counts.filter("nb_first != nb_resent").withColumn("difference", change_type)


def compute_snapshot_coverage(
    log: DataFrame,
    operator_snapshots: DataFrame,
    match_snapshots: DataFrame,
    roster: Roster = DEFAULT_ROSTER,
) -> DataFrame:
    """Report log and snapshot row counts and the processing status for every calendar day."""
    count_cols = ["nb_lines", "nb_valid", "nb_operator_entries", "nb_match_entries"]
    daily_counts = log.groupBy("log_date").agg(
        count("*").alias("nb_lines"), count_if(is_valid(roster)).alias("nb_valid")
    )
    for snapshots, name in zip(
        (operator_snapshots, match_snapshots), count_cols[2:], strict=True
    ):
        entry_counts = snapshots.groupBy("log_date").agg(count("*").alias(name))
        daily_counts = daily_counts.unionByName(entry_counts, allowMissingColumns=True)
    daily_counts = materialize(daily_counts)
    date_range = daily_counts.agg(
        sequence(F.min("log_date"), F.max("log_date")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("log_date"))
    coverage = (
        daily_counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("log_date")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])
    )
    has_operators = col("nb_operator_entries") > 0
    has_matches = col("nb_match_entries") > 0
    status = (
        when(has_operators & has_matches, "stored")
        .when(has_operators | has_matches, "half_stored")
        .when(col("nb_valid") > 0, "pending")
        .when(col("nb_lines") > 0, "rejected")
        .otherwise("no_log")
    )
    return coverage.withColumn("status", status)
