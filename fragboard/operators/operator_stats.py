"""Operator usage and performance statistics, and their trends over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    posexplode,
    rank,
    row_number,
    sort_array,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.game import OPERATOR_BOARD_SIZE
from fragboard.operators.weeks import filter_by_days, trailing_week_window
from fragboard.workspace import materialize, materialized


def compute_daily_trend(rows: DataFrame) -> DataFrame:
    """Compute each operator's daily pick share, mean kills, rank and trailing weekly mean."""
    day_window = Window.partitionBy("log_date")
    week_window = trailing_week_window("operator_id")
    totals = rows.groupBy("log_date", "operator_id").agg(
        count("*").alias("nb_rows"), F.sum("nb_kills").alias("total_kills")
    )
    mean_kills = col("total_kills") / col("nb_rows")
    return totals.select(
        "log_date",
        "operator_id",
        "nb_rows",
        (col("nb_rows") / F.sum("nb_rows").over(day_window)).alias("pick_share"),
        mean_kills.alias("mean_kills"),
        rank().over(day_window.orderBy(mean_kills.desc())).alias("strength_place"),
        (
            F.sum("total_kills").over(week_window) / F.sum("nb_rows").over(week_window)
        ).alias("week_mean_kills"),
    )


def compute_weekly_drift(
    rows: DataFrame, old_days: Sequence[date], new_days: Sequence[date]
) -> DataFrame:
    """Compare each operator's usage and mean kills across two periods, with Welch's t-statistic."""
    is_new = col("log_date").isin(list(new_days))
    aggs = []
    for week, in_week in (("old", ~is_new), ("new", is_new)):
        kills = when(in_week, col("nb_kills"))
        aggs += [
            count(kills).alias(f"{week}_rows"),
            avg(kills).alias(f"{week}_mean"),
            try_divide(var_samp(kills), count(kills)).alias(f"{week}_noise"),
        ]
    weekly_stats = (
        filter_by_days(rows, [*old_days, *new_days]).groupBy("operator_id").agg(*aggs)
    )

    def share_of_total(count_col: str) -> Column:
        # The unpartitioned window holds only one row per operator.
        return try_divide(count_col, F.sum(count_col).over(Window.partitionBy()))

    mean_diff = col("new_mean") - col("old_mean")
    return weekly_stats.select(
        "operator_id",
        "old_rows",
        "new_rows",
        share_of_total("old_rows").alias("old_share"),
        share_of_total("new_rows").alias("new_share"),
        "old_mean",
        "new_mean",
        try_divide(mean_diff, sqrt(col("new_noise") + col("old_noise"))).alias(
            "t_score"
        ),
    )


@with_packed_ids()
@materialized
def pair_lift(rows: DataFrame) -> DataFrame:
    """Compute the co-occurrence lift of each operator pair used by one player within a match.

    Identical operator sets are pre-aggregated, so pairs are generated once per distinct set rather
    than once per player and match. Set size is bounded by the roster size.
    """
    appearances = rows.groupBy("match_id", "player_id").agg(
        sort_array(collect_set("operator_id")).alias("operators")
    )
    set_counts = materialize(
        appearances.groupBy("operators").agg(count("*").alias("nb_appearances"))
    )
    exploded = set_counts.select(
        "*", posexplode("operators").alias("position", "operator_a")
    )
    remaining_operators = F.slice("operators", col("position") + 2, F.size("operators"))
    pair_counts = (
        exploded.withColumn("operator_b", explode(remaining_operators))
        .groupBy("operator_a", "operator_b")
        .agg(F.sum("nb_appearances").alias("nb_both"))
    )
    operator_counts = exploded.groupBy("operator_a").agg(
        F.sum("nb_appearances").alias("nb_a")
    )
    total_appearances = set_counts.agg(F.sum("nb_appearances").cast("double")).scalar()
    lift = (
        col("nb_both") * total_appearances / (col("nb_a").cast("double") * col("nb_b"))
    )
    return (
        pair_counts.join(operator_counts, "operator_a")
        .join(operator_counts.toDF("operator_b", "nb_b"), "operator_b")
        .select(
            "operator_a", "operator_b", "nb_both", "nb_a", "nb_b", lift.alias("lift")
        )
    )


@with_packed_ids()
def top_players(rows: DataFrame, size: int = OPERATOR_BOARD_SIZE) -> DataFrame:
    """Return each operator's top ``size`` players by total kills, breaking ties by lowest id."""
    totals = rows.groupBy("operator_id", "player_id").agg(
        F.sum("nb_kills").alias("total_kills"),
        count("*").alias("nb_rows"),
        count_distinct("match_id").alias("nb_matches"),
    )
    rank_window = Window.partitionBy("operator_id").orderBy(
        desc("total_kills"), "player_id"
    )
    ranked = totals.select(
        "operator_id",
        row_number().over(rank_window).alias("place"),
        *totals.columns[1:],
    )
    return ranked.filter(col("place") <= size)
