"""Player rankings, rolling form, career totals and retention.

Per-player windows run on daily aggregates, never on raw rows. This limits skew: even the most
active account adds at most one row per day to a task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lag,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from fragboard.functions.packing import with_packed_ids, pack_ids
from fragboard.operators.ranking import with_rank_counts
from fragboard.operators.skew import broadcast_if_small
from fragboard.operators.weeks import day_array, get_logged_days, trailing_week_window
from fragboard.workspace import materialize, materialized

CAREER_SCHEMA = (
    "player_id string, first_date date, last_date date, nb_days bigint, nb_rows bigint, "
    "total_kills bigint, best_total bigint, best_match_id string"
)

# Minimum sample size for a player's averages to be meaningful.
MIN_PLAYER_ROWS = 25
OUTLIER_Z_SCORE = 3.0

# A standard deviation below this is floating-point error among equal values.
_SPREAD_EPSILON = 1e-12


def aggregate_operator_picks(rows: DataFrame) -> DataFrame:
    """Aggregate row counts and total kills by player and operator."""
    return rows.groupBy("player_id", "operator_id").agg(
        count("*").alias("nb_rows"), F.sum("nb_kills").alias("total_kills")
    )


def aggregate_daily_activity(rows: DataFrame) -> DataFrame:
    """Aggregate row counts and total kills by player and day."""
    return rows.groupBy("player_id", "log_date").agg(
        count("*").alias("nb_rows"), F.sum("nb_kills").alias("day_kills")
    )


@with_packed_ids()
def kill_ranking(rows: DataFrame) -> DataFrame:
    """Rank players by total kills, including the fraction of all players with fewer kills."""
    totals = rows.groupBy("player_id").agg(
        F.sum("nb_kills").alias("total_kills"),
        count_distinct("match_id").alias("nb_matches"),
    )
    ranked = with_rank_counts(
        materialize(totals), [], "total_kills", member="player_id"
    )
    nb_players = col("nb_higher") + col("nb_equal") + col("nb_lower")
    return ranked.select(
        *totals.columns,
        (col("nb_higher") + 1).alias("place"),
        (col("nb_lower") / nb_players).alias("beaten_share"),
    )


@with_packed_ids()
def rolling_form(rows: DataFrame) -> DataFrame:
    """Compute trailing weekly mean kills and the consecutive-day streak per player and day."""
    player_window = Window.partitionBy("player_id").orderBy("log_date")
    week_window = trailing_week_window("player_id")
    is_consecutive = datediff(
        "log_date", lag("log_date").over(player_window)
    ).eqNullSafe(1)
    daily_activity = aggregate_daily_activity(rows).withColumn(
        "streak_start", when(~is_consecutive, col("log_date"))
    )
    return daily_activity.select(
        "player_id",
        "log_date",
        "nb_rows",
        "day_kills",
        (
            F.sum("day_kills").over(week_window) / F.sum("nb_rows").over(week_window)
        ).alias("week_mean_kills"),
        (datediff("log_date", F.max("streak_start").over(player_window)) + 1).alias(
            "streak_days"
        ),
    )


@with_packed_ids("best_match_id")
def extend_careers(rows: DataFrame, careers: DataFrame) -> DataFrame:
    """Upsert player totals into ``careers``; ``rows`` must only hold days it does not cover yet."""
    match_totals = rows.groupBy("player_id", "log_date", "match_id").agg(
        count("*").alias("nb_rows"), F.sum("nb_kills").alias("best_total")
    )
    sort_key = struct(-col("best_total"), "best_match_id")
    best_match_aggs = [
        F.max("best_total").alias("best_total"),
        min_by("best_match_id", sort_key).alias("best_match_id"),
    ]
    daily_totals = (
        match_totals.withColumnRenamed("match_id", "best_match_id")
        .groupBy("player_id", col("log_date").alias("first_date"))
        .agg(
            F.sum("nb_rows").alias("nb_rows"),
            F.sum("best_total").alias("total_kills"),
            *best_match_aggs,
        )
        .withColumns({"last_date": col("first_date"), "nb_days": lit(1)})
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("nb_days", "nb_rows", "total_kills")
    ]
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    packed = pack_ids(careers, ["player_id", "best_match_id"])
    return (
        packed.unionByName(daily_totals)
        .groupBy("player_id")
        .agg(*date_aggs, *sum_aggs, *best_match_aggs)
    )


@with_packed_ids()
def retention(rows: DataFrame) -> DataFrame:
    """Compute retention for each first-seen cohort on every logged day from its cohort date on."""
    player_days = rows.select("player_id", "log_date").distinct()
    cohort_date = F.min("log_date").over(Window.partitionBy("player_id"))
    active_counts = materialize(
        player_days.withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", "log_date")
        .agg(count("*").alias("nb_active"))
    )
    cohort_days = (
        active_counts.filter(col("log_date") == col("cohort_date"))
        .select(
            "cohort_date",
            col("nb_active").alias("cohort_size"),
            explode(day_array(get_logged_days(active_counts))).alias("log_date"),
        )
        .filter(col("log_date") >= col("cohort_date"))
    )
    nb_active = zeroifnull("nb_active")
    return cohort_days.join(active_counts, ["cohort_date", "log_date"], "left").select(
        "cohort_date",
        datediff("log_date", "cohort_date").alias("days_later"),
        "cohort_size",
        nb_active.alias("nb_active"),
        (nb_active / col("cohort_size")).alias("retention"),
    )


@with_packed_ids()
@materialized
def outliers(
    rows: DataFrame, min_rows: int = MIN_PLAYER_ROWS, threshold: float = OUTLIER_Z_SCORE
) -> DataFrame:
    """Flag outliers by the z-score of each player's mean kills above their operators' baseline."""
    picks = materialize(aggregate_operator_picks(rows))
    nb_rows = F.sum("nb_rows")
    baselines = picks.groupBy("operator_id").agg(
        (F.sum("total_kills") / nb_rows).alias("norm")
    )
    players = materialize(
        picks.join(broadcast_if_small(baselines), "operator_id")
        .groupBy("player_id")
        .agg(
            nb_rows.alias("nb_rows"),
            (F.sum("total_kills") / nb_rows).alias("mean_kills"),
            (F.sum(col("nb_rows") * col("norm")) / nb_rows).alias("expected_kills"),
        )
        .filter(col("nb_rows") >= min_rows)
    )
    residual = col("mean_kills") - col("expected_kills")
    mean, stddev = players.agg(avg(residual), stddev_samp(residual)).first()
    has_variance = stddev is not None and stddev > _SPREAD_EPSILON
    z_score = (residual - mean) / stddev if has_variance else lit(None).cast("double")
    return players.withColumns(
        {"z_score": z_score, "flagged": coalesce(z_score > threshold, lit(False))}
    )
