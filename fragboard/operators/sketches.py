"""Bounded-size sketches and histograms for logs that are too large to count exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
)

from fragboard.functions.ids import match_prefix
from fragboard.functions.packing import with_packed_ids
from fragboard.game import WEEK_DAYS
from fragboard.operators.scores import aggregate_kills
from fragboard.operators.weeks import explode_rolling_weeks

PLAYER_SKETCH_SCHEMA = (
    "log_date date, operator_id bigint, nb_rows bigint, players binary"
)
PERCENTILES = (25, 50, 75, 90, 99)
HEAVY_KEY_MIN_SHARE = 0.01

# HyperLogLog with 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks m values has a count error of at most about 1/m of all rows.
_TRACKED_PER_HEAVY_KEY = 20
_MERGE_GROUPS = 256


def estimate_distinct_ids(rows: DataFrame) -> DataFrame:
    """Estimate distinct matches and players for every combination of the day and operator cube.

    Sketches are built once at the finest grain and unioned for the coarser levels.
    """
    sketches = rows.groupBy("log_date", "operator_id").agg(
        count("*").alias("nb_rows"),
        hll_sketch_agg("match_id", _REGISTER_BITS).alias("matches"),
        hll_sketch_agg("player_id", _REGISTER_BITS).alias("players"),
    )
    return sketches.cube("log_date", "operator_id").agg(
        F.sum("nb_rows").alias("nb_rows"),
        hll_sketch_estimate(hll_union_agg("matches")).alias("approx_matches"),
        hll_sketch_estimate(hll_union_agg("players")).alias("approx_players"),
    )


def build_daily_player_sketches(rows: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of player ids for each day and operator."""
    return rows.groupBy("log_date", "operator_id").agg(
        count("*").alias("nb_rows"),
        hll_sketch_agg("player_id", _REGISTER_BITS).alias("players"),
    )


def estimate_rolling_players(
    sketches: DataFrame, days: Sequence[date], window_days: int = WEEK_DAYS
) -> DataFrame:
    """Estimate distinct players per rolling week, by operator and overall, from daily sketches."""
    weeks = explode_rolling_weeks(sketches, days, window_days)
    return weeks.groupingSets(
        [["as_of", "operator_id"], ["as_of"]], "as_of", "operator_id"
    ).agg(
        F.sum("nb_rows").alias("nb_rows"),
        hll_sketch_estimate(hll_union_agg("players")).alias("approx_players"),
    )


@with_packed_ids()
def score_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute daily percentiles of match sizes, player totals, match scores and operator means.

    Scores have low cardinality, so a full histogram stays small and gives exact results.
    """
    is_player = col("player_id").isNotNull()
    total = col("total_kills")
    scores = aggregate_kills(rows, ["log_date"]).withColumns(
        {
            "measure": when(is_player, "player_total").otherwise("operator_mean"),
            "value": when(is_player, total).otherwise(total / col("nb_rows")),
        }
    )
    # Count score frequencies and roll player rows up to match-level measures in a single pass.
    score_keys = ["log_date", "measure", "value"]
    match_keys = ["log_date", "match_id"]
    aggregates = scores.groupingSets(
        [score_keys, match_keys], *score_keys, "match_id"
    ).agg(
        count("*").alias("nb_scores"),
        F.sum(when(is_player, col("nb_rows"))).alias("size"),
        F.max(when(is_player, total)).alias("best"),
    )
    is_match = col("match_id").isNotNull()
    match_values = create_map(lit("match_size"), "size", lit("match_best"), "best")
    values = when(is_match, match_values).otherwise(create_map("measure", "value"))
    histogram = (
        aggregates.select(
            *match_keys, "nb_scores", explode(values).alias("measure", "value")
        )
        .groupBy(*score_keys)
        .agg(F.sum(when(is_match, 1).otherwise(col("nb_scores"))).alias("count"))
    )
    return _compute_percentiles(histogram, ["log_date", "measure"], percentiles)


def _compute_percentiles(
    histogram: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    window = Window.partitionBy(*by)
    return (
        histogram.withColumn("nb_values", F.sum("count").over(window))
        .withColumn("nb_at_most", F.sum("count").over(window.orderBy("value")))
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(col("nb_at_most") * 100 >= col("nb_values") * col("pct"))
        .groupBy(*by, "pct", "nb_values")
        .agg(F.min("value").alias("value"))
    )


def find_heavy_keys(
    rows: DataFrame, min_share: float = HEAVY_KEY_MIN_SHARE
) -> DataFrame:
    """Find the players, matches and match prefixes that account for at least ``min_share`` of rows.

    There are no false negatives, and no key below half that share is reported. Only sketches are
    shuffled, and they are merged in two stages so that no task receives one from every partition.
    """
    max_heavy_keys = int(2 / min_share)
    max_tracked = _TRACKED_PER_HEAVY_KEY * max_heavy_keys
    key_cols = ["player_id", "match_id", "match_prefix"]
    partial_sketches = (
        rows.withColumn("match_prefix", match_prefix(col("match_id")))
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            count("*").alias("nb_rows"),
            *[
                expr(f"approx_top_k_accumulate({key}, {max_tracked})").alias(key)
                for key in key_cols
            ],
        )
    )
    sketches = partial_sketches.unpivot("nb_rows", key_cols, "kind", "sketch")
    merged = sketches.groupBy("kind").agg(
        F.sum("nb_rows").alias("nb_rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_keys = merged.select(
        "*", inline(expr(f"approx_top_k_estimate(sketch, {max_heavy_keys})"))
    )
    return top_keys.filter(col("count") >= 0.75 * min_share * col("nb_rows")).select(
        "kind", col("item").alias("key_value"), col("count").alias("approx_rows")
    )
