"""Exact daily leaderboards, maintained incrementally at a cost proportional to the changes.

A mean score can decrease, so a match that dropped off a leaderboard can re-enter it. Each ranking
therefore keeps a candidate buffer of runners-up, bounded by a *floor*: the best entry ever evicted.
An entry outside the buffer can outrank the floor only if its score changes, and every changed entry
is ranked again. The entries above the floor are thus exactly the top of the ranking. A day is
recomputed from its full change log only when too few of them remain to fill the leaderboard.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from fragboard.functions.packing import unpack_ids
from fragboard.operators.boards import (
    DEFAULT_SIZES,
    board_size_limit,
    select_top_entries,
)
from fragboard.operators.weeks import get_logged_days
from fragboard.sources.day_table import DayTable
from fragboard.streaming.feeds import create_batch_table, with_batch_id

CANDIDATE_BUFFER_SIZE = 300

_RANKING_KEY = ["log_date", "operator_id"]
_CHANGE_SCHEMA = (
    "log_date date, operator_id bigint, match_id binary, nb_kills double, age bigint"
)
_CANDIDATE_BUFFER_SCHEMA = f"{_CHANGE_SCHEMA}, is_floor boolean, place int"


class IncrementalBoards:
    """A stream's change log and candidate buffers, partitioned by day and batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._changes = create_batch_table(spark, f"{root}/changes", _CHANGE_SCHEMA)
        self._reserves = create_batch_table(
            spark, f"{root}/reserves", _CANDIDATE_BUFFER_SCHEMA
        )

    def update(self, totals_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Apply a batch's changed running totals; return the affected days' leaderboards, if any.

        Each batch starts from the candidate buffers of earlier batches, so retries are idempotent.
        """
        changed_days = self._changes.replace_and_list(
            with_batch_id(_compute_versioned_scores(totals_df), batch_id)
        )
        if not changed_days:
            return None
        batch_partitions = [(day, batch_id) for day in changed_days]
        previous_df = self._reserves.read_parts(
            _get_latest_partitions_before(self._reserves, changed_days, batch_id)
        )
        changes_df = self._changes.read_parts(batch_partitions)
        self._keep_reserves(
            previous_df.unionByName(changes_df, allowMissingColumns=True), batch_id
        )

        is_on_board = col("place") <= board_size_limit(DEFAULT_SIZES)
        if days_to_recompute := get_logged_days(
            self._reserves.read_parts(batch_partitions).filter(
                is_on_board & _is_floor()
            )
        ):
            all_changes_df = self._changes.read(days_to_recompute).withColumn(
                "is_floor", lit(False)
            )
            self._keep_reserves(all_changes_df, batch_id)
        return unpack_ids(
            self._reserves.read_parts(batch_partitions).filter(is_on_board)
        )

    def _keep_reserves(self, entries_df: DataFrame, batch_id: int) -> None:
        latest_df = _get_latest_scores(entries_df, _is_floor().alias("is_floor"))
        ranked_df = select_top_entries(
            latest_df, _RANKING_KEY, CANDIDATE_BUFFER_SIZE + 1, ties=["is_floor"]
        )
        rank = col("place")
        is_floor_candidate = _is_floor() | (rank > CANDIDATE_BUFFER_SIZE)
        floor_rank = F.min(when(is_floor_candidate, rank)).over(
            Window.partitionBy(_RANKING_KEY)
        )
        retained_df = ranked_df.withColumn("floor", floor_rank).filter(
            rank <= coalesce("floor", rank)
        )
        buffer_df = retained_df.withColumn("is_floor", is_floor_candidate).drop("floor")
        self._reserves.replace(with_batch_id(buffer_df, batch_id))


def _is_floor() -> Column:
    return coalesce("is_floor", lit(False))


def _compute_versioned_scores(totals_df: DataFrame) -> DataFrame:
    """Compute scores with a monotonically increasing version column, ``age``.

    The version is the row count for a mean score, and the score itself for a best player total.
    """
    is_player_row = col("operator_id").isNull()
    total_kills = col("total_kills")
    score_columns = {
        "nb_kills": when(is_player_row, total_kills).otherwise(
            total_kills / col("nb_rows")
        ),
        "age": when(is_player_row, total_kills).otherwise(col("nb_rows")),
    }
    scores_df = totals_df.withColumns(score_columns).select(
        *_RANKING_KEY, "match_id", *score_columns
    )
    # Only per-player rows can share an entry key, so skip the shuffle when there are none.
    return (
        _get_latest_scores(scores_df) if "player_id" in totals_df.columns else scores_df
    )


def _get_latest_scores(scores_df: DataFrame, *extra_keys: Column) -> DataFrame:
    grouped = scores_df.groupBy(*_RANKING_KEY, "match_id", *extra_keys)
    return grouped.agg(
        max_by("nb_kills", "age").alias("nb_kills"), F.max("age").alias("age")
    )


def _get_latest_partitions_before(
    table: DayTable, days: list[date], batch_id: int
) -> list[tuple[date, int]]:
    earlier_batches_by_day = {
        day: [n for n in map(int, table.parts(day)) if n < batch_id] for day in days
    }
    return [
        (day, max(batch_ids))
        for day, batch_ids in earlier_batches_by_day.items()
        if batch_ids
    ]
