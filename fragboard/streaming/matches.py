"""Streaming aggregation of match summaries from rows that span micro-batches and days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fragboard.functions.packing import pack_ids, unpack_ids
from fragboard.operators.validation import valid_rows
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.streaming.feeds import start
from fragboard.streaming.folded_table import CompactingTable

_SUMMARY_SCHEMA = (
    "match_id binary, first_date date, last_date date, nb_rows bigint, nb_players bigint, "
    "total_kills bigint, best_total bigint, best_player_id binary"
)


class MatchSummaries:
    """Maintains one up-to-date summary row per match.

    The state store holds running totals per match and per (match, player), so the state of a
    never-ending match is distributed across the cluster and its history is never rescanned. Each
    micro-batch upserts only the matches it changed into a `CompactingTable`.
    """

    def __init__(self, spark: SparkSession, root: str, roster: Roster = DEFAULT_ROSTER):
        self._root, self._roster = root, roster
        self._table = CompactingTable(
            spark, f"{root}/summaries", _SUMMARY_SCHEMA, _fold
        )

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over log rows; see `feeds.start` for ``every``."""
        totals_df = _compute_running_totals(pack_ids(valid_rows(log_df, self._roster)))
        return start(totals_df, self._upsert, self._root, every, large_state=True)

    def read(self) -> DataFrame:
        """Return the summary of every match processed so far."""
        return unpack_ids(self._table.read(), ["match_id", "best_player_id"])

    def _upsert(self, changed_totals_df: DataFrame, batch_id: int) -> None:
        self._table.add(_summarize_changed_matches(changed_totals_df), batch_id)


def _compute_running_totals(df: DataFrame) -> DataFrame:
    """Aggregate running totals per match and per (match, player).

    A group is flagged ``is_new`` while all of its rows have the same batch timestamp.
    """
    match_player_key = ["match_id", "player_id"]
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupingSets(
        [match_player_key, ["match_id"]], *match_player_key
    ).agg(
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        count("*").alias("nb_rows"),
        F.sum("nb_kills").alias("total_kills"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )


def _summarize_changed_matches(changed_totals_df: DataFrame) -> DataFrame:
    """Build a partial summary for each changed match.

    ``nb_players`` counts only new players, and the best player is chosen among the changed ones.
    """
    is_player_row = col("player_id").isNotNull()
    partial_summaries_df = changed_totals_df.withColumns(
        {
            "nb_players": (is_player_row & col("is_new")).cast("bigint"),
            "best_total": when(is_player_row, col("total_kills")),
            "best_player_id": col("player_id"),
        }
    )
    return _fold(partial_summaries_df)


def _fold(parts: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per match.

    New-player counts are summed. Running totals never decrease, so their maximum is the latest.
    """
    best_player_sort_key = struct(-coalesce("best_total", lit(-1)), "best_player_id")
    return parts.groupBy("match_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("nb_rows").alias("nb_rows"),
        F.sum("nb_players").alias("nb_players"),
        F.max("total_kills").alias("total_kills"),
        F.max("best_total").alias("best_total"),
        min_by("best_player_id", best_player_sort_key).alias("best_player_id"),
    )
