"""Daily active and new player counts over a stream of out-of-order log rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from fragboard.operators.validation import valid_rows
from fragboard.operators.weeks import get_logged_days
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.streaming.feeds import create_batch_table, with_batch_id, start


class ActivePlayers:
    """Maintains ``player_days``, a table with one row per player and active day.

    Each micro-batch is deduplicated first and then compared only with the date partitions it
    touches. A streaming ``dropDuplicates`` would suffer from skew, shuffling every row of the most
    active account to a single task.
    """

    def __init__(self, spark: SparkSession, root: str, roster: Roster = DEFAULT_ROSTER):
        self._root, self._roster = root, roster
        self.player_days = create_batch_table(
            spark, f"{root}/player_days", "log_date date, player_id string"
        )

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over log rows; see `feeds.start` for ``every``."""
        return start(log_df, self._add_unseen, self._root, every)

    def read(self) -> DataFrame:
        """Return exact daily counts of active players and of players first seen on that day."""
        first_seen_date = F.min("log_date").over(Window.partitionBy("player_id"))
        player_days_df = self.player_days.read().withColumn(
            "is_new", col("log_date") == first_seen_date
        )
        return player_days_df.groupBy("log_date").agg(
            count("*").alias("nb_players"), count_if("is_new").alias("nb_new_players")
        )

    def _add_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_key = ["log_date", "player_id"]
        active_df = valid_rows(batch_df, self._roster).select(dedup_key).distinct()
        existing_df = self.player_days.read(get_logged_days(batch_df)).filter(
            col("batch_id") < batch_id
        )
        self.player_days.replace(
            with_batch_id(active_df.subtract(existing_df.select(dedup_key)), batch_id)
        )
