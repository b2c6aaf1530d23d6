"""Daily leaderboards that attribute each match, including late-arriving rows, to its start date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    when,
)

from fragboard.functions.packing import pack_ids, unpack_ids
from fragboard.operators.boards import rank_boards
from fragboard.operators.by_match import apply_per_match
from fragboard.operators.scores import (
    KILL_AGGREGATE_SCHEMA,
    merge_kill_aggregates,
    aggregate_kills,
    compute_scores_from_aggregates,
)
from fragboard.operators.skew import SaltedLookup, broadcast_if_small
from fragboard.operators.weeks import get_logged_days, filter_by_days
from fragboard.plans.daily import store_boards
from fragboard.sources.day_table import DayTable
from fragboard.sources.snapshots import SnapshotStore
from fragboard.workspace import (
    materialize,
    materialize_measured,
    materialize_with_days,
    scratch_scope,
)

_KILL_AGGREGATE_SCHEMA = f"filed_under date, log_date date, {KILL_AGGREGATE_SCHEMA}"
_MATCH_OCCURRENCE_SCHEMA = "log_date date, match_id binary, filed_under date"


class RestatedBoards:
    """A snapshot store plus the state needed to restate it when a match continues in a later log.

    A late-arriving row can lower a mean and promote a match that had missed the cutoff, so the
    leaderboards alone are not enough. Each log's partial kill aggregates (``tallies``) are also
    stored, partitioned by match start date, so recomputing a day reads no other day's aggregates.
    A match occurrence index (``sightings``) records the partition used for each match in each log,
    which locates the aggregates of a match whose start date later changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = SnapshotStore(spark, root)
        partitioning = {"day_column": "filed_under", "part_column": "log_date"}
        self._tallies = DayTable(
            spark, f"{root}/tallies", _KILL_AGGREGATE_SCHEMA, **partitioning
        )
        self._sightings = DayTable(spark, f"{root}/sightings", _MATCH_OCCURRENCE_SCHEMA)

    @scratch_scope()
    def apply(self, rows: DataFrame) -> list[date]:
        """Apply the valid rows of one or more complete days, and return the restated days.

        The restated days are the input days plus the start dates of their matches. Days may arrive
        out of order, and a redelivered day overwrites its previous delivery. The occurrence index
        is written last, so retrying an interrupted run restates the same days.
        """
        aggregates, days = materialize_with_days(
            apply_per_match(pack_ids(rows), _aggregate_daily_kills)
        )
        if not days:
            return []
        incoming_occurrences = materialize(
            aggregates.groupBy("log_date", "match_id").agg(
                count("*").alias("nb_tallies")
            )
        )
        stored_occurrences = self._sightings.read()
        start_dates = SaltedLookup(
            _compute_match_start_dates(incoming_occurrences, stored_occurrences, days),
            ["match_id"],
            weight="nb_tallies",
        )
        joined_df = start_dates.attach(aggregates, spread="player_id")
        sorted_df = joined_df.sortWithinPartitions(
            "filed_under", "log_date", "match_id"
        )
        self._tallies.replace(sorted_df.select("filed_under", *aggregates.columns))

        old_and_new_starts = explode(array_compact(array("old_start", "filed_under")))
        start_days = get_logged_days(
            start_dates.table.select(old_and_new_starts.alias("log_date"))
        )
        restated_days = sorted({*days, *start_days})
        new_occurrences = incoming_occurrences.join(
            start_dates.table, "match_id"
        ).select(stored_occurrences.columns)
        occurrences = stored_occurrences.filter(~col("log_date").isin(days)).union(
            new_occurrences
        )
        written_days = store_boards(
            self.store, self._boards(occurrences, restated_days)
        )
        self.store.replace_with_nothing(set(restated_days) - set(written_days))
        self._sightings.replace(new_occurrences)
        return restated_days

    def _boards(self, occurrences: DataFrame, days: list[date]) -> DataFrame:
        """Compute leaderboards from the stored aggregates of matches that started on ``days``."""
        first_day = F.min("log_date").over(Window.partitionBy("match_id"))
        with_first_day = _filter_by_matches(
            occurrences, filter_by_days(occurrences, days)
        ).withColumn("first_day", first_day)
        affected_occurrences, partitions = materialize_measured(
            with_first_day.filter(col("first_day").isin(days)),
            collect_set(concat_ws(" ", "filed_under", "log_date")),
        )
        aggregates = self._tallies.read_parts(
            map(date.fromisoformat, partition.split()) for partition in partitions
        )
        matches = affected_occurrences.filter("log_date = first_day").select(
            "match_id", "log_date"
        )
        scores = apply_per_match(
            aggregates,
            lambda df: compute_scores_from_aggregates(merge_kill_aggregates(df)).join(
                matches, "match_id"
            ),
        )
        return unpack_ids(rank_boards(scores, by=["log_date"]))


def _aggregate_daily_kills(rows: DataFrame) -> DataFrame:
    """Aggregate kills per day, sorted by match so each ID is stored and shuffled about once."""
    return aggregate_kills(rows, ["log_date"]).sortWithinPartitions(
        "match_id", "log_date", "operator_id"
    )


def _compute_match_start_dates(
    incoming_occurrences: DataFrame, stored_occurrences: DataFrame, days: list[date]
) -> DataFrame:
    """Return the old and new start dates of each match that a delivery adds or removes."""
    affected_matches = incoming_occurrences.unionByName(
        filter_by_days(stored_occurrences, days), allowMissingColumns=True
    )
    occurrences = incoming_occurrences.unionByName(
        _filter_by_matches(stored_occurrences, affected_matches),
        allowMissingColumns=True,
    )
    log_date = col("log_date")
    is_new = col("nb_tallies").isNotNull()
    return occurrences.groupBy("match_id").agg(
        F.min(when(~is_new, log_date)).alias("old_start"),
        F.min(when(is_new | ~log_date.isin(days), log_date)).alias("filed_under"),
        F.sum("nb_tallies").alias("nb_tallies"),
    )


def _filter_by_matches(occurrences: DataFrame, matches: DataFrame) -> DataFrame:
    return occurrences.join(
        broadcast_if_small(matches.select("match_id")), "match_id", "left_semi"
    )
