"""Route log lines to a clean table or a quarantine table so that bad feeds can be traced."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, when

from fragboard.game import LOG_COLUMNS
from fragboard.operators.boards import both_boards
from fragboard.operators.validation import validate_lines
from fragboard.operators.weeks import filter_by_days
from fragboard.plans.daily import store_boards
from fragboard.sources.day_table import DayTable
from fragboard.sources.files import Location
from fragboard.sources.logs import LINE_SCHEMA, LOG_SCHEMA
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import SnapshotStore
from fragboard.workspace import materialize_with_days, scratch_scope

CLEAN = "clean"
QUARANTINE = "quarantine"

_CLEAN_SCHEMA = f"log_date date, line_no bigint, {LOG_SCHEMA}, recovered boolean"
_QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string"
_PENDING_DAYS_MARKER = "pending_days"


class SortedLines:
    """Store valid lines as typed rows in ``clean`` and the rest, with a reason, in ``quarantine``.

    Both tables are partitioned by day. They are the two ``sink`` partitions of one directory, so a
    single pass over the lines writes both.
    """

    def __init__(self, spark: SparkSession, root: str, roster: Roster = DEFAULT_ROSTER):
        self._root, self._roster = root, roster
        self.clean = DayTable(spark, f"{root}/sink={CLEAN}", _CLEAN_SCHEMA)
        self.quarantine = DayTable(
            spark, f"{root}/sink={QUARANTINE}", _QUARANTINE_SCHEMA
        )
        self._aside = Location(spark, root) / "_replay"

    def replace_days(self, lines: DataFrame) -> None:
        """Overwrite each day in ``lines`` in both tables, even if one gets no rows for that day."""
        self._finish_replay()
        days_by_sink = self._write(lines)
        self.clean.replace_with_nothing(days_by_sink[QUARANTINE] - days_by_sink[CLEAN])
        self.quarantine.replace_with_nothing(
            days_by_sink[CLEAN] - days_by_sink[QUARANTINE]
        )

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch to tables partitioned by batch ID; a retry overwrites the same partitions."""
        self._write(lines.withColumn("batch_id", lit(batch_id)), "batch_id")

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``sink`` column naming each row's table."""
        clean_df = self.clean.read().withColumn("sink", lit(CLEAN))
        quarantined_df = self.quarantine.read().withColumn("sink", lit(QUARANTINE))
        return clean_df.unionByName(quarantined_df, allowMissingColumns=True)

    def daily_counts(self) -> DataFrame:
        """Return daily counts of lines recovered by `replay` and lines still in quarantine."""
        return (
            self.read()
            .groupBy("log_date")
            .agg(
                count("recovered").alias("nb_recovered"),
                count("reason").alias("nb_quarantined"),
            )
        )

    @scratch_scope()
    def replay(self, store: SnapshotStore) -> list[date]:
        """Move quarantined lines that are valid under the current roster to the clean table.

        Recompute both leaderboards in ``store`` for the affected days and return those days. Lines
        are removed from quarantine last and are keyed by day and line number, so an interrupted run
        can be retried without losing or duplicating them. The tables must have been populated by
        `replace_days`.
        """
        self._finish_replay()
        validated_df = validate_lines(self.quarantine.read(), self._roster)
        valid_df, days = materialize_with_days(
            validated_df.filter(col("reason").isNull())
        )
        if not days:
            return []
        recovered_df = self.clean.read(days).filter("recovered")
        new_df = valid_df.join(recovered_df, ["log_date", "line_no"], "left_anti")
        self.clean.append(
            new_df.withColumn("recovered", lit(True)).select(recovered_df.columns)
        )
        store_boards(store, both_boards(self.clean.read(days), by=["log_date"]))

        invalid_df = (
            filter_by_days(validated_df, days)
            .filter(col("reason").isNotNull())
            .drop(*LOG_COLUMNS)
        )
        invalid_df.write.mode("overwrite").parquet((self._aside / "lines").path)
        self._aside.write_days(_PENDING_DAYS_MARKER, days)
        self._finish_replay()
        return days

    def _finish_replay(self) -> None:
        """Commit the quarantine lines staged by a replay; staged lines survive an interruption."""
        marker = self._aside / _PENDING_DAYS_MARKER
        if marker.exists() and (pending_days := marker.read_days()):
            reader = self._aside.spark.read.schema(_QUARANTINE_SCHEMA)
            written_days = self.quarantine.replace_and_list(
                reader.parquet((self._aside / "lines").path)
            )
            self.quarantine.replace_with_nothing(set(pending_days) - set(written_days))
            self._aside.write_days(_PENDING_DAYS_MARKER, [])

    def _write(self, lines: DataFrame, *partition_cols: str) -> dict[str, set[date]]:
        """Overwrite only the partitions that receive rows, and return the days written per sink."""
        is_clean = col("reason").isNull()
        routed_df = validate_lines(lines, self._roster).withColumns(
            {
                "sink": when(is_clean, CLEAN).otherwise(QUARANTINE),
                "line": when(~is_clean, col("line")),
                **{name: when(is_clean, col(name)) for name in LOG_COLUMNS},
            }
        )
        metrics = [
            collect_set(when(col("sink") == sink, col("log_date"))).alias(sink)
            for sink in (CLEAN, QUARANTINE)
        ]
        observation = Observation()
        writer = routed_df.observe(observation, *metrics).write.partitionBy(
            "sink", "log_date", *partition_cols
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._root
        )
        return {sink: set(days) for sink, days in observation.get.items()}
