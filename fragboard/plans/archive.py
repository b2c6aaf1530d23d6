"""Archive of valid log rows, with exactly-once file ingestion."""

import json
from collections import defaultdict
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
    xxhash64,
)

from fragboard.functions.packing import pack_ids, unpack_ids
from fragboard.game import LOG_COLUMNS, WEEK_DAYS
from fragboard.operators.boards import both_boards, union_all
from fragboard.operators.by_match import cluster_by_match
from fragboard.operators.validation import valid_rows
from fragboard.plans.daily import store_boards
from fragboard.sources.day_table import DayTable
from fragboard.sources.files import Location
from fragboard.sources.logs import (
    DATED_LOG_SCHEMA,
    LogFile,
    find_log_files,
    read_log_files,
)
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import SnapshotStore

_ARCHIVE_SCHEMA = f"{DATED_LOG_SCHEMA}, source string"


class LogArchive:
    """A Parquet table of valid rows, partitioned by day, with a manifest of loaded files.

    Each source file has its own partition within its day. A load writes those partitions before
    updating the manifest, so a retry after a failure in between overwrites them instead of
    duplicating rows. Files are identified by their path relative to the input folder.

    Rows are clustered by match, so ids compress well regardless of daily volume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._record = Location(spark, root) / "loaded_files"
        self._table = DayTable(
            spark,
            f"{root}/rows",
            _ARCHIVE_SCHEMA,
            options={"compression": "zstd"},
            part_column="source",
        )

    def read(self) -> DataFrame:
        """Read all archived rows."""
        return self._table.read().drop("source")

    def loaded_files(self, day: date) -> set[str]:
        """Return the names of the files that were fully loaded for ``day``."""
        manifest = self._record / f"{day}.json"
        return set(json.loads(manifest.read_note())) if manifest.exists() else set()

    def load_table(
        self, log_df: DataFrame, source_name: str, roster: Roster = DEFAULT_ROSTER
    ) -> None:
        """Load the valid rows of an already parsed log, idempotently per ``source_name``."""
        valid_df = valid_rows(log_df, roster).select("log_date", *LOG_COLUMNS)
        self._store(valid_df.withColumn("source", lit(f"table-{source_name}")))

    def load_files(
        self, log_folder: str, roster: Roster = DEFAULT_ROSTER
    ) -> list[LogFile]:
        """Load the valid rows of the new files in ``log_folder``, and return those files."""
        all_files = find_log_files(self._spark, log_folder)
        loaded_by_day = {
            day: self.loaded_files(day) for day in {file.day for file in all_files}
        }
        new_files = [
            file for file in all_files if file.name not in loaded_by_day[file.day]
        ]
        if new_files:
            self._store(valid_rows(self._read_with_source(new_files), roster))
        for day, day_files in groupby(new_files, key=lambda file: file.day):
            file_names = sorted(
                loaded_by_day[day].union(file.name for file in day_files)
            )
            self._record.write_note(f"{day}.json", json.dumps(file_names))
        return new_files

    def expire_into(
        self, target: "LogArchive", store: SnapshotStore, keep_days: int = WEEK_DAYS
    ) -> list[date]:
        """Expire all but the latest ``keep_days`` days, and return the expired days.

        Both leaderboards of each expired day are saved to ``store``. Retained days are compacted
        into ``target``, and the manifest is copied there. This archive is not modified, so a failed
        run can be retried; after a successful run, the caller can delete it.
        """
        if keep_days < 1:
            raise ValueError(f"An archive keeps at least one day, not {keep_days}")
        if target._record.uri == self._record.uri:
            raise ValueError("An archive cannot be its own successor")
        days = self._table.days()
        expired_days = days[:-keep_days]
        retained_days = days[-keep_days:]
        store_boards(
            store, both_boards(self._table.read(expired_days), by=["log_date"])
        )
        retained_df = self._table.read(retained_days).withColumn(
            "source", lit("table-carried-over")
        )
        compacted_df = pack_ids(retained_df).hint("rebalance", "log_date")
        target._table.replace(
            unpack_ids(compacted_df.sortWithinPartitions("log_date", "source"))
        )
        for manifest in self._record.children():
            target._record.write_note(manifest.name, manifest.read_note())
        return expired_days

    def daily_summary(self) -> DataFrame:
        """Return daily counts of rows, rows appended from files, kills, matches and players."""
        df = self._table.read().withColumn(
            "appended", ~col("source").startswith("table-")
        )
        totals_by_id = (
            pack_ids(df)
            .groupingSets(
                [["log_date", "match_id"], ["log_date", "player_id"]],
                *["log_date", "match_id", "player_id"],
            )
            .agg(
                count("*").alias("nb_rows"),
                count_if("appended").alias("nb_appended"),
                F.sum("nb_kills").alias("total_kills"),
            )
        )
        sum_exprs = [
            F.sum(when(col("match_id").isNotNull(), col(name))).alias(name)
            for name in ("nb_rows", "nb_appended", "total_kills")
        ]
        return totals_by_id.groupBy("log_date").agg(
            *sum_exprs,
            count("match_id").alias("nb_matches"),
            count("player_id").alias("nb_players"),
        )

    def _store(self, df: DataFrame) -> None:
        self._table.replace(cluster_by_match(df, ["log_date", "source"]))

    def _read_with_source(self, files: list[LogFile]) -> DataFrame:
        """Read files and add ``source``, a hash of each path relative to the input folder."""
        files_by_depth = defaultdict(list)
        for file in files:
            files_by_depth[len(file.name.split("/"))].append(file)
        return union_all(
            read_log_files(self._spark, group)
            .withColumn("source", xxhash64(substring_index("log_file", "/", -depth)))
            .drop("log_file")
            for depth, group in files_by_depth.items()
        )
