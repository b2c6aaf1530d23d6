"""Streaming ingestion of log lines and data quality monitoring of log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from fragboard.game import LOG_COLUMNS
from fragboard.operators.validation import is_valid
from fragboard.plans.quarantine import SortedLines
from fragboard.sources.day_table import DayTable
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.streaming.feeds import start

ALERT_PERCENT = 2

_STATUS_SCHEMA = "log_date date, nb_rows bigint, nb_invalid bigint, invalid_share double, alert boolean"


class LineIngest:
    """Appends each incoming line, exactly once, to the clean table or the quarantine table."""

    def __init__(self, spark: SparkSession, root: str, roster: Roster = DEFAULT_ROSTER):
        self._root = root
        self.tables = SortedLines(spark, f"{root}/lines", roster)

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over log lines; see `feeds.start` for ``every``."""
        return start(lines_df, self.tables.add_batch, self._root, every)

    def read(self) -> DataFrame:
        """Return all ingested lines with their ``sink`` and, for clean lines, the parsed values."""
        return self.tables.read().select("log_date", "line_no", "sink", *LOG_COLUMNS)


class QualityAlerts:
    """Maintains a status row per day, alerting while invalid rows exceed ``alert_percent``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        roster: Roster = DEFAULT_ROSTER,
        alert_percent: float = ALERT_PERCENT,
    ):
        self._root = root
        self._roster = roster
        self._alert_percent = alert_percent
        self._status = DayTable(spark, f"{root}/status", _STATUS_SCHEMA)

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over log rows; see `feeds.start` for ``every``."""
        counts_df = log_df.groupBy("log_date").agg(
            count("*").alias("nb_rows"),
            count_if(~is_valid(self._roster)).alias("nb_invalid"),
        )
        status_df = counts_df.withColumns(
            {
                "invalid_share": counts_df.nb_invalid / counts_df.nb_rows,
                "alert": 100 * counts_df.nb_invalid
                > self._alert_percent * counts_df.nb_rows,
            }
        )
        return start(
            status_df,
            lambda batch_df, _: self._status.replace(batch_df),
            self._root,
            every,
        )

    def read(self) -> DataFrame:
        """Return the data quality status of every day processed so far."""
        return self._status.read()
