"""Queries that read, validate, archive, export and reshape logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fragboard.game import LOG_COLUMNS
from fragboard.operators import buckets, validation
from fragboard.operators.boards import union_all
from fragboard.plans.archive import LogArchive
from fragboard.plans.exports import export_anonymized
from fragboard.plans.quarantine import SortedLines
from fragboard.queries.dataset import Dataset
from fragboard.session import run_concurrently
from fragboard.sources import logs
from fragboard.workspace import create_scratch_folder, scratch_scope


def scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the daily log files, deriving the log date from each file path."""
    data = Dataset(spark, data_dir)
    log_df = logs.read_daily_logs(spark, data.as_files(data.log_lines))
    return validation.valid_rows(log_df, data.roster)


def scan_log_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line, even if malformed, into four fields; unparseable fields become null."""
    parsed_df = logs.parse_lines(Dataset(spark, data_dir).log_lines).drop("line")
    int_cols = ("operator_id", "nb_kills")
    return parsed_df.withColumns(
        {name: validation.null_if_out_of_range(name) for name in int_cols}
    )


def validate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match log rows that pass all four validation rules."""
    return Dataset(spark, data_dir).rows


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match log rows in which all four fields are non-null."""
    return Dataset(spark, data_dir).match_log.filter(validation.is_complete())


def filter_uuid_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match log rows whose player and match ids are lowercase UUID v4."""
    return Dataset(spark, data_dir).match_log.filter(validation.has_valid_ids())


def filter_known_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match log rows whose operator is on the roster."""
    data = Dataset(spark, data_dir)
    return data.match_log.filter(validation.has_known_operator(data.roster))


def filter_kill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match log rows whose kill count is within the valid range."""
    return Dataset(spark, data_dir).match_log.filter(validation.has_valid_kill_count())


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all lines and return the quarantined ones with their line number and reason."""
    data = Dataset(spark, data_dir)
    tables = SortedLines(spark, create_scratch_folder(spark, "lines"), data.roster)
    tables.replace_days(data.log_lines)
    return tables.quarantine.read()


def write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the match log, including corrupt values, through daily CSV files."""
    export_dir = create_scratch_folder(spark, "export")
    logs.write_log(Dataset(spark, data_dir).match_log, export_dir, by_day=True)
    return logs.read_exported_logs(spark, export_dir)


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid rows of the match log and the parsed log lines, keeping duplicates."""
    data = Dataset(spark, data_dir)
    parsed_df = logs.parse_lines(data.log_lines).select("log_date", *LOG_COLUMNS)
    return validation.valid_rows(union_all([data.match_log, parsed_df]), data.roster)


def load_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the match log, append the log files, and return the archive's daily summary."""
    data = Dataset(spark, data_dir)
    archive = LogArchive(spark, create_scratch_folder(spark, "archive"))
    _, log_dir = run_concurrently(
        spark,
        lambda: archive.load_table(data.match_log, "match_log", data.roster),
        lambda: data.as_files(data.log_lines),
    )
    archive.load_files(log_dir, data.roster)
    return archive.daily_summary()


def expire_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-week retention and return the retained rows plus expired days' leaderboards."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    week_archive = LogArchive(spark, create_scratch_folder(spark, "archive"))
    with scratch_scope():
        full_archive = LogArchive(spark, create_scratch_folder(spark, "archive"))
        full_archive.load_table(data.match_log, "match_log", data.roster)
        full_archive.expire_into(week_archive, store)
    snapshots_df = store.read().withColumnRenamed("board", "kind")
    retained_df = week_archive.read().withColumn("kind", lit("row"))
    return snapshots_df.unionByName(retained_df, allowMissingColumns=True).select(
        "kind", "log_date", "operator_id", "place", "match_id", "player_id", "nb_kills"
    )


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows with an added match id prefix column."""
    return buckets.with_match_prefix(Dataset(spark, data_dir).rows)


def match_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the valid rows into arrays of bounded size, grouped by day and match id prefix."""
    return buckets.nest_by_match_prefix(Dataset(spark, data_dir).rows)


def rekey_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid rows with anonymized match ids and read the export back."""
    export_dir = create_scratch_folder(spark, "anonymized")
    export_anonymized(Dataset(spark, data_dir).rows, export_dir)
    return logs.read_exported_logs(spark, export_dir)
