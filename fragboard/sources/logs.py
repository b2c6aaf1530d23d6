"""Log files: headerless CSV with the fields player_id, match_id, operator_id and nb_kills.

Rows have no timestamp. The log date comes from the path: either a partition folder such as
``log_date=2024-10-27`` or a file name such as ``matches20241027.log``. Files may be uncompressed
or gzipped.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    encode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from fragboard.functions.cells import split_leading_fields, unquote_field, parse_integer
from fragboard.functions.once import with_columns_no_pushdown
from fragboard.game import LOG_COLUMNS
from fragboard.operators.by_match import cluster_by_match
from fragboard.sources.files import Location
from fragboard.sources.local import create_local_table

LOG_SCHEMA = "player_id string, match_id string, operator_id bigint, nb_kills smallint"
DATED_LOG_SCHEMA = f"log_date date, {LOG_SCHEMA}"
LINE_SCHEMA = "log_date date, line_no bigint, line string"

# CSV options that let any string round-trip unchanged.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "multiLine": True,
}

_BYTE_ORDER_MARK = "\ufeff"

# Gzipped files and multiline CSV files are not splittable, so cap the number of records per file
# instead.
_MAX_ROWS_PER_FILE = 2_000_000
_MAX_LINES_PER_FILE = 250_000

# Randomly ordered ids do not repeat within gzip's sliding window, so Huffman-only compression is
# faster and produces smaller files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_GZIP_UNSORTED_OPTIONS = {**_GZIP_OPTIONS, "zlib.compress.strategy": "HUFFMAN_ONLY"}

_DAY_PARTITION_PREFIX = "log_date="
_FILE_DATE_PATTERN = re.compile(r"(?<!\d)(\d{4})-?(\d{2})-?(\d{2})(?!\d)")


class LogFile(NamedTuple):
    """One file of a daily log; ``name`` is its path relative to ``folder``."""

    day: date
    folder: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"


def parse_file_date(name: str) -> date | None:
    """Return the first valid YYYYMMDD or YYYY-MM-DD date in a file name, or None."""
    for date_parts in _FILE_DATE_PATTERN.findall(name):
        try:
            return date(*map(int, date_parts))
        except ValueError:
            continue
    return None


def find_log_files(spark: SparkSession, folder: str) -> list[LogFile]:
    """List the daily log files in ``folder``, oldest first, skipping entries without a date."""
    root = Location(spark, folder)
    if not root.is_folder():
        raise FileNotFoundError(f"There is no log folder {folder}")
    files = []
    for entry in root.children():
        day = parse_file_date(entry.name)
        if day and entry.is_folder():
            files += [
                LogFile(day, root.path, f"{entry.name}/{p.name}")
                for p in entry.children()
            ]
        elif day:
            files.append(LogFile(day, root.path, entry.name))
    return sorted(files)


def read_log(
    spark: SparkSession,
    path: str,
    skip_byte_order_mark: bool = False,
    share: float | None = None,
) -> DataFrame:
    """Read a file, or a folder recursively, into unvalidated rows of `LOG_SCHEMA`.

    Each line produces one row, as in `parse_lines`. Unless ``skip_byte_order_mark`` is set, a
    leading byte order mark stays in a file's first line and invalidates it like any other line.
    ``share`` is the approximate fraction of lines to sample; the rest are not parsed.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(str(path))
    if not skip_byte_order_mark:
        lines = _restore_byte_order_marks(lines, spark.read.text)
    if share is not None:
        lines = lines.sample(share, seed=0)
    return parse_lines(lines.toDF("line")).drop("line")


def read_log_files(
    spark: SparkSession, files: Sequence[LogFile], skip_byte_order_mark: bool = False
) -> DataFrame:
    """Read ``files`` like `read_log`, adding the ``log_date`` and ``log_file`` columns."""

    def scan(day_or_base_path: date | str, paths: list[str]) -> DataFrame:
        if isinstance(day_or_base_path, date):
            lines = spark.read.text(paths).withColumn("log_date", lit(day_or_base_path))
        else:
            reader = spark.read.schema("value string, log_date date")
            lines = reader.option("basePath", day_or_base_path).text(paths)
        return lines.select(
            "log_date", "value", col("_metadata.file_path").alias("log_file")
        )

    path_groups = defaultdict(list)
    for file in files:
        is_partitioned = file.name.startswith(f"{_DAY_PARTITION_PREFIX}{file.day}/")
        path_groups[file.folder if is_partitioned else file.day].append(file.path)
    if not path_groups:
        return create_local_table(spark, f"{DATED_LOG_SCHEMA}, log_file string")
    dfs = [scan(*group) for group in path_groups.items()]
    if not skip_byte_order_mark:
        dfs = map(
            _restore_byte_order_marks,
            dfs,
            (partial(scan, group) for group in path_groups),
        )
    lines = reduce(DataFrame.union, dfs).withColumnRenamed("value", "line")
    return parse_lines(lines).select("log_date", *LOG_COLUMNS, "log_file")


def read_daily_logs(
    spark: SparkSession, folder: str, skip_byte_order_mark: bool = False
) -> DataFrame:
    """Read all daily logs in ``folder`` into typed but unvalidated rows with their ``log_date``."""
    files = find_log_files(spark, folder)
    return read_log_files(spark, files, skip_byte_order_mark).drop("log_file")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the four typed log columns, preserving all rows and other columns.

    Extra fields are ignored. Missing fields and unparseable numbers become null.
    """
    split_df = lines.withColumn(
        "fields", split_leading_fields(col("line"), len(LOG_COLUMNS))
    )
    field_cols = {name: get("fields", index) for index, name in enumerate(LOG_COLUMNS)}
    return _cast_fields(split_df.withColumns(field_cols).drop("fields"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append raw lines to ``folder`` as text files partitioned by ``log_date``."""
    writer = (
        lines.select("log_date", "line").write.partitionBy("log_date").mode("append")
    )
    writer.options(
        **_GZIP_UNSORTED_OPTIONS, maxRecordsPerFile=_MAX_LINES_PER_FILE
    ).text(folder)


def write_log(
    df: DataFrame, path: str, by_day: bool = False, compress: bool = True
) -> None:
    """Write rows as a log without validating them; ``by_day`` partitions it by ``log_date``.

    Nulls are written as empty fields. An existing log at ``path`` is overwritten, but a folder
    that contains anything else raises `FileExistsError`. Partitioned logs are clustered by match,
    while an unpartitioned log preserves the row order of ``df``.
    """
    target = Location(df.sparkSession, path)
    entries = target.children() if target.is_folder() else []
    if not all(
        entry.name.startswith(("part-", _DAY_PARTITION_PREFIX)) for entry in entries
    ):
        raise FileExistsError(f"{path} holds more than a log, so it is not replaced")
    partition_cols = ["log_date"] if by_day else []
    log_df = df.select(*LOG_COLUMNS, *partition_cols)
    log_df, gzip_options = (
        (cluster_by_match(log_df, partition_cols), _GZIP_OPTIONS)
        if by_day
        else (log_df, _GZIP_UNSORTED_OPTIONS)
    )
    writer = (
        log_df.write.partitionBy(*partition_cols)
        .mode("overwrite")
        .options(**(gzip_options if compress else {}))
    )
    writer.options(
        **LOSSLESS_CSV_OPTIONS,
        partitionOverwriteMode="static",
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
    ).csv(str(path))


def read_exported_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read partitioned `write_log` output, preserving commas, quotes and line breaks in ids."""
    # Reading as UTF-8 would strip a leading U+FEFF from a file's first id as a byte order mark.
    # Latin-1 preserves every byte.
    reader = spark.read.schema(DATED_LOG_SCHEMA).options(
        **LOSSLESS_CSV_OPTIONS, encoding="ISO-8859-1"
    )
    id_cols = {
        name: encode(name, "ISO-8859-1").cast("string")
        for name in ("player_id", "match_id")
    }
    return reader.csv(folder).withColumns(id_cols).select("log_date", *LOG_COLUMNS)


def _restore_byte_order_marks(
    lines: DataFrame, scan: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Restore the leading byte order marks (BOMs) that Spark's text reader strips from files.

    Each file with a BOM is re-read separately with ``scan``, so its first line is the first row.
    """
    paths = {unquote(uri) for uri in lines.inputFiles()}
    bom, spark = _BYTE_ORDER_MARK, lines.sparkSession
    bom_paths = {
        path for path in paths if Location(spark, path).starts_with(bom.encode())
    }
    if not bom_paths:
        return lines
    restored_value = concat_ws(
        "", when(monotonically_increasing_id() == 0, bom), "value"
    )
    dfs = [
        scan([path]).withColumn("value", restored_value) for path in sorted(bom_paths)
    ]
    if other_paths := sorted(paths - bom_paths):
        dfs.append(scan(other_paths))
    return reduce(DataFrame.union, dfs)


def _cast_fields(df: DataFrame) -> DataFrame:
    """Unquote and cast the four raw string fields, which become the last columns."""
    player, match, operator, kills = (unquote_field(col(name)) for name in LOG_COLUMNS)
    typed_cols = {
        "player_id": nullif(player, lit("")),
        "match_id": nullif(match, lit("")),
        "operator_id": parse_integer(operator, "bigint"),
        "nb_kills": parse_integer(kills, "smallint"),
    }
    return with_columns_no_pushdown(df, typed_cols)
