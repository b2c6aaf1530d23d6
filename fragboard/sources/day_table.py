"""Date-partitioned tables with partition-level overwrites."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from fragboard.sources.files import Location
from fragboard.sources.local import create_local_table


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by ``day_column`` and optionally subpartitioned by ``part_column``.

    ``schema`` declares all columns, including the partition columns. Overwrites replace whole
    partitions, so they are idempotent and safe to retry after a failure.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str | bool] = field(default_factory=dict)
    day_column: str = "log_date"
    part_column: str | None = None

    def days(self) -> list[date]:
        """List the dates of non-empty partitions in ascending order, without reading any data.

        Folders that are not named like a date partition, such as backups, are ignored.
        """
        folders = Location(self.spark, self.path).filled_folders()
        return [day for folder in folders if (day := self._day_named(folder.name))]

    def parts(self, day: date) -> list[str]:
        """List the ``part_column`` partition values for ``day`` as strings."""
        folders = Location(self.spark, self._folder(day)).children()
        return [folder.name.removeprefix(f"{self.part_column}=") for folder in folders]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        stored_days = set(self.days())
        selected_days = stored_days if days is None else stored_days.intersection(days)
        return self._read([self._folder(day) for day in sorted(selected_days)])

    def read_parts(self, partitions: Iterable[tuple[date, object]]) -> DataFrame:
        """Read only the given (day, ``part_column`` value) partitions, which must exist."""
        return self._read(
            [
                f"{self._folder(day)}/{self.part_column}={value}"
                for day, value in partitions
            ]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Unlike the other writes, this is not idempotent: a retry duplicates them."""
        self._writer(df).mode("append").save(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(self.path)

    def replace_and_list(self, df: DataFrame) -> list[date]:
        """Overwrite partitions like `replace`, and return the written days in ascending order."""
        observation = Observation()
        self.replace(
            df.observe(observation, collect_set(self.day_column).alias("days"))
        )
        return sorted(observation.get["days"])

    def replace_with_nothing(self, days: Iterable[date]) -> None:
        """Truncate existing partitions for ``days``; `replace` skips days with no input rows."""
        for day in sorted(set(days).intersection(self.days())):
            empty_writer = self._writer(create_local_table(self.spark, self.schema))
            empty_writer.option("partitionOverwriteMode", "static").save(
                self._folder(day)
            )

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def _day_named(self, folder_name: str) -> date | None:
        try:
            day = date.fromisoformat(folder_name.partition("=")[2])
        except ValueError:
            return None
        return day if folder_name == f"{self.day_column}={day}" else None

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_table(self.spark, self.schema)
        schema = StructType.fromDDL(self.schema)
        reader = (
            self.spark.read.format(self.format).schema(schema).options(**self.options)
        )
        return reader.option("basePath", self.path).load(folders).select(schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = [name for name in (self.day_column, self.part_column) if name]
        writer = df.write.format(self.format).options(**self.options)
        return writer.mode("overwrite").partitionBy(*partition_cols)
