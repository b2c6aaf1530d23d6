"""A versioned table into which each day is merged exactly once."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fragboard.sources.files import Location
from fragboard.sources.local import create_local_table

_MERGED_DAYS_FILE = "_MERGED_DAYS"
_VERSION_PREFIX = "version-"


class MergedTable:
    """A versioned Parquet table that is rewritten on each merge and tracks the merged days.

    Each merge writes a new version folder, then commits it by writing the list of merged days.
    Uncommitted versions are ignored, so a failed merge is never visible to readers. Earlier
    versions are kept to allow a rollback; their retention is up to the folder's owner.
    Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        current_version = self._current()
        if current_version is None:
            return create_local_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(current_version.path)

    def merged_days(self) -> set[date]:
        """Return the days merged into the latest committed version."""
        current_version = self._current()
        if current_version is None:
            return set()
        return set((current_version / _MERGED_DAYS_FILE).read_days())

    def merge(
        self,
        days: Iterable[date],
        merge_fn: Callable[[DataFrame, list[date]], DataFrame],
    ) -> list[date]:
        """Merge the ``days`` that have not been merged yet, and return them.

        ``merge_fn`` takes the stored rows and the new days, and returns the full updated table.
        """
        merged_days = self.merged_days()
        new_days = sorted(set(days) - merged_days)
        if new_days:
            self._commit(merge_fn(self.read(), new_days), merged_days.union(new_days))
        return new_days

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` and commit the result, leaving the set of merged days unchanged."""
        self._commit(transform(self.read()), self.merged_days())

    def superseded_versions(self, keep: int = 1) -> list[str]:
        """List the folders older than the last ``keep`` committed versions, which can be deleted."""
        if keep < 1:
            raise ValueError(f"At least one version must be kept, not {keep}")
        versions = self._versions()
        committed_indices = [
            i
            for i, version in enumerate(versions)
            if (version / _MERGED_DAYS_FILE).exists()
        ]
        return [
            version.path
            for version in versions[: min(committed_indices[-keep:], default=0)]
        ]

    def _commit(self, df: DataFrame, days: set[date]) -> None:
        version = self._next_version()
        df.write.parquet(version.path)
        version.write_days(_MERGED_DAYS_FILE, days)

    def _versions(self) -> list[Location]:
        return [
            entry
            for entry in self._root.children()
            if entry.name.startswith(_VERSION_PREFIX)
        ]

    def _current(self) -> Location | None:
        newest_first = reversed(self._versions())
        return next(
            (
                version
                for version in newest_first
                if (version / _MERGED_DAYS_FILE).exists()
            ),
            None,
        )

    def _next_version(self) -> Location:
        version_numbers = [
            int(version.name.removeprefix(_VERSION_PREFIX))
            for version in self._versions()
        ]
        return (
            self._root / f"{_VERSION_PREFIX}{max(version_numbers, default=0) + 1:08d}"
        )
