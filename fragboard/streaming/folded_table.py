"""A merge-on-read table that stores the changes from each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fragboard.sources.files import Location
from fragboard.sources.local import create_local_table

RUNS_PER_LEVEL = 8

_BATCH_COUNT_FILE = "_BATCHES"


class CompactingTable:
    """Stores changes in runs with tiered compaction, similar to an LSM tree.

    ``merge_fn`` must return the same rows regardless of how the changes are grouped into runs.

    The eighth run of a level is merged with the previous seven into one run of the next level.
    This keeps write amplification logarithmic, limits the number of runs to read, and lets each
    level reuse its folders. The batch count is committed after each write and determines which
    runs are active, so an interrupted write is never visible to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._root = Location(spark, path)
        self._schema = schema
        self._fold = merge_fn

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Add a batch's changes. Batch ids must be sequential from 0; the latest may be retried."""
        runs_before = _get_run_names(batch_id)
        runs_after = _get_run_names(batch_id + 1)
        if runs_to_compact := runs_before - runs_after:
            changes_df = self._fold(self._read(runs_to_compact).unionByName(changes_df))
        (new_run,) = runs_after - runs_before
        changes_df.write.mode("overwrite").parquet((self._root / new_run).path)
        self._root.write_note(_BATCH_COUNT_FILE, str(batch_id + 1))

    def read(self) -> DataFrame:
        """Return the merged result of all committed changes."""
        count_file = self._root / _BATCH_COUNT_FILE
        return self._fold(
            self._read(
                _get_run_names(
                    int(count_file.read_note()) if count_file.exists() else 0
                )
            )
        )

    def _read(self, runs: set[str]) -> DataFrame:
        if not runs:
            return create_local_table(self._root.spark, self._schema)
        folders = [(self._root / run).path for run in sorted(runs)]
        return self._root.spark.read.schema(self._schema).parquet(*folders)


def _get_run_names(num_batches: int, level: int = 0) -> set[str]:
    """Return the names of the runs that contain the first ``num_batches`` batches."""
    num_compacted, num_runs = divmod(num_batches, RUNS_PER_LEVEL)
    level_runs = {f"run-{level}-{index}" for index in range(num_runs)}
    return (
        level_runs | _get_run_names(num_compacted, level + 1)
        if num_compacted
        else level_runs
    )
