"""Parquet streaming sources and helpers for running micro-batch queries.

No job sets a watermark, because late rows must never be dropped. Spark may redeliver a batch after
a restart, so writes must be idempotent: a job overwrites any output it previously wrote for that
batch.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fragboard.sources.day_table import DayTable
from fragboard.sources.files import Location
from fragboard.workspace import scratch_scope

REPLAY_BATCHES = 3

# Split each replayed batch into enough files to be read by many tasks in parallel.
_MAX_ROWS_PER_FILE = 250_000

# State is never evicted, so store it on disk in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def replay(df: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Write ``df`` as Parquet to the empty ``folder``, and stream it back in several batches."""
    spark = df.sparkSession
    rows_per_file = min(max(1, -(-df.count() // num_batches)), _MAX_ROWS_PER_FILE)
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = len(Location(spark, folder).children())
    return read_parquet_stream(
        spark, folder, df.schema, max(1, round(num_files / num_batches))
    )


def create_batch_table(spark: SparkSession, path: str, schema: str) -> DayTable:
    """Return a table partitioned by day and by the ``batch_id`` that `with_batch_id` adds."""
    return DayTable(spark, path, f"{schema}, batch_id bigint", part_column="batch_id")


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that produced the rows."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``on_batch``, checkpointing under ``root``.

    ``every`` is the processing-time trigger interval, such as ``"1 minute"``. Without it, the query
    processes all available input and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            on_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_default_settings(
        stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS if large_state else {}
    ):
        return writer.option("checkpointLocation", f"{root}/progress").start()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
