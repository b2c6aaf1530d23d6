"""Spark session setup for Python text-processing tasks."""

from pyspark.sql import SparkSession

from fragboard.workspace import ship_package

BATCH_BYTES = 7 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at `BATCH_BYTES` unless a limit is set.

    Spark's default suits small rows. With documents, the JVM and each Python worker would hold
    several off-heap copies of a large batch and retain that memory across stages.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
