"""Scratch space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results go there rather than to executor disks, so that they outlive any executor.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import date
from functools import wraps
from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count

from fragboard.sources.files import Location

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_SHIPPED_TO: WeakSet[SparkContext] = WeakSet()
_SHIPPING = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access.

    If the session has no checkpoint directory, fall back to ``hadoop.tmp.dir`` on the default file
    system. Raise ``RuntimeError`` if that fallback is on local disk and Spark runs on a cluster.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    fallback = Location(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))
    if fallback.is_on_local_disk() and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return fallback.path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary directory and return its path.

    It is deleted when the enclosing `scratch_scope` exits or, without one, on application exit.
    """
    folder = _new_scratch_location(spark, label)
    cleanup = folder.make_temporary_folder()
    if (scope := _SCOPE.get()) is not None:
        scope.callback(cleanup)
    return folder.path


def _new_scratch_location(spark: SparkSession, label: str) -> Location:
    return Location(spark, shared_folder(spark)) / f"fragboard-{label}-{uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python tasks can import it on executors that lack it.

    Skipped when the package runs from an archive, as with ``--py-files``, because it has already
    been distributed.
    """
    package_dir = Path(__file__).parent
    with _SHIPPING:
        if spark.sparkContext in _SHIPPED_TO or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = _new_scratch_location(spark, "code")
        folder.make_temporary_folder()
        archive = folder / f"{folder.name}.zip"
        archive.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive.uri)
        _SHIPPED_TO.add(spark.sparkContext)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch data created in a ``with`` block or decorated function when it exits.

    DataFrames that read this data must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage and gives Spark accurate size statistics, which it uses to decide
    whether to broadcast the table in a join.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate scratch data."""
    with ExitStack() as inner_scope:
        token = _SCOPE.set(inner_scope)
        try:
            result_df = build_fn()
        finally:
            _SCOPE.reset(token)
        return materialize(result_df)


def materialized(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator in `materialize_result`, for operators that use a lot of scratch space."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        return materialize_result(lambda: operator(*args, **kwargs))

    return wrapper


def materialize_measured(df: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and also return the aggregate ``measure``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and also return its row count."""
    return materialize_measured(df, count("*"))


def materialize_with_days(
    df: DataFrame, day_column: str = "log_date"
) -> tuple[DataFrame, list[date]]:
    """Materialize ``df`` and also return its distinct days in ascending order."""
    materialized_df, days = materialize_measured(df, collect_set(day_column))
    return materialized_df, sorted(days)
