"""Synthetic unsorted logs and helpers for inspecting shuffles, query plans and output ordering."""

import gzip
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pandas as pd
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from fragboard.game import LOG_COLUMNS
from fragboard.operators.synthetic import SyntheticLog
from fragboard.workspace import materialize
from tests.support import (
    create_log_df,
    october,
    get_physical_plan,
    row,
    read_visible_files,
)

NB_MATCHES = 40
ROWS = [
    row(n % 7, n % NB_MATCHES, (14, 24, 30)[n % 3], n % 11 % 5) for n in range(4000)
]


def create_unsorted_log(spark):
    return create_log_df(spark, ROWS)


def create_large_unclustered_log(spark):
    """Create a single-file log of about 220,000 synthetic rows that are not clustered by match."""
    synthetic_df = SyntheticLog(4000, seed=1).rows(spark)
    return materialize(
        synthetic_df.select(lit(october(1)).alias("log_date"), *LOG_COLUMNS).coalesce(1)
    )


def measure_shuffle_write_bytes(spark, action) -> int:
    """Run ``action`` and return the number of shuffle bytes it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_match_id_runs(match_ids) -> int:
    """Count the runs of consecutive identical match IDs."""
    ids = pd.Series(list(match_ids))
    return int((ids != ids.shift()).sum())


def read_log_match_ids(directory) -> list[bytes]:
    """Return the match ID of every line in the gzipped log files under ``directory``."""
    decompressed = [
        gzip.decompress(content)
        for _, content in sorted(read_visible_files(directory).items())
    ]
    return [line.split(b",")[1] for line in b"".join(decompressed).splitlines()]


def read_parquet_match_ids(directory) -> list[str]:
    """Return the match ID of every row in the Parquet files under ``directory``."""
    files = sorted(Path(directory).rglob("*.parquet"))
    return [match_id for file in files for match_id in pd.read_parquet(file).match_id]


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the key column names of each hash-partitioned shuffle in a physical plan."""
    partition_exprs = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    return [re.findall(r"(\w+)#\d+", expr) for expr in partition_exprs]


@contextmanager
def scratch_plans():
    """Capture the physical plan of each scratch table written as Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
