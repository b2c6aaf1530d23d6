"""Skew-resistant joins and row numbering for data in which one key holds a large share of rows."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fragboard.workspace import materialize_counted, materialize_measured

ROWS_PER_SHARD = 100_000
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its row count is small enough."""
    materialized_df, row_count = materialize_counted(df)
    return (
        broadcast(materialized_df)
        if row_count <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def salt_bucket_count(row_count: Column) -> Column:
    """Return the number of salt buckets for a key with ``row_count`` rows."""
    return greatest(ceil(row_count / ROWS_PER_SHARD), lit(1)).cast("int")


def explode_salts(num_buckets: Column) -> Column:
    """Replicate a row once for each salt bucket of its key."""
    return explode(sequence(lit(0), num_buckets - 1))


class SaltedLookup:
    """A lookup table with one row per key, for salted joins against potentially skewed data.

    The ``weight`` column holds each key's row count on the large side of the join. Only heavy keys
    are salted, so only their lookup rows are replicated.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str], weight: str):
        self.table, max_weight = materialize_measured(lookup_df, F.max(weight))
        self._keys, self._weight = list(join_keys), weight
        self._is_skewed = (max_weight or 0) > ROWS_PER_SHARD

    def attach(self, df: DataFrame, spread: str) -> DataFrame:
        """Inner-join the lookup table to ``df``, salting rows by a hash of column ``spread``."""
        if not self._is_skewed:
            return df.join(self.table, self._keys)
        num_buckets = coalesce("nb_shards", lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_bucket_counts = side_df.join(self._split_keys, self._keys, "left")
            return with_bucket_counts.withColumn("shard", salt).drop("nb_shards")

        salted_df = add_salt(df, pmod(xxhash64(spread), num_buckets).cast("int"))
        replicated_lookup = add_salt(self.table, explode_salts(num_buckets))
        return salted_df.join(replicated_lookup, [*self._keys, "shard"]).drop("shard")

    @cached_property
    def _split_keys(self) -> DataFrame:
        """The heavy keys, each with its salt bucket count in ``nb_shards``."""
        heavy_keys = self.table.filter(col(self._weight) > ROWS_PER_SHARD)
        num_buckets = salt_bucket_count(col(self._weight)).alias("nb_shards")
        return broadcast_if_small(heavy_keys.select(*self._keys, num_buckets))


def expand_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``nb_copies`` rows, numbered from 0 in ``copy_no``.

    Rows with a very high copy count are split into chunks that are exploded by separate tasks.
    """
    num_copies = col("nb_copies")
    start = col("start")
    small_df = df.filter(num_copies <= ROWS_PER_SHARD).withColumn(
        "start", lit(0).cast("bigint")
    )
    large_df = (
        df.filter(num_copies > ROWS_PER_SHARD)
        .withColumn(
            "start", explode(sequence(lit(0), num_copies - 1, lit(ROWS_PER_SHARD)))
        )
        .repartition(get_shuffle_partitions(df), *df.columns, "start")
    )
    end = least(start + ROWS_PER_SHARD, num_copies) - 1
    chunks = small_df.unionByName(large_df)
    return chunks.withColumn("copy_no", explode(sequence(start, end))).drop(
        "start", "nb_copies"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to ``repartition`` stops AQE from coalescing partitions that are small in bytes but
    expensive to process, such as the chunks in `expand_copies`.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
