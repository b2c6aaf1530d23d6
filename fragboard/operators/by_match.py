"""Co-locate the rows of each match with a single shuffle.

Logs are unsorted, so in a large one each task sees few rows of any given match: map-side
aggregation barely reduces the shuffle, and ids compress poorly in files. Once a match's rows are
co-located, every aggregation within it is partition-local, and its repeated ids compress well.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, zeroifnull

from fragboard.functions.once import with_columns_no_pushdown
from fragboard.functions.packing import (
    ID_COLUMNS,
    Operator,
    pack_raw_ids,
    get_string_id_columns,
    unpack_raw_ids,
)
from fragboard.operators import skew
from fragboard.workspace import materialize_counted

# Fraction of rows sampled to detect oversized matches. Affects the query plan, never the results.
PROBE_SHARE = 0.001

# A task needs about 250 MB to group and sort this many log rows.
_ROWS_PER_TASK = 1_000_000

# Caps the number of files per day, unless buckets grow large enough for Spark to split them.
_NUM_BUCKETS = 64

# AQE coalesces small partitions but splits large ones by map output, which scatters a match's rows.
# With this many partitions, few buckets hash to the same one.
_MIN_PARTITIONS = 16 * _NUM_BUCKETS


def apply_per_match(
    rows: DataFrame,
    transform: Operator,
    probe: DataFrame | None = None,
    for_huge: Operator | None = None,
    presort: bool = False,
) -> DataFrame:
    """Apply ``transform``, which must process each match independently, to all of ``rows``.

    Regular matches are repartitioned by match, so ``transform`` needs no shuffle of its own. An
    oversized match such as a lobby would overload one task, so these are scanned separately, left
    distributed, and passed to ``for_huge`` if given. They are detected in a `PROBE_SHARE` sample,
    which callers that can sample more cheaply pass as ``probe``. The sample also determines how
    many partitions are needed to avoid spilling.
    ``presort`` reduces the shuffle size for unsorted rows at the cost of a sort.
    """
    probe = rows.sample(PROBE_SHARE, seed=0) if probe is None else probe
    observation = Observation()
    match_sizes = probe.groupBy(col("match_id").alias("huge_id")).count()
    match_sizes = match_sizes.observe(
        observation, zeroifnull(F.sum("count")).alias("nb_rows")
    )
    skewed_ids, num_skewed = materialize_counted(
        match_sizes.filter(col("count") > skew.ROWS_PER_SHARD * PROBE_SHARE).select(
            "huge_id"
        )
    )
    estimated_rows = round(observation.get["nb_rows"] / PROBE_SHARE)
    if not num_skewed:
        return transform(_repartition_by_match(rows, estimated_rows, presort))
    skewed_ids = (
        broadcast(skewed_ids) if num_skewed <= skew.MAX_BROADCAST_ROWS else skewed_ids
    )
    join_condition = col("match_id").eqNullSafe(col("huge_id"))
    regular_rows = _repartition_by_match(
        rows.join(skewed_ids, join_condition, "left_anti"), estimated_rows, presort
    )
    skewed_rows = rows.join(skewed_ids, join_condition, "left_semi")
    return transform(regular_rows).unionByName((for_huge or transform)(skewed_rows))


def cluster_by_match(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rebalance all rows, valid or not, and sort each partition by ``by``, match and player."""
    id_columns = get_string_id_columns(rows)
    bucket = pmod(F.hash("match_id"), lit(_NUM_BUCKETS))
    num_partitions = max(skew.get_shuffle_partitions(rows), _MIN_PARTITIONS)
    packed = _presort_partitions(pack_raw_ids(rows, id_columns))
    # Spark prunes constant sort keys, and a write partitioned by such a key then replaces the sort.
    packed = with_columns_no_pushdown(packed, {name: col(name) for name in by})
    rebalanced = packed.withColumn("bucket", bucket).hint(
        "rebalance", num_partitions, *by, "bucket"
    )
    sorted_rows = rebalanced.sortWithinPartitions(*by, "match_id", "player_id")
    return unpack_raw_ids(sorted_rows.select(rows.columns), id_columns)


def _repartition_by_match(
    rows: DataFrame, estimated_rows: int, presort: bool
) -> DataFrame:
    """Repartition by match, scaling the partition count with the input to bound task size."""
    rows = _presort_partitions(rows) if presort else rows
    num_tasks = -(-estimated_rows // _ROWS_PER_TASK)
    shuffle_partitions = skew.get_shuffle_partitions(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_tasks <= min(shuffle_partitions, num_cores):
        return rows.repartition("match_id")
    return rows.repartition(max(num_tasks, shuffle_partitions), "match_id")


def _presort_partitions(rows: DataFrame) -> DataFrame:
    """Sort each partition by its id columns, as shuffle compression only catches nearby repeats."""
    sorted_rows = rows.sortWithinPartitions(
        *[name for name in ID_COLUMNS if name in rows.columns]
    )
    # Spark optimizes away a sort followed by a shuffle unless there is a generator between them.
    return with_columns_no_pushdown(sorted_rows, {"match_id": col("match_id")}).select(
        rows.columns
    )
