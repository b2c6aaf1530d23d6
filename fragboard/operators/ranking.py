"""Exact ranks within groups that are too large to sort in one task."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    sqrt,
    when,
)

from fragboard.operators.skew import (
    SaltedLookup,
    broadcast_if_small,
    get_shuffle_partitions,
)
from fragboard.workspace import materialize

_ROWS_PER_BIN = 250
_MAX_BIN_BITS = 18
_ROWS_PER_TASK = 400_000

# Band half-width in standard errors. By the Chernoff bound, the probability that a cutoff falls
# outside the band is at most 1e-20.
_CUTOFF_BAND_WIDTH = 10


def with_rank_counts(
    rows: DataFrame, by: Sequence[str], score_col: str, member: str
) -> DataFrame:
    """Add counts of the group's rows with a higher, equal (including itself) and lower score.

    ``rows`` has one row per group and ``member`` and is read twice. Only a group's distinct scores
    are sorted. Scores are kill totals, and n distinct totals require at least n(n-1)/2 kills, so
    their cardinality stays low even in the largest group.
    """
    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("nb_equal").over(group_window.orderBy(score_col))
    score_counts = (
        rows.groupBy(*by, score_col)
        .agg(count("*").alias("nb_equal"))
        .withColumn("nb_lower", cumulative_count - col("nb_equal"))
        .withColumn(
            "nb_higher", F.sum("nb_equal").over(group_window) - cumulative_count
        )
    )
    return SaltedLookup(score_counts, [*by, score_col], weight="nb_equal").attach(
        rows, spread=member
    )


def with_sorted_position(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order_by``.

    Rows are range-partitioned and sorted, then each partition is offset by the group's row count
    in the preceding partitions. ``order_by`` must be a unique key within each group.
    """
    sorted_rows = materialize(
        rows.repartitionByRange(get_shuffle_partitions(rows), *by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .select(
            *rows.columns,
            spark_partition_id().alias("range_no"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    partition_stats = sorted_rows.groupBy(*by, "range_no").agg(
        count("*").alias("nb_rows"), F.max("serial").alias("last_serial")
    )
    last_position = F.sum("nb_rows").over(Window.partitionBy(*by).orderBy("range_no"))
    offsets = partition_stats.select(
        *by, "range_no", (last_position - col("last_serial")).alias("shift")
    )
    return sorted_rows.join(broadcast_if_small(offsets), [*by, "range_no"]).select(
        *rows.columns, (col("serial") + col("shift")).alias("position")
    )


def with_random_position(
    rows: DataFrame, nb_rows: int, with_draw: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``with_draw(rows)`` with a 1-based ``position`` by ascending ``draw``.

    ``nb_rows`` is the approximate row count. Randomly ordered rows compress poorly, so only their
    random draws are sorted globally. Each row stays in its small chunk (``run``), where the n-th
    lowest draw gets the n-th lowest position. Ties are broken by the other columns. ``rows`` is
    read twice, or three times if any draws are tied.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    nb_partitions = max(parallelism, -(-nb_rows // _ROWS_PER_TASK))
    encoded_ranks = _compute_encoded_ranks(
        with_draw(rows).select("run", "draw"), nb_rows, nb_partitions
    )
    by_chunk = encoded_ranks.repartition(nb_partitions, "run").groupBy("run")
    rank_arrays = by_chunk.agg(sort_array(collect_list("mark")).alias("marks")).hint(
        "merge"
    )
    data_cols = [
        name for name in with_draw(rows).columns if name not in ("run", "draw")
    ]
    chunk_position = row_number().over(Window.partitionBy("run").orderBy("draw"))

    def with_encoded_rank(chunks: DataFrame) -> DataFrame:
        ordered = with_draw(chunks.repartition(nb_partitions, "run")).withColumn(
            "in_run", chunk_position
        )
        return ordered.join(rank_arrays, "run").withColumn(
            "mark", get("marks", col("in_run") - 1)
        )

    rank = shiftright("mark", 1)
    is_tied = col("mark") % 2 == 1
    chunks_with_ties = by_chunk.agg(bool_or(is_tied).alias("has_ties")).filter(
        "has_ties"
    )
    tied = with_encoded_rank(
        rows.join(broadcast(chunks_with_ties), "run", "left_semi")
    ).filter(is_tied)
    tie_offset = row_number().over(Window.partitionBy("mark").orderBy(*data_cols)) - 1
    untied = (
        with_encoded_rank(rows)
        .filter(~is_tied)
        .select(*data_cols, rank.alias("position"))
    )
    return untied.union(tied.select(*data_cols, rank + tie_offset))


def _compute_encoded_ranks(
    draws: DataFrame, nb_rows: int, nb_partitions: int
) -> DataFrame:
    """Return each draw's ``run`` and encoded rank (``mark``): twice its rank, plus one if tied.

    Draws are uniform 64-bit integers, so their leading bits split them into balanced bins without
    sampling.
    """
    bin_bits = min((nb_rows // _ROWS_PER_BIN + 1).bit_length(), _MAX_BIN_BITS)
    draw = col("draw")
    bin_id = shiftright("draw", 64 - bin_bits)
    binned = draws.repartition(nb_partitions, bin_id).withColumn("bin", bin_id)
    # Counting "run" prevents column pruning, so the counts and the ranks reuse the same shuffle.
    bin_sizes = binned.groupBy("bin").agg(count("run").alias("count"))
    # This unpartitioned window and the broadcast hold at most 2 ** _MAX_BIN_BITS rows.
    bin_offset = F.sum("count").over(Window.orderBy("bin")) - col("count")
    offsets = broadcast(bin_sizes.select("bin", bin_offset.alias("nb_before")))
    bin_window = Window.partitionBy("bin").orderBy("draw")
    equals_prev, equals_next = (
        draw.eqNullSafe(window_fn("draw").over(bin_window)) for window_fn in (lag, lead)
    )
    return (
        binned.withColumn(
            "mark",
            2 * F.rank().over(bin_window) + (equals_prev | equals_next).cast("int"),
        )
        .join(offsets, "bin")
        .select("run", (2 * col("nb_before") + col("mark")).alias("mark"))
    )


def compute_draw_cutoffs(
    rows: DataFrame, by: Sequence[str], fraction: float, min_rows: Column
) -> DataFrame:
    """Find each n-row group's ``cutoff``, with exactly floor(n * fraction) draws at or below it.

    Each group must have at least ``min_rows`` rows, whose draws are distinct, uniform 64-bit
    integers. The cutoff then lies in a narrow band around the ``fraction`` quantile. Draws outside
    the band are only counted, so the number to sort grows as the square root of the target count.
    A group whose target count is zero has no cutoff.
    """
    margin = (
        _CUTOFF_BAND_WIDTH * sqrt(fraction / min_rows)
        + _CUTOFF_BAND_WIDTH**2 / min_rows
    )
    clamped_draw = least(
        greatest("draw", _draw_at_quantile(fraction - margin)),
        _draw_at_quantile(fraction + margin),
    )
    group_window = Window.partitionBy(*by)
    target_count = floor(
        F.sum("count").over(group_window) * lit(Decimal(str(fraction)))
    )
    nb_surplus = F.sum("count").over(group_window.orderBy("draw")) - target_count
    cutoff_rows = (
        rows.groupBy(*by, clamped_draw.alias("draw"))
        .count()
        .withColumn("nb_surplus", nb_surplus)
        .filter(col("nb_surplus").between(0, col("count") - 1))
    )
    inexact_error = raise_error(
        "The draws are not distinct and uniform; try another seed"
    )
    cutoff = when(col("count") == 1, col("draw")).otherwise(inexact_error)
    return cutoff_rows.select(*by, cutoff.alias("cutoff"))


def _draw_at_quantile(quantile: Column) -> Column:
    """Return the value at ``quantile`` of the uniform 64-bit draw distribution.

    The quantile is clamped because an overflowing cast would throw and catch an exception per row.
    """
    return ((least(greatest(quantile, lit(0.0)), lit(1.0)) - 0.5) * 2.0**64).cast(
        "bigint"
    )
