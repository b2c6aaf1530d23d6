"""Aggregation cube over day, operator and kill count, with exact distinct id counts.

A plain cube with two distinct counts would expand each row 24 times before the shuffle. Here each
id is shuffled once per day, with a bitmap of the (operator, kill count) pairs it appeared with.
Each operator has a bitmask, and the masks are packed into 64-bit words. A row holds one fixed-size
block of words, so a large roster produces more rows per id rather than wider ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    posexplode,
    when,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.game import KILL_COUNTS, MAX_KILLS
from fragboard.sources.roster import DEFAULT_ROSTER, Roster

_CUBE_DIMENSIONS = ["log_date", "operator_id", "nb_kills"]
_DISTINCT_ID_COLUMNS = ["match_id", "player_id"]

_MASK_BITS = MAX_KILLS + 1
_MASKS_PER_WORD = 63 // _MASK_BITS
_WORD_COLUMNS = ("word_0", "word_1", "word_2")
_MASKS_PER_BLOCK = len(_WORD_COLUMNS) * _MASKS_PER_WORD


def build_kill_cube(rows: DataFrame, roster: Roster = DEFAULT_ROSTER) -> DataFrame:
    """Compute the row count, mean kills and distinct matches and players for each cube group.

    A null dimension marks a rollup over all of its values.
    """
    totals = rows.groupBy(*_CUBE_DIMENSIONS).agg(
        count("*").alias("nb_rows"), F.sum("nb_kills").alias("total_kills")
    )
    rollups = totals.cube(*_CUBE_DIMENSIONS).agg(
        F.sum("nb_rows").alias("nb_rows"), F.sum("total_kills").alias("total_kills")
    )
    partial_aggs = rollups.unionByName(
        _count_distinct_ids(rows, roster), allowMissingColumns=True
    )
    return partial_aggs.groupBy(*_CUBE_DIMENSIONS).agg(
        F.sum("nb_rows").alias("nb_rows"),
        (F.sum("total_kills") / F.sum("nb_rows")).alias("mean_kills"),
        F.sum("nb_matches").alias("nb_matches"),
        F.sum("nb_players").alias("nb_players"),
    )


@with_packed_ids()
def _count_distinct_ids(rows: DataFrame, roster: Roster) -> DataFrame:
    """Return partial distinct match and player counts that are additive within each cube group.

    Each operator's mask is stored at its roster position; position 0 holds the all-operators mask.
    """
    operator_block = expr(f"position div {_MASKS_PER_BLOCK}")
    blocks = when(operator_block == 0, array(operator_block)).otherwise(
        array(operator_block, lit(0))
    )
    day_keys = ["block", "log_date"]
    bitmap_aggs = [bit_or(name).alias(name) for name in _WORD_COLUMNS]
    id_bitmaps = (
        roster.with_position(rows)
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                name: _build_bitmap_word(index)
                for index, name in enumerate(_WORD_COLUMNS)
            }
        )
        .groupingSets(
            [[*day_keys, name] for name in _DISTINCT_ID_COLUMNS],
            *day_keys,
            *_DISTINCT_ID_COLUMNS,
        )
        .agg(*bitmap_aggs)
        .groupingSets(
            [[*day_keys, *_DISTINCT_ID_COLUMNS], ["block", *_DISTINCT_ID_COLUMNS]],
            *day_keys,
            *_DISTINCT_ID_COLUMNS,
        )
        .agg(*bitmap_aggs)
    )
    counts = (
        id_bitmaps.select(
            *day_keys,
            *_DISTINCT_ID_COLUMNS,
            posexplode(_unpack_masks()).alias("slot", "mask"),
        )
        .filter(col("mask") != 0)
        .withColumn("position", col("block") * _MASKS_PER_BLOCK + col("slot"))
        .groupBy("log_date", "position", "mask")
        .agg(
            count("match_id").alias("nb_matches"),
            count("player_id").alias("nb_players"),
        )
    )
    return (
        roster.with_operator(counts)
        .withColumn(
            "nb_kills", explode(lit([None, *KILL_COUNTS]).cast("array<smallint>"))
        )
        .filter(col("nb_kills").isNull() | (getbit("mask", "nb_kills") == 1))
    )


def _build_bitmap_word(word_index: int) -> Column:
    """Build one word of a row's block, setting the kill-count bit in its operator's mask and mask 0."""

    def bit_expr(position: str) -> str:
        in_word = f"{position} div {_MASKS_PER_WORD} = block * {len(_WORD_COLUMNS)} + {word_index}"
        shift = f"int({position} % {_MASKS_PER_WORD} * {_MASK_BITS} + nb_kills)"
        return f"if({in_word}, shiftleft(1L, {shift}), 0)"

    return expr(f"{bit_expr('position')} | {bit_expr('0')}")


def _unpack_masks() -> Column:
    """Unpack a block into an array of masks ordered by position."""
    masks = (
        f"shiftright({word}, {slot * _MASK_BITS}) & {2**_MASK_BITS - 1}"
        for word in _WORD_COLUMNS
        for slot in range(_MASKS_PER_WORD)
    )
    return array(*map(expr, masks))
