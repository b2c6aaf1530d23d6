"""The operator and match leaderboards.

The operator board lists, for each operator, the matches in which it had the highest mean kills.
The match board lists the matches with the highest single-player kill totals. Both break ties by
ascending ``match_id``, so results are independent of input order, and merging several boards gives
the same top N as ranking all of their candidates.

Spark applies each group's top-N limit within every partition before the shuffle, so ranking by a
low-cardinality key such as operator or day does not concentrate the candidates in a few tasks.
This applies to limits of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) entries.
Larger limits are first applied within salted subgroups.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, when, xxhash64

from fragboard.functions.packing import with_packed_ids, pack_ids
from fragboard.game import (
    MATCH_BOARD,
    MATCH_BOARD_SIZE,
    OPERATOR_BOARD,
    OPERATOR_BOARD_SIZE,
)
from fragboard.operators.by_match import apply_per_match
from fragboard.operators.scores import (
    compute_match_best_totals,
    compute_operator_match_means,
    aggregate_kills,
    compute_scores_from_aggregates,
)
from fragboard.operators.skew import get_shuffle_partitions

_WINDOW_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


class BoardSizes(NamedTuple):
    """Maximum number of entries in each operator's ranking and on the match board."""

    operator: int = OPERATOR_BOARD_SIZE
    match: int = MATCH_BOARD_SIZE


DEFAULT_SIZES = BoardSizes()


def board_name() -> Column:
    """Return an entry's board name; only match board entries have a null ``operator_id``."""
    return when(col("operator_id").isNull(), MATCH_BOARD).otherwise(OPERATOR_BOARD)


def board_size_limit(sizes: BoardSizes) -> Column:
    """Return the top-N limit that applies to an entry."""
    return when(col("operator_id").isNull(), sizes.match).otherwise(sizes.operator)


def select_top_entries(
    entries: DataFrame, by: Sequence[str], size: int | None, ties: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's entries as ``place`` and keep the top ``size``, or all if None.

    ``ties`` lists tie-breaker columns for entries with the same score and match.
    """
    sort_keys = [desc("nb_kills"), "match_id", *ties]
    if size is not None and not by:
        entries = entries.orderBy(*sort_keys).limit(size)
    elif size is not None and size > int(
        entries.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONFIG_KEY)
    ):
        salt = pmod(xxhash64("match_id"), lit(get_shuffle_partitions(entries)))
        local_rank = row_number().over(
            Window.partitionBy(*by, salt).orderBy(*sort_keys)
        )
        entries = (
            entries.withColumn("place", local_rank)
            .filter(col("place") <= size)
            .drop("place")
        )
    rank = row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    ranked = entries.select(
        *by, rank.alias("place"), *[c for c in entries.columns if c not in by]
    )
    return ranked if size is None else ranked.filter(col("place") <= size)


@with_packed_ids()
def operator_board(
    rows: DataFrame,
    by: Sequence[str] = (),
    size: int = OPERATOR_BOARD_SIZE,
    min_rows: int = 1,
) -> DataFrame:
    """Return each operator's top matches among those where it has at least ``min_rows`` rows."""
    means = compute_operator_match_means(rows, by)
    eligible = means.filter(col("nb_rows") >= min_rows) if min_rows > 1 else means
    return select_top_entries(eligible, [*by, "operator_id"], size)


@with_packed_ids()
def match_board(
    rows: DataFrame, by: Sequence[str] = (), size: int = MATCH_BOARD_SIZE
) -> DataFrame:
    """Return the matches with the highest single-player kill totals."""
    return select_top_entries(compute_match_best_totals(rows, by), by, size)


@with_packed_ids()
def both_boards(
    rows: DataFrame,
    by: Sequence[str] = (),
    sizes: BoardSizes = DEFAULT_SIZES,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Compute both boards as one DataFrame, in a single scan of the rows.

    If a ``probe`` sample is given, scoring uses `apply_per_match` instead. That halves the shuffle
    for a large unsorted log, but needs a second scan if it has an oversized match such as a lobby.
    """

    def compute_scores(df: DataFrame) -> DataFrame:
        return compute_scores_from_aggregates(aggregate_kills(df, by), by)

    entries = (
        compute_scores(rows)
        if probe is None
        else apply_per_match(rows, compute_scores, pack_ids(probe))
    )
    return rank_boards(entries, by, sizes)


def rank_boards(
    entries: DataFrame,
    by: Sequence[str] = (),
    sizes: BoardSizes | None = DEFAULT_SIZES,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Rank the entries of both boards together, applying the limits unless ``sizes`` is None."""
    unranked = entries.drop("board", "place")
    ranked = select_top_entries(
        unranked, [*by, "operator_id"], max(sizes) if sizes else None, ties
    )
    top_entries = (
        ranked.filter(col("place") <= board_size_limit(sizes)) if sizes else ranked
    )
    return top_entries.select(board_name().alias("board"), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def merge_operator_boards(
    boards: Iterable[DataFrame],
    by: Sequence[str] = (),
    size: int = OPERATOR_BOARD_SIZE,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return the top entries across operator boards, each built with a limit of at least ``size``.

    Entries are not deduplicated or aggregated: a match on two boards can be listed twice.
    """
    entries = union_all(board.drop("place") for board in boards)
    return select_top_entries(entries, [*by, "operator_id"], size, ties)


def merge_match_boards(
    boards: Iterable[DataFrame],
    by: Sequence[str] = (),
    size: int = MATCH_BOARD_SIZE,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return the top entries across match boards, merged as in `merge_operator_boards`."""
    return select_top_entries(
        union_all(board.drop("place") for board in boards), by, size, ties
    )


def union_boards(operator_entries: DataFrame, match_entries: DataFrame) -> DataFrame:
    """Union the entries of both boards into one DataFrame, with all scores as doubles."""
    match_entries = match_entries.withColumn("nb_kills", col("nb_kills").cast("double"))
    return operator_entries.unionByName(match_entries, allowMissingColumns=True)


def split_boards(boards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `union_boards` back into operator entries and match entries."""
    match_entries = boards.filter(col("operator_id").isNull()).drop("operator_id")
    return (
        boards.filter(col("operator_id").isNotNull()),
        match_entries.withColumn("nb_kills", col("nb_kills").cast("bigint")),
    )
