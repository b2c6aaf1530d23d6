"""Nest log rows into buckets by match id prefix, keeping each match in one bucket."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from fragboard.functions.ids import match_prefix
from fragboard.functions.once import with_columns_no_pushdown
from fragboard.game import LOG_COLUMNS
from fragboard.operators.ranking import with_sorted_position
from fragboard.operators.skew import broadcast_if_small, expand_copies
from fragboard.workspace import materialize, materialize_measured

SLICE_ROWS = 500_000

_BUCKET_KEYS = ["log_date", "match_prefix"]
_MATCH_KEYS = [*_BUCKET_KEYS, "match_id"]
_SORT_ORDER = ["match_id", "player_id", "operator_id", "nb_kills"]


def with_match_prefix(rows: DataFrame) -> DataFrame:
    """Add the ``match_prefix`` bucket key column."""
    return rows.withColumn("match_prefix", match_prefix(col("match_id")))


def nest_by_match_prefix(rows: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Collect rows by day and match prefix into sorted slices of up to ``slice_rows`` rows.

    Cumulative match sizes identify the matches at slice boundaries, so rows are assigned to slices
    without row numbering. A boundary match is replicated to both of its slices, each of which sorts
    it and keeps its own part. Only a match larger than a slice, such as a lobby, needs another scan
    and distributed row numbering.
    """
    rows = with_match_prefix(rows).select(*_BUCKET_KEYS, *_SORT_ORDER)
    boundaries, max_match_rows = materialize_measured(
        _find_boundary_matches(rows, slice_rows), F.max("nb_rows")
    )
    assigned = _assign_slices_by_match(rows, boundaries, slice_rows)
    if (max_match_rows or 0) > slice_rows:
        oversized = broadcast_if_small(
            boundaries.filter(col("nb_rows") > slice_rows).select(_MATCH_KEYS)
        )
        assigned = assigned.unionByName(
            _assign_slices_by_row(
                rows.join(oversized, _MATCH_KEYS, "semi"), boundaries, slice_rows
            )
        )
    sorted_rows = sort_array(collect_list(struct(*_SORT_ORDER)))
    trimmed_rows = F.slice(sorted_rows, F.max("nb_surplus").cast("int") + 1, slice_rows)
    log_rows = transform(
        trimmed_rows, lambda row: struct(*[row[c].alias(c) for c in LOG_COLUMNS])
    )
    nb_rows = least(count("*") - F.max("nb_surplus"), lit(slice_rows))
    slices = assigned.groupBy(*_BUCKET_KEYS, "slice_no")
    return slices.agg(nb_rows.alias("nb_rows"), log_rows.alias("log_rows"))


def _find_boundary_matches(rows: DataFrame, slice_rows: int) -> DataFrame:
    """Return the matches in which a new slice starts, with their row offset in the bucket."""
    cumulative_rows = F.sum("nb_rows").over(
        Window.partitionBy(_BUCKET_KEYS).orderBy("match_id")
    )
    nb_before = col("nb_before")
    nb_rows = col("nb_rows")
    return (
        rows.groupBy(_MATCH_KEYS)
        .agg(count("*").alias("nb_rows"))
        .withColumn("nb_before", cumulative_rows - nb_rows)
        .filter(
            _get_slice_number(nb_before + nb_rows, slice_rows)
            > _get_slice_number(nb_before, slice_rows)
        )
    )


def _assign_slices_by_match(
    rows: DataFrame, boundaries: DataFrame, slice_rows: int
) -> DataFrame:
    """Assign each row to every slice its match overlaps, skipping matches larger than a slice.

    ``nb_surplus`` counts the rows of the match that belong to the previous slice.
    """
    boundary_list = collect_list(struct("match_id", "nb_before", "nb_rows")).alias(
        "cuts"
    )
    bucket_boundaries = broadcast_if_small(
        boundaries.groupBy(_BUCKET_KEYS).agg(boundary_list)
    )
    preceding_boundary = array_max(
        F.filter("cuts", lambda boundary: boundary.match_id <= col("match_id"))
    )
    boundary = col("cut")
    is_boundary = boundary.match_id.eqNullSafe(col("match_id"))
    last_slice = _get_slice_number(boundary.nb_before + boundary.nb_rows, slice_rows)
    first_slice = when(
        is_boundary, _get_slice_number(boundary.nb_before + 1, slice_rows)
    ).otherwise(last_slice)
    rows_to_skip = when(
        is_boundary,
        (col("slice_no") - 1).cast("bigint") * slice_rows - boundary.nb_before,
    )
    return (
        with_columns_no_pushdown(
            rows.join(bucket_boundaries, _BUCKET_KEYS, "left"),
            {"cut": preceding_boundary},
        )
        .filter(~is_boundary | (boundary.nb_rows <= slice_rows))
        .withColumn("slice_no", explode(sequence(first_slice, last_slice)))
        .select(
            *rows.columns,
            "slice_no",
            greatest(rows_to_skip, lit(0)).alias("nb_surplus"),
        )
    )


def _assign_slices_by_row(
    rows: DataFrame, boundaries: DataFrame, slice_rows: int
) -> DataFrame:
    # Number duplicate rows so the sort can split even a heavily duplicated row across tasks.
    row_counts = materialize(
        rows.groupBy(rows.columns).agg(count("*").alias("nb_copies"))
    )
    numbered = with_sorted_position(
        expand_copies(row_counts), _MATCH_KEYS, [*_SORT_ORDER[1:], "copy_no"]
    )
    slice_no = _get_slice_number(col("nb_before") + col("position"), slice_rows).alias(
        "slice_no"
    )
    with_offsets = numbered.join(broadcast_if_small(boundaries), _MATCH_KEYS)
    return with_offsets.select(*rows.columns, slice_no, lit(0).alias("nb_surplus"))


def _get_slice_number(position: Column, slice_rows: int) -> Column:
    """Return the 1-based slice number for a 1-based ``position``, or 1 if it is 0 or null."""
    return greatest(ceil(position / slice_rows), lit(1)).cast("int")
