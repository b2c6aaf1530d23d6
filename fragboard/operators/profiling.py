"""Log profiling: shape, distributions and model parameters for generating synthetic logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    percentile,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.game import (
    KILL_COUNTS,
    LOG_COLUMNS,
    MAX_MATCH_SIZE,
    MIN_MATCH_SIZE,
    PLAYERS_PER_MATCH,
)
from fragboard.operators.boards import union_all
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.workspace import materialize

PREVIEW_ROWS = 5


def preview_rows(rows: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows, sorted by all columns so the result is deterministic."""
    columns = [
        *LOG_COLUMNS,
        *[name for name in rows.columns if name not in LOG_COLUMNS],
    ]
    head = rows.orderBy(*columns).limit(limit)
    return head.select(
        row_number().over(Window.orderBy(*columns)).alias("place"), *columns
    )


def shape(rows: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return rows.agg(
        count("*").alias("nb_rows"), lit(len(rows.columns)).alias("nb_columns")
    )


def count_nulls(log: DataFrame) -> DataFrame:
    """Count the rows, nulls and distinct non-null values of each log column."""
    return union_all(
        log.agg(
            lit(name).alias("column_name"),
            count("*").alias("nb_rows"),
            count_if(col(name).isNull()).alias("nb_nulls"),
            count_distinct(name).alias("nb_distinct"),
        )
        for name in LOG_COLUMNS
    )


def compute_operator_usage(rows: DataFrame) -> DataFrame:
    """Compute the row count and mean kills per operator."""
    return rows.groupBy("operator_id").agg(
        count("*").alias("nb_rows"), avg("nb_kills").alias("mean_kills")
    )


def compute_kill_histogram(rows: DataFrame) -> DataFrame:
    """Count the rows for each kill count."""
    return rows.groupBy("nb_kills").agg(count("*").alias("nb_rows"))


@with_packed_ids()
def distinct_ids(rows: DataFrame) -> DataFrame:
    """Return exact distinct counts of matches and players."""
    return rows.agg(
        count_distinct("match_id").alias("nb_matches"),
        count_distinct("player_id").alias("nb_players"),
    )


def compute_match_sizes(rows: DataFrame) -> DataFrame:
    """Count the rows in each match."""
    return rows.groupBy("match_id").agg(count("*").alias("match_size"))


def compute_match_size_histogram(rows: DataFrame) -> DataFrame:
    """Count the matches of each size."""
    return (
        compute_match_sizes(rows)
        .groupBy("match_size")
        .agg(count("*").alias("nb_matches"))
    )


def compute_match_size_stats(rows: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of the match sizes."""
    return compute_match_sizes(rows).agg(
        avg("match_size").alias("size_mean"),
        stddev_samp("match_size").alias("size_stddev"),
    )


@with_packed_ids()
def match_shapes(rows: DataFrame) -> DataFrame:
    """Count each match's rows, players, operators and days, and check it against the size limits."""
    group_counts = rows.groupingSets(
        [
            ["match_id", "player_id"],
            ["match_id", "operator_id"],
            ["match_id", "log_date"],
        ],
        *["match_id", "player_id", "operator_id", "log_date"],
    ).count()
    match_stats = group_counts.groupBy("match_id").agg(
        F.sum(when(col("log_date").isNotNull(), col("count"))).alias("nb_rows"),
        count("player_id").alias("nb_players"),
        count("operator_id").alias("nb_operators"),
        count("log_date").alias("nb_days"),
    )
    size_in_range = col("nb_rows").between(MIN_MATCH_SIZE, MAX_MATCH_SIZE)
    return match_stats.withColumn(
        "is_usual", size_in_range & (col("nb_players") <= PLAYERS_PER_MATCH)
    )


def profile(rows: DataFrame) -> DataFrame:
    """Profile a log in a single scan, returning one ``value`` per measure and item."""
    operator_kill_counts, size_counts, player_counts = _compute_summary_counts(rows)
    nb_rows = col("nb_rows")
    by_operator = operator_kill_counts.groupBy(col("operator_id").alias("item")).agg(
        F.sum(nb_rows).alias("operator_rows"),
        (F.sum(nb_rows * col("nb_kills")) / F.sum(nb_rows)).alias(
            "operator_mean_kills"
        ),
    )
    by_kills = operator_kill_counts.groupBy(col("nb_kills").alias("item")).agg(
        F.sum(nb_rows).alias("kill_rows")
    )
    by_size = size_counts.select(
        col("size").alias("item"), col("nb_ids").alias("matches_of_size")
    )
    overall = [
        operator_kill_counts.agg(
            _sum_or_zero(nb_rows).alias("rows"), lit(len(LOG_COLUMNS)).alias("columns")
        ),
        player_counts.agg(_sum_or_zero(col("nb_ids")).alias("players")),
        _aggregate_size_stats(size_counts).toDF(
            "matches", "match_size_mean", "match_size_stddev"
        ),
    ]
    null_rows = {
        "player_id": player_counts.filter("id_is_null"),
        "match_id": size_counts.filter("id_is_null"),
        "operator_id": operator_kill_counts.filter(col("operator_id").isNull()),
        "nb_kills": operator_kill_counts.filter(col("nb_kills").isNull()),
    }
    tables = [by_operator, by_kills, by_size]
    tables += [table.withColumn("item", lit("all")) for table in overall]
    tables += [
        table.agg(lit(name).alias("item"), _sum_or_zero(nb_rows).alias("nulls"))
        for name, table in null_rows.items()
    ]
    return union_all(
        table.unpivot("item", None, "measure", "value").select(
            "measure", col("item").cast("string"), col("value").cast("double")
        )
        for table in tables
    )


@with_packed_ids()
def fit_log_model(rows: DataFrame, roster: Roster = DEFAULT_ROSTER) -> DataFrame:
    """Fit the synthetic log generator's parameters to a log; an empty log yields no rows.

    The two chi-square statistics measure how far operators and kills are from uniform.
    """
    operator_kill_counts, size_counts, player_counts = _compute_summary_counts(rows)
    model = _aggregate_size_stats(
        size_counts,
        F.min("size").alias("size_min"),
        F.max("size").alias("size_max"),
        percentile("size", 0.5, col("nb_ids")).alias("size_median"),
    ).filter(col("nb_matches") > 0)
    return model.withColumns(
        {
            "player_ratio": player_counts.agg(F.sum("nb_ids")).scalar()
            / col("nb_matches"),
            "operator_chi2": _compute_chi_square(
                operator_kill_counts, "operator_id", roster.size
            ).scalar(),
            "kills_chi2": _compute_chi_square(
                operator_kill_counts, "nb_kills", len(KILL_COUNTS)
            ).scalar(),
        }
    ).drop("nb_matches")


def _compute_summary_counts(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build three small summary tables with ``nb_ids`` and ``nb_rows`` in a single scan.

    They hold counts by operator and kill count, by match ``size``, and across all players.
    """
    grouping_label = (
        when(grouping("match_id") == 0, "match")
        .when(grouping("player_id") == 0, "player")
        .otherwise("cell")
    )
    grouping_sets = [["operator_id", "nb_kills"], ["match_id"], ["player_id"]]
    group_counts = rows.groupingSets(grouping_sets, *LOG_COLUMNS).agg(
        grouping_label.alias("kind"), count("*").alias("nb_rows")
    )
    summary = materialize(
        group_counts.groupBy(
            "kind",
            "operator_id",
            "nb_kills",
            when(col("kind") == "match", col("nb_rows")).alias("size"),
            coalesce("match_id", "player_id").isNull().alias("id_is_null"),
        ).agg(count("*").alias("nb_ids"), F.sum("nb_rows").alias("nb_rows"))
    )
    return tuple(
        summary.filter(col("kind") == name) for name in ("cell", "match", "player")
    )


def _aggregate_size_stats(size_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the match count, the mean and standard deviation of sizes, and ``extra_aggs``."""
    mean = size_counts.agg(F.sum("nb_rows") / F.sum("nb_ids")).scalar()
    squared_deviations = size_counts.withColumn(
        "squares", col("nb_ids") * (col("size") - mean) ** 2
    )
    return squared_deviations.agg(
        _sum_or_zero(col("nb_ids")).alias("nb_matches"),
        (F.sum("nb_rows") / F.sum("nb_ids")).alias("size_mean"),
        sqrt(try_divide(F.sum("squares"), F.sum("nb_ids") - 1)).alias("size_stddev"),
        *extra_aggs,
    )


def _compute_chi_square(
    operator_kill_counts: DataFrame, column: str, nb_categories: int
) -> DataFrame:
    """Compute Pearson's chi-square against a uniform distribution, including empty categories."""
    counts = operator_kill_counts.groupBy(column).agg(
        F.sum("nb_rows").alias("observed")
    )
    nb_nonempty = count("*")
    expected = try_divide(F.sum("observed"), lit(nb_categories))
    sum_of_squares = nb_nonempty * (
        var_pop("observed") + (avg("observed") - expected) ** 2
    )
    return counts.agg(
        sum_of_squares / expected + (nb_categories - nb_nonempty) * expected
    )


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))
