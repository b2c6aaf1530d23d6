"""Synthetic logs for load tests, generated without a shuffle.

Each batch is a grid with one line per match and one column per possible row of a match. Randomly
permuting the grid and keeping the cells within each match's size yields the batch's rows in random
order. Every value is a deterministic function of the seed and the cell, so tasks generate their
partitions independently and a retried task produces the same output.
"""

import json
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from fragboard.functions.draws import Draws
from fragboard.functions.once import with_columns_no_pushdown
from fragboard.game import (
    KILL_COUNTS,
    LOG_COLUMNS,
    MATCH_SIZE_MEAN,
    MATCH_SIZE_STDDEV,
    MAX_MATCH_SIZE,
    MIN_KILLS,
    MIN_MATCH_SIZE,
    PLAYERS_PER_MATCH,
)
from fragboard.operators.sampling import apply_fault, fault, compute_fault_cutoffs
from fragboard.operators.skew import broadcast_if_small
from fragboard.sources.roster import DEFAULT_ROSTER, Roster

BATCH_MATCHES = 100_000
MATCHES_PER_PLAYER = 10

# At 20,000 matches per task, the ids fit in a 1 MB Parquet dictionary.
_CELLS_PER_TASK = 20_000 * MAX_MATCH_SIZE

# Cutoffs are inlined in the query plan for up to this many batches; above that, they are joined.
_MAX_LISTED_CUTOFFS = 10_000


@dataclass(frozen=True)
class SyntheticLog:
    """A generated log of ``nb_matches`` matches, in batches of ``batch_size`` or a single batch.

    Each batch has its own player pool, and match i uses the ten players starting at index 10 * i.
    Each row's player, operator and kills are sampled uniformly. In a batch of n rows, exactly
    floor(n * corruption_ratio) are then corrupted. A final partial batch has a full-size pool.
    """

    nb_matches: int
    seed: int
    corruption_ratio: float = 0.0
    batch_size: int | None = None
    roster: Roster = DEFAULT_ROSTER

    def __post_init__(self):
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError(f"A batch needs at least one match, not {self.batch_size}")

    def rows(self, spark: SparkSession, shuffled: bool = True) -> DataFrame:
        """Generate the log rows in batch order, with batch, match and player numbers and faults.

        If ``shuffled`` is false, the same rows are clustered by match and compress much better.
        Matches with the same lineup are also adjacent, so this holds for any pool size.
        """
        cells = self._cells(spark, shuffled)
        if self.corruption_ratio:
            cells_with_draw = cells.withColumn("draw", self._fault_draw())
            cells = self._with_cutoffs(cells_with_draw).withColumn("fault", fault())
        else:
            cells = cells.withColumn("fault", lit(None).cast("int"))
        log_df = self._with_values(cells).withColumns(
            {c: apply_fault(c) for c in LOG_COLUMNS}
        )
        return log_df.select(
            col("batch_no").cast("int"), "match_no", "player_no", *LOG_COLUMNS, "fault"
        )

    @property
    def _matches_per_batch(self) -> int:
        return max(1, min(self.batch_size or self.nb_matches, self.nb_matches))

    @property
    def _nb_batches(self) -> int:
        return max(0, -(-self.nb_matches // self._matches_per_batch))

    @property
    def _pool_size(self) -> int:
        return max(
            PLAYERS_PER_MATCH,
            round(Fraction(self._matches_per_batch, MATCHES_PER_PLAYER)),
        )

    def _draws(self, purpose: str) -> Draws:
        return Draws(self.seed, f"synthetic/{purpose}")

    def _cells(self, spark: SparkSession, shuffled: bool) -> DataFrame:
        per_batch = self._matches_per_batch
        num_cells = self._nb_batches * per_batch * MAX_MATCH_SIZE
        line_index = _integer_divide(col("id"), MAX_MATCH_SIZE)
        grid = _partitioned_range(spark, num_cells, _CELLS_PER_TASK).select(
            _integer_divide(line_index, per_batch).alias("batch_no"),
            (line_index % per_batch).alias("line"),
            (col("id") % MAX_MATCH_SIZE).alias("column"),
        )
        match_no, row_no = col("line"), col("column")
        if shuffled:
            match_no, row_no = self._draws("order").permuted_cell(
                match_no, row_no, (per_batch, MAX_MATCH_SIZE), "batch_no"
            )
        else:
            match_no = self._match_by_lineup(match_no)
        return (
            with_columns_no_pushdown(grid, {"match_no": match_no, "row_no": row_no})
            .filter(col("batch_no") * per_batch + col("match_no") < self.nb_matches)
            .filter(col("row_no") < self._match_size())
        )

    def _match_by_lineup(self, position: Column) -> Column:
        """Return the match number at ``position`` when a batch is ordered by lineup."""
        num_lineups = self._pool_size // math.gcd(self._pool_size, PLAYERS_PER_MATCH)
        # Matches are assigned to lineups round-robin, so the first few may get one extra match.
        base_count, remainder = divmod(self._matches_per_batch, num_lineups)

        def get_match_no(index: Column, per_lineup: int) -> Column:
            return _integer_divide(index, per_lineup) + index % per_lineup * num_lineups

        has_extra_match = position < remainder * (base_count + 1)
        base_match_no = get_match_no(position - remainder, base_count)
        return when(has_extra_match, get_match_no(position, base_count + 1)).otherwise(
            base_match_no
        )

    def _match_size(self) -> Column:
        noise = self._draws("size").normal("batch_no", "match_no")
        size = floor(MATCH_SIZE_MEAN + MATCH_SIZE_STDDEV * noise)
        return least(greatest(size, lit(MIN_MATCH_SIZE)), lit(MAX_MATCH_SIZE))

    def _with_values(self, cells: DataFrame) -> DataFrame:
        cell_keys = ("batch_no", "match_no", "row_no")
        if self.nb_matches > 0 and not self.roster.size:
            raise ValueError("A log cannot be generated from an empty roster")
        player_slot = self._draws("seat").below(PLAYERS_PER_MATCH, *cell_keys)
        index_cols = {
            "player_no": (PLAYERS_PER_MATCH * col("match_no") + player_slot)
            % self._pool_size,
            "position": 1 + self._draws("operator").below(self.roster.size, *cell_keys),
        }
        kills = MIN_KILLS + self._draws("kills").below(len(KILL_COUNTS), *cell_keys)
        return with_columns_no_pushdown(
            self.roster.with_operator(cells.withColumns(index_cols)),
            {
                "player_id": self._draws("player").uuid("batch_no", "player_no"),
                "match_id": self._draws("match").uuid("batch_no", "match_no"),
                "nb_kills": kills.cast("smallint"),
            },
        )

    def _fault_draw(self) -> Column:
        # The hash is injective in its last argument, so draws are unique within a batch.
        cell_no = col("match_no") * MAX_MATCH_SIZE + col("row_no")
        return self._draws("fault").bits("batch_no", cell_no)

    def _with_cutoffs(self, cells: DataFrame) -> DataFrame:
        """Add ``cutoff``: the highest draw that is corrupted in the batch, or null if none is."""
        cutoffs = self._cutoffs(cells.sparkSession)
        if self._nb_batches > _MAX_LISTED_CUTOFFS:
            return cells.join(broadcast_if_small(cutoffs), "batch_no", "left")
        cutoffs_json = json.dumps(
            list(map(dict(cutoffs.collect()).get, range(self._nb_batches)))
        )
        cutoff_array = from_json(lit(cutoffs_json), "array<bigint>")
        return cells.withColumn(
            "cutoff", get(cutoff_array, col("batch_no").cast("int"))
        )

    def _cutoffs(self, spark: SparkSession) -> DataFrame:
        per_batch = self._matches_per_batch
        matches = _partitioned_range(
            spark, max(0, self.nb_matches), _CELLS_PER_TASK // PLAYERS_PER_MATCH
        ).select(
            _integer_divide(col("id"), per_batch).alias("batch_no"),
            (col("id") % per_batch).alias("match_no"),
        )
        row_no = explode(sequence(lit(0), self._match_size() - 1))
        draws_df = matches.withColumn("row_no", row_no).withColumn(
            "draw", self._fault_draw()
        )
        matches_in_batch = least(
            lit(per_batch), self.nb_matches - col("batch_no") * per_batch
        )
        min_rows = matches_in_batch * MIN_MATCH_SIZE
        return compute_fault_cutoffs(
            draws_df, ["batch_no"], self.corruption_ratio, min_rows
        )


def _partitioned_range(
    spark: SparkSession, num_rows: int, rows_per_partition: int
) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-num_rows // rows_per_partition)
    )
    return spark.range(0, num_rows, numPartitions=num_partitions)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
