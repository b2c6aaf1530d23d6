"""Seeded random orders, samples and faults that do not depend on the order of the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from fragboard.functions.draws import Draws
from fragboard.functions.packing import (
    pack_raw_ids,
    get_string_id_columns,
    unpack_raw_ids,
)
from fragboard.game import LOG_COLUMNS
from fragboard.operators.by_match import apply_per_match
from fragboard.operators.ranking import compute_draw_cutoffs, with_random_position
from fragboard.operators.skew import broadcast_if_small, expand_copies
from fragboard.workspace import materialize_measured

CORRUPTION_RATIO = 0.001
SAMPLE_MATCHES = 1000

# The nine faults by number: the cell that each damages, and the value that it leaves there.
FAULTS = {
    1: ("player_id", "not-a-uuid"),
    2: ("match_id", "not-a-uuid"),
    3: ("operator_id", 0),
    4: ("nb_kills", -1),
    5: ("nb_kills", 200),
    6: ("player_id", None),
    7: ("match_id", None),
    8: ("operator_id", None),
    9: ("nb_kills", None),
}

# A run holds up to 512 neighbouring distinct rows, and up to this many copies of each.
_CHUNK_BITS = 9
_COPIES_PER_CHUNK = 128


def shuffle_rows(rows: DataFrame, seed: int) -> DataFrame:
    """Number the rows from 1 in ``row_no``, in a uniformly random order."""
    copies = _CountedRows(rows, Draws(seed, "order"))
    numbered = with_random_position(copies.packed, copies.nb_rows, copies.with_draw)
    return numbered.select(col("position").alias("row_no"), *rows.columns)


def sample_matches(
    rows: DataFrame, seed: int, nb_matches: int = SAMPLE_MATCHES
) -> DataFrame:
    """All rows of ``nb_matches`` matches, each match being as likely as any other."""
    matches = rows.select("match_id").distinct()
    chosen = matches.orderBy(Draws(seed, "sample").bits("match_id"), "match_id").limit(
        nb_matches
    )
    return rows.join(broadcast_if_small(chosen), "match_id", "left_semi").select(
        rows.columns
    )


def corrupt_rows(
    rows: DataFrame, seed: int, ratio: float = CORRUPTION_RATIO
) -> DataFrame:
    """Give exactly floor(n * ratio) rows a ``fault``, with the damaged cells in ``out_*``."""
    copies = _CountedRows(rows, Draws(seed, "faults"))
    drawn = copies.with_draw(copies.packed)
    cutoff = compute_fault_cutoffs(
        drawn, [], ratio, min_rows=lit(max(copies.nb_rows, 1))
    ).scalar()
    faulty = drawn.withColumn("cutoff", cutoff).withColumn("fault", fault())
    return faulty.select(
        *rows.columns,
        "fault",
        *[apply_fault(name).alias(f"out_{name}") for name in LOG_COLUMNS],
    )


def compute_fault_cutoffs(
    drawn: DataFrame, by: Sequence[str], ratio: float, min_rows: Column
) -> DataFrame:
    """The highest ``draw`` to be damaged in each group, which has at least ``min_rows`` rows."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"The corruption ratio must lie between 0 and 1, not {ratio}")
    return compute_draw_cutoffs(drawn, by, ratio, min_rows)


def fault() -> Column:
    """A uniformly chosen fault for a row whose ``draw`` is within its ``cutoff``, else null."""
    number = (pmod(xxhash64("draw"), lit(len(FAULTS))) + 1).cast("int")
    return when(col("draw") <= col("cutoff"), number)


def apply_fault(name: str) -> Column:
    """The cell ``name`` after the row's ``fault``, if it has one."""
    cell = col(name)
    for number, (target, value) in FAULTS.items():
        if target == name:
            literal = (
                lit(value).cast("smallint") if isinstance(value, int) else lit(value)
            )
            cell = when(col("fault") == number, literal).otherwise(cell)
    return cell


class _CountedRows:
    """The rows of a table, counted and made ready to get a draw each.

    A log has no key, so a row is known by its values and by which copy of them it is. The rows are
    stored match by match, with packed ids and without their draws, which would not compress.
    """

    def __init__(self, rows: DataFrame, draws: Draws):
        self._columns = rows.columns
        self._ids = sorted(get_string_id_columns(rows))
        self._draws = draws
        packed = pack_raw_ids(rows, self._ids)
        if "match_id" in self._ids:
            counted = apply_per_match(packed, self._count, presort=True)
        else:
            counted = self._count(packed)
        first_run = shiftright(monotonically_increasing_id(), _CHUNK_BITS)
        stored, self.nb_rows = materialize_measured(
            counted.withColumn("run", first_run), zeroifnull(F.sum("nb_copies"))
        )
        overflow = floor(col("copy_no") / _COPIES_PER_CHUNK)
        run = when(overflow == 0, col("run")).otherwise(xxhash64("run", overflow))
        self.packed = expand_copies(stored).withColumn("run", run)

    def with_draw(self, packed: DataFrame) -> DataFrame:
        """Restore rows of `packed`, each with its run and its own ``draw``."""
        # A hash skips nulls, so it has to be told where they are.
        nulls = [col(name).isNull() for name in self._columns]
        draw = self._draws.stream("copy").bits(
            self._draws.bits(*self._columns, *nulls), "copy_no"
        )
        return unpack_raw_ids(packed, self._ids).select(
            "run", *self._columns, draw.alias("draw")
        )

    def _count(self, packed: DataFrame) -> DataFrame:
        counted = packed.groupBy(self._columns).agg(count("*").alias("nb_copies"))
        return counted.sortWithinPartitions(
            *dict.fromkeys([*self._ids, *self._columns])
        )
