"""Generate synthetic logs and use them to load-test the daily job."""

from datetime import date
from timeit import timeit

from pyspark.sql import DataFrame, SparkSession

from fragboard.operators.sampling import CORRUPTION_RATIO
from fragboard.operators.synthetic import BATCH_MATCHES, SyntheticLog
from fragboard.plans.backfill import backfill, get_preceding_days
from fragboard.plans.daily import process_and_report
from fragboard.sources.logs import write_log
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import SnapshotStore

MILLION = 1_000_000


def generate_log(
    spark: SparkSession,
    path: str,
    nb_matches: int,
    seed: int,
    corruption_ratio: float = 0.0,
    roster: Roster = DEFAULT_ROSTER,
) -> DataFrame:
    """Overwrite ``path`` with a synthetic log of ``nb_matches`` matches in random order.

    Return the same rows unshuffled, in match order.
    """
    return _write(
        spark, SyntheticLog(nb_matches, seed, corruption_ratio, None, roster), path
    )


def generate_bulk_log(
    spark: SparkSession,
    path: str,
    millions: float,
    seed: int,
    corruption_ratio: float = CORRUPTION_RATIO,
    batch_size: int = BATCH_MATCHES,
    roster: Roster = DEFAULT_ROSTER,
) -> DataFrame:
    """Like `generate_log`, but for ``millions`` of matches, in batches that share no players."""
    log = SyntheticLog(
        round(millions * MILLION), seed, corruption_ratio, batch_size, roster
    )
    return _write(spark, log, path)


def rehearse(
    store: SnapshotStore,
    sample_log_path: str,
    day: date,
    nb_matches: int,
    seed: int,
    roster: Roster = DEFAULT_ROSTER,
) -> dict[str, float]:
    """Run a load test against an empty store and return each step's duration in seconds.

    Backfill the store from the sample log, generate a corrupted log of ``nb_matches`` matches
    under the store's root, and run the daily job on it.
    """
    if store.operator_boards.days() or store.match_boards.days():
        raise ValueError(f"A rehearsal would replace the snapshots in {store.root}")
    spark = store.spark
    log_path = f"{store.root}/rehearsal/matches{day:%Y%m%d}.log"
    steps = {
        "backfill": lambda: backfill(
            store, sample_log_path, get_preceding_days(day), roster
        ),
        "generate": lambda: generate_log(
            spark, log_path, nb_matches, seed, CORRUPTION_RATIO, roster
        ),
        "process": lambda: process_and_report(store, log_path, day, roster),
    }
    return {name: timeit(step, number=1) for name, step in steps.items()}


def _write(spark: SparkSession, log: SyntheticLog, path: str) -> DataFrame:
    write_log(log.rows(spark), path)
    return log.rows(spark, shuffled=False)
