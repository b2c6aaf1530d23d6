"""Synthetic, corrupted, shuffled and sampled logs. Output is deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession

from fragboard.game import LOG_COLUMNS
from fragboard.operators import sampling
from fragboard.plans import generate
from fragboard.plans.exports import export_sample
from fragboard.queries.dataset import SEED, Dataset
from fragboard.workspace import create_scratch_folder

BULK_BATCHES = 10


def generate_log(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write a valid synthetic log with as many matches as the input log, and return its rows."""
    dataset = Dataset(spark, data_dir)
    path = create_scratch_folder(spark, "generated")
    log_df = generate.generate_log(
        spark, path, dataset.count_matches(), seed, roster=dataset.roster
    )
    return log_df.select("match_no", "player_no", *LOG_COLUMNS)


def generate_log_bulk(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Write a synthetic log in ten independent batches with injected faults, and return its rows.

    The total number of matches is based on the match count of the input log.
    """
    dataset = Dataset(spark, data_dir)
    batch_size = -(-dataset.count_matches() // BULK_BATCHES)
    log_df = generate.generate_bulk_log(
        spark,
        create_scratch_folder(spark, "generated"),
        millions=BULK_BATCHES * batch_size / generate.MILLION,
        seed=seed,
        batch_size=max(batch_size, 1),
        roster=dataset.roster,
    )
    return log_df.select("batch_no", *LOG_COLUMNS, "fault")


def corrupt_log(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Corrupt exactly one in a thousand valid rows, and return the rows before and after."""
    return sampling.corrupt_rows(Dataset(spark, data_dir).rows, seed)


def shuffle_log(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return all rows of the input log, including invalid ones, numbered in random order."""
    return sampling.shuffle_rows(Dataset(spark, data_dir).match_log, seed)


def sample_matches(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write a log of 1,000 randomly sampled complete matches, and return its rows."""
    return export_sample(
        Dataset(spark, data_dir).rows, create_scratch_folder(spark, "sample"), seed
    )
