"""Export anonymized and sampled logs for downstream consumers."""

from pyspark.sql import DataFrame

from fragboard.operators.anonymize import rekey_matches
from fragboard.operators.sampling import SAMPLE_MATCHES, sample_matches
from fragboard.sources.logs import write_log
from fragboard.workspace import materialize


def export_anonymized(df: DataFrame, output_folder: str) -> None:
    """Write valid rows as daily logs with new match ids, keeping no mapping to the originals."""
    write_log(rekey_matches(df), output_folder, by_day=True)


def export_sample(
    df: DataFrame, output_path: str, seed: int, num_matches: int = SAMPLE_MATCHES
) -> DataFrame:
    """Write a random sample of complete matches as a single log, and return the sampled rows."""
    sample_df = materialize(sample_matches(df, seed, num_matches))
    write_log(sample_df, output_path, compress=False)
    return sample_df
