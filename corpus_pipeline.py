"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the `Corpus` directory containing
the labels and the benchmark. All stages except the last preserve the columns of ``docs``, including
extra ones. Every stage evaluates a row by its own text, even if its id is null or duplicated, and
returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fragboard.llm.corpus import Corpus
from fragboard.llm.decontamination import drop_contaminated
from fragboard.llm.sequence_packing import explode_chunks
from fragboard.llm.simhash import drop_near_duplicates
from fragboard.session import get_session
from fragboard.sources.files import Location
from fragboard.workspace import materialize_result, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return Corpus(spark, sf_dir).quality_classifier().keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Exact duplicates belong to the same cluster, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``.

    All rows are kept, including those with null text.
    """
    redacted = Corpus(spark, sf_dir).secret_scanner().redact(col("text"), col("source"))
    return docs.withColumn("text", redacted).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return their chunks with their ids.

    A null text yields only the separator token. Extra columns are dropped.
    """
    return explode_chunks(Corpus(spark, sf_dir).packer().pack(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the corpus documents.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. The output is deleted once the next stage is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return Corpus(spark, sf_dir).documents
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage to ``checkpoint_dir/<name>``; return outputs by name.

    A checkpoint is published only when complete, and stages that already have one are skipped, so
    repeating the call resumes from the interrupted stage. Each corpus needs its own checkpoint
    directory, on a file system with atomic directory renames.
    """
    root = Location(spark, checkpoint_dir)
    docs = Corpus(spark, sf_dir).documents
    results = {}
    for name, stage in STAGES:
        if not (root / name).exists():
            with root.staging_folder() as staging, scratch_scope():
                stage(spark, docs, sf_dir).write.parquet((staging / name).path)
                (staging / name).publish_as(root / name)
        docs = results[name] = spark.read.parquet((root / name).path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of the tables")
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    parser.add_argument(
        "--memory", default="4g", help="Spark's heap, unless spark-submit set it"
    )
    options = parser.parse_args(argv)
    spark = get_session(settings={"spark.driver.memory": options.memory})
    for name, result_df in run_with_checkpoints(
        spark, options.data, options.output
    ).items():
        print(f"{name}: {result_df.count()} rows")


if __name__ == "__main__":
    main()
