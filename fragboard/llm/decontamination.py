"""Detection and removal of documents contaminated with benchmark text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from fragboard.llm.columns import document_join_condition
from fragboard.llm.positional_index import PositionalIndex
from fragboard.operators.skew import broadcast_if_small
from fragboard.workspace import materialize_result

WINDOW_WORDS = 10


def measure_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Aggregate the `PositionalIndex.matches` of the benchmark items for each indexed row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by any match), ``item_ids``
    (distinct matched ids, sorted as strings) and ``contaminated``. Duplicate rows are preserved.
    Null and empty texts are never contaminated, nor is any text if the benchmark is empty. An item
    with a null id counts toward ``n_hit`` but is omitted from ``item_ids``.
    """
    row_key = ["segment", "slot"]
    preceding_window = (
        Window.partitionBy(*row_key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = col("end") - greatest("start", F.max("end").over(preceding_window))
    hits_df = (
        index.matches(benchmark_df, window_words, slop)
        .withColumn("new_words", greatest(new_words, lit(0)))
        .groupBy(*row_key)
        .agg(
            F.sum("new_words").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
    )
    return index.documents.join(hits_df, row_key, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows `measure_contamination` would flag, leaving the rest and their duplicates.

    Rows with null or duplicate ids are each evaluated by their own text. ``docs`` is scanned twice.
    """

    def find_contaminated_keys() -> DataFrame:
        matches_df = PositionalIndex.build(docs).matches(
            benchmark_df, window_words, slop
        )
        return matches_df.select("doc_id", "text_hash").distinct()

    contaminated_df = broadcast_if_small(materialize_result(find_contaminated_keys))
    return docs.join(
        contaminated_df, document_join_condition(docs, contaminated_df), "left_anti"
    )
