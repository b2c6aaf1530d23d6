"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a higher-order
    function. Binding it to a lambda variable keeps the cost linear in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` for each document.

    The hash distinguishes documents with null or duplicate ids.
    """
    return docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )


def document_join_condition(docs: DataFrame, keys_df: DataFrame) -> Column:
    """Build the condition joining documents to a stored table keyed by `select_keyed_texts`."""
    same_id = docs["doc_id"].eqNullSafe(keys_df["doc_id"])
    return same_id & (xxhash64(docs["text"]) == keys_df["text_hash"])
