"""A predicate pushdown barrier that evaluates expensive columns only once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the values instead of recomputing them.

    Spark inlines a column's expression into every pushed-down predicate, which multiplies the cost
    of an expensive expression. Predicates on the output of a generator such as ``inline`` are not
    pushed down. The new columns are placed last.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_columns, inline(array(struct(*columns)))
    )
