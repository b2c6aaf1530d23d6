"""Sparse player vectors, with one dimension per operator that has been played.

Each row stores only the operators that player used, so its size is independent of the roster size.
"""

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from fragboard.sources.local import create_local_table


def compute_operator_totals(picks: DataFrame) -> DataFrame:
    """Sum row counts and kills per operator from the output of `aggregate_operator_picks`."""
    return picks.groupBy("operator_id").agg(
        F.sum("nb_rows").alias("nb_rows"), F.sum("total_kills").alias("total_kills")
    )


class PickVectors:
    """Player vectors built from the materialized output of `aggregate_operator_picks`.

    ``operator_ids``, ``nb_rows`` and ``total_kills`` describe the operator at each vector index.
    """

    def __init__(self, picks: DataFrame):
        self._picks = picks
        totals = np.array(
            sorted(compute_operator_totals(picks).collect()), np.int64
        ).reshape(-1, 3)
        self.operator_ids, self.nb_rows, self.total_kills = totals.T
        self.size = len(totals)

    def players(self) -> DataFrame:
        """Return one row per player, with ``picks`` as sorted ``(position, nb_rows)`` structs."""
        spark = self._picks.sparkSession
        indexed_ids = enumerate(self.operator_ids.tolist())
        operator_index = create_local_table(
            spark, "position int, operator_id bigint", indexed_ids
        )
        by_player = self._picks.join(operator_index, "operator_id").groupBy("player_id")
        return by_player.agg(
            F.sum("nb_rows").alias("nb_rows"),
            F.sum("total_kills").alias("total_kills"),
            sort_array(collect_list(struct("position", "nb_rows"))).alias("picks"),
        )


def operator_pick_shares() -> Column:
    """Return the fraction of a player's rows for each operator they picked."""
    return transform("picks.nb_rows", lambda count: count / col("nb_rows"))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector via JSON, since Spark SQL has no function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(concat_ws("", to_json(struct(vector))), schema)["vector"]


def compute_gram_matrix(df: DataFrame, vector: Column, size: int) -> np.ndarray:
    """Sum the outer product of ``vector`` with itself over ``df``, which must not be empty.

    The sum is distributed; only the ``size`` x ``size`` result is collected to the driver.
    """
    vectors = MLUtils.convertVectorColumnsFromML(df.select(vector.alias("vector")))
    return RowMatrix(vectors, numCols=size).computeGramianMatrix().toArray()
