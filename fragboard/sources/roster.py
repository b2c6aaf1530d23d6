"""The roster: the set of operator ids allowed in a valid log row."""

import json
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, from_json, get, lit

from fragboard.game import OPERATOR_IDS
from fragboard.operators.ranking import with_sorted_position
from fragboard.operators.skew import broadcast_if_small
from fragboard.sources.local import create_local_table

MAX_LISTED_OPERATORS = 1024


class Roster:
    """A set of operator ids, given as values or as a DataFrame with an ``operator_id`` column.

    A DataFrame of up to ``max_listed`` rows is inlined into query plans as literals, which allows
    predicate pushdown. A larger one remains a DataFrame and is joined.
    """

    def __init__(
        self,
        operators: Iterable[int] | DataFrame,
        max_listed: int = MAX_LISTED_OPERATORS,
    ):
        if isinstance(operators, DataFrame):
            ids_df = operators.select("operator_id")
            head = ids_df.take(max_listed + 1)
            self._operators = (
                ids_df if len(head) > max_listed else sorted(row[0] for row in head)
            )
        else:
            self._operators = sorted(set(map(int, operators)))

    def contains(self, operator_id: Column) -> Column:
        """Return a boolean column that is true where ``operator_id`` is on the roster."""
        return operator_id.isin(self._operators)

    @cached_property
    def size(self) -> int:
        return len(self._operators) if self._is_listed else self._operators.count()

    def extended(self, operators: Iterable[int]) -> "Roster":
        """Return a new roster that also includes ``operators``, with duplicates removed."""
        if self._is_listed:
            return Roster([*self._operators, *operators])
        added_df = create_local_table(
            self._operators.sparkSession, "operator_id bigint", zip(operators)
        )
        return Roster(self._operators.union(added_df).distinct())

    def lowest(self, count: int) -> list[int]:
        """Return up to ``count`` of the lowest ids, in ascending order."""
        if self._is_listed:
            return self._operators[:count]
        return [row[0] for row in self._operators.orderBy("operator_id").take(count)]

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add the 1-based ``position`` of each ``operator_id`` in the sorted roster."""
        if self._is_listed:
            return df.withColumn(
                "position", array_position(self._array, col("operator_id"))
            )
        return df.join(self._numbered, "operator_id", "left")

    def with_operator(self, df: DataFrame) -> DataFrame:
        """Add the ``operator_id`` at each ``position``; position 0 maps to null."""
        if self._is_listed:
            index = col("position").cast("int") - 1
            return df.withColumn("operator_id", get(self._array, index))
        return df.join(self._numbered, "position", "left")

    @property
    def _is_listed(self) -> bool:
        return isinstance(self._operators, list)

    @property
    def _array(self) -> Column:
        return from_json(lit(json.dumps(self._operators)), "array<bigint>")

    @property
    def _numbered(self) -> DataFrame:
        return broadcast_if_small(
            with_sorted_position(self._operators, [], ["operator_id"])
        )


DEFAULT_ROSTER = Roster(OPERATOR_IDS)
