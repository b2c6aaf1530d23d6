"""Exact similarity search over 64-bit fingerprints using pivot distance tables.

A fingerprint's coordinates are its Hamming distances to fixed reference fingerprints, the pivots.
By the triangle inequality, two fingerprints within k bits differ by at most k in every coordinate.
Pairs with a larger maximum difference are pruned, and only the remaining candidates are compared.

Filtering every pair that way would still be quadratic, so some pivots are chosen to provide join
keys. Each of 32 *near* pivots differs from a common origin in its own disjoint pair of bits.
Flipping one bit of a fingerprint changes its distance to the origin and to 31 of them by the same
amount, so a close pair has equal coordinates, relative to the origin, for all but k near pivots.
The near pivots are split into k + 3 bands. The pair matches on at least three full bands and so
shares a *cell*, a hash bucket keyed by those bands. Within a cell, 32 random *far* pivots prune the
candidates. Oversized cells are split again with a new origin until they fit the size limit. No step
introduces false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from fragboard.llm.texts import concat_ranges, split_by_size
from fragboard.operators.components import find_local_components
from fragboard.operators.skew import broadcast_if_small
from fragboard.workspace import materialize, ship_package

_NUM_FAR_PIVOTS = 32
_BANDS_PER_CELL = 3
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class PivotSearch:
    """Links fingerprints within ``max_distance`` bits, with at most ``cell_limit`` rows a cell."""

    max_distance: int
    cell_limit: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.max_distance <= 6:
            raise ValueError(
                "Pivot tables are selective only for distances of 0 to 6 bits"
            )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) between the distinct ``fingerprint`` values.

        The edges form the same connected components as the full set of close pairs. Each task
        returns a spanning forest of its verified pairs, so the edge count of a dense cluster is
        linear rather than quadratic in its size.
        """
        ship_package(fingerprints.sparkSession)
        cells_df = reduce(DataFrame.union, self._small_cells(fingerprints))
        partitioned_df = cells_df.repartition("cell").sortWithinPartitions("cell")
        return partitioned_df.mapInArrow(self._link_cells, "a bigint, b bigint")

    def _small_cells(self, fingerprints: DataFrame) -> Iterator[DataFrame]:
        """Split cells repeatedly, yielding the rows of those within the limit at each level."""
        members = fingerprints.select(
            lit(0).cast("bigint").alias("cell"), "fingerprint"
        )
        for level in count():
            members = self._divide(members, level)
            cell_sizes = members.groupBy("cell").count()
            oversized_cells = broadcast_if_small(
                cell_sizes.filter(col("count") > self.cell_limit)
            )
            if oversized_cells.isEmpty():
                yield members
                return
            yield members.join(oversized_cells, "cell", "left_anti")
            members = materialize(members.join(oversized_cells, "cell", "left_semi"))

    def _divide(self, members: DataFrame, level: int) -> DataFrame:
        """Assign each row to one subcell of its current cell per combination of bands."""
        rng = np.random.default_rng([self.seed, level + 1])
        origin = _random_fingerprints(rng, 1)[0]
        pivot_masks = np.bitwise_or.reduce(
            1 << rng.permutation(64).reshape(-1, 2), axis=1
        )

        def distance_sql(pivot: np.int64) -> str:
            return f"bit_count(fingerprint ^ {pivot}L)"

        relative_distances = [
            f"{distance_sql(origin ^ mask)} - {distance_sql(origin)}"
            for mask in pivot_masks
        ]
        bands = range(self.max_distance + _BANDS_PER_CELL)
        banded_df = members.selectExpr(
            "*",
            *(
                f"xxhash64({', '.join(relative_distances[b :: len(bands)])}) AS band_{b}"
                for b in bands
            ),
        )
        subcell_keys = [
            xxhash64("cell", lit(idx), *(f"band_{band}" for band in key_bands))
            for idx, key_bands in enumerate(combinations(bands, _BANDS_PER_CELL))
        ]
        return banded_df.select(
            explode(array(*subcell_keys)).alias("cell"), "fingerprint"
        )

    def _link_cells(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for cells, fingerprints in _rebatch_by_cell(batches):
            for a, b in self._close_pairs(cells, fingerprints):
                nodes, endpoints = np.unique(
                    np.concatenate([a, b]), return_inverse=True
                )
                roots = nodes[
                    find_local_components(len(nodes), *np.split(endpoints, 2))
                ]
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )

    def _close_pairs(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the fingerprint pairs within ``max_distance`` bits in each cell.

        Candidates come from a sweep along the first pivot coordinate, are pruned by the other
        coordinates, and are verified by exact Hamming distance.
        """
        _, cells, cell_sizes = np.unique(cells, return_inverse=True, return_counts=True)
        non_singleton = cell_sizes[cells] > 1
        cells = cells[non_singleton]
        fingerprints = fingerprints[non_singleton]
        pivots = _random_fingerprints(np.random.default_rng(self.seed), _NUM_FAR_PIVOTS)
        distances = _hamming_distances(pivots[:, None], fingerprints)

        sort_keys = cells * 128 + distances[0]
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        distances = distances[:, order]
        fingerprints = fingerprints[order]
        rows = np.arange(len(sort_keys))
        num_candidates = (
            np.searchsorted(sort_keys, sort_keys + self.max_distance, side="right")
            - rows
            - 1
        )
        for batch in split_by_size(num_candidates, _PAIR_BATCH_SIZE):
            a = np.repeat(rows[batch], num_candidates[batch])
            b = concat_ranges(rows[batch] + 1, num_candidates[batch])
            for coordinate in distances[1:]:
                is_candidate = (
                    np.abs(coordinate[a] - coordinate[b]) <= self.max_distance
                )
                a, b = a[is_candidate], b[is_candidate]
            is_close = (
                _hamming_distances(fingerprints[a], fingerprints[b])
                <= self.max_distance
            )
            yield fingerprints[a[is_close]], fingerprints[b[is_close]]


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by cell into (cell, fingerprint) arrays that never split a cell."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.concatenate([pending, np.stack(batch.columns)], axis=1)
        last_cell_start = np.searchsorted(pending[0], pending[0, -1])
        yield pending[:, :last_cell_start]
        pending = pending[:, last_cell_start:]
    yield pending


def _random_fingerprints(rng: np.random.Generator, size: int) -> np.ndarray:
    return rng.integers(1 << 64, size=size, dtype=np.uint64).view(np.int64)


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int8)
