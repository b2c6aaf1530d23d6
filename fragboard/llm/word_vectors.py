"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector of +1 and -1. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus, so words in similar contexts get similar vectors.
Words are hashed into a fixed number of buckets, so the table size is independent of the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation, whitespace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fragboard.llm.tasks import prepare_python_tasks
from fragboard.llm.texts import iter_text_chunks, split_words

# Punctuation runs count as separate words and case is preserved: both are strong quality signals.
_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(whitespace.encode())] = 0
_BYTE_CLASSES[list(punctuation.encode())] = 2

_INDEX_SIGNS = (1, -1, 1, -1)
_MAX_TABLE_CELLS = 1 << 24
_WORD_BATCH_SIZE = 1 << 14

# Tree aggregation: sliced partial sums are reduced per task group ("team"), then across groups.
_NUM_SLICES = 256
_TASKS_PER_REDUCE_GROUP = 1000
_SLICE_SCHEMA = "slice bigint, team bigint, sums binary"


@dataclass(frozen=True)
class RandomIndexing:
    """Embeds ``buckets`` hashed words in ``dimensions``, using ``window`` neighbours per side."""

    buckets: int = 1 << 15
    dimensions: int = 64
    window: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.buckets * self.dimensions > _MAX_TABLE_CELLS:
            raise ValueError(
                f"The table is broadcast, and may have {_MAX_TABLE_CELLS} cells"
            )

    def learn(self, docs_df: DataFrame) -> np.ndarray:
        """Fit one unit vector per bucket from all words in the ``text`` column.

        Each vector is the word's context vector with the common component removed, plus its own
        index vector, which distinguishes words that share contexts or were never seen.
        """
        prepare_python_tasks(docs_df.sparkSession)
        task_sums_df = docs_df.select("text").mapInArrow(
            self._sum_contexts, _SLICE_SCHEMA
        )
        group_sums_df = task_sums_df.repartition("slice", "team").mapInArrow(
            _sum_slices, _SLICE_SCHEMA
        )
        by_slice_df = group_sums_df.withColumn("team", lit(0)).repartition("slice")
        contexts = np.zeros((self.buckets, self.dimensions), np.float32)
        slices = np.array_split(contexts.reshape(-1), _NUM_SLICES)
        for row in by_slice_df.mapInArrow(_sum_slices, _SLICE_SCHEMA).collect():
            slices[row.slice][:] = np.frombuffer(row.sums, np.int64)

        mean_direction = _l2_normalize(contexts.sum(axis=0))
        residuals = _l2_normalize(
            contexts - np.outer(contexts @ mean_direction, mean_direction)
        )
        index_vectors = np.zeros_like(contexts)
        for positions, sign in zip(self._index_places(), _INDEX_SIGNS):
            index_vectors[np.arange(self.buckets), positions] += sign
        return _l2_normalize(residuals + _l2_normalize(index_vectors))

    def pool(self, texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
        """Return one row per text: its mean-pooled word vector followed by three summary features.

        These are the L2 norm of the mean, the mean cosine similarity of adjacent words, and
        ``log1p`` of the word count. A text without words yields all zeros.
        """
        pooled = np.zeros((len(texts), self.dimensions + 3), np.float32)
        for chunk in iter_text_chunks(texts):
            word_ids, offsets = self._words(texts[chunk])
            for row, (start, end) in zip(pooled[chunk], pairwise(offsets.tolist())):
                for block_start in range(start, end, _WORD_BATCH_SIZE):
                    block = vectors.take(
                        word_ids[
                            block_start : min(block_start + _WORD_BATCH_SIZE + 1, end)
                        ],
                        0,
                    )
                    row[:-3] += block[:_WORD_BATCH_SIZE].sum(axis=0)
                    row[-2] += np.vdot(block[1:], block[:-1])
            pooled[chunk] /= np.maximum(np.diff(offsets), 1)[:, None]
            pooled[chunk, -1] = np.log1p(np.diff(offsets))
        pooled[:, -3] = np.linalg.norm(pooled[:, :-3], axis=1)
        return pooled

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts, _BYTE_CLASSES)
        buckets = (
            np.fromiter(map(crc32, words.dictionary.to_pylist()), np.int64)
            % self.buckets
        )
        return buckets[words.indices.to_numpy()], offsets

    def _index_places(self) -> np.ndarray:
        """Return the position of each `_INDEX_SIGNS` entry in every bucket's index vector."""
        shape = (len(_INDEX_SIGNS), self.buckets)
        return np.random.default_rng(self.seed).integers(self.dimensions, size=shape)

    def _sum_contexts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(self.buckets * self.dimensions, np.int64)
        index_positions = self._index_places()
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            word_ids, offsets = self._words(texts)
            text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            for distance in range(1, self.window + 1):
                is_same_text = text_indices[distance:] == text_indices[:-distance]
                left = word_ids[:-distance][is_same_text]
                right = word_ids[distance:][is_same_text]
                for target_ids, context_ids in ((left, right), (right, left)):
                    row_start = target_ids * self.dimensions
                    for positions, sign in zip(index_positions, _INDEX_SIGNS):
                        np.add.at(sums, row_start + positions[context_ids], sign)
        group_id = TaskContext.get().partitionId() // _TASKS_PER_REDUCE_GROUP
        for slice_id, slice_sums in enumerate(np.array_split(sums, _NUM_SLICES)):
            if slice_sums.any():
                yield _build_slice_batch(slice_id, group_id, slice_sums)


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for slice_id, group_id, sums in zip(*batch.columns):
            totals[slice_id.as_py(), group_id.as_py()] += np.frombuffer(
                sums.as_py(), np.int64
            )
    for (slice_id, group_id), sums in totals.items():
        yield _build_slice_batch(slice_id, group_id, sums)


def _build_slice_batch(
    slice_id: int, group_id: int, sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": [slice_id], "team": [group_id], "sums": [sums.tobytes()]}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
