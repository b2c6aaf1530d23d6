"""Pack tokenized documents into training sequences using first-fit decreasing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently.
A random group has the same length distribution as the corpus, so the result is nearly as efficient
as packing globally.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from fragboard.llm.columns import sanitize_text
from fragboard.llm.texts import iter_text_chunks, concat_ranges, to_utf8_buffer
from fragboard.llm.tokens import SharedTokenizer
from fragboard.operators.skew import get_shuffle_partitions

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, lot bigint, ids binary"
_CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _CHUNK_FIELDS)}>>"
)

# Per-document overhead added to the text size, so that groups of empty documents stay bounded.
_BYTES_PER_DOCUMENT = 256

# Use at least one task per this many groups, even if the session has fewer shuffle partitions.
_GROUPS_PER_TASK = 32


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents, each followed by ``separator_id``, into sequences of ``length`` tokens."""

    tokenizer: SharedTokenizer
    length: int = 2048
    separator_id: int = 1
    pad_id: int = 0
    group_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self):
        if min(self.length, self.group_bytes) < 1:
            raise ValueError("Sequences and groups need a positive size")

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row of `SEQUENCE_SCHEMA` per sequence.

        ``ids`` holds ``n_tokens`` token ids as little-endian 32-bit integers, padded to ``length``
        unless their count is a power of two. ``pieces`` maps each ``offset`` to a token range of a
        document. Only documents longer than a sequence are split, into full-length chunks and a
        remainder. Null or empty text yields only the separator. Every row is packed, including
        duplicates and rows with a null ``doc_id``; chunks of equal length are placed in id order.
        Empty input yields no sequences. ``docs`` is scanned twice, first to size the groups at
        about ``group_bytes`` of text each.
        """
        texts_df = docs.select(
            col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        (total_bytes,) = texts_df.agg(
            F.sum(octet_length("text") + _BYTES_PER_DOCUMENT)
        ).first()
        num_groups = max(math.ceil((total_bytes or 0) / self.group_bytes), 1)
        hashed_df = texts_df.withColumn(
            "lot", xxhash64(lit(self.seed), "doc_id", "text")
        )
        chunks_df = hashed_df.mapInArrow(self._cut_into_pieces, _CHUNK_SCHEMA)
        group_id = pmod(xxhash64("lot", "start"), lit(num_groups)).cast("int")
        assigned_df = chunks_df.withColumn("group", group_id).drop("lot")

        def pack_group(group: pa.Table) -> pa.Table:
            return self._pack_group(group)

        num_tasks = max(
            min(num_groups, get_shuffle_partitions(docs)),
            math.ceil(num_groups / _GROUPS_PER_TASK),
        )
        grouped = assigned_df.repartitionById(num_tasks, "group").groupBy("group")
        return grouped.applyInArrow(pack_group, SEQUENCE_SCHEMA)

    @property
    def _narrow_id(self) -> np.dtype:
        """The smallest dtype that fits every token id, used for the shuffle."""
        return np.min_scalar_type(max(self.tokenizer.nb_ids - 1, self.separator_id))

    def _cut_into_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hash_counts = Counter()
        partition_id = TaskContext.get().partitionId()

        def salt_duplicate_hash(row_hash: int) -> int:
            """Salt the hash of duplicate rows so that they do not skew a single group."""
            hash_counts[row_hash] += 1
            return (
                row_hash
                if hash_counts[row_hash] == 1
                else hash((row_hash, partition_id, hash_counts[row_hash]))
            )

        for docs in (
            batch[span] for batch in batches for span in iter_text_chunks(batch["text"])
        ):
            ids, bounds = self.tokenizer.encode(docs["text"])
            ids = np.insert(ids.astype(self._narrow_id), bounds[1:], self.separator_id)
            doc_lengths = np.diff(bounds) + 1
            num_chunks = -(-doc_lengths // self.length)
            doc_indices = np.repeat(np.arange(len(docs)), num_chunks)
            starts = self.length * concat_ranges(np.zeros_like(num_chunks), num_chunks)
            lengths = np.minimum(doc_lengths[doc_indices] - starts, self.length)
            columns = {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "lot": np.fromiter(
                    map(salt_duplicate_hash, docs["lot"].to_pylist()), np.int64
                )[doc_indices],
                "ids": _to_binary_array(ids, lengths),
            }
            yield pa.record_batch(columns)

    def _pack_group(self, chunks: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        chunks = chunks.sort_by([("length", "descending"), *tie_breakers])
        bins, offsets = first_fit(chunks["length"].to_pylist(), self.length)
        chunks = chunks.append_column("offset", [offsets]).take(
            np.argsort(bins, kind="stable")
        )
        bin_bounds = np.cumulative_sum(
            np.bincount(bins), dtype=np.int32, include_initial=True
        )
        token_counts = np.add.reduceat(chunks["length"].to_numpy(), bin_bounds[:-1])
        padded_lengths = np.where(
            np.bitwise_count(token_counts) == 1, token_counts, self.length
        )

        ids = (
            to_utf8_buffer(chunks["ids"].combine_chunks())[0]
            .view(self._narrow_id)
            .astype("<u4")
        )
        ids = np.insert(
            ids,
            np.repeat(np.cumsum(token_counts), padded_lengths - token_counts),
            self.pad_id,
        )
        fields = [chunks[name].combine_chunks() for name in _CHUNK_FIELDS]
        chunk_metadata = pa.StructArray.from_arrays(fields, _CHUNK_FIELDS)
        columns = {
            "sequence_id": (chunks["group"][0].as_py() << 32)
            + np.arange(len(token_counts)),
            "n_tokens": token_counts,
            "ids": _to_binary_array(ids, padded_lengths),
            "pieces": pa.ListArray.from_arrays(bin_bounds, chunk_metadata),
        }
        return pa.table(columns)


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per chunk, with its ``ids`` and their CRC-32."""
    chunks_df = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_offset, num_bytes = (
        (4 * col(name)).cast("int") for name in ("offset", "length")
    )
    chunks_df = chunks_df.withColumn(
        "ids", substring("ids", byte_offset + 1, num_bytes)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the first bin it fits in; return the bin indices and in-bin offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree. Finding the first fit and updating the tree both take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[i], offsets[i] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    byte_offsets = np.cumulative_sum(lengths * ids.itemsize, include_initial=True)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
