"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. A *segment* is a few megabytes of consecutive documents, and
holds one posting list per term: the positions at which the term occurs in the segment. Posting
lists and tasks are bounded by the segment size regardless of term or passage frequency, and
building the index requires no shuffle. A search shuffles only the posting lists of its query terms.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fragboard.llm.columns import select_keyed_texts, sanitize_text
from fragboard.llm.tasks import prepare_python_tasks
from fragboard.llm.texts import (
    iter_text_chunks,
    concat_ranges,
    split_by_size,
    split_words,
    to_utf8_buffer,
)
from fragboard.workspace import materialize, materialize_measured, create_scratch_folder

SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 8 << 20

_WORD_BYTE_CLASSES = np.zeros(256, np.uint8)
_WORD_BYTE_CLASSES[[*(digits + ascii_lowercase).encode(), *range(0x80, 0x100)]] = 1

_NO_TERM = -1
_POSITION_SENTINEL = 1 << 31
_CANDIDATE_BATCH_SIZE = 1 << 20

# Each row is either a posting list (delta-encoded 32-bit positions) or a document's metadata.
_DOCUMENT_COLUMNS = ("segment", "slot", "doc_id", "text_hash")
_INDEX_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_DOCUMENT_COLUMNS, "n_words")]
    + [("term", pa.binary()), ("gaps", pa.binary())]
)
_MATCH_SCHEMA = (
    "segment bigint, slot bigint, doc_id bigint, text_hash bigint, "
    "item_id string, start bigint, end bigint"
)


class PositionalIndex:
    """A positional inverted index stored as Parquet at ``path``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, spark: SparkSession, path: str):
        prepare_python_tasks(spark)
        self._spark = spark
        self._table = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index the ``text`` column into the new directory ``path``, or scratch space by default.

        Null text has no words. Rows with a null or duplicate ``doc_id`` are indexed separately.
        """

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = (
                batch[span]
                for batch in batches
                for span in iter_text_chunks(batch["text"], segment_bytes)
            )
            for segment_id, segment in enumerate(
                segments, start=TaskContext.get().partitionId() << 32
            ):
                yield from _index_segment(segment, segment_id)

        spark = docs.sparkSession
        prepare_python_tasks(spark)
        index_df = select_keyed_texts(docs).mapInArrow(
            index_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        output_path = path or f"{create_scratch_folder(spark, 'index')}/segments"
        index_df.write.parquet(output_path)
        return cls(spark, output_path)

    @property
    def documents(self) -> DataFrame:
        """Each indexed row's ``segment``, ``slot``, ``doc_id``, ``text_hash`` and ``n_words``."""
        return self._table.filter(col("slot").isNotNull()).select(
            *_DOCUMENT_COLUMNS, "n_words"
        )

    def matches(
        self,
        items: DataFrame,
        window_words: int,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Search the documents for every ``window_words``-word window of each item's ``text``.

        A shorter item forms a single window, and an item without words has none. With ``slop``, a
        window also matches if its words occur in order with up to that many others between them.

        Returns the document key columns, ``item_id`` as a string, and the zero-based word offsets
        ``start`` (inclusive) and ``end`` (exclusive). Overlapping matches of an item are merged.
        Items with the same id, or with a null id, are treated as one item. There is no limit on the
        number of items: they are broadcast sequentially in blocks of about ``block_bytes``.
        """
        if window_words < 1 or slop < 0:
            raise ValueError("A window needs a word, and the slop cannot be negative")
        items = items.select(
            col("item_id").cast("string"), sanitize_text("text").alias("text")
        )
        size_expr = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        items, num_bytes = materialize_measured(items.distinct(), size_expr)
        num_blocks = max(math.ceil((num_bytes or 0) / block_bytes), 1)
        block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        match_dfs = [
            self._search(
                _Windows(items.filter(block_col == block_id).toArrow(), window_words),
                slop,
            )
            for block_id in range(num_blocks)
        ]
        return reduce(DataFrame.union, match_dfs)

    def _search(self, windows: "_Windows", slop: int) -> DataFrame:
        term_ids = np.arange(len(windows.vocabulary))
        terms_df = self._spark.createDataFrame(
            pa.table({"term": windows.vocabulary, "no": term_ids})
        )
        broadcast_windows = self._spark.sparkContext.broadcast(windows)

        def search(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, broadcast_windows.value, slop)

        joined_df = self._table.join(broadcast(terms_df), "term", "left").drop("term")
        filtered_df = joined_df.filter(coalesce("no", "slot").isNotNull())
        matches_df = materialize(
            filtered_df.groupBy("segment").applyInArrow(search, _MATCH_SCHEMA)
        )
        broadcast_windows.destroy()
        return matches_df


class _Windows:
    """The distinct windows of a block of items, as rows of term ids, mapped to their items."""

    def __init__(self, items: pa.Table, window_words: int):
        words, offsets = _words(items["text"].combine_chunks())
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self.vocabulary = words.dictionary.cast(pa.binary())
        self.item_ids = encoded_ids.dictionary

        lengths = np.diff(offsets)
        num_windows = np.maximum(lengths - window_words + 1, lengths > 0)
        item_rows = np.repeat(np.arange(len(lengths)), num_windows)
        positions = concat_ranges(offsets[:-1], num_windows)[:, None] + np.arange(
            window_words
        )
        terms = words.indices.to_numpy().take(positions, mode="clip")
        terms[positions >= offsets[item_rows + 1, None]] = _NO_TERM
        self.terms, window_ids, self.nb_items = np.unique(
            terms, axis=0, return_inverse=True, return_counts=True
        )
        self._items = encoded_ids.indices.to_numpy()[
            item_rows[np.argsort(window_ids)]
        ].astype(np.int64)
        self._first_items = np.cumsum(self.nb_items) - self.nb_items

    def items_of(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated `item_ids` indices of the items that contain each window."""
        return self._items[
            concat_ranges(self._first_items[window_ids], self.nb_items[window_ids])
        ]


class _Postings:
    """One segment's posting lists for the query terms."""

    def __init__(self, posting_lists: pa.Table, num_terms: int):
        posting_lists = posting_lists.sort_by("no")
        data, offsets = to_utf8_buffer(posting_lists["gaps"].combine_chunks())
        self.counts = np.zeros(num_terms, np.int64)
        self.counts[posting_lists["no"].to_numpy()] = np.diff(offsets) // 4
        self._firsts = np.cumsum(self.counts) - self.counts
        prefix_sums = np.cumulative_sum(
            data.view("<i4"), dtype=np.int64, include_initial=True
        )
        self._positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self._firsts], self.counts
        )
        keys = np.repeat(np.arange(num_terms) << 32, self.counts) + self._positions
        self._keys = np.concatenate([[-(1 << 62)], keys, [1 << 62]])

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return self._positions[concat_ranges(self._firsts[terms], self.counts[terms])]

    def nearest(
        self, terms: np.ndarray, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """Return each term's nearest occurrence from its position, in the direction of ``step``.

        Terms with no such occurrence get an out-of-range sentinel position.
        """
        base = terms.astype(np.int64) << 32
        indices = np.searchsorted(self._keys, base + positions + (step < 0)) - (
            step < 0
        )
        return np.clip(
            self._keys[indices] - base, -_POSITION_SENTINEL, _POSITION_SENTINEL
        )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return split_words(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)


def _index_segment(docs: pa.RecordBatch, segment_id: int) -> Iterator[pa.RecordBatch]:
    def build_batch(num_rows: int, **columns) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA}
        return pa.record_batch(
            nulls | columns | {"segment": np.full(num_rows, segment_id)}
        )

    words, doc_offsets = _words(docs["text"])
    key_columns = {name: docs[name] for name in ("doc_id", "text_hash")}
    yield build_batch(
        len(docs),
        slot=np.arange(len(docs)),
        n_words=np.diff(doc_offsets),
        **key_columns,
    )

    terms = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(terms << 32 | np.arange(len(terms))).astype("<i4")
    term_offsets = np.cumulative_sum(
        np.bincount(terms), dtype=np.int32, include_initial=True
    )
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
    buffers = [None, pa.py_buffer(4 * term_offsets), pa.py_buffer(gaps)]
    posting_lists = pa.Array.from_buffers(pa.binary(), len(term_offsets) - 1, buffers)
    yield build_batch(
        len(posting_lists), term=words.dictionary.cast(pa.binary()), gaps=posting_lists
    )


def _search_segment(segment: pa.Table, windows: _Windows, slop: int) -> pa.Table:
    docs = segment.filter(segment["slot"].is_valid()).sort_by("slot")
    postings = _Postings(
        segment.filter(segment["no"].is_valid()), len(windows.vocabulary)
    )
    doc_offsets = np.cumulative_sum(docs["n_words"].to_numpy(), include_initial=True)
    spans = np.empty((3, 0), np.int64)
    for window_ids, start, end in _find_occurrences(windows.terms, postings, slop):
        within_doc = (
            end <= doc_offsets[np.searchsorted(doc_offsets, start, side="right")]
        )
        window_ids, start, end = _merge_overlapping_spans(
            window_ids[within_doc], start[within_doc], end[within_doc]
        )
        for batch in split_by_size(windows.nb_items[window_ids], _CANDIDATE_BATCH_SIZE):
            span_bounds = np.repeat(
                [start[batch], end[batch]], windows.nb_items[window_ids[batch]], axis=1
            )
            spans = _merge_overlapping_spans(
                *np.hstack([spans, [windows.items_of(window_ids[batch]), *span_bounds]])
            )
    item_indices, start, end = spans
    slot = np.searchsorted(doc_offsets, start, side="right") - 1
    doc_columns = {name: docs[name].take(slot) for name in _DOCUMENT_COLUMNS}
    span_bounds = {"start": start - doc_offsets[slot], "end": end - doc_offsets[slot]}
    return pa.table(
        doc_columns | {"item_id": windows.item_ids.take(item_indices)} | span_bounds
    )


def _find_occurrences(
    terms: np.ndarray, postings: _Postings, slop: int
) -> Iterator[np.ndarray]:
    """Yield the window id, start and end of every window occurrence, in batches.

    Candidates come from the posting list of the window's rarest term. The other terms, rarest
    first, prune candidates that lack them at the expected offset from that term. Forward and
    backward scans then shrink each remaining candidate to the minimal span containing the words in
    order.
    """
    # Short windows are padded with _NO_TERM, which indexes the appended sentinel and sorts last.
    counts = np.append(postings.counts, _POSITION_SENTINEL)
    candidate_windows = np.flatnonzero((counts > 0)[terms].all(axis=1))
    terms = terms[candidate_windows]
    frequency_order = np.argsort(counts[terms], axis=1)
    rows = np.arange(len(candidate_windows))
    rarest_terms = terms[rows, frequency_order[:, 0]]
    for batch in split_by_size(postings.counts[rarest_terms], _CANDIDATE_BATCH_SIZE):
        row = np.repeat(rows[batch], postings.counts[rarest_terms[batch]])
        anchor = postings.positions(rarest_terms[batch])
        for columns in frequency_order.T[1:]:
            term = terms[row, columns[row]]
            offset = columns[row] - frequency_order[row, 0]
            min_position = anchor + offset - slop * (offset < 0)
            in_range = (term == _NO_TERM) | (
                postings.nearest(term, min_position, 1) <= min_position + slop
            )
            row, anchor = row[in_range], anchor[in_range]
        candidate_terms = terms[row]
        last = _extend_match(
            candidate_terms, frequency_order[row, 0], anchor, postings, 1
        )
        start = _extend_match(
            candidate_terms, candidate_terms.shape[1], last + 1, postings, -1
        )
        last = _extend_match(candidate_terms, 0, start, postings, 1)
        within_slop = (start >= 0) & (
            last - start < (candidate_terms != _NO_TERM).sum(axis=1) + slop
        )
        yield np.stack([candidate_windows[row], start, last + 1])[:, within_slop]


def _extend_match(
    terms: np.ndarray,
    anchor_column: np.ndarray | int,
    anchor: np.ndarray,
    postings: _Postings,
    step: int,
) -> np.ndarray:
    """Greedily match terms past ``anchor_column`` in direction ``step``; return final positions."""
    position = anchor.copy()
    for column in range(terms.shape[1])[::step]:
        should_advance = ((column - anchor_column) * step > 0) & (
            terms[:, column] != _NO_TERM
        )
        position[should_advance] = postings.nearest(
            terms[should_advance, column], position[should_advance] + step, step
        )
    return position


def _merge_overlapping_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans within each group."""
    starts = np.sort(group_ids << 32 | start)
    ends = np.sort(group_ids << 32 | end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])
