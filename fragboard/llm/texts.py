"""Vectorized word splitting for Arrow text batches, without allocating a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    cumulative_sizes = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = np.searchsorted(
            cumulative_sizes,
            cumulative_sizes[start] - sizes[start] + max_size,
            side="right",
        )
        yield slice(start, start := max(int(stop), start + 1))


def iter_text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``max_bytes`` each, to bound a task's working memory.

    Unused Arrow memory is released afterwards, since the worker is long-lived and may go idle.
    """
    yield from split_by_size(np.diff(to_utf8_buffer(texts)[1]), max_bytes)
    pa.default_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets: text i is ``data[offsets[i]:offsets[i + 1]]``.

    Nulls are treated as empty strings.
    """
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at the text offsets and after each byte i where ``split_mask[i]`` is true.

    Returns the segments and their start offsets in ``data``.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers),
        boundaries[:-1],
    )


def split_words(
    texts: pa.Array, class_by_byte: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words and their offsets: text i has ``words[offsets[i]:offsets[i + 1]]``.

    A word is a maximal run of bytes of the same class. Bytes of class 0 are delimiters.
    """
    data, offsets = to_utf8_buffer(texts)
    classes = class_by_byte[data]
    runs, starts = cut(data, offsets, classes[1:] != classes[:-1])
    is_word = classes[starts] != 0
    return runs.filter(is_word).dictionary_encode(), np.searchsorted(
        starts[is_word], offsets
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
