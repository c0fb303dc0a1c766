"""Helpers for processing Arrow batches of text inside tasks, chunked to bound worker memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

SPACE, NEWLINE = 0x20, 0x0A

_CHUNK_BYTES = 1 << 20


class WordBuffer(NamedTuple):
    """Contiguous buffer of the words in a batch of texts, each ASCII-lowercased and followed by one space."""

    data: np.ndarray
    offsets: np.ndarray
    per_text: np.ndarray


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Passing bytes keeps invalid UTF-8 from failing a task."""
    return coalesce(text, lit("")).cast("binary")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the ``len(values) + 1`` offsets delimiting the values."""
    large_values = values.cast(pa.large_binary())
    _, offset_buffer, data = large_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), -1)


def split_words(texts: pa.Array) -> WordBuffer:
    """Split texts into words on ASCII whitespace."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    is_whitespace = (data == SPACE) | (data - np.uint8(0x09) <= 4)
    is_word_end = is_whitespace & ~np.append(True, is_whitespace[:-1])
    lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    lowercased[is_word_end] = SPACE
    word_bytes = lowercased[is_word_end | ~is_whitespace]
    word_counts = np.diff(np.searchsorted(np.flatnonzero(is_word_end), offsets))
    return WordBuffer(
        word_bytes, np.append(0, np.flatnonzero(word_bytes == SPACE) + 1), word_counts
    )


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the indices 0 to ``size - 1`` for each segment size, concatenated."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive chunks, each exceeding ``target_size`` by at most the size of one item."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < end
    ]


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, n_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``n_bytes`` in ``column``, which must be binary and non-null."""
    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch[column]).to_numpy(), n_bytes):
            yield batch[chunk]


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` to small chunks of UTF-8 texts in an Arrow UDF. Nulls are passed as empty values."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk])
                for chunk in chunk_by_size(
                    pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
                )
            ]
        )

    return arrow_udf(apply_in_chunks, result_type)(to_utf8_bytes(text))


def sum_over_rows(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn`` returns: first per partition, then element-wise in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "place long, value double")
    sparse_sums = (
        partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[sparse_sums["place"].to_numpy()] = sparse_sums["value"].to_numpy()
    return sums
