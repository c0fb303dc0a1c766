"""Document fingerprints based on a homomorphic multiset hash (Bellare and Micciancio, 1997).

A paragraph is a non-empty line. Each is hashed to a wide vector, and a fingerprint is the lane-wise sum of these
vectors. It therefore depends on paragraph counts but not on their order, and can be updated incrementally by adding or
subtracting a paragraph's vector, without reading the rest of the text.

A fingerprint has 384 bytes. Its 32 uniform lanes, modulo 2**32, determine equality. In the other 128 lanes, modulo
2**16, each paragraph contributes +1 or -1, so their cosine similarity estimates the paragraph overlap of two texts.
The hash guards against accidental collisions, but is too narrow to resist deliberate ones.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dunlake.llm.batches import unflatten_bytes, flatten_bytes, map_texts

_LANES = np.dtype([("uniform", "<u4", 32), ("signed", "<i2", 128)])
_DIGEST = np.dtype([("uniform", "<u4", 32), ("signs", "u1", 16)])
_PARAGRAPH_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str) -> Column:
    """Compute the binary fingerprint of a text of any length. Null or empty text gives all zeros."""
    return map_texts(text, _sum_paragraphs, "binary")


def add_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Update a fingerprint for inserting the paragraphs of ``text`` at any position. Null is treated as empty text."""
    return _combine_fingerprints(base_fingerprint, fingerprint(text), np.add)


def remove_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Update a fingerprint for deleting the paragraphs of ``text``, once each. Null is treated as empty text."""
    return _combine_fingerprints(base_fingerprint, fingerprint(text), np.subtract)


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate the cosine similarity of the paragraph counts: 1 for equal fingerprints, otherwise in [0, 1).

    The estimate's standard error is at most 0.09. Null is treated as empty text.
    """

    def estimate_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _to_lanes(left_batch)
        right = _to_lanes(right_batch)
        a = left["signed"].astype(np.float64)
        b = right["signed"].astype(np.float64)
        cosines = (a * b).sum(axis=1) / np.maximum(
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1
        )
        return pa.array(
            np.where(left == right, 1.0, np.clip(cosines, 0, 1 - 1 / a.shape[1]))
        )

    return arrow_udf(estimate_similarity, "double")(left_col, right_col)


def _sum_paragraphs(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, b"\n")
    exploded = pa.table(
        {"owner": pc.list_parent_indices(lines), "paragraph": lines.flatten()}
    )
    sums = np.zeros(len(texts), _LANES)
    for batch in exploded.filter(pc.not_equal(exploded["paragraph"], b"")).to_batches(
        _PARAGRAPH_BATCH_SIZE
    ):
        hashed = b"".join(
            [
                shake_128(line).digest(_DIGEST.itemsize)
                for line in batch["paragraph"].to_pylist()
            ]
        )
        digests = np.frombuffer(hashed, _DIGEST)
        signs = 2 * np.unpackbits(digests["signs"], axis=1).astype(np.int16) - 1
        text_indices, starts = np.unique(batch["owner"].to_numpy(), return_index=True)
        sums["uniform"][text_indices] += np.add.reduceat(
            digests["uniform"], starts, dtype=np.uint32
        )
        sums["signed"][text_indices] += np.add.reduceat(signs, starts, dtype=np.int16)
    return _to_bytes(sums)


def _combine_fingerprints(
    left_col: Column | str, right_col: Column, operation: np.ufunc
) -> Column:
    def combine(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _to_lanes(left_batch)
        right = _to_lanes(right_batch)
        result = np.empty(len(left_batch), _LANES)
        for field in _LANES.names:
            result[field] = operation(left[field], right[field])
        return _to_bytes(result)

    return arrow_udf(combine, "binary")(left_col, right_col)


def _to_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(fingerprints.fill_null(bytes(_LANES.itemsize)))
    if (np.diff(offsets) != _LANES.itemsize).any():
        raise ValueError(f"A fingerprint has {_LANES.itemsize} bytes")
    return np.frombuffer(data, _LANES)


def _to_bytes(lanes: np.ndarray) -> pa.Array:
    return unflatten_bytes(
        lanes.view(np.uint8), np.arange(len(lanes) + 1) * _LANES.itemsize
    )
