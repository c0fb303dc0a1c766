"""Spherical k-means (Dhillon and Modha, 2001), with the iterations of Lloyd's algorithm run as Spark jobs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from dunlake.llm.batches import as_matrix, sum_over_rows
from dunlake.sources.scratch import stage_as_parquet

SAMPLE_ROWS_PER_CELL = 64

_ITERATIONS = 4
_PRODUCT_ENTRIES = 1 << 21


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Rows must be finite and non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chunk_row_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices sized so that each chunk's matrix product with ``n_columns`` vectors takes about 16 MB."""
    chunk_size = max(1, _PRODUCT_ENTRIES // max(1, n_columns))
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def nearest_cells(unit_vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` nearest centres for each unit vector, nearest first."""
    nearest = np.empty((len(unit_vectors), n), np.int32)
    for chunk in chunk_row_slices(len(unit_vectors), len(centres)):
        similarities = unit_vectors[chunk] @ centres.T
        for rank in range(n):
            nearest[chunk, rank] = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), nearest[chunk, rank]] = -np.inf
    return nearest


def fit_centres(
    vectors: DataFrame, n_vectors: int, n_cells: int, dedup_threshold: float, seed: int
) -> np.ndarray:
    """Fit at most ``n_cells`` unit-length cluster centres.

    ``vectors`` must hold ``n_vectors`` valid rows of ``vec_id`` and ``embedding``, all of the same dimension. Fitting
    uses a seeded sample of about ``SAMPLE_ROWS_PER_CELL`` rows per cell. Centres with a cosine similarity of at least
    ``dedup_threshold`` are deduplicated, so that a large group of near duplicates is not split across many cells.
    """
    sample_key = pmod(xxhash64(lit(seed), "vec_id", "embedding"), lit(n_vectors))
    keyed_vectors = vectors.select("vec_id", "embedding", sample_key.alias("draw"))
    sample = stage_as_parquet(
        keyed_vectors.filter(col("draw") < SAMPLE_ROWS_PER_CELL * n_cells)
    )
    first_rows = sample.orderBy("draw", "vec_id").limit(n_cells).toArrow()
    seed_rows = first_rows if first_rows.num_rows else vectors.limit(1).toArrow()
    centres = _deduplicate_centres(
        normalize_rows(as_matrix(seed_rows["embedding"])), dedup_threshold
    )
    for _ in range(_ITERATIONS):
        centres = _update_centres(sample.select("embedding"), centres)
    return _deduplicate_centres(centres, dedup_threshold)


def _update_centres(sample: DataFrame, centres: np.ndarray) -> np.ndarray:
    def sum_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_rows(as_matrix(batch["embedding"]))
        totals = np.zeros_like(centres)
        np.add.at(totals, nearest_cells(unit_vectors, centres, 1)[:, 0], unit_vectors)
        return totals

    sums = sum_over_rows(sample, sum_by_cell, centres.shape)
    return normalize_rows(np.where(sums.any(axis=1, keepdims=True), sums, centres))


def _deduplicate_centres(centres: np.ndarray, dedup_threshold: float) -> np.ndarray:
    duplicate_masks = [
        np.tril(centres[chunk] @ centres.T >= dedup_threshold, chunk.start - 1).any(
            axis=1
        )
        for chunk in chunk_row_slices(len(centres), len(centres))
    ]
    return centres[~np.concatenate(duplicate_masks)]
