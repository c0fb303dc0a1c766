"""Deduplicate embeddings using k-means cells and blockwise cosine similarity, keeping one vector per component.

Each vector is assigned to several of its nearest cells, so that pairs across a cell boundary are still found; a pair
is counted only in its lowest shared cell. Vectors within half the threshold angle of a centroid form that cell's
*core*. By the triangle inequality a core is a clique, so a large group of duplicates needs no pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    explode,
    size,
    zeroifnull,
)

from dunlake.llm.batches import as_matrix
from dunlake.llm.linking import (
    BLOCK,
    group_into_tiles,
    find_min_reachable_node,
    union_edges,
)
from dunlake.llm.spherical_kmeans import (
    fit_centres,
    nearest_cells,
    chunk_row_slices,
    normalize_rows,
)
from dunlake.operators.skew import LookupTable
from dunlake.sources.scratch import stage_as_parquet

# Caps the centroid matrix and each block of vectors at 32 MB.
_MAX_MATRIX_ELEMENTS = 1 << 22
_MIN_BLOCK_ROWS = 256
_ROUNDING_MARGIN = 1e-9


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    n_cells: int | None = None,
    n_probes: int | None = None,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (smallest reachable id) and ``kept`` (is that id).

    Two rows are linked if they share a cell and the cosine similarity of their ``embedding``, in double precision, is
    at least ``threshold``. There are no false positives, but pairs that share no cell are missed. By default, the cell
    count is the square root of the row count, with enough probes for over 90% recall at a similarity of exactly 0.9.
    Cells with more than ``block_rows`` rows are split across tasks, which does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Rows with a null id
    also have no links, and are kept. Only vectors of the same dimension are compared. Rows that share an id produce one
    output row, counting all their links to other ids. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}")
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    valid = vectors.filter(
        col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    )
    dim_counts = valid.groupBy(size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)

    max_rows = max(1, _MAX_MATRIX_ELEMENTS // dim)
    n_cells = min(n_cells or math.isqrt(n_vectors) + 1, max_rows)
    main_dim_df = valid.filter(size("embedding") == dim)
    centroids = (
        fit_centres(main_dim_df, n_vectors, n_cells, threshold, seed)
        if n_vectors
        else np.ones((1, 1))
    )
    n_probes = min(n_probes or default_probes(len(centroids)), len(centroids))
    block_rows = block_rows or min(
        max_rows, max(_MIN_BLOCK_ROWS, 2 * n_probes * n_vectors // len(centroids))
    )

    # Vectors that do not have the most common dimension get one cell per dimension.
    other_dim_df = valid.filter(size("embedding") != dim).withColumn(
        "cells", array(-size("embedding"))
    )
    assigned = stage_as_parquet(
        _with_cells(main_dim_df, centroids, n_probes, threshold).unionByName(
            other_dim_df, allowMissingColumns=True
        )
    )
    edges = stage_as_parquet(
        _find_cell_edges(assigned, threshold, block_rows).unionByName(
            _find_core_edges(assigned)
        )
    )

    link_counts = (
        vectors.select("vec_id")
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("vec_id")
        .agg(zeroifnull(F.sum("n_links")).alias("n_links"))
    )
    components = find_min_reachable_node(
        edges.filter(col("vec_id") != col("root")).select("vec_id", "root")
    )
    component_id = coalesce("smallest", "vec_id")
    return link_counts.join(components, col("vec_id") == col("node"), "left").select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def default_probes(n_cells: int) -> int:
    """Return the default cells per vector, which grows with ``n_cells`` because smaller cells separate more pairs."""
    return max(3, round(math.log2(n_cells) / 2.5))


def _is_finite_nonzero(vector: Column) -> Column:
    # NaN sorts above infinity.
    min_val = array_min(vector)
    max_val = array_max(vector)
    is_finite = (
        (min_val > -math.inf)
        & (max_val < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )
    return is_finite & ((min_val != 0) | (max_val != 0))


def _with_cells(
    vectors: DataFrame, centroids: np.ndarray, n_probes: int, threshold: float
) -> DataFrame:
    core_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(as_matrix(batch["embedding"]))
            cells = nearest_cells(unit_vectors, centroids, n_probes)
            core = pa.array(
                cells[:, 0],
                mask=(unit_vectors * centroids[cells[:, 0]]).sum(axis=1)
                < core_threshold,
            )
            cell_lists = pa.FixedSizeListArray.from_arrays(
                cells.ravel(), n_probes
            ).cast(pa.list_(pa.int32()))
            yield batch.append_column("cells", cell_lists).append_column("core", core)

    return vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, cells array<int>, core int"
    )


def _find_core_edges(assigned: DataFrame) -> DataFrame:
    members = assigned.filter(col("core").isNotNull()).groupBy("core", "vec_id").count()
    cores = LookupTable(
        members.groupBy("core").agg(
            F.sum("count").alias("size"), F.min("vec_id").alias("root")
        ),
        ["core"],
    )
    n_links = col("count") * (col("size") - col("count"))
    return cores.join(members).select("vec_id", n_links.alias("n_links"), "root")


def _find_cell_edges(
    assigned: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return one row per tile and linked vector, with its link count and its union-find ``root`` within the tile."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cell, low_block, high_block = (part.as_py() for part in key)
        ids = tile["vec_id"].to_numpy()
        blocks = tile[BLOCK].to_numpy()
        cores = tile["core"].fill_null(-1).to_numpy()
        unit_vectors = normalize_rows(as_matrix(tile["embedding"]))
        cells = as_matrix(tile["cells"])
        lower_cells = np.where(cells < cell, cells, np.nan).T
        left = np.flatnonzero(blocks == low_block)
        right = np.flatnonzero(blocks == high_block)
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        right_matrix = unit_vectors[right].T

        for chunk in chunk_row_slices(len(left), len(right)):
            left_idx, right_idx = np.nonzero(
                unit_vectors[left[chunk]] @ right_matrix >= threshold
            )
            src, dst = left[chunk][left_idx], right[right_idx]
            is_new = (
                ids[src] < ids[dst] if low_block == high_block else ids[src] != ids[dst]
            )
            is_new &= (cores[src] != cores[dst]) | (cores[src] < 0)
            for src_cells in lower_cells:
                for dst_cells in lower_cells:
                    is_new &= src_cells[src] != dst_cells[dst]
            src, dst = src[is_new], dst[is_new]
            n_links += np.bincount(np.append(src, dst), minlength=len(ids))
            union_edges(roots, src, dst)
        return pa.table({"vec_id": ids, "n_links": n_links, "root": ids[roots]}).filter(
            n_links > 0
        )

    exploded = assigned.withColumn("cell", explode("cells"))
    tiles = group_into_tiles(
        exploded, ["cell"], "vec_id", block_rows, clique=col("core")
    )
    return tiles.applyInArrow(compare_tile, "vec_id long, n_links long, root long")
