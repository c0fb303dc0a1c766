"""Shared helpers for near-duplicate search: splitting skewed buckets and reducing edges to connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dunlake.operators.components import connected_components
from dunlake.operators.skew import LookupTable
from dunlake.sources.scratch import stage_as_parquet

BLOCK = "block"


def group_into_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    block_rows: int,
    clique: Column | None = None,
) -> GroupedData:
    """Group rows into tiles of at most about ``2 * block_rows`` rows, so that every pair in a bucket shares a tile.

    An oversized bucket is hash-partitioned into blocks by ``id_col``, and each pair of blocks is a tile. The group key
    is ``bucket_cols`` followed by the lower and higher block number, and ``BLOCK`` holds each row's block. Rows with
    the same non-null ``clique`` need no comparison: a bucket's largest clique gets dedicated blocks that are never
    paired with each other, so its cost is linear in its size. The input is scanned twice.
    """
    tagged = df.withColumn(
        "_clique", lit(None).cast("int") if clique is None else clique
    )
    largest_clique = F.max(when(col("_clique").isNotNull(), struct("count", "_clique")))
    bucket_sizes = (
        tagged.groupBy(*bucket_cols, "_clique")
        .count()
        .groupBy(*bucket_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            zeroifnull(largest_clique["count"]).alias("n_apart"),
            largest_clique["_clique"].alias("_apart"),
        )
    )
    oversized_buckets = bucket_sizes.filter(col("n_rows") > block_rows).select(
        *bucket_cols,
        "_apart",
        ceil((col("n_rows") - col("n_apart")) / block_rows).alias("_mixed_blocks"),
        ceil(col("n_apart") / block_rows).alias("_apart_blocks"),
    )

    in_clique = col("_clique") == col("_apart")
    id_hash = xxhash64(id_col)
    n_mixed = greatest("_mixed_blocks", lit(1))
    n_clique = zeroifnull("_apart_blocks")
    block = when(in_clique, n_mixed + pmod(id_hash, n_clique)).otherwise(
        pmod(id_hash, n_mixed)
    )
    paired_blocks = sequence(
        lit(0), when(in_clique, n_mixed).otherwise(n_mixed + n_clique) - 1
    )
    joined = LookupTable(oversized_buckets, bucket_cols).join(tagged, "left")
    replicated = joined.select(
        *df.columns, block.alias(BLOCK), explode(paired_blocks).alias("_partner")
    )
    tile_keys = {
        "_lower": least(BLOCK, "_partner"),
        "_higher": greatest(BLOCK, "_partner"),
    }
    return (
        replicated.withColumns(tile_keys)
        .drop("_partner")
        .groupBy(*bucket_cols, *tile_keys)
    )


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. ``roots`` maps each index to the lowest index in its component.

    Tasks emit each row's root instead of all its pairs, which preserves the components with output linear in the rows.
    """
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_min_reachable_node(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the minimum node of its component as ``smallest``."""
    components = stage_as_parquet(connected_components(edges))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return LookupTable(min_nodes, ["component"]).join(components).drop("component")
