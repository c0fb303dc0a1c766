"""Top-N per key, global row numbers and running sums, without sorting a whole table or a hot key in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from dunlake.operators.skew import LookupTable
from dunlake.sources.scratch import truncate_lineage

Order = Sequence[Column | str]

RANGE_ID = "_range"
SEQUENCE = "_sequence"
_RANK = "_rank"
_SLICE = "_slice"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. ``order_by`` must break all ties.

    Spark runs a filter that directly follows ``row_number`` as a window group limit on both sides of the shuffle, so
    each map task emits at most ``n`` rows per key, regardless of how many it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate deterministically by keeping the first row per key, with a map-side reduction before the shuffle."""
    return top_n_per_key(df, keys, order_by, 1, _RANK).drop(_RANK)


def partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort into similarly sized range partitions, adding the partition id ``RANGE_ID`` and an increasing ``SEQUENCE``.

    Range boundaries are sampled, so the result is checkpointed to give every downstream step the same partitions.
    """
    id_columns = {
        RANGE_ID: spark_partition_id(),
        SEQUENCE: monotonically_increasing_id(),
    }
    return truncate_lineage(df.orderBy(*order_by).withColumns(id_columns))


def with_global_row_number(
    df: DataFrame, order_by: Order, out_col: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number using a single shuffle. ``order_by`` must break all ties."""
    return number_rows_across_blocks(
        partition_by_range(df, order_by), [RANGE_ID], out_col
    ).drop(RANGE_ID)


def number_rows_across_blocks(
    df: DataFrame,
    block_keys: Sequence[str],
    out_col: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Convert ``SEQUENCE``, which is consecutive within a block, into row numbers that are consecutive across blocks.

    A block is one task's portion of the rows, and blocks are ordered by ``block_keys``. Numbering restarts for each
    value of ``group_keys``. The window runs over one row per block rather than the full data.
    """
    keys = [*group_keys, *block_keys]
    block_stats = df.groupBy(*keys).agg(
        count("*").alias("_size"), F.max(SEQUENCE).alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy(*block_keys)
    )
    offsets = LookupTable(
        block_stats.select(*keys, (cumulative_count - col("_last")).alias("_shift")),
        keys,
    )
    return (
        offsets.join(df)
        .withColumn(out_col, col(SEQUENCE) + col("_shift"))
        .drop(SEQUENCE, "_shift")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    slice_id: Column,
) -> DataFrame:
    """Add a per-key running sum for each entry in ``sums``, including the current row and its ties.

    ``slice_id`` splits hot keys into slices and must be non-decreasing in ``order_by``. Each slice is summed in its own
    task, then offset by the totals of the preceding slices. Leave it null for all rows of a key that needs no split.
    """
    sliced = df.withColumn(_SLICE, slice_id)
    slice_keys = [*keys, _SLICE]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(col(_SLICE).isNotNull())
        .groupBy(*slice_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *slice_keys,
            struct(*(F.sum(name).over(preceding).alias(name) for name in sums)).alias(
                "_carried"
            )
        )
    )
    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    totals = {
        name: F.sum(value).over(window) + zeroifnull(col("_carried")[name])
        for name, value in sums.items()
    }
    return (
        sliced.join(offsets, slice_keys, "left")
        .withColumns(totals)
        .drop(_SLICE, "_carried")
    )
