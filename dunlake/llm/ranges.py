"""Deterministic equal-frequency binning of column values."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, get, lit, when

from dunlake.operators.ranking import RANGE_ID, partition_by_range, running_sums


def compute_range_bounds(df: DataFrame, value: Column, n_ranges: int) -> dict[int, Any]:
    """Return the lower bound of each equal-frequency range, keyed by ascending range index. Nulls are ignored.

    Bounds come from all rows, not a sample. Equal values are assigned to the range of their middle row, so ranges
    around a frequent value are empty and omitted. At most ``n_ranges`` values are collected to the driver.
    """
    values = df.select(value.alias("value")).filter(col("value").isNotNull())
    counts = partition_by_range(values.groupBy("value").count(), ["value"])
    n_rows = counts.agg(F.sum("count")).first()[0]
    if not n_rows:
        return {}
    cumulative_counts = running_sums(
        counts, [], ["value"], {"so_far": col("count")}, col(RANGE_ID)
    )
    range_index = floor((col("so_far") - col("count") / 2) * n_ranges / n_rows)
    return dict(
        sorted(
            cumulative_counts.groupBy(range_index.alias("number"))
            .agg(F.min("value"))
            .collect()
        )
    )


def search_sorted(value: Column, lower_bounds: Sequence) -> Column:
    """Count the ascending ``lower_bounds`` that are at most ``value``, using binary search. Return 0 for null."""
    if not lower_bounds:
        return lit(0)
    bounds = lit(list(lower_bounds))
    steps = lit(
        [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    )

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(bounds, position + step - 1) <= value, position + step
        ).otherwise(position)

    return aggregate(steps, lit(0), advance)
