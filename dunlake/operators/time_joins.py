"""Range joins on event time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from dunlake.functions.dates import interval_literal, period_number
from dunlake.operators.skew import grid_join

_BLOCK = "_block"


def time_range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    skewed: bool = False,
) -> DataFrame:
    """Inner join on ``keys`` where ``right_time`` is in ``[left_time - before, left_time + after]``.

    Time is split into bins as wide as that range, and the bin is added to the join key. Each left row is replicated to
    the two bins its range overlaps, so it is only compared with nearby rows. Put the smaller table on the left. Unless
    both sides are aggregated to one row per day, set ``skewed`` to further split bins that are hot on either side.
    """
    bin_width = before + after
    range_start = col(left_time).cast("timestamp_ntz") - interval_literal(before)
    first_bin = period_number(range_start, bin_width)
    left_binned = left.withColumn(_BLOCK, explode(array(first_bin, first_bin + 1)))
    right_binned = right.withColumn(_BLOCK, period_number(col(right_time), bin_width))
    in_range = (
        col(right_time)
        .cast("timestamp_ntz")
        .between(range_start, range_start + interval_literal(bin_width))
    )
    join_keys = [*keys, _BLOCK]
    pairs = (
        grid_join(right_binned, left_binned, join_keys)
        if skewed
        else right_binned.join(left_binned, join_keys)
    )
    return pairs.filter(in_range).drop(_BLOCK)
