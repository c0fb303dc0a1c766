"""Shards along a Hilbert curve through several metadata columns, with built-in functions only.

Neighbours on the curve are alike in every dimension at once. Each shard therefore spans a narrow range of each, and
a filter on any of them skips most files by their Parquet statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    getbit,
    lit,
    shiftleft,
    shiftright,
    substring,
    when,
)
from pyspark.sql.types import StringType

from dunlake.llm.packing import pack_rows, unpack_rows
from dunlake.llm.ranges import search_sorted, compute_range_bounds
from dunlake.operators.actions import run_concurrently
from dunlake.operators.columns import named
from dunlake.operators.ranking import with_global_row_number

_MAX_LABEL_LENGTH = 128


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], n_shards: int, bits: int = 8
) -> DataFrame:
    """Add, or replace, each row's ``curve_index``, its ``shard`` from 0, and its gapless ``slot`` there from 0.

    Each dimension, of any sortable type, is cut by rank into ``2 ** bits`` steps; labels rank by their first 128
    characters. Rows are ordered by curve index and then ``doc_id``, and cut into runs whose lengths differ by at most
    one, so a frequent value spreads over as many shards as it needs.

    A null lies at the low end of its dimension. Repeated rows each get a slot, and rows that tie in both curve index
    and id take theirs in any order. Fewer rows than shards leave shards empty, and no rows give no rows.
    """
    if n_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "Expected at least one shard, 1 to 16 bits per dimension and at most 63 bits in all"
        )
    axes = [f"axis{number}" for number in range(len(dimensions))]
    steps = run_concurrently(
        docs.sparkSession, lambda name: _quantise(docs, name, bits), dimensions
    )
    points = pack_rows(docs, doc_id=col("doc_id"), **dict(zip(axes, steps)))
    ordered = with_global_row_number(
        with_hilbert_index(points, axes, bits), ["curve_index", "doc_id"]
    )

    n_rows = max(1, docs.count())
    shard = expr(f"int((position - 1) * {n_shards} div {n_rows})")
    first_place = expr(f"(bigint(shard) * {n_rows} + {n_shards - 1}) div {n_shards}")
    slotted = ordered.withColumn("shard", shard).withColumn(
        "slot", col("position") - 1 - first_place
    )
    return unpack_rows(slotted, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder: a subfolder per shard, with files in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace coordinates of ``bits`` bits by their ``curve_index`` (Skilling, "Programming the Hilbert curve", 2004).

    Every step is a projection of its own, since one nested expression would double in size with each.
    """
    first = col(axes[0])
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for name in axes:
            # In the upper half of an axis the lower levels are mirrored; in the lower half two axes change places.
            is_upper = getbit(name, lit(level)) == 1
            swapped = first.bitwiseXOR(col(name)).bitwiseAND(below)
            points = points.withColumns(
                {
                    name: col(name).bitwiseXOR(when(is_upper, 0).otherwise(swapped)),
                    axes[0]: first.bitwiseXOR(when(is_upper, below).otherwise(swapped)),
                }
            )

    digits = [
        getbit(name, lit(level)).cast("long")
        for level in range(bits)
        for name in reversed(axes)
    ]
    gray_code = sum(shiftleft(digit, place) for place, digit in enumerate(digits))
    points = points.withColumn("curve_index", gray_code).drop(*axes)
    index = col("curve_index")
    for power in range((len(digits) - 1).bit_length()):
        points = points.withColumn(
            "curve_index", index.bitwiseXOR(shiftright(index, 1 << power))
        )
    return points


def _quantise(docs: DataFrame, name: str, bits: int) -> Column:
    is_label = isinstance(docs.select(named(name)).schema[0].dataType, StringType)
    value = substring(named(name), 1, _MAX_LABEL_LENGTH) if is_label else named(name)
    starts = compute_range_bounds(docs, value, 1 << bits)
    return get(lit([0, *starts]), search_sorted(value, list(starts.values())))
