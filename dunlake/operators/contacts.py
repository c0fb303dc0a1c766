"""Reshape phone numbers between wide format (one column per slot) and long format (one row per phone)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    when,
)

from dunlake.functions.phones import is_phone
from dunlake.functions.text import any_of
from dunlake.operators.ranking import top_n_per_key

# Tests whether a phone column holds a usable number. May also reference other columns of the row.
PhonePredicate = Callable[[Column], Column]


def unpivot_phones(
    df: DataFrame, phone_cols: Sequence[str], is_usable: PhonePredicate = is_phone
) -> DataFrame:
    """Return one row per usable number in ``phone_cols``, with the number added as ``contact``."""
    return df.withColumn("contact", explode(array(*phone_cols))).filter(
        is_usable(col("contact"))
    )


def has_usable_phone(
    phone_cols: Sequence[str], is_usable: PhonePredicate = is_phone
) -> Column:
    """Return true if any phone column holds a usable number, and false or null otherwise."""
    return any_of(is_usable(col(name)) for name in phone_cols)


def collect_smallest_values(
    df: DataFrame, key: str, value: Column, n: int, out_col: str
) -> DataFrame:
    """Return one row per key, with its ``n`` smallest distinct values in the ascending array ``out_col``.

    Each key is limited to ``n`` values before they are collected, so hot keys are safe.
    """
    top_n = top_n_per_key(
        df.select(key, value.alias(out_col)).distinct(), [key], [out_col], n, "_rank"
    )
    # A window reuses the existing sort order, whereas an aggregation would sort the rows again.
    window = (
        Window.partitionBy(key)
        .orderBy(out_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        top_n.withColumn(out_col, collect_list(out_col).over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def phone_slots(phones: Column, n: int, unused: str | None = "") -> list[Column]:
    """Expand an array of phones into the columns ``phone1`` to ``phone<n>``, padding with ``unused``."""
    return [
        coalesce(get(phones, slot), lit(unused)).alias(f"phone{slot + 1}")
        for slot in range(n)
    ]


def chunk_rows(df: DataFrame, column: str, size: int) -> DataFrame:
    """Split an array column into one row per chunk of up to ``size`` elements. Empty arrays produce no rows."""
    starts = explode(
        when(F.size(column) > 0, sequence(lit(1), F.size(column), lit(size)))
    )
    return (
        df.withColumn("_start", starts)
        .withColumn(column, F.slice(column, col("_start"), size))
        .drop("_start")
    )
