"""Skew-aware joins that keep tasks balanced when a few hot keys account for most rows."""

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from dunlake.operators.columns import named
from dunlake.sources.scratch import truncate_lineage

BROADCAST_BYTES_SETTING = "spark.dunlake.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.dunlake.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_DEFAULT_HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 2_000
_PROBES_PER_HOT_KEY = 200
_SALT = "_salt"
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|Sort|\w*(Python|Arrow|Pandas))", re.MULTILINE
)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> Column:
    """Eagerly estimate row counts per key and return a predicate that matches hot keys.

    Only the 2,000 largest keys are collected; any other key has less than 1/2,000 of the rows. Keys near the threshold
    may be misclassified, so use the predicate only for partitioning, never in logic that affects results.
    """
    return xxhash64(*keys).isin(list(_estimate_hot_key_splits(df, keys, threshold)))


def repartition_by_key(df: DataFrame, key: Column | str) -> DataFrame:
    """Hash-partition by ``key`` so that downstream operations on it share one shuffle. There must be no hot keys.

    The partition count is pinned to the session setting. Otherwise Spark would coalesce partitions by compressed size,
    which underestimates the memory needed for rows that compress well or are about to be exploded.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides. Estimating key sizes adds one scan per side.

    Each side of a hot key is salted into as many splits as its size requires, and every pair of left and right splits
    is joined in its own task. Other keys are neither split nor replicated.
    """

    def estimate_split_count(df: DataFrame) -> Column:
        splits = _estimate_hot_key_splits(df, keys)
        key_hash = xxhash64(*keys)
        splits_by_hash = from_json(lit(json.dumps(splits)), "map<string, int>")
        return when(
            key_hash.isin(list(splits)), splits_by_hash[key_hash.cast("string")]
        ).otherwise(1)

    def add_salts(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        salt = pmod(F.hash(*map(named, df.columns)), n_splits[own_col])
        return df.withColumn(own_col, salt).withColumn(
            other_col, explode(sequence(lit(0), n_splits[other_col] - 1))
        )

    n_splits = {
        "_left_share": estimate_split_count(left),
        "_right_share": estimate_split_count(right),
    }
    return (
        add_salts(left, *n_splits)
        .join(add_salts(right, *reversed(n_splits)), [*keys, *n_splits])
        .drop(*n_splits)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Join with the hot keys of ``left`` salted across tasks, replicating only those keys' rows in ``right``."""
    n_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by partition id distributes even exact duplicates and, unlike a random salt, is stable on task retry.
    salted = left.withColumn(
        _SALT, when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = right.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


class LookupTable:
    """A table with one row per join key, for joining to DataFrames that may be skewed.

    The table is materialized once and its size is estimated. A small table is broadcast, which avoids a shuffle.
    Otherwise both sides are shuffled, with hot keys salted and only their lookup rows replicated. In that case an input
    that costs more than a scan is checkpointed first, so hot key detection does not recompute it.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        observation = Observation()
        self.table = truncate_lineage(
            table.observe(observation, F.sum(_row_bytes(table.schema)).alias("n_bytes"))
        )
        self.is_small = (observation.get["n_bytes"] or 0) <= broadcast_threshold
        self._keys = list(keys)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) to the table. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            joined = df.join(broadcast(self.table), self._keys, how)
        else:
            if _EXPENSIVE_OPERATOR_PATTERN.search(
                df._jdf.queryExecution().optimizedPlan().toString()
            ):
                df = truncate_lineage(df)
            joined = salted_join(
                df,
                self.table.hint("merge"),
                self._keys,
                detect_hot_keys(df, self._keys),
                how,
            )
        return joined.select(*map(named, dict.fromkeys([*df.columns, *joined.columns])))


def _estimate_hot_key_splits(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> dict[int, int]:
    """Map each hot key's hash to the number of splits it needs, estimated from a sample."""
    threshold = threshold or get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _PROBES_PER_HOT_KEY / threshold)
    key_counts = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys = (
        key_counts.where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return {
        key_hash: math.ceil(n_sampled / (threshold * fraction))
        for key_hash, n_sampled in hot_keys.collect()
    }


def _row_bytes(schema: StructType) -> Column:
    size = lit(8 * (len(schema) + 2))
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(named(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += zeroifnull(2 * octet_length(named(field.name).cast("string")))
    return size
