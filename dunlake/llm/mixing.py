"""Mixing sources to target weights by capped water-filling, with built-in functions only.

A plan has one row per source: how many whole passes it gets, and up to which seeded draw a document is taken once
more. Applying it is therefore a lookup by source, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dunlake.llm.packing import pack_rows, unpack_rows
from dunlake.operators.ranking import running_sums, with_global_row_number
from dunlake.operators.skew import LookupTable
from dunlake.sources.scratch import stage_as_parquet

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_KEY_BITS = 53


@dataclass(frozen=True)
class MixPlan:
    """A plan from :func:`plan_mix`. Its methods take rows with a ``doc_id`` and a ``source``."""

    quotas: LookupTable
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add, or replace, each row's ``source_size``, its source's ``target`` and its number of ``copies``."""
        return unpack_rows(self._planned(docs), "source_size", "target", "copies")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Each row as often as the mix takes it, with its columns unchanged. An unplanned source gives no rows."""
        repeat = explode(array_repeat(lit(True), col("copies")))
        return unpack_rows(self._planned(docs).withColumn("repeat", repeat))

    def _planned(self, docs: DataFrame) -> DataFrame:
        rows = self.quotas.join(
            pack_rows(docs, key=_source_key(), draw=_sample_key(self.seed)), "left"
        )
        once_more = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return rows.withColumn("copies", (zeroifnull("passes") + once_more).cast("int"))


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words in ``text`` as ``size`` (0 for null), computed once."""
    size = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    return stage_as_parquet(docs.select("doc_id", "source", size.alias("size")))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight`` from the repeated cycle, in code point order with null last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    place = ((col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", get(lit([float(weight) for weight in cycle]), place).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget`` times the size of all documents among the sources, by their weights.

    ``sizes`` is shaped like :func:`word_sizes`, in any unit, and is read several times. ``weights`` has ``source``
    and ``weight``. A source gets at most ``max_epochs`` times its own size, and what it cannot take is shared among
    the others; if none can, the mix stays below the budget. Each source ends within half a document of its target.

    Null is a source like any other, and a null size is 0. A source without size or without a positive weight gets
    nothing; its repeated weights add up. Rows of a source that share a ``doc_id``, null included, all count and are
    taken equally often. Other columns are ignored, and no rows give an empty plan.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget cannot be negative, and the maximum of epochs must be positive"
        )
    docs = sizes.select(
        _source_key().alias("key"),
        _sample_key(seed).alias("draw"),
        zeroifnull("size").alias("size"),
    )
    totals = docs.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    positive = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    shares = positive.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage_as_parquet(totals.join(shares, "key", "left").fillna(0, "weight"))

    cap = col("source_size") * float(max_epochs)
    target = least(cap, _solve_water_filling(sources, cap, budget) * col("weight"))
    passes = zeroifnull(floor(try_divide(target, "source_size")))
    quotas = sources.withColumns(
        {
            "target": target,
            "passes": passes,
            "rest": target - passes * col("source_size"),
        }
    )
    planned = quotas.join(_compute_sampling_cutoffs(docs, quotas), "key", "left")
    return MixPlan(
        LookupTable(
            planned.select("key", "source_size", "target", "passes", "last_draw"),
            ["key"],
        ),
        seed,
    )


def _source_key() -> Column:
    """The source as a join key that is never null."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sample_key(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _SAMPLE_KEY_BITS)


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """The size per unit of weight for sources below their cap. Each step clamps all that have reached theirs."""
    level, n_before = 0.0, -1
    while True:
        is_clamped = cap <= level * col("weight")
        left_over, free_weight, n_clamped = sources.agg(
            float(budget) * F.sum("source_size")
            - zeroifnull(F.sum(when(is_clamped, cap))),
            F.sum(when(~is_clamped, col("weight"))),
            count_if(is_clamped),
        ).first()
        if n_clamped == n_before or not free_weight:
            return level
        level = max(level, left_over / free_weight)
        n_before = n_clamped


def _compute_sampling_cutoffs(docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per source, the draw up to which its documents fill the ``rest`` that whole passes leave of its target."""
    unfilled = LookupTable(
        quotas.filter(col("rest") > 0).select("key", "rest", "n_docs"), ["key"]
    )
    drawn = (
        unfilled.join(docs)
        .groupBy("key", "rest", "n_docs", "draw")
        .agg(F.sum("size").alias("size"))
    )
    # As many slices as rows per slice, so that neither a slice nor the list of them is large for a huge source.
    slice_of = floor(col("draw") / float(1 << _SAMPLE_KEY_BITS) * sqrt("n_docs"))
    summed = running_sums(drawn, ["key"], ["draw"], {"so_far": col("size")}, slice_of)
    taken = summed.filter(col("so_far") - col("size") / 2 < col("rest"))
    return taken.groupBy("key").agg(F.max("draw").alias("last_draw"))
