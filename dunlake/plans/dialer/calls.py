"""Prepare the dialer call log and compute effectiveness and reach metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from dunlake.functions.accounts import account_key
from dunlake.functions.text import blank_to_null
from dunlake.operators.columns import apply_layout, require_columns
from dunlake.rules import EFFECTIVE_STATUSES, PRODUCT_LABELS
from dunlake.sources.delimited import get_source_layout
from dunlake.sources.exports import Destination, ExportResult, write_export

TAGGING_INPUT = ("call_id", "call_time", "source_id", "title", "call_status")

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def enrich_calls(calls: DataFrame) -> DataFrame:
    """Add ``call_day``, the ``account`` key and the ``effective`` flag to the call log."""
    return calls.withColumns(
        {
            "call_day": col("call_time").cast("date"),
            "account": account_key(col("source_id")),
            "effective": col("call_status").isin(*EFFECTIVE_STATUSES).eqNullSafe(True),
        }
    )


def get_product_calls(calls: DataFrame) -> DataFrame:
    """Return enriched calls for the four products, excluding test calls and surveys."""
    return enrich_calls(calls).filter(col("title").isin(*PRODUCT_LABELS.values()))


def deduplicate_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call with ``call_id`` and ``columns``. Redelivered records are assumed to be exact duplicates."""
    return calls.select("call_id", *columns).distinct()


def compute_daily_effectiveness(calls: DataFrame) -> DataFrame:
    """Compute the call count, effective call count and effective rate by day and product."""
    grouped_calls = deduplicate_calls(
        get_product_calls(calls), "call_day", "title", "effective"
    ).groupBy("call_day", "title")
    counts_df = grouped_calls.agg(
        count("*").alias("n_calls"), count_if("effective").alias("n_effective")
    )
    return counts_df.withColumn("effective_rate", col("n_effective") / col("n_calls"))


def export_tagged_calls(calls: DataFrame, destination: Destination) -> ExportResult:
    """Export deduplicated product calls, tagged ``Efectivo`` or ``No efectivo``."""
    require_columns(calls, TAGGING_INPUT)
    tag = when(col("effective"), "Efectivo").otherwise("No efectivo")
    tagged_df = apply_layout(
        get_product_calls(calls), get_source_layout(calls) | {"effectiveness": tag}
    )
    return write_export(tagged_df.distinct(), destination, "LLAMADAS_")


def estimate_rolling_reach(calls: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate the distinct phones and accounts dialed in the ``window_days`` days ending on each day with calls.

    The log is scanned once to build daily HyperLogLog sketches, which are then merged for each rolling window.
    """
    sketch_inputs = {
        "n_phones": blank_to_null(col("phone_number")),
        "n_accounts": col("account"),
    }
    calls_by_day = enrich_calls(calls).groupBy("call_day")
    sketches_df = calls_by_day.agg(
        *(
            hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
            for name, column in sketch_inputs.items()
        )
    )
    exploded_df = sketches_df.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    rolling_df = exploded_df.groupBy(date_add("call_day", "age").alias("call_day")).agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
        F.min("age").alias("age"),
    )
    return rolling_df.filter(col("age") == 0).drop("age")
