"""Per-phone call log analysis: best contact numbers, unresponsive numbers and overdialed numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    when,
)

from dunlake.functions.phones import is_phone
from dunlake.operators.ranking import top_n_per_key
from dunlake.operators.skew import LookupTable
from dunlake.plans.dialer.calls import enrich_calls, deduplicate_calls

PHONE = "phone_number"


def get_top_phones_per_person(calls: DataFrame, n: int = 3) -> DataFrame:
    """Return each person's top ``n`` phones, ranked by most effective calls, fewest attempts, then latest success."""
    enriched = enrich_calls(calls).withColumnRenamed(
        "vendor_lead_code", "identificacion"
    )
    enriched = enriched.filter((col("identificacion") != "") & is_phone(col(PHONE)))
    enriched = enriched.withColumn(
        "reached_at", when(col("effective"), col("call_time"))
    )
    phone_stats = (
        deduplicate_calls(enriched, "identificacion", PHONE, "reached_at")
        .groupBy("identificacion", PHONE)
        .agg(
            count("*").alias("n_calls"),
            count("reached_at").alias("n_effective"),
            F.max("reached_at").alias("last_effective_time"),
        )
    )
    order_by = [desc("n_effective"), "n_calls", desc("last_effective_time"), PHONE]
    ranked = top_n_per_key(
        phone_stats.filter(col("n_effective") > 0),
        ["identificacion"],
        order_by,
        n,
        "preference",
    )
    return ranked.select("identificacion", "preference", *phone_stats.columns[1:])


def find_unresponsive_phones(
    calls: DataFrame, min_calls: int = 8, min_days: int = 3
) -> DataFrame:
    """Find phones with at least ``min_calls`` failed calls on ``min_days`` days since their last effective call."""
    enriched = enrich_calls(calls).filter(col(PHONE) != "")
    sort_key = struct("call_time", "call_id")
    phone_stats = enriched.groupBy(PHONE).agg(
        F.max(when(col("effective"), sort_key)).alias("last_answer"),
        count_if(~col("effective")).alias("n_failed"),
    )
    candidates = LookupTable(
        phone_stats.filter(col("n_failed") >= min_calls).drop("n_failed"), [PHONE]
    )
    failed = candidates.join(
        enriched.filter(~col("effective")).select(
            PHONE, "call_id", "call_time", "call_day"
        )
    )
    streak_calls = failed.filter(
        col("last_answer").isNull() | (sort_key > col("last_answer"))
    )
    streak_calls = streak_calls.withColumn(
        "last_effective_time", col("last_answer.call_time")
    )
    streaks = (
        deduplicate_calls(
            streak_calls, PHONE, "call_day", "call_time", "last_effective_time"
        )
        .groupBy(PHONE)
        .agg(
            count("*").alias("streak_calls"),
            count_distinct("call_day").cast("int").alias("streak_days"),
            F.min("call_time").alias("streak_start"),
            F.max("last_effective_time").alias("last_effective_time"),
        )
    )
    return streaks.filter(
        (col("streak_calls") >= min_calls) & (col("streak_days") >= min_days)
    )


def find_overdialed_phones(
    calls: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find phones that account for at least ``1 / share_denominator`` of call records, including duplicates.

    Counts are exact. Partial aggregation before the shuffle reduces each hot key to one row per task.
    """
    dialed = calls.filter(col(PHONE) != "")
    phone_counts = dialed.groupBy(PHONE).agg(count("*").alias("n_rows"))
    counts_with_total = phone_counts.withColumn(
        "total_rows", dialed.select(count("*")).scalar()
    )
    return counts_with_total.filter(
        col("n_rows") * share_denominator >= col("total_rows")
    )
