"""Completeness and timeliness checks for the creditor's snapshot files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from dunlake.functions.text import read_date
from dunlake.plans.history.states import (
    has_account_and_origin,
    get_latest_records,
    snapshot_rows,
)
from dunlake.schemas import RawColumns


def audit_snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Return each file's date range and its counts of unusable, late and replaced rows.

    A row is late if its snapshot date precedes the latest one in its file, and replaced if a row with the same
    account and date was delivered after it.
    """
    usable_day = when(
        has_account_and_origin(), read_date(col(RawColumns.SNAPSHOT_DATE))
    )
    daily_counts = snapshots.groupBy("file_name", usable_day.alias("day")).count()
    file_stats = daily_counts.groupBy("file_name").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("count").alias("n_rows"),
        F.sum(when(col("day").isNotNull(), col("count"))).alias("n_usable"),
        max_by("count", "day").alias("n_on_time"),
    )
    current_counts = (
        get_latest_records(snapshot_rows(snapshots))
        .groupBy("file_name")
        .agg(count("*").alias("n_current"))
    )
    n_usable = col("n_usable")
    return (
        file_stats.join(current_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "first_day",
            "last_day",
            "n_rows",
            (col("n_rows") - n_usable).alias("n_unusable"),
            (n_usable - col("n_on_time")).alias("n_late"),
            (n_usable - col("n_current")).alias("n_replaced"),
        )
    )
