"""Deduplicate raw snapshot rows into one state per account and day, the starting point of every history job.

Snapshots arrive late and are redelivered with corrections, so the most recently delivered row is the day's state. Jobs
that need only an account's first or last state aggregate the rows directly, avoiding the shuffle of all daily states.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    desc,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from dunlake.functions.accounts import account_key
from dunlake.functions.dates import month_start
from dunlake.functions.stages import assignment_stage, history_segment, history_stage
from dunlake.functions.text import read_amount, read_date
from dunlake.operators.columns import require_columns, with_columns_no_pushdown
from dunlake.operators.ranking import first_row_per_key
from dunlake.operators.skew import repartition_by_key, detect_hot_keys
from dunlake.rules import ORIGINS
from dunlake.schemas import SNAPSHOT_COLUMNS, RawColumns

SNAPSHOT_INPUT = ("row_id", *SNAPSHOT_COLUMNS)
STATE_KEY = ["account", "snapshot_day"]


def filter_dated_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``account`` key and ``snapshot_day``, regardless of origin."""
    keyed = with_columns_no_pushdown(
        snapshots,
        account=account_key(col(RawColumns.ACCOUNT)),
        snapshot_day=read_date(col(RawColumns.SNAPSHOT_DATE)),
    )
    aliased = keyed.withColumns(
        {"identificacion": col(RawColumns.PERSON), "origen": col(RawColumns.ORIGIN)}
    )
    return aliased.dropna(subset=STATE_KEY)


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Return the dated rows of the four origins with ``stage``, ``segment`` and ``debt``, without deduplicating."""
    require_columns(snapshots, SNAPSHOT_INPUT)
    rows = filter_dated_rows(
        snapshots.filter(col(RawColumns.ORIGIN).isin(*ORIGINS))
    ).withColumn("stage", assignment_stage())
    return rows.withColumns(
        {
            "stage": history_stage(col("stage")),
            "segment": history_segment(col(RawColumns.CUSTOMER_TYPE)),
            "debt": read_amount(col(RawColumns.DEBT)),
        }
    )


def has_account_and_origin() -> Column:
    """Return a predicate for raw rows with a known origin and an account key. The date is not validated here."""
    return (
        col(RawColumns.ORIGIN).isin(*ORIGINS)
        & account_key(col(RawColumns.ACCOUNT)).isNotNull()
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the most recently delivered row for each account and day."""
    return first_row_per_key(df, STATE_KEY, [desc("row_id")])


def deduplicate_hot_accounts(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot rows with hot account keys, such as a placeholder number, deduplicated to one row per day.

    Joining the result by account is as safe from skew as joining the daily states, but other accounts are not shuffled.
    """
    require_columns(snapshots, SNAPSHOT_INPUT)
    keyed = snapshots.withColumn("_key", account_key(col(RawColumns.ACCOUNT)))
    is_hot = detect_hot_keys(keyed, ["_key"])
    hot_rows, other_rows = (
        snapshot_rows(keyed.filter(predicate).drop("_key"))
        for predicate in (is_hot, ~is_hot)
    )
    return other_rows.unionByName(get_latest_records(hot_rows))


def get_daily_states(snapshots: DataFrame) -> DataFrame:
    """Return one state per account and day, classified by stage and segment."""
    columns = [
        *STATE_KEY,
        "row_id",
        "identificacion",
        "origen",
        "stage",
        "segment",
        "debt",
    ]
    # A numeric key sorts much faster than strings. Its integer part clusters by label, its fractional part by account.
    sort_key = F.hash("origen", "segment", "stage") + F.hash("account") / 2**32
    return _get_states_by_account(snapshots, columns, sort_key)


def get_daily_debts(snapshots: DataFrame) -> DataFrame:
    """Return the debt per account and day. A row with a null ``row_id`` keeps its day but gets a null debt.

    The output is partitioned by account and sorted by ``snapshot_day``, so a matching window needs no shuffle or sort.
    """
    states = _get_states_by_account(
        snapshots, [*STATE_KEY, "row_id", "debt"], col("account")
    )
    return states.select(
        *STATE_KEY, when(col("row_id").isNotNull(), col("debt")).alias("debt")
    )


def aggregate_first_state(*columns: str) -> Column:
    """Aggregate snapshot rows into a struct of the given columns from the earliest day's state."""
    return min_by(
        struct(*columns),
        struct("snapshot_day", bitwise_not("row_id").alias("lateness")),
    )


def aggregate_last_state(*columns: str) -> Column:
    """Aggregate snapshot rows into a struct of the given columns from the latest day's state."""
    return max_by(struct(*columns), struct("snapshot_day", "row_id"))


def build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return the days on which any account has a state, numbered by ``day_no``, with their month's last snapshot day.

    Valid dates lie in 1900..2099, so there are at most 73,049 rows: safe for an unpartitioned window and a broadcast.
    """
    raw_dates = (
        snapshots.filter(has_account_and_origin())
        .select(RawColumns.SNAPSHOT_DATE)
        .distinct()
    )
    days = (
        with_columns_no_pushdown(
            raw_dates, snapshot_day=read_date(col(RawColumns.SNAPSHOT_DATE))
        )
        .select("snapshot_day")
        .dropna()
    )
    day = col("snapshot_day")
    date_window = Window.orderBy("snapshot_day")
    return days.distinct().select(
        day,
        row_number().over(date_window).alias("day_no"),
        lead(day).over(date_window).isNull().alias("is_last_day"),
        F.max(day).over(Window.partitionBy(month_start(day))).alias("month_end"),
    )


def get_month_ends(snapshots: DataFrame) -> DataFrame:
    """Return each ``month`` that has states, with its latest snapshot day as ``month_end`` (at most 2,400 rows)."""
    month_ends = build_snapshot_calendar(snapshots).filter(
        col("snapshot_day") == col("month_end")
    )
    return month_ends.select(month_start(col("month_end")).alias("month"), "month_end")


def get_month_end_states(snapshots: DataFrame) -> DataFrame:
    """Return the states on each month's last snapshot day, with ``month`` and the ``next_month`` that has states."""
    month_ends = get_month_ends(snapshots).withColumn(
        "next_month", lead("month").over(Window.orderBy("month"))
    )
    month_end_rows = snapshot_rows(snapshots).join(
        broadcast(month_ends), col("snapshot_day") == col("month_end")
    )
    return get_latest_records(month_end_rows)


def _get_states_by_account(
    snapshots: DataFrame, columns: list[str], sort_key: Column
) -> DataFrame:
    """Return ``columns`` of the latest records using one shuffle by account. ``sort_key`` only affects shuffle size.

    An account's rows change little from day to day. Sending them to one partition, and pre-sorting by ``sort_key`` so
    that similar rows are adjacent, lets shuffle compression store repeated strings once.
    """
    rows = deduplicate_hot_accounts(snapshots).select(*columns)
    return get_latest_records(
        repartition_by_key(
            rows.sortWithinPartitions(sort_key, "snapshot_day"), "account"
        )
    )
