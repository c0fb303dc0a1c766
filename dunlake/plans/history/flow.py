"""Inflow and outflow of assigned accounts. Days without a snapshot, such as weekends, do not count as gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from dunlake.functions.dates import format_month
from dunlake.functions.money import total
from dunlake.plans.history.states import (
    get_month_end_states,
    get_daily_debts,
    build_snapshot_calendar,
)


def daily_flow(snapshots: DataFrame) -> DataFrame:
    """Compute total debt and the number of assigned, new, returning and withdrawn accounts per snapshot day."""
    last_seen = lag("snapshot_day").over(
        Window.partitionBy("account").orderBy("snapshot_day")
    )
    by_last_seen = (
        get_daily_debts(snapshots)
        .withColumn("last_seen", last_seen)
        .groupBy("snapshot_day", "last_seen")
        .agg(count("*").alias("n"), F.sum("debt").alias("debt"))
    )
    daily_totals = by_last_seen.groupBy("snapshot_day").agg(
        F.sum("n").alias("n_accounts"),
        total(col("debt")).alias("debt"),
        F.sum(when(col("last_seen").isNull(), col("n")).otherwise(0)).alias("n_new"),
        F.max(struct("last_seen", "n")).alias("freshest"),
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    day_window = Window.orderBy("snapshot_day")
    in_previous_snapshot = col("freshest.last_seen") == lag("snapshot_day").over(
        day_window
    )
    n_retained = when(in_previous_snapshot, col("freshest.n")).otherwise(0)
    return daily_totals.select(
        "snapshot_day",
        "n_accounts",
        "debt",
        "n_new",
        (col("n_accounts") - col("n_new") - n_retained).alias("n_returned"),
        (lag("n_accounts", 1, 0).over(day_window) - n_retained).alias("n_left"),
    )


def spells(snapshots: DataFrame) -> DataFrame:
    """Return each account's assignment spells (runs of consecutive snapshot days) with opening and closing debt."""
    account_window = Window.partitionBy("account").orderBy("snapshot_day")
    daily_debts = get_daily_debts(snapshots).join(
        broadcast(build_snapshot_calendar(snapshots)), "snapshot_day"
    )
    day_no = col("day_no")
    is_start = col("opens")
    is_end = col("closes")
    boundaries = daily_debts.withColumns(
        {
            "opens": ~lag(day_no).over(account_window).eqNullSafe(day_no - 1),
            "closes": ~lead(day_no).over(account_window).eqNullSafe(day_no + 1),
        }
    ).filter(is_start | is_end)

    def get_end_value(column: str) -> Column:
        # Only boundary rows remain, so a spell ends on either its start row or the next row.
        return when(is_end, col(column)).otherwise(lead(column).over(account_window))

    intervals = boundaries.select(
        "account",
        count_if(is_start).over(account_window).cast("int").alias("spell_no"),
        col("snapshot_day").alias("first_day"),
        get_end_value("snapshot_day").alias("last_day"),
        (get_end_value("day_no") - day_no + 1).alias("n_days"),
        col("debt").alias("opening_debt"),
        get_end_value("debt").alias("closing_debt"),
        get_end_value("is_last_day").alias("is_open"),
        is_start,
    )
    return intervals.filter(is_start).drop("opens")


def compute_debt_bridge(snapshots: DataFrame) -> DataFrame:
    """Break down the change in each origin's assigned debt between consecutive month ends.

    ``closing_debt`` is ``opening_debt + entered - withdrawn + raised - lowered + unexplained``. The last term is the
    change on retained accounts whose opening or closing debt cannot be parsed.
    """
    # Emit each month-end state twice: as this month's closing state and the next month's opening state.
    stacked_months = stack(lit(2), "month", lit(False), "next_month", lit(True)).alias(
        "month", "opens"
    )
    states = (
        get_month_end_states(snapshots)
        .select("account", "origen", "debt", stacked_months)
        .dropna(subset="month")
    )
    is_opening = col("opens")
    opening_debt = col("opening")
    closing_debt = col("closing")
    balances = states.groupBy("account", "origen", "month").agg(
        F.max(when(is_opening, col("debt"))).alias("opening"),
        F.max(when(~is_opening, col("debt"))).alias("closing"),
        (count("*") == 2).alias("stayed"),
    )
    is_retained = col("stayed")
    change = closing_debt - opening_debt
    components = {
        "opening_debt": opening_debt,
        "entered": when(~is_retained, closing_debt),
        "withdrawn": when(~is_retained, opening_debt),
        "raised": when(change > 0, change),
        "lowered": when(change < 0, -change),
        "unexplained": when(
            is_retained & change.isNull(), coalesce(closing_debt, -opening_debt)
        ),
        "closing_debt": closing_debt,
    }
    grouped = balances.groupBy(format_month(col("month")).alias("mes"), "origen")
    return grouped.agg(
        *(total(amount).alias(name) for name, amount in components.items())
    )
