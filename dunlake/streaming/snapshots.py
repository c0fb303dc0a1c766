"""Incrementally maintained views of the daily snapshots.

Both views use only idempotent aggregates (min, max and sets of days), so duplicates do not affect them. The stored
table is therefore the only state needed: each batch is aggregated and merged into it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    date_add,
    instr,
    length,
    reverse,
    rpad,
    translate,
)
from pyspark.sql.streaming import StreamingQuery

from dunlake.functions.accounts import account_key
from dunlake.functions.dates import day_bit, format_month, month_start
from dunlake.operators.skew import LookupTable
from dunlake.plans.history.states import (
    filter_dated_rows,
    aggregate_first_state,
    snapshot_rows,
)
from dunlake.sources.store import TableStore
from dunlake.streaming.runner import StreamTarget, start_incremental_query

NEW_ACCOUNTS = "new_accounts"
TENURE = "monthly_tenure"


def start_new_accounts(
    snapshots: DataFrame, portfolio: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Track accounts of any origin that the creditor has assigned but that are missing from the portfolio."""
    known_accounts = LookupTable(
        portfolio.select(account_key(col("cuenta")).alias("account")).distinct(),
        ["account"],
    )
    first_state_cols = ("snapshot_day", "row_id", "identificacion", "origen")

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        accounts = df.groupBy("account").agg(
            F.max("last_day").alias("last_day"),
            aggregate_first_state(*first_state_cols).alias("entry"),
        )
        return accounts.select("account", "last_day", "entry.*")

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.fold_in(
            NEW_ACCOUNTS,
            known_accounts.join(batch_df, "left_anti"),
            aggregate_by_account,
        )

    stream_df = filter_dated_rows(snapshots).select(
        "account", col("snapshot_day").alias("last_day"), *first_state_cols
    )
    return start_incremental_query(stream_df, target, process_batch)


def read_new_accounts(store: TableStore) -> DataFrame:
    """Return each new account with its first and last snapshot dates, and its person ID and origin as of the first."""
    accounts = store.read(NEW_ACCOUNTS).withColumnRenamed("snapshot_day", "first_day")
    return accounts.select(
        "account", "first_day", "last_day", "identificacion", "origen"
    )


def start_tenure(snapshots: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each account's monthly calendar. Each batch rewrites the affected months without rereading snapshots."""
    day = col("snapshot_day")
    stream_df = snapshot_rows(snapshots).select(
        "account", month_start(day).alias("month"), day_bit(day).alias("days")
    )

    def merge_calendars(calendars: DataFrame) -> DataFrame:
        return calendars.groupBy("account", "month").agg(bit_or("days").alias("days"))

    return start_incremental_query(
        stream_df,
        target,
        lambda store, batch_df: store.fold_in(
            TENURE, batch_df, merge_calendars, col("month")
        ),
    )


def read_tenure(store: TableStore) -> DataFrame:
    """Return 31-character calendars (``A`` for an assigned day, ``.`` otherwise) with first and last assigned dates."""
    unpadded_calendar = translate(reverse(F.bin("days")), "10", "A.")
    return store.read(TENURE).select(
        "account",
        format_month(col("month")).alias("mes"),
        rpad(unpadded_calendar, 31, ".").alias("calendar"),
        bit_count("days").alias("dias_asignada"),
        date_add("month", instr(unpadded_calendar, "A") - 1).alias("first_day"),
        date_add("month", length(unpadded_calendar) - 1).alias("last_day"),
    )
