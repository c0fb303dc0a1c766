"""Streaming payment totals and the stop list.

Each batch is deduplicated against the stored payments, so only new payments are added to the running totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from dunlake.functions.accounts import account_key
from dunlake.functions.dates import month_start
from dunlake.functions.money import total
from dunlake.operators.skew import LookupTable
from dunlake.plans.campaigns.eligibility import filter_eligible_rows
from dunlake.plans.payments.feeds import PAYMENT_KEY, get_valid_payments
from dunlake.sources.revisions import VersionedTable
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.store import TableStore
from dunlake.streaming.runner import StreamTarget, start_incremental_query

TOTALS = "payment_totals"
_PAYMENTS = "payments"
_PAID = "paid_by_account"


def start_payment_totals(feeds: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain ``TOTALS``: payment count and net amount by feed and day, deduplicated within each feed."""

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("n_payments").alias("n_payments"), total(
            col("total_paid")
        ).alias("total_paid")
        return df.groupBy("archivo", "paid_on").agg(*agg_exprs)

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        metric_cols = lit(1).alias("n_payments"), col("amount").alias("total_paid")
        store.fold_in(
            TOTALS,
            _append_new_payments(store, batch_df).select(
                "archivo", "paid_on", *metric_cols
            ),
            aggregate_daily_totals,
        )

    return start_incremental_query(
        get_valid_payments(feeds).select("archivo", *PAYMENT_KEY), target, process_batch
    )


def start_stop_list(
    feeds: DataFrame, portfolio: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain the list of accounts that have paid their campaign amount due. A reversal can remove an account.

    Each batch appends its totals and re-evaluates only its own accounts, so a new portfolio requires a new store.
    """
    accounts = filter_eligible_rows(portfolio).groupBy(
        account_key(col("cuenta")).alias("account")
    )
    amounts_due = truncate_lineage(
        accounts.agg(F.max("amount_due").alias("amount_due"))
    )

    def aggregate_by_account(payments: DataFrame) -> DataFrame:
        agg_exprs = total(col("paid")).alias("paid"), F.max("last_paid_on").alias(
            "last_paid_on"
        )
        return payments.groupBy("account").agg(*agg_exprs)

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        new_payments = _append_new_payments(store, batch_df).withColumnsRenamed(
            {"amount": "paid", "paid_on": "last_paid_on"}
        )
        batch_totals = LookupTable(aggregate_by_account(new_payments), ["account"])
        store.append(_PAID, batch_totals.table)
        balances = batch_totals.join(amounts_due, "left_semi").join(
            aggregate_by_account(batch_totals.join(store.read(_PAID), "left_semi")),
            "account",
        )
        _stop_list_table(store).revise(
            balances.filter(col("paid") >= col("amount_due")),
            clearing=batch_totals.table,
        )

    return start_incremental_query(
        get_valid_payments(feeds).select(*PAYMENT_KEY), target, process_batch
    )


def read_stop_list(store: TableStore) -> DataFrame:
    """Return each settled account with its amount due, total paid and last payment date."""
    return _stop_list_table(store).read()


def _stop_list_table(store: TableStore) -> VersionedTable:
    return VersionedTable(store, "stop_list", ["account"])


def _append_new_payments(store: TableStore, payments: DataFrame) -> DataFrame:
    return store.append_unseen(
        _PAYMENTS, payments, payments.columns, month_start(col("paid_on"))
    ).rows
