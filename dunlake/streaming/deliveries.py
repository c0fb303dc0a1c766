"""Track the delivery outcome of each SMS, email and bot call as provider receipts arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from dunlake.operators.skew import LookupTable
from dunlake.plans.outreach.attempts import REACHED_STATUSES
from dunlake.sources.revisions import VersionedTable
from dunlake.sources.store import TableStore
from dunlake.streaming.runner import StreamTarget, start_incremental_query

QUARANTINE = "receipts_without_send_id"
_SENDS = "sends"
_EVENTS = "receipt_events"

# Provider statuses in ascending order of precedence: later entries override earlier ones, regardless of arrival order.
_STATUS_TO_OUTCOME = {
    "FALLIDO": "failed",
    "INVALIDO": "invalid",
    "ENTREGADO": "delivered",
    "LEIDO": "read",
}


def start_outcomes(
    sends: DataFrame, receipts: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain the outcome of every send ID in either stream. Receipts without a send ID go to ``QUARANTINE``."""
    send_cols = ["send_id", "channel", "sent_at"]

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        batch_sends = batch_df.dropna(subset="sent_at").select(*send_cols)
        batch_receipts = batch_df.dropna(subset="event_time")
        event_period = target.period_of("event_time")
        orphan_receipts = batch_receipts.filter(col("send_id").isNull()).select(
            *receipts.columns
        )
        store.append_unseen(QUARANTINE, orphan_receipts, ["row_id"], event_period)
        # Wrap the status in a struct so that deduplication is null-safe.
        events = batch_receipts.dropna(subset="send_id").select(
            "send_id", "event_time", struct("status").alias("said")
        )

        new_sends = store.append_unseen(
            _SENDS, batch_sends, ["send_id"], target.period_of("sent_at")
        ).rows
        new_events = store.append_unseen(
            _EVENTS, events, events.columns, event_period
        ).rows.select(
            "send_id",
            array_position(lit(list(_STATUS_TO_OUTCOME)), col("said.status")).alias(
                "progress"
            ),
            when(col("said.status").isin(*REACHED_STATUSES), col("event_time")).alias(
                "reached_at"
            ),
            lit(1).alias("n_events"),
        )
        updates = _aggregate_by_send(
            new_sends.unionByName(new_events, allowMissingColumns=True)
        )
        outcomes = _outcomes_table(store)
        if outcomes.exists():
            affected_sends = LookupTable(updates, ["send_id"])
            updates = _aggregate_by_send(
                affected_sends.table.unionByName(outcomes.read(only=affected_sends))
            )
        outcomes.revise(updates)

    return start_incremental_query(
        sends.select(*send_cols).unionByName(receipts, allowMissingColumns=True),
        target,
        process_batch,
    )


def read_outcomes(store: TableStore) -> DataFrame:
    """Return each send's ``outcome``, the time it first reached its recipient, and its distinct receipt count."""
    receipt_outcome = get(
        lit(["pending", *_STATUS_TO_OUTCOME.values()]),
        zeroifnull("progress").cast("int"),
    )
    outcome = when(col("sent_at").isNull(), "unknown_send").when(
        col("n_events") == 0, "no_receipt"
    )
    return (
        _outcomes_table(store)
        .read()
        .select(
            "send_id",
            "channel",
            "sent_at",
            outcome.otherwise(receipt_outcome).alias("outcome"),
            "reached_at",
            "n_events",
        )
    )


def _outcomes_table(store: TableStore) -> VersionedTable:
    return VersionedTable(store, "outcomes", ["send_id"])


def _aggregate_by_send(df: DataFrame) -> DataFrame:
    return df.groupBy("send_id").agg(
        *(F.max(name).alias(name) for name in ("channel", "sent_at", "progress")),
        F.min("reached_at").alias("reached_at"),
        zeroifnull(F.sum("n_events")).alias("n_events"),
    )
