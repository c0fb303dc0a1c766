"""Write a stream to a table store with one atomic commit per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dunlake.functions.dates import period_number
from dunlake.sources.store import TableStore


@dataclass(frozen=True)
class StreamTarget:
    """A streaming job's table and checkpoint location, trigger interval and partition period.

    With ``every``, such as ``"5 minutes"``, the job keeps running; otherwise it processes the available data and stops.
    Jobs on the dialer log partition their tables by ``period`` and reread only the partitions that a batch affects.
    Use a shorter period for larger logs, and do not change it for an existing store.
    """

    store_dir: str
    every: str | None = None
    period: timedelta = timedelta(days=7)

    def period_of(self, time_col: str) -> Column:
        """Return the partition expression for a timestamp column."""
        return period_number(col(time_col), self.period)


def start_incremental_query(
    stream_df: DataFrame,
    target: StreamTarget,
    process_batch: Callable[[TableStore, DataFrame], object],
) -> StreamingQuery:
    """Start a query that processes each micro-batch and commits the result to the target's store.

    Spark replays a batch that was committed to the store just before a shutdown, so ``process_batch`` must be idempotent.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, target.store_dir)
        process_batch(store, batch_df)
        store.commit()

    trigger = (
        {"processingTime": target.every} if target.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{target.store_dir}/progress")
