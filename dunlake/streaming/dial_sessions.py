"""Sessionise calls by phone number and count the attempts each session took to connect.

A late-arriving call can merge two sessions that closed long ago, which Spark's session windows cannot handle. Instead,
calls are partitioned by period, and each batch recomputes sessions for the phone numbers and periods it affects.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from dunlake.functions.dates import interval_literal, period_number
from dunlake.operators.skew import LookupTable, detect_hot_keys
from dunlake.plans.dialer.calls import enrich_calls
from dunlake.sources.revisions import VersionedTable
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.store import TableStore
from dunlake.streaming.runner import StreamTarget, start_incremental_query

_CALLS = "calls"

# Sessions near a period boundary are stored under this sentinel period.
_BOUNDARY_PERIOD = -1

_PHONE = "phone_number"
_KEYS = [_PHONE, "period"]


def start_dial_sessions(
    calls: DataFrame, target: StreamTarget, gap: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Maintain sessions per phone number, grouping consecutive calls that are at most ``gap`` apart."""
    padded_bounds = col("session_start") - interval_literal(gap), col(
        "session_end"
    ) + interval_literal(gap)
    is_near_boundary = period_number(padded_bounds[0], target.period) != period_number(
        padded_bounds[1], target.period
    )
    period = target.period_of("call_time")

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        appended = store.append_unseen(_CALLS, batch_df, ["call_id"], period)
        affected_keys = LookupTable(
            appended.rows.select(_PHONE, period.alias("period")).distinct(), _KEYS
        )
        affected_calls = affected_keys.join(
            store.read(_CALLS, appended.partitions).withColumn("period", period),
            "left_semi",
        )
        partial_sessions = truncate_lineage(
            _sessionise_by_period(truncate_lineage(affected_calls), gap)
        )

        # New calls can only extend a partial session, so one that is near a boundary stays near it.
        boundary_table = VersionedTable(store, "border_pieces", _KEYS)
        boundary_table.revise(partial_sessions.filter(is_near_boundary))
        boundary_sessions = boundary_table.read(
            only=LookupTable(
                partial_sessions.filter(is_near_boundary).select(_PHONE).distinct(),
                [_PHONE],
            )
        )
        merged_sessions = _merge_partial_sessions(
            boundary_sessions, [_PHONE], gap
        ).withColumn("period", lit(_BOUNDARY_PERIOD))
        _sessions_table(store).revise(
            partial_sessions.filter(~is_near_boundary).unionByName(merged_sessions),
            clearing=affected_keys.table,
        )

    stream_df = (
        enrich_calls(calls)
        .filter(col(_PHONE) != "")
        .select("call_id", _PHONE, "call_time", "effective")
    )
    return start_incremental_query(stream_df, target, process_batch)


def read_sessions(store: TableStore) -> DataFrame:
    """Return each session's phone number, start and end times, call count, and position of its first effective call."""
    return _sessions_table(store).read().drop("period")


def _sessions_table(store: TableStore) -> VersionedTable:
    return VersionedTable(store, "dial_sessions", _KEYS)


def _sessionise_by_period(calls: DataFrame, gap: timedelta) -> DataFrame:
    """Build sessions within each period. Hot keys are pre-aggregated in short time slices to reduce skew."""
    single_call_sessions = calls.select(
        *_KEYS,
        col("call_time").alias("session_start"),
        col("call_time").alias("session_end"),
        lit(1).alias("n_calls"),
        when(col("effective"), 1).alias("attempts_to_connect"),
        "call_id",
    )
    is_hot = detect_hot_keys(calls, _KEYS)
    hot_calls = single_call_sessions.filter(is_hot).withColumn(
        "slice", period_number(col("session_start"), gap)
    )
    hot_sessions = _merge_partial_sessions(
        hot_calls, [*_KEYS, "slice"], gap, "call_id"
    ).drop("slice")
    partial_sessions = single_call_sessions.filter(~is_hot).unionByName(
        hot_sessions, allowMissingColumns=True
    )
    return _merge_partial_sessions(partial_sessions, _KEYS, gap, "call_id")


def _merge_partial_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: timedelta, *tiebreakers: str
) -> DataFrame:
    """Merge each key's partial sessions that are at most ``gap`` apart. The input sessions must not overlap."""
    time_window = Window.partitionBy(*keys).orderBy("session_start", *tiebreakers)
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exceeds_gap = col("session_start") > lag("session_end").over(
        time_window
    ) + interval_literal(gap)
    with_session_ids = partial_sessions.withColumn(
        "follows_pause", exceeds_gap
    ).withColumns(
        {
            "session": count_if("follows_pause").over(cumulative_window),
            "calls_before": F.sum("n_calls").over(cumulative_window) - col("n_calls"),
        }
    )
    first_connect_position = F.min(col("calls_before") + col("attempts_to_connect"))
    sessions = with_session_ids.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_calls").alias("n_calls"),
        (first_connect_position - F.min("calls_before")).alias("attempts_to_connect"),
    )
    return sessions.drop("session")
