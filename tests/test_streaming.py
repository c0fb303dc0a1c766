"""Streaming jobs match the batch result regardless of arrival order and across restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from dunlake.catalog import get_area_queries
from dunlake.sources.store import TableStore
from dunlake.sources.tables import stream_table
from dunlake.streaming import queries, snapshots, sql
from dunlake.streaming.runner import StreamTarget
from tests.awkward import generate_edge_case_tables
from tests.support import (
    ANSWERED,
    add_file,
    assert_same_table,
    run_sql,
    make_rows,
    collect_sorted_tuples,
    values,
    write_tables,
)

LOG_TABLES = (
    "call_results",
    "payment_feeds",
    "assignment_snapshots",
    "message_sends",
    "delivery_receipts",
)


@pytest.fixture(scope="module")
def stops():
    """Inject a failure just before or after a store's next commit, keyed by store path. Spark replays that batch."""
    pending_failures = {}
    original_commit = TableStore.commit

    def commit_or_fail(store):
        failure_point = pending_failures.pop(store.path, None)
        if failure_point != "before":
            original_commit(store)
        if failure_point:
            raise RuntimeError("stopped for the test")

    with patch.object(TableStore, "commit", commit_or_fail):
        yield pending_failures


@pytest.fixture(scope="module")
def troubled_runs(request, spark, stops, tmp_path_factory):
    """Run the selected jobs concurrently, each with three out-of-order input batches and two injected failures."""
    tables = generate_edge_case_tables(seed=2)

    def run_with_failures(name, base_dir):
        data_dir = write_tables(base_dir, {"portfolio": tables["portfolio"]})
        store_dir = str(base_dir / "store")
        for batch_index, failure_point in enumerate([None, "before", "after"]):
            for table_name in LOG_TABLES:
                add_file(base_dir, table_name, tables[table_name][batch_index::3])
            if failure_point:
                stops[store_dir] = failure_point
                with pytest.raises(StreamingQueryException, match="for the test"):
                    getattr(queries, name)(spark, data_dir, store_dir)
            result_df = getattr(queries, name)(spark, data_dir, store_dir)
        return result_df.toArrow(), run_sql(data_dir, getattr(sql, name.upper()))

    cases = [
        item
        for item in request.session.items
        if item.function is test_late_rows_copies_and_stops_change_nothing
    ]
    query_names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_with_failures, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_area_queries("dunlake.streaming"))
def test_late_rows_copies_and_stops_change_nothing(troubled_runs, name):
    assert_same_table(*troubled_runs[name].result())


def test_late_call_merges_sessions_across_period_boundary(spark, tmp_path):
    monday, call_ids = datetime(2024, 1, 8), count()

    def ingest_calls_and_get_sessions(*minute_offsets, status="Ocupado"):
        call_times = (monday + timedelta(minutes=offset) for offset in minute_offsets)
        calls = (
            {"call_id": next(call_ids), "call_time": call_time, "call_status": status}
            for call_time in call_times
        )
        add_file(tmp_path, "call_results", make_rows("call_results", *calls))
        sessions_df = queries.stream_dial_sessions(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return collect_sorted_tuples(sessions_df, "n_calls", "attempts_to_connect")

    assert ingest_calls_and_get_sessions(-70, -40, 20) == [(1, None), (2, None)]
    assert ingest_calls_and_get_sessions(-10, status=ANSWERED) == [(4, 3)]


def test_payment_reversal_removes_account_from_settled_accounts(spark, tmp_path):
    add_file(tmp_path, "portfolio", make_rows("portfolio", {"descuento": "30"}))
    for amount, expected in [("700", [700]), ("700.00", [700]), ("-1", [])]:
        add_file(
            tmp_path, "payment_feeds", make_rows("payment_feeds", {"pago": amount})
        )
        settled_df = queries.stream_settled_accounts(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        assert values(settled_df, "paid") == expected


def test_running_query_processes_new_files(spark, tmp_path):
    add_file(
        tmp_path,
        "assignment_snapshots",
        make_rows("assignment_snapshots", {"c57": "31/1/2024"}),
    )
    target = StreamTarget(str(tmp_path / "store"), every="200 milliseconds")
    query = snapshots.start_tenure(
        stream_table(spark, str(tmp_path), "assignment_snapshots"), target
    )
    try:
        query.processAllAvailable()
        add_file(
            tmp_path,
            "assignment_snapshots",
            make_rows("assignment_snapshots", {"c57": "2/1/2024"}),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        snapshots.read_tenure(TableStore(spark, target.store_dir)), "calendar"
    ) == [".A" + "." * 28 + "A"]
