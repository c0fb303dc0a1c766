"""Tests for the outreach jobs' stored tables and the daily plan's shuffle behavior."""

from datetime import datetime

import pytest
from pyspark.sql.functions import pmod

from dunlake.operators.columns import MissingColumnsError
from dunlake.plans.outreach import sql
from dunlake.plans.outreach.attempts import build_contact_attempts
from dunlake.plans.outreach.daily_plan import Logs, export_daily_plan, build_daily_plan
from dunlake.plans.outreach.queries import daily_contact_plan
from dunlake.plans.outreach.suppression import (
    load_suppressions,
    read_suppressions,
    build_suppression_list,
)
from dunlake.schemas import MOBILE_SLOTS
from dunlake.sources.exports import Destination
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table
from dunlake.streaming.deliveries import QUARANTINE
from dunlake.streaming.queries import stream_delivery_status
from tests.support import (
    ANSWERED,
    RUN_TIME,
    assert_same_table,
    read_export,
    run_sql,
    collect_shuffle_stats,
    make_rows,
    table,
    collect_sorted_tuples,
    values,
    write_tables,
)


def make_mobile_slots(debtor_index):
    """Return a synthetic phone number for each mobile slot."""
    return {
        slot: str(3_100_000_000 + 10 * debtor_index + n)
        for n, slot in enumerate(MOBILE_SLOTS)
    }


def make_receipts(spark, *events):
    rows = (
        {"send_id": send_id, "status": status, "event_time": datetime(2024, 1, day)}
        for send_id, status, day in events
    )
    return table(spark, "delivery_receipts", *rows)


def test_suppression_load_handles_out_of_order_and_replayed_receipts(
    spark, awkward_dir, tmp_path
):
    sends, receipts = (
        read_table(spark, awkward_dir, name)
        for name in ("message_sends", "delivery_receipts")
    )
    for send_parity, receipt_parity in [(0, 1), (1, 1), (1, 0)]:
        batch = sends.filter(pmod("send_id", 2) == send_parity), receipts.filter(
            pmod("row_id", 2) == receipt_parity
        )
        load_suppressions(TableStore(spark, str(tmp_path)), *batch)
    stored_df = read_suppressions(TableStore(spark, str(tmp_path)))
    assert_same_table(
        stored_df.toArrow(), run_sql(awkward_dir, sql.CONTACT_SUPPRESSION_LIST)
    )


def test_receipt_without_a_send_id_is_quarantined(spark, tmp_path):
    receipts = [
        {"send_id": send_id, "event_time": datetime(2024, 1, 2)}
        for send_id in (1, None)
    ]
    data_dir = write_tables(
        tmp_path, {"delivery_receipts": make_rows("delivery_receipts", *receipts)}
    )
    stream_delivery_status(spark, data_dir, f"{tmp_path}/store")
    assert values(
        TableStore(spark, f"{tmp_path}/store").read(QUARANTINE), "row_id"
    ) == [2]


def test_plan_shuffles_one_row_per_phone_only_for_dialer(spark, tmp_path):
    rows = make_rows(
        "portfolio",
        *(
            {"identificacion": f"p{n}", "cuenta": f"a{n}", **make_mobile_slots(n)}
            for n in range(8)
        ),
    )
    plan = daily_contact_plan(spark, write_tables(tmp_path, {"portfolio": rows}))
    assert [
        shuffle.keys for shuffle in collect_shuffle_stats(plan) if shuffle.n_rows >= 80
    ] == [["contact"]]


def test_plan_preaggregates_skewed_account_before_shuffle(spread_spark, tmp_path):
    rows = make_rows(
        "portfolio",
        *(
            {"cuenta": account, **make_mobile_slots(0)}
            for account in ["10", "-", None] * 100
        ),
    )
    plan = daily_contact_plan(spread_spark, write_tables(tmp_path, {"portfolio": rows}))
    # Each phone is a candidate on three channels.
    assert max(shuffle.n_rows for shuffle in collect_shuffle_stats(plan)) == 3 * len(
        MOBILE_SLOTS
    )


def test_duplicate_account_phone_is_assigned_to_highest_balance_row(
    either_spark, tmp_path
):
    records = [
        ("a", "1-0", "5"),
        ("b", "10", "6"),
        ("c", "1.0", "4"),
        (None, "20", "9"),
        ("d", "20", "8"),
        ("e", None, "9"),
        ("f", "-", "9"),
        *[("g", "30", "2")] * 20,
        ("h", "3-0", "3"),
    ]
    rows = (
        {
            "identificacion": debtor,
            "cuenta": account,
            "mod_init_cta": balance,
            **make_mobile_slots(0),
        }
        for debtor, account, balance in records
    )
    data_dir = write_tables(
        tmp_path, {"portfolio": make_rows("portfolio", *rows)}, n_files=2
    )
    assert collect_sorted_tuples(
        daily_contact_plan(either_spark, data_dir),
        "identificacion",
        "channel",
        "account",
        "amount_due",
    ) == [
        ("b", "SMS", "10", 6),
        ("c", "SMS", "10", 4),
        ("h", "SMS", "30", 3),
    ]


def test_plan_reports_missing_columns(spark, empty_dir):
    portfolio = read_table(spark, empty_dir, "portfolio").drop("cuenta", "email1")
    with pytest.raises(MissingColumnsError, match="cuenta, email1"):
        build_daily_plan(portfolio, Logs.from_tables(spark, empty_dir), RUN_TIME.date())


@pytest.mark.parametrize(
    "n_sends, n_receipts", [(1, 1), (200, 1), (1, 200), (200, 200)]
)
def test_suppression_preaggregates_duplicates_and_shuffles_each_log_once(
    spread_spark, monkeypatch, n_sends, n_receipts
):
    sends = table(
        spread_spark, "message_sends", *[{}] * 30, *[{"send_id": 0}] * n_sends
    )
    receipts = make_receipts(
        spread_spark,
        *((n, "LEIDO", 1) for n in range(1, 31)),
        *[(0, "BAJA", 2)] * n_receipts,
    )
    shuffles = []
    original_checkpoint = type(sends).checkpoint

    def checkpoint_spy(df):
        shuffles.extend(collect_shuffle_stats(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(sends), "checkpoint", checkpoint_spy)
    assert collect_sorted_tuples(build_suppression_list(sends, receipts)) == [
        ("3000000010", "opt_out", datetime(2024, 1, 2), 0)
    ]
    shuffle_row_counts = [
        shuffle.n_rows
        for shuffle in shuffles
        if "send_id" in shuffle.keys and shuffle.n_rows >= 30
    ]
    assert len(shuffle_row_counts) == 2 and max(shuffle_row_counts) <= 31


def test_attempts_shuffle_each_log_once(spread_spark, awkward_dir):
    logs = Logs.from_tables(spread_spark, awkward_dir)
    shuffles = collect_shuffle_stats(
        build_contact_attempts(logs.sends, logs.receipts, logs.calls)
    )
    assert sorted(shuffle.keys for shuffle in shuffles) == [
        ["call_id"],
        ["send_id"],
        ["send_id"],
    ]


def test_suppression_list_matches_sql_on_edge_case_logs(either_spark, awkward_dir):
    logs = Logs.from_tables(either_spark, awkward_dir)
    actual_df = build_suppression_list(logs.sends, logs.receipts)
    assert_same_table(
        actual_df.toArrow(), run_sql(awkward_dir, sql.CONTACT_SUPPRESSION_LIST)
    )


def test_reused_send_id_suppresses_all_its_contacts_and_null_id_is_ignored(
    either_spark,
):
    sends = [
        (1, "a", 1),
        (1, "b", 3),
        (1, "b", 3),
        (1, "b", 4),
        (None, "c", 1),
        (None, "a", 5),
        (2, None, 1),
    ]
    rows = (
        {
            "send_id": send_id,
            "dato_contacto": contact,
            "sent_at": datetime(2024, 1, day),
        }
        for send_id, contact, day in sends
    )
    receipts = make_receipts(
        either_spark, (1, "BAJA", 2), (1, "BAJA", 2), (None, "BAJA", 2), (2, "BAJA", 2)
    )
    actual_df = build_suppression_list(
        table(either_spark, "message_sends", *rows), receipts
    )
    assert collect_sorted_tuples(actual_df, "contact", "n_sends_after") == [
        ("a", 0),
        ("b", 2),
    ]


def test_plan_prunes_call_status_and_export_columns_before_shuffle(spark, sample_dir):
    shuffles = collect_shuffle_stats(daily_contact_plan(spark, sample_dir))
    assert not [shuffle for shuffle in shuffles if "call_status" in shuffle.columns]
    [candidate_shuffle] = [
        shuffle for shuffle in shuffles if shuffle.keys == ["identificacion", "channel"]
    ]
    assert candidate_shuffle.columns == [
        "identificacion",
        "channel",
        "contact",
        "account",
        "amount_due",
    ]


def test_call_deduplication_keeps_earliest_record_even_with_null_status(spark):
    records = [(1, 2, ANSWERED), (1, 1, None), (2, 3, ANSWERED), (2, 3, ANSWERED)]
    rows = (
        {"call_id": call_id, "call_time": datetime(2024, 1, day), "call_status": status}
        for call_id, day, status in records
    )
    attempts = build_contact_attempts(
        table(spark, "message_sends"),
        make_receipts(spark),
        table(spark, "call_results", *rows),
    )
    assert collect_sorted_tuples(attempts, "attempt_id", "reached") == [
        (1, False),
        (2, True),
    ]


def test_export_breaks_ties_by_earliest_row(spark, empty_dir, tmp_path):
    portfolio = table(
        spark,
        "portfolio",
        *(
            {"cuenta": account, **make_mobile_slots(0)}
            for account in ("10.0", "1.00", "100")
        ),
    )
    _, sms, _, _ = export_daily_plan(
        portfolio,
        Logs.from_tables(spark, empty_dir),
        Destination(str(tmp_path), RUN_TIME),
    )
    assert [record["Cuenta_Next"] for record in read_export(sms.path)] == ["10.0"]
