"""Tests for payment file ingestion, the ledger and payment attribution."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from dunlake.plans.payments import balances, feeds, ledger, recovery, sql
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table
from tests.support import (
    ANSWERED,
    assert_same_table,
    run_sql,
    table,
    collect_sorted_tuples,
)

TODAY = date(2024, 2, 1)


@pytest.fixture
def paid(spark):
    return lambda *overrides: ledger.build_ledger(
        table(spark, "payment_feeds", *overrides)
    )


def test_nested_payment_files_are_parsed_by_filename_and_header(spark, tmp_path):
    files = {
        "FO/RR_1.csv": "Fecha,Otro,Cuenta,Pago\n5/1/2024,x,007,10\n",
        "FO/RR_2.txt": "Cuenta\tPago\tFecha\n8\t1,5\t2024-01-05\n",
        "a/PYR_ASC.csv": 'NUMERO_CREDITO,MONTO_PAGO,FECHA\n"9",30,2024-01-05\n',
        "a/ASC_PYR.csv": "CUSTCODE,CACHKAMT,FECHA\n1,1,2024-01-05\n",
        "a/FO.bak": "CUENTA,PAGO,FECHA_APLICACION\n1,1,2024-01-05\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    actual_df = feeds.consolidate_feeds(
        feeds.read_payment_files(spark, str(tmp_path))
    ).drop("row_id")
    day = date(2024, 1, 5)
    assert collect_sorted_tuples(actual_df) == [
        ("PYR_ASC", "9", 30, day),
        ("RR", "007", 10, day),
        ("RR", "8", None, day),
    ]


def test_one_unparseable_value_infers_column_as_string(spark):
    df = table(
        spark,
        "payment_feeds",
        {"cuenta": " 007", "custcode": "01"},
        {"pago": "0.5", "custcode": "x"},
    )
    assert collect_sorted_tuples(
        feeds.infer_column_types(df), "column_name", "inferred_type", "loses_zeros"
    ) == [
        ("cuenta", "integer", True),
        ("custcode", "string", False),
        ("fecha", "date", False),
        ("pago", "decimal", False),
    ]


def test_ledger_handles_interrupted_replayed_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    feeds_df = read_table(spark, awkward_dir, "payment_feeds")
    ledger.load_files(
        TableStore(spark, str(tmp_path)),
        feeds_df.filter(feeds_df.file_path.contains("RR")),
    )
    with patch.object(
        TableStore, "commit", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        ledger.load_files(TableStore(spark, str(tmp_path)), feeds_df)
    for _ in range(2):
        ledger.load_files(TableStore(spark, str(tmp_path)), feeds_df)

    store = TableStore(spark, str(tmp_path))
    assert_same_table(
        ledger.read_ledger(store).toArrow(), run_sql(awkward_dir, sql.PAYMENT_LEDGER)
    )
    invalid_rows_sql = f"SELECT row_id FROM ({sql.FEED_ROWS}) EXCEPT SELECT row_id FROM ({sql.VALID_PAYMENT_ROWS})"
    assert collect_sorted_tuples(
        store.read(ledger.QUARANTINE), "row_id"
    ) == collect_sorted_tuples(run_sql(awkward_dir, invalid_rows_sql))


def test_balance_includes_payments_and_reversals_since_assignment(spark, paid):
    portfolio = table(spark, "portfolio", {"fecha_asignacion": "2024-01-10"})
    payments = paid(
        {"fecha": "2024-01-09"},
        {},
        {"pago": "100.00"},
        {"pago": "-30", "fecha": "2024-01-12"},
    )
    actual = collect_sorted_tuples(
        balances.compute_remaining_balances(portfolio, payments)
    )
    assert actual == [("10", 1000, 2, 70, 930, date(2024, 1, 10), "partial")]


def test_promise_is_kept_if_paid_from_ten_days_before_to_three_days_after(spark, paid):
    expected = {
        6: "broken",
        7: "kept",
        20: "kept",
        21: "broken",
        28: "broken",
        29: "open",
    }
    portfolio = table(
        spark, "portfolio", *({"fechapromesa": f"{day}/1/2024"} for day in expected)
    )
    actual = collect_sorted_tuples(
        balances.evaluate_promises(portfolio, paid({}), TODAY), "promised_on", "outcome"
    )
    assert {day.day: outcome for day, outcome in actual} == expected


def test_stage_attribution_ignores_snapshots_older_than_a_week(spark, paid):
    snapshots = table(
        spark,
        "assignment_snapshots",
        {"c57": "3/1/2024"},
        {"c57": "3/1/2024", "c13": ""},
    )
    actual_df = recovery.aggregate_by_stage(
        snapshots, paid({}, {"fecha": "2024-01-11", "pago": "5"})
    )
    assert collect_sorted_tuples(actual_df, "stage", "recovered") == [
        ("Sin asignar", 5),
        ("Sin marca", 100),
    ]


def test_payment_is_attributed_to_latest_answered_call_in_preceding_week(spark, paid):
    answered = [
        {"call_time": datetime(2024, 1, day), "call_status": ANSWERED}
        for day in (2, 3, 3, 11)
    ]
    calls = table(
        spark, "call_results", *answered, {"call_time": datetime(2024, 1, 10, 23, 59)}
    )
    assert collect_sorted_tuples(
        recovery.attribute_to_calls(calls, paid({})),
        "n_calls",
        "call_id",
        "days_after_call",
    ) == [(3, 3, 7)]
