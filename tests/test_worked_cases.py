"""Edge-case tests that run queries on small inputs and compare against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest

from dunlake.catalog import get_all_queries
from dunlake.plans.campaigns import forms
from tests.support import (
    ANSWERED,
    read_export,
    make_rows,
    collect_sorted_tuples,
    values,
    write_tables,
)

ONE, TWO, THREE, FOUR, FIVE = (f"310000000{n}" for n in range(1, 6))
ONE_MICROSECOND = timedelta(microseconds=1)
FORM = {
    "channel": "IVR",
    "stages": ["30"],
    "origins": ["RR"],
    "benefits": "Todo",
    "phone_kind": "Todos",
    "n_files": 1,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, params=None, **tables):
        data_dir = write_tables(
            tmp_path, {name: make_rows(name, *rows) for name, rows in tables.items()}
        )
        return get_all_queries()[query_name](
            spark, data_dir, **(params or {})
        ).toArrow()

    return run_query


def january_datetime(day, *time_parts):
    return datetime(2024, 1, day, *time_parts)


def calls(n, call_time, phone=ONE, **overrides):
    return [{"call_time": call_time, "phone_number": phone, **overrides}] * n


def answered(n, call_time, phone=ONE, **overrides):
    return calls(n, call_time, phone, call_status=ANSWERED, **overrides)


def receipts(*events):
    return [
        {"send_id": send_id, "status": status, "event_time": january_datetime(day)}
        for send_id, status, day in events
    ]


def test_sms_uses_second_segment_above_160_gsm_septets_or_70_unicode_chars(run):
    texts = {
        "a": "x" * 156 + "{referencia}",
        "b": "x" * 159 + "€",
        "c": "á" * 70,
        "d": "á" * 71,
        "e": "{dcto}",
    }
    templates = [
        {"template_name": name, "service_text": text, "device_text": ""}
        for name, text in texts.items()
    ]
    result = run(
        "sms_template_costs",
        portfolio=[{"celular1": ONE, "celular2": TWO}],
        sms_templates=templates,
    )
    assert collect_sorted_tuples(result) == [
        ("a", 2, 0, 0, 2),
        ("b", 2, 0, 0, 4),
        ("c", 2, 0, 2, 2),
        ("d", 2, 0, 2, 4),
        ("e", 0, 2, 0, 0),
    ]


def test_renders_all_templates_without_limit(run):
    templates = [
        {
            "template_name": f"T{n}",
            "service_text": f"{n} {{referencia}}",
            "device_text": "",
        }
        for n in range(501)
    ]
    result = run("sms_messages", portfolio=[{"celular1": ONE}], sms_templates=templates)
    assert values(result, "message") == sorted(f"{n} 9000" for n in range(501))


def test_runs_all_campaign_requests_without_limit(run, monkeypatch):
    mock_write = Mock()
    for name, stub in {"staged_contacts": Mock(), "write_contacts": mock_write}.items():
        monkeypatch.setattr(forms, name, stub)
    monkeypatch.setattr(forms, "campaign_size", lambda _: Mock(first=lambda: (0, 0, 0)))
    result = run(
        "campaign_request_runs",
        campaign_requests=[FORM | {"request_id": n} for n in range(201)],
    )
    assert (
        values(result, "request_id") == list(range(201))
        and len(mock_write.call_args_list) == 201
    )


def test_preview_returns_top_20_with_account_tiebreak_and_null_amounts_last(run):
    rows = [{"cuenta": f"a{n}", "mod_init_cta": str(n + 2)} for n in range(17)]
    rows += [
        {"cuenta": "9"},
        {"cuenta": "10"},
        {"cuenta": "y", "descuento": "?"},
        {"cuenta": "z", "descuento": "?"},
    ]
    result = run(
        "campaign_preview", portfolio=[row | {"celular1": ONE} for row in rows]
    )
    expected = ["10", "9", *(f"a{n}" for n in range(16, -1, -1)), "y"]
    assert collect_sorted_tuples(result, "position", "cuenta_next") == list(
        enumerate(expected, 1)
    )


def test_dial_order_sorts_lexicographically(run):
    rows = [
        {"celular1": ONE, "marca": "210"},
        {"celular1": TWO, "celular2": THREE, "marca": "90"},
        {"celular1": FOUR, "fechagestion_contactodirecto": "2024-01-31"},
        {"celular1": FIVE, "fechagestion_contactodirecto": "9/1/2023"},
    ]
    result = collect_sorted_tuples(
        run("ivr_dial_order", portfolio=rows), "position", "phone_number"
    )
    assert result == list(enumerate([FIVE, FOUR, THREE, TWO, ONE], 1))


def test_dialer_reach_excludes_account_dropped_by_phone_deduplication(run):
    rows = [
        {"cuenta": "1", "celular1": ONE, "mod_init_cta": "50"},
        {"cuenta": "1", "mod_init_cta": "70"},
        {"cuenta": "2", "celular1": ONE, "email1": "a@example.com"},
        {"cuenta": "3", "mod_init_cta": "5"},
    ]
    result = collect_sorted_tuples(run("channel_reach", portfolio=rows))
    assert len(result) == 8 and [row for row in result if row[3]] == [
        (False, False, False, 1, 5),
        (True, False, False, 1, 70),
        (True, True, True, 1, 1000),
    ]


def test_plan_audience_filters_to_discounted_rows_before_deduplicating(run):
    rows = [
        {"descuento": "30", "mod_init_cta": "90"},
        {"descuento": "0%"},
        {"cuenta": "2", "descuento": "junk"},
        {"cuenta": "3", "descuento": "30", "nombre_plan": "equipo"},
    ]
    result = run(
        "plan_discount_audience",
        portfolio=[{"nombre_plan": "Equipo"} | row for row in rows],
    )
    assert collect_sorted_tuples(
        result, "cuenta", "deuda_real", "amount_due", "saving"
    ) == [
        ("10", 90, 63, 27),
        ("2", 1000, None, None),
    ]


def test_retail_credit_type_changes_at_366_days_past_due(run):
    rows = [{"dias_mora": "365"}, {"dias_mora": None, "honorario_real": "?"}]
    rows += [{"dias_mora": "366", "identificacion": ""}]
    result = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            run("retail_choice_sizes", retail_credits=rows)
        )
    }
    assert len(result) == 9 and result["Todo", "Todo"] == (3, 1, 200)
    assert result["Brigada", "Todo"] == result["Todo", "Con Descuento"] == (1, 0, 100)
    assert result["Honorarios", "Sin Descuento"] == (2, 1, 100) and result[
        "Honorarios", "Con Descuento"
    ] == (0, 0, 0)


def test_request_validation_reports_first_error(run):
    cases = [
        ({"channel": "ivr", "min_amount": "x"}, "bad_option"),
        ({"phone_kind": None}, "bad_option"),
        ({"min_amount": " 5", "n_files": 0}, "bad_amount"),
        ({"max_amount": "9" * 19}, "bad_amount"),
        ({"max_amount": "9" * 18, "min_amount": "  ", "n_files": 50}, "ok"),
        ({"n_files": 51}, "bad_files"),
        ({"n_files": 0}, "bad_files"),
        ({"n_files": None}, "bad_files"),
    ]
    requests = [
        FORM | overrides | {"request_id": n} for n, (overrides, _) in enumerate(cases)
    ]
    result = collect_sorted_tuples(
        run("campaign_request_validation", campaign_requests=requests)
    )
    assert [row[1] for row in result] == [expected for _, expected in cases] and result[
        4
    ][2:] == (1, 10**18 - 1)


def test_quality_profile_counts_failures_independently_per_check(run):
    valid_row = {"fecha_vencimiento": "29/2/2024", "linea_min": ONE, "email2": "@"}
    rows = [
        valid_row | {"mod_init_cta": "1"},
        valid_row | {"cuenta": "1.0", "mod_init_cta": "0.99", "origen": "bscs"},
        {
            "cuenta": "-",
            "identificacion": "",
            "mod_init_cta": "999999999.01",
            "fecha_vencimiento": "29/2/2023",
        },
    ]
    result = run("portfolio_quality_profile", portfolio=rows)
    assert set(values(result, "n_rows")) == {3} and dict(
        collect_sorted_tuples(result, "check_name", "n_failed")
    ) == {
        "missing_person": 1,
        "missing_account": 1,
        "repeated_account": 1,
        "unknown_stage": 0,
        "unknown_origin": 1,
        "bad_balance": 2,
        "bad_due_date": 1,
        "no_phone": 1,
        "no_email": 1,
    }


def test_reconciliation_compares_max_debts_numerically(run):
    portfolio_debts = [("1-", "5"), ("1", "7"), ("2", "7"), ("3", "?"), ("4", "?")]
    creditor_debts = [("1.", "7.00"), ("2", "6.99"), ("3", "7"), ("04", "7")]
    result = run(
        "portfolio_reconciliation",
        portfolio=[
            {"cuenta": account, "mod_init_cta": debt}
            for account, debt in portfolio_debts
        ],
        raw_assignment=[
            {"c2": account, "c9": debt} for account, debt in creditor_debts
        ],
    )
    assert collect_sorted_tuples(result, "account", "difference", "outcome") == [
        ("04", None, "only_creditor"),
        ("1", 0, "same"),
        ("2", Decimal("-0.01"), "differs"),
        ("3", None, "unreadable"),
        ("4", None, "only_portfolio"),
    ]


def test_debt_band_upper_bound_is_inclusive(run):
    debts = ["-5", "20000", "20000.01", "2000000", "2000001", "?"]
    assert collect_sorted_tuples(
        run("debt_band_totals", portfolio=[{"mod_init_cta": debt} for debt in debts])
    ) == [
        ("1 Menos a 20 mil", 2, 19995),
        ("2 Entre 20 a 50 mil", 1, Decimal("20000.01")),
        ("9 Entre 1 a 2 millones", 1, 2000000),
        ("9.1 Mayor a 2 millones", 1, 2000001),
        (None, 1, None),
    ]


def test_shared_phone_is_flagged_suspect_at_six_distinct_people(run):
    person_ids_by_phone = {ONE: ["a", "a", ""], TWO: [*"abcde"], THREE: [*"abcdef"]}
    rows = [
        {"identificacion": person_id, "celular1": phone, "linea_min": phone}
        for phone in person_ids_by_phone
        for person_id in person_ids_by_phone[phone]
    ]
    assert collect_sorted_tuples(run("shared_phones", portfolio=rows)) == [
        (TWO, 5, 1, "family"),
        (THREE, 6, 1, "suspect"),
    ]


def test_payments_count_as_applied_if_any_account_row_has_payment_flag(run):
    result = run(
        "unapplied_payments",
        portfolio=[
            {},
            {},
            {"cuenta": "2"},
            {"cuenta": "2-", "tipo_pago": "Pago Parcial"},
        ],
        payment_feeds=[
            {},
            {},
            {"pago": "0"},
            {"cuenta": "2"},
            {"cuenta": "3", "fecha": "2024-02-03"},
        ],
    )
    assert collect_sorted_tuples(result, "account", "reason", "days_waiting") == [
        ("10", "not_marked", 22),
        ("3", "unknown_account", -2),
    ]


def test_recovery_curve_assigns_day_6_to_week_1_and_day_7_to_week_2(run):
    payments_by_date = {
        "2024-01-02": "1",
        "2024-01-03": "10",
        "2024-01-09": "100",
        "2024-01-10": "-30",
        "2024-02-28": "5",
    }
    result = run(
        "vintage_recovery_curves",
        assignment_snapshots=[
            {"c57": "3/1/2024"},
            {"c57": "9/1/2024", "c9": "5"},
            {"c57": "3/1/2024", "c2": "2", "c9": "0"},
        ],
        payment_feeds=[
            {"fecha": day, "pago": amount} for day, amount in payments_by_date.items()
        ],
    )
    monday = date(2024, 1, 1)
    assert collect_sorted_tuples(result) == [
        (monday, 1, 1, 1000, 110, 0.11),
        *((monday, n, 1, 1000, 80, 0.08) for n in range(2, 9)),
    ]


def test_call_effectiveness_deduplicates_calls_and_groups_by_calendar_day(run):
    call_rows = [
        *answered(2, january_datetime(3) - ONE_MICROSECOND, call_id=0),
        *calls(1, january_datetime(2), call_status=None),
        *calls(1, january_datetime(3), call_status="llamada contestada"),
        *answered(1, january_datetime(3), title="PRUEBA"),
    ]
    assert collect_sorted_tuples(run("call_effectiveness", call_results=call_rows)) == [
        (date(2024, 1, 2), "Hogar", 2, 1, 0.5),
        (date(2024, 1, 3), "Hogar", 1, 0, 0),
    ]


def test_best_phones_rank_by_most_answers_then_fewest_calls_then_latest_answer(run):
    call_rows = [
        *answered(1, january_datetime(9), ONE),
        *calls(1, january_datetime(1), ONE),
        *answered(1, january_datetime(2), TWO),
        *answered(1, january_datetime(3), THREE),
        *answered(2, january_datetime(1), FOUR),
        *calls(5, january_datetime(1), FOUR),
    ]
    result = run("best_phones_per_person", call_results=call_rows)
    assert collect_sorted_tuples(result, "preference", "phone_number", "n_calls") == [
        (1, FOUR, 7),
        (2, THREE, 1),
        (3, TWO, 1),
    ]


def test_phone_with_exactly_one_thousandth_of_calls_is_overdialed(run):
    call_counts = {ONE: 2_996, TWO: 3, THREE: 1, "": 50}
    call_rows = [
        row
        for phone, n in call_counts.items()
        for row in calls(n, january_datetime(1), phone, call_id=n)
    ]
    assert collect_sorted_tuples(
        run("approx_overdialed_phones", call_results=call_rows)
    ) == [(ONE, 2_996, 3_000), (TWO, 3, 3_000)]


def test_redial_excludes_phones_at_six_calls_within_seven_day_lookback(run):
    result = run(
        "redial_list",
        portfolio=[
            {"celular1": ONE, "celular2": TWO, "celular3": THREE, "celular4": FOUR},
            {"cuenta": "2", "celular1": FIVE},
        ],
        call_results=[
            *calls(5, january_datetime(25), ONE),
            *answered(1, january_datetime(25) - ONE_MICROSECOND, ONE),
            *calls(6, january_datetime(31, 23), TWO),
            *answered(1, january_datetime(25), THREE),
        ],
        payment_feeds=[{"fecha": "2024-01-24"}, {"cuenta": "2", "fecha": "2024-01-25"}],
    )
    assert collect_sorted_tuples(
        result, "phone_number", "recent_calls", "last_call_time"
    ) == [(ONE, 5, january_datetime(25)), (FOUR, 0, None)]


def test_call_before_month_start_does_not_mark_account_as_worked(run):
    result = run(
        "unworked_accounts",
        assignment_snapshots=[
            {"c57": "29/12/2023"},
            {"c57": "2/1/2024"},
            *[{"c57": "3/1/2024", "c9": "?"}] * 2,
        ],
        call_results=[
            *calls(1, january_datetime(1) - ONE_MICROSECOND, title="PRUEBA"),
            *calls(1, datetime(2024, 2, 1)),
        ],
    )
    assert collect_sorted_tuples(result) == [
        ("10", "2024-01", 2, "30", None, january_datetime(1) - ONE_MICROSECOND)
    ]


def test_agent_productivity_aggregates_login_time_calls_and_collections(run):
    result = run(
        "agent_productivity",
        agent_logins=[
            {
                "agent_id": 7,
                "fecha": "2024-01-09",
                "usuhoraentrada": "08:00,08:30",
                "usuhorasalida": "09:00,09:40",
            },
        ],
        call_results=[
            *answered(2, january_datetime(9, 8), agent_id=7, length_sec=600, call_id=0),
            *calls(1, january_datetime(9, 9), agent_id=7, length_sec=-1),
            *calls(1, january_datetime(9, 9), length_sec=50),
        ],
        payment_feeds=[{}, {}, {"cuenta": "2"}],
    )
    assert collect_sorted_tuples(result) == [(7, "2024-01", 100, 2, 600, 0.1, 1, 100)]


def test_written_off_control_uses_stage_from_first_snapshot_of_month(run):
    rows = [
        {"c57": "2/1/2024", "c7": "Y"},
        {"c57": "3/1/2024"},
        {"c57": "2/1/2024", "c2": "2"},
        {"c57": "5/1/2024", "c2": "2", "c7": "Y"},
    ]
    result = run("monthly_written_off_control", assignment_snapshots=rows)
    assert collect_sorted_tuples(
        result, "cuenta_next", "marca", "dias_asignada", "dias_retirada"
    ) == [("10-", "Castigo", 2, 2)]


def test_sliding_window_includes_start_and_excludes_end(run):
    call_rows = [
        *answered(2, january_datetime(2, 10) - ONE_MICROSECOND, call_id=0),
        *calls(1, january_datetime(2, 10)),
    ]
    assert collect_sorted_tuples(
        run("stream_call_effectiveness", call_results=call_rows),
        "period_start",
        "n_calls",
        "n_effective",
    ) == [
        (january_datetime(2, 9), 1, 1),
        *((january_datetime(2, 9, minute), 2, 1) for minute in (15, 30, 45)),
        (january_datetime(2, 10), 1, 0),
    ]


def test_alert_is_raised_up_to_exactly_72_hours_after_a_payment(run):
    call_times = [
        january_datetime(20),
        january_datetime(20) + ONE_MICROSECOND,
        january_datetime(23),
        january_datetime(23) + ONE_MICROSECOND,
    ]
    call_rows = [
        {"call_time": call_time, "source_id": "1-0"} for call_time in call_times
    ]
    payment_rows = [{}, {}, {"pago": "0"}]
    result = run(
        "stream_calls_after_payment",
        {"period_hours": 24},
        call_results=call_rows,
        payment_feeds=payment_rows,
    )
    assert collect_sorted_tuples(result, "payment_row_id", "call_id") == [
        (1, 2),
        (1, 3),
        (2, 2),
        (2, 3),
    ]


def test_payments_are_deduplicated_within_but_not_across_feeds(run):
    rows = [
        {},
        {"cuenta": "1.0", "pago": "100.00", "fecha": "10/1/2024"},
        {"pago": "-30"},
        {"pago": "?"},
    ]
    rows += [{"file_path": "FO.csv", "fecha_aplicacion": "2024-01-10"}]
    result = run("stream_payment_totals", payment_feeds=rows)
    assert collect_sorted_tuples(result, "archivo", "n_payments", "total_paid") == [
        ("FO", 1, 100),
        ("RR", 2, 70),
    ]


def test_new_account_uses_attributes_from_last_row_of_first_snapshot(run):
    snapshots = [("9/1/2024", "c"), ("2/1/2024", "a"), ("2/1/2024", "b"), ("junk", "d")]
    rows = [
        {"c57": "2/1/2024"},
        *(
            {"c2": "010", "c3": "OTRO", "c57": day, "c1": person_id}
            for day, person_id in snapshots
        ),
    ]
    result = run(
        "stream_new_accounts", portfolio=[{"cuenta": "1-0"}], assignment_snapshots=rows
    )
    assert collect_sorted_tuples(result) == [
        ("010", date(2024, 1, 2), date(2024, 1, 9), "b", "OTRO")
    ]


def test_payment_is_attributed_to_latest_successful_contact_within_seven_days(
    run, tmp_path
):
    result = run(
        "channel_results",
        {"out_dir": str(tmp_path / "out")},
        message_sends=[
            {"sent_at": january_datetime(3)},
            {"sent_at": january_datetime(9), "cost": "?"},
        ],
        delivery_receipts=receipts(
            (1, "LEIDO", 30), (1, "ENTREGADO", 30), (2, "FALLIDO", 9)
        ),
        call_results=answered(1, january_datetime(3), length_sec=61),
        payment_feeds=[{"pago": "180"}, {"fecha": "2024-01-11"}, {"pago": "-5"}],
    )
    assert [row[1:] for row in collect_sorted_tuples(result)] == [
        ("IVR", 1, 1, 1, 90, 1, 180, 2),
        ("NONE", 0, 0, 0, 0, 1, 100, None),
        ("SMS", 2, 1, 1, 10, 0, 0, 0),
    ]
    exported_rows = sorted(
        (record["channel"], record["credited"])
        for record in read_export(tmp_path / "out")
    )
    assert exported_rows == [("IVR", "180.00"), ("SMS", "0.00"), ("SMS", "0.00")]


def test_only_a_strictly_later_receipt_clears_contact_suppression(run):
    sends = [("A ", 1), ("a", 9), ("b", 1), ("c", 1), ("c", 3), ("d", 1)]
    result = run(
        "contact_suppression_list",
        message_sends=[
            {"dato_contacto": contact, "sent_at": january_datetime(day)}
            for contact, day in sends
        ],
        delivery_receipts=receipts(
            (2, "BAJA", 2),
            (1, "ALTA", 2),
            (3, "BAJA", 2),
            (3, "ALTA", 10),
            (4, "INVALIDO", 1),
            (4, "LEIDO", 2),
            (4, "INVALIDO", 3),
            (5, "INVALIDO", 4),
            (6, "INVALIDO", 2),
            (6, "INVALIDO", 3),
        ),
    )
    assert collect_sorted_tuples(result) == [
        ("a", "opt_out", january_datetime(2), 1),
        ("c", "undeliverable", january_datetime(3), 0),
    ]


def test_plan_selects_least_recently_used_channel_and_excludes_recently_reached_people(
    run,
):
    phone_by_person = dict(zip("abcd", (ONE, TWO, THREE, FOUR)))
    result = run(
        "daily_contact_plan",
        portfolio=[
            {"identificacion": person_id, "cuenta": person_id, "celular1": phone}
            for person_id, phone in phone_by_person.items()
        ],
        message_sends=[
            {"identificacion": "a", "sent_at": january_datetime(25) - ONE_MICROSECOND},
            {"dato_contacto": TWO},
        ],
        delivery_receipts=receipts((1, "LEIDO", 26), (2, "BAJA", 2)),
        call_results=answered(1, january_datetime(25), vendor_lead_code="c"),
        payment_feeds=[
            {"cuenta": "d", "fecha": "2024-01-25"},
            {"cuenta": "a", "fecha": "2024-01-24"},
        ],
    )
    assert collect_sorted_tuples(result) == [("a", "IVR", ONE, "a", 1000, None)]


def test_later_failure_does_not_overwrite_delivered_status(run):
    events = receipts(
        (1, "ENTREGADO", 2), (1, "FALLIDO", 3), (2, None, 2), (2, None, 2)
    )
    events += receipts((9, "LEIDO", 4), (None, "LEIDO", 4))
    result = run(
        "stream_delivery_status", message_sends=[{}, {}, {}], delivery_receipts=events
    )
    assert collect_sorted_tuples(
        result, "send_id", "outcome", "reached_at", "n_events"
    ) == [
        (1, "delivered", january_datetime(2), 2),
        (2, "pending", None, 1),
        (3, "no_receipt", None, 0),
        (9, "unknown_send", january_datetime(4), 1),
    ]
