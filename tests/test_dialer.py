"""Tests for the dialer call log and agent time clock jobs."""

from datetime import date, datetime, timedelta

import pytest

from dunlake.functions.sql import CALLS
from dunlake.plans.dialer import agents, coverage, phones, queries, workload
from tests.support import ANSWERED, frame, run_sql, table, collect_sorted_tuples

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def calls(spark):
    return lambda *overrides: table(spark, "call_results", *overrides)


def after(hours, **overrides):
    return {"call_time": NEW_YEAR + timedelta(hours=hours), **overrides}


def make_agent_logins(spark, login_times, logout_times):
    row = {
        "agent_id": 1,
        "fecha": "2024-01-01 06:00",
        "usuhoraentrada": login_times,
        "usuhorasalida": logout_times,
    }
    return table(spark, "agent_logins", row, row)


def test_frequency_window_excludes_call_exactly_one_week_earlier(calls):
    calls_df = calls(
        after(0), *[after(1)] * 6, after(168), after(168, call_id=8), after(168.5)
    )
    assert collect_sorted_tuples(coverage.find_frequency_breaches(calls_df)) == [
        ("1", 9, 1, 8, datetime(2024, 1, 8, 0, 30))
    ]


def test_unanswered_streak_starts_after_last_answered_call(calls):
    failed_calls = [after(hours) for hours in (5, 6, 7, 8, 9, 10, 24, 48)]
    calls_df = calls(after(5), after(5, call_status=ANSWERED), *failed_calls)
    answered_at = NEW_YEAR + timedelta(hours=5)
    assert collect_sorted_tuples(phones.find_unresponsive_phones(calls_df)) == [
        ("3000000010", 8, 3, answered_at, answered_at)
    ]


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_reach_is_estimated_within_three_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""WITH calls AS ({CALLS})
        SELECT last_day, count(DISTINCT nullif(phone_number, '')), count(DISTINCT account)
        FROM (SELECT DISTINCT call_day AS last_day FROM calls) JOIN calls ON call_day BETWEEN last_day - 27 AND last_day
        GROUP BY last_day"""
    estimated = collect_sorted_tuples(queries.approx_dialer_reach(spark, data_dir))
    exact = collect_sorted_tuples(run_sql(data_dir, query))
    assert estimated == [
        (day, *(pytest.approx(count, rel=0.03) for count in counts))
        for day, *counts in exact
    ]


def test_clean_logins_keeps_first_login_last_logout_and_other_columns(spark):
    schema = "fecha string, path string, usuhoraentrada string, usuhorasalida string, turno string"
    valid_row = ("1/1/2024 6:00", "x", "08:00,13:00", "12:00,17:30", "A")
    malformed_row = (" 1", "x", None, "9,", "B")
    logins_df = frame(spark, schema, [valid_row, malformed_row])
    assert collect_sorted_tuples(agents.clean_logins(logins_df)) == [
        ("", None, "", "B"),
        ("1/1/2024", "08:00", "17:30", "A"),
    ]


def test_overlapping_and_adjacent_sessions_are_merged(spark):
    logins_df = make_agent_logins(
        spark, "08:00,08:30, 10:00,22:00,9:00,15:00", "10:00,09:00,11:00,01:00,12:00"
    )
    assert collect_sorted_tuples(agents.compute_worked_time(logins_df)) == [
        (1, date(2024, 1, 1), 2, 360, datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 1)),
    ]


def test_call_at_night_shift_logout_time_is_outside_shift(spark, calls):
    calls_df = calls(
        after(24.99, agent_id=1),
        after(24.5, agent_id=2),
        after(25, agent_id=1),
        after(30),
    )
    staffing_df = agents.compute_hourly_staffing(
        make_agent_logins(spark, "23:30", "01:00"), calls_df
    )
    actual = [
        (hour.hour, *counts) for hour, *counts in collect_sorted_tuples(staffing_df)
    ]
    assert actual == [(23, 1, 0, 0), (0, 1, 2, 1), (1, 0, 1, 1)]


def test_calling_hours_differ_on_saturdays_and_holidays(calls):
    call_times = [(1, 10), (2, 7), (2, 19), (6, 7), (6, 14), (6, 15), (7, 10)]
    calls_df = calls(
        *(
            {"call_time": datetime(2024, 1, *day_and_hour)}
            for day_and_hour in call_times
        )
    )
    assert collect_sorted_tuples(
        coverage.find_calls_outside_hours(calls_df, [NEW_YEAR.date()]),
        "call_id",
        "reason",
    ) == [
        (1, "rest_day"),
        (3, "too_late"),
        (4, "too_early"),
        (6, "too_late"),
        (7, "rest_day"),
    ]


@pytest.mark.parametrize(
    "agent_ids, expected", [([8, 7], [7, 7, 8, 8, 7]), ([], [None] * 5)]
)
def test_debtors_are_assigned_to_agents_in_snake_order(spark, agent_ids, expected):
    rows = (
        {"identificacion": debt, "cuenta": debt, "mod_init_cta": debt}
        for debt in "12345"
    )
    worklists_df = workload.assign_worklists(
        table(spark, "portfolio", *rows),
        frame(spark, "agent_id bigint", zip(agent_ids)),
    )
    assert [
        agent for _, agent in collect_sorted_tuples(worklists_df, "debt", "agent_id")
    ] == expected
