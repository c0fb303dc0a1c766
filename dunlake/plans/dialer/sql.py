"""Independent DuckDB SQL reference implementations of the dialer and time-clock queries, used by the tests."""

from dunlake.functions.sql import CALLS, PRODUCT_CALLS, day, key, phone, total
from dunlake.plans.campaigns.sql import IVR_CAMPAIGN
from dunlake.plans.history.sql import STATES
from dunlake.plans.payments.sql import CALL_PAYMENT_ATTRIBUTION, PAYMENT_LEDGER
from dunlake.plans.portfolio.sql import COLLECTABLE_DEBTS

CALL_EFFECTIVENESS = f"""
SELECT call_day, title, count(*) AS n_calls, count(*) FILTER (effective) AS n_effective,
    n_effective / n_calls AS effective_rate
FROM ({PRODUCT_CALLS}) GROUP BY call_day, title"""

BEST_PHONES_PER_PERSON = f"""
SELECT identificacion, CAST(row_number() OVER (PARTITION BY identificacion
    ORDER BY n_effective DESC, n_calls, last_effective_time DESC, phone_number) AS INTEGER) AS preference,
    phone_number, n_calls, n_effective, last_effective_time
FROM (
    SELECT vendor_lead_code AS identificacion, phone_number, count(*) AS n_calls,
        count(*) FILTER (effective) AS n_effective, max(call_time) FILTER (effective) AS last_effective_time
    FROM ({CALLS}) WHERE vendor_lead_code <> '' AND {phone("phone_number")} GROUP BY 1, 2 HAVING n_effective > 0
) QUALIFY preference <= 3"""

DEAD_PHONES = f"""
SELECT phone_number, count(*) FILTER (in_streak) AS streak_calls,
    CAST(count(DISTINCT call_day) FILTER (in_streak) AS INTEGER) AS streak_days,
    min(call_time) FILTER (in_streak) AS streak_start, max(call_time) FILTER (effective) AS last_effective_time
FROM (
    SELECT *, NOT bool_or(effective) OVER (PARTITION BY phone_number ORDER BY call_time DESC, call_id DESC) AS in_streak
    FROM ({CALLS}) WHERE phone_number <> ''
) GROUP BY phone_number HAVING streak_calls >= 8 AND streak_days >= 3"""

APPROX_OVERDIALED_PHONES = """
SELECT phone_number, count(*) AS n_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM call_results WHERE phone_number <> '' GROUP BY phone_number QUALIFY n_rows * 1000 >= total_rows"""

_LAST_WEEK = "BETWEEN DATE '2024-01-25' AND DATE '2024-01-31'"

REDIAL_LIST = f"""
SELECT phone_number, leads.vendor_lead_code, leads.source_id, monto_inicial,
    count(*) FILTER (call_day {_LAST_WEEK}) AS recent_calls, max(call_time) AS last_call_time
FROM ({IVR_CAMPAIGN}) AS leads LEFT JOIN ({CALLS}) USING (phone_number)
WHERE NOT EXISTS (
    SELECT 1 FROM ({PAYMENT_LEDGER}) AS ledger
    WHERE ledger.account = {key("leads.source_id")} AND amount > 0 AND paid_on {_LAST_WEEK})
GROUP BY 1, 2, 3, 4 HAVING recent_calls < 6 AND count(*) FILTER (effective AND call_day {_LAST_WEEK}) = 0"""

CONTACT_FREQUENCY_BREACHES = f"""
SELECT vendor_lead_code AS identificacion, count(*) AS n_calls, count(*) FILTER (weekly > 7) AS n_breaches,
    max(weekly) AS peak_load, min(call_time) FILTER (weekly > 7) AS first_breach_time
FROM (
    SELECT *, count(*) OVER (PARTITION BY vendor_lead_code ORDER BY epoch_us(call_time)
        RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS weekly
    FROM ({CALLS}) WHERE vendor_lead_code <> ''
) GROUP BY vendor_lead_code HAVING n_breaches > 0"""

CALLS_OUTSIDE_HOURS = f"""
SELECT call_id, call_time, vendor_lead_code, phone_number, effective, CASE
    WHEN dayname(call_day) = 'Sunday' THEN 'rest_day'
    WHEN CAST(call_time AS TIME) < if(dayname(call_day) = 'Saturday', TIME '08:00', TIME '07:00') THEN 'too_early'
    WHEN CAST(call_time AS TIME) >= if(dayname(call_day) = 'Saturday', TIME '15:00', TIME '19:00') THEN 'too_late'
    END AS reason
FROM ({CALLS}) WHERE reason IS NOT NULL"""

UNWORKED_ACCOUNTS = f"""
WITH calls AS (SELECT *, strftime(call_day, '%Y-%m') AS mes FROM ({CALLS})), months AS (
    SELECT account, mes, CAST(count(*) AS INTEGER) AS n_days, last(stage ORDER BY snapshot_day) AS stage,
        last(debt ORDER BY snapshot_day) AS debt
    FROM ({STATES}) GROUP BY account, mes
)
SELECT *, (SELECT max(call_time) FROM calls AS past WHERE past.account = months.account AND past.mes < months.mes)
    AS last_call_time
FROM months ANTI JOIN calls USING (account, mes)"""

LOGIN_CLEANUP = """
SELECT agent_id, sede, string_split(fecha, ' ')[1] AS fecha, string_split(usuhoraentrada, ',')[1] AS usuhoraentrada,
    string_split(usuhorasalida, ',')[-1] AS usuhorasalida
FROM agent_logins"""

_WORKED_MINUTES = f"""
SELECT DISTINCT agent_id, work_day, unnest(range(work_day + came,
    work_day + went + CASE WHEN went < came THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END, INTERVAL 1 MINUTE)) AS worked
FROM (
    SELECT agent_id, work_day, TRY_CAST(came AS TIME) AS came, TRY_CAST(went AS TIME) AS went
    FROM (
        SELECT agent_id, {day("fecha")} AS work_day, trim(unnest(string_split(usuhoraentrada, ',')), ' ') AS came,
            trim(unnest(string_split(usuhorasalida, ',')), ' ') AS went
        FROM agent_logins
    ) WHERE regexp_full_match(came || ',' || went || ',', '(([01][0-9]|2[0-3]):[0-5][0-9],){{2}}')
) WHERE agent_id IS NOT NULL AND work_day IS NOT NULL"""

AGENT_WORKED_TIME = f"""
SELECT agent_id, work_day, CAST(count(*) FILTER (starts_stretch) AS INTEGER) AS n_stretches,
    CAST(count(*) AS INTEGER) AS worked_minutes, min(worked) AS first_in, max(worked) + INTERVAL 1 MINUTE AS last_out
FROM (
    SELECT *, worked - INTERVAL 1 MINUTE IS DISTINCT FROM
        lag(worked) OVER (PARTITION BY agent_id, work_day ORDER BY worked) AS starts_stretch
    FROM ({_WORKED_MINUTES})
) GROUP BY agent_id, work_day"""

AGENT_STAFFING_BY_SLOT = f"""
SELECT CAST(date_trunc('hour', coalesce(worked, call_time)) AS TIMESTAMP) AS hour_start,
    count(DISTINCT clock.agent_id) AS n_agents, count(call_id) AS n_calls,
    count(*) FILTER (worked IS NULL) AS n_off_clock
FROM (SELECT DISTINCT agent_id, worked FROM ({_WORKED_MINUTES})) AS clock
FULL JOIN (SELECT * FROM ({CALLS}) WHERE agent_id IS NOT NULL) AS calls
    ON calls.agent_id = clock.agent_id AND date_trunc('minute', call_time) = worked
GROUP BY 1"""

AGENT_PRODUCTIVITY = f"""
WITH worked AS (
    SELECT agent_id, strftime(work_day, '%Y-%m') AS mes, count(*) AS minutes FROM ({_WORKED_MINUTES}) GROUP BY 1, 2
), taken AS (
    SELECT agent_id, strftime(call_day, '%Y-%m') AS mes, count(*) AS calls,
        sum(length_sec) FILTER (length_sec > 0) AS seconds
    FROM ({CALLS}) GROUP BY 1, 2
), prompted AS (
    SELECT agent_id, strftime(paid_on, '%Y-%m') AS mes, count(*) AS payments, {total("amount")} AS pesos
    FROM ({CALL_PAYMENT_ATTRIBUTION}) GROUP BY 1, 2
)
SELECT agent_id, mes, coalesce(minutes, 0) AS worked_minutes, coalesce(calls, 0) AS n_calls,
    CAST(coalesce(seconds, 0) AS BIGINT) AS talk_seconds, talk_seconds / minutes / 60 AS occupancy,
    coalesce(payments, 0) AS n_payments, coalesce(pesos, 0) AS collected
FROM worked FULL JOIN taken USING (agent_id, mes) FULL JOIN prompted USING (agent_id, mes)
WHERE agent_id IS NOT NULL"""

AGENT_WORKLISTS = f"""
SELECT list_concat(agents, list_reverse(agents))[dealt % (2 * len(agents)) + 1] AS agent_id,
    row_number() OVER (PARTITION BY agent_id ORDER BY dealt) AS place, identificacion, n_accounts, debt
FROM (
    SELECT *, row_number() OVER (ORDER BY debt DESC, identificacion) - 1 AS dealt, (
        SELECT list_sort(list(DISTINCT agent_id)) FROM ({_WORKED_MINUTES}) WHERE work_day {_LAST_WEEK}
    ) AS agents FROM ({COLLECTABLE_DEBTS})
)"""
