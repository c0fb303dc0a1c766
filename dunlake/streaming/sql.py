"""Independent DuckDB reference queries used to test each streaming job's output after all input is processed."""

from dunlake.functions.sql import CALLS, PRODUCT_CALLS, key, total
from dunlake.plans.campaigns.sql import ELIGIBLE_ROWS
from dunlake.plans.history.sql import DATED_ROWS, STATES
from dunlake.plans.payments.sql import FEED_ROWS, PAYMENT_LEDGER, VALID_PAYMENT_ROWS

STREAM_CALL_EFFECTIVENESS = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, call_time) - to_minutes(back) AS period_start, title, count(*) AS n_calls,
    count(*) FILTER (effective) AS n_effective
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({PRODUCT_CALLS})) GROUP BY 1, 2"""

STREAM_DIAL_SESSIONS = f"""
SELECT phone_number, min(call_time) AS session_start, max(call_time) AS session_end, count(*) AS n_calls,
    CAST(list_position(list(effective ORDER BY call_time, call_id), true) AS BIGINT) AS attempts_to_connect
FROM (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY phone_number ORDER BY call_time, call_id) AS pauses
    FROM (
        SELECT *, call_time - INTERVAL 30 MINUTES
            > lag(call_time) OVER (PARTITION BY phone_number ORDER BY call_time, call_id) AS paused
        FROM ({CALLS}) WHERE phone_number <> ''
    )
) GROUP BY phone_number, pauses"""

STREAM_CALLS_AFTER_PAYMENT = f"""
SELECT row_id AS payment_row_id, call_id, account, received_at, call_time
FROM ({FEED_ROWS}) JOIN ({CALLS}) USING (account)
WHERE amount > 0 AND call_time > received_at AND call_time <= received_at + INTERVAL 72 HOURS"""

STREAM_PAYMENT_TOTALS = f"""
SELECT archivo, paid_on, count(*) AS n_payments, {total("amount")} AS total_paid
FROM (SELECT DISTINCT archivo, account, paid_on, amount FROM ({VALID_PAYMENT_ROWS})) GROUP BY archivo, paid_on"""

STREAM_SETTLED_ACCOUNTS = f"""
SELECT account, amount_due, {total("amount")} AS paid, max(paid_on) AS last_paid_on
FROM (SELECT {key("cuenta")} AS account, max(amount_due) AS amount_due FROM ({ELIGIBLE_ROWS}) GROUP BY 1)
JOIN ({PAYMENT_LEDGER}) USING (account)
GROUP BY account, amount_due HAVING paid >= amount_due"""

STREAM_NEW_ACCOUNTS = f"""
SELECT account, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day,
    first(c1 ORDER BY snapshot_day, row_id DESC) AS identificacion,
    first(c3 ORDER BY snapshot_day, row_id DESC) AS origen
FROM ({DATED_ROWS}) ANTI JOIN (SELECT {key("cuenta")} AS account FROM portfolio) USING (account)
GROUP BY account"""

STREAM_MONTHLY_TENURE = f"""
SELECT account, mes, array_to_string(
    list_transform(range(1, 32), lambda n: CASE WHEN list_contains(days, n) THEN 'A' ELSE '.' END), '') AS calendar,
    CAST(len(days) AS INTEGER) AS dias_asignada, first_day, last_day
FROM (
    SELECT account, mes, list(day(snapshot_day)) AS days, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day
    FROM ({STATES}) GROUP BY account, mes
)"""

STREAM_DELIVERY_STATUS = """
SELECT send_id, channel, sent_at,
    CASE WHEN sent_at IS NULL THEN 'unknown_send' WHEN bool_or(status = 'LEIDO') THEN 'read'
        WHEN bool_or(status = 'ENTREGADO') THEN 'delivered' WHEN bool_or(status = 'INVALIDO') THEN 'invalid'
        WHEN bool_or(status = 'FALLIDO') THEN 'failed' WHEN count(event_time) > 0 THEN 'pending'
        ELSE 'no_receipt' END AS outcome,
    min(event_time) FILTER (status IN ('ENTREGADO', 'LEIDO')) AS reached_at, count(event_time) AS n_events
FROM (SELECT DISTINCT send_id, channel, sent_at FROM message_sends)
FULL JOIN (SELECT DISTINCT send_id, status, event_time FROM delivery_receipts WHERE send_id IS NOT NULL) USING (send_id)
GROUP BY 1, 2, 3"""
