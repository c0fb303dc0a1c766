"""Independent DuckDB reference SQL for the outreach queries, used by the tests."""

from dunlake.functions.sql import CALLS, amount, key, total
from dunlake.plans.campaigns.sql import (
    BOT_SINGLE_PHONE_CAMPAIGN,
    EMAIL_CAMPAIGN,
    IVR_CAMPAIGN,
    SMS_CAMPAIGN,
)
from dunlake.plans.payments.sql import PAYMENT_LEDGER

_SENDS = "SELECT DISTINCT *, nullif(lower(trim(dato_contacto, ' ')), '') AS contact FROM message_sends"

_ATTEMPTS = f"""
SELECT channel, send_id AS id, sent_at AS made_at, identificacion AS person, {key("cuenta")} AS account,
    coalesce({amount("cost")}, 0) AS cost,
    EXISTS (FROM delivery_receipts r WHERE r.send_id = s.send_id AND status IN ('ENTREGADO', 'LEIDO')) AS reached
FROM ({_SENDS}) s WHERE channel IN ('SMS', 'EMAIL', 'BOT')
UNION ALL
SELECT 'IVR', call_id, call_time, vendor_lead_code, account,
    CASE WHEN length_sec > 0 THEN (CAST(length_sec AS BIGINT) + 59) // 60 * 45 ELSE 0 END, effective
FROM ({CALLS})"""

CHANNEL_RESULTS = f"""
WITH attempts AS ({_ATTEMPTS}), credited AS (
    SELECT strftime(coalesce(made_at, paid_on), '%Y-%m') AS mes, coalesce(a.channel, 'NONE') AS channel, amount
    FROM ({PAYMENT_LEDGER}) p LEFT JOIN (FROM attempts WHERE reached) a
        ON a.account = p.account AND CAST(made_at AS DATE) BETWEEN paid_on - 7 AND paid_on
    WHERE amount > 0
    QUALIFY row_number() OVER (PARTITION BY p.account, paid_on, amount ORDER BY made_at DESC, a.channel, id DESC) = 1
)
SELECT mes, channel, count(id) AS n_attempts, count(*) FILTER (reached) AS n_reached,
    count(DISTINCT account) AS n_accounts, {total("cost")} AS cost, count(amount) AS n_payments,
    {total("amount")} AS recovered,
    CASE WHEN sum(cost) > 0 THEN CAST(recovered AS DOUBLE) / sum(cost) END AS recovered_per_peso
FROM (SELECT *, strftime(made_at, '%Y-%m') AS mes FROM attempts UNION ALL BY NAME FROM credited)
GROUP BY mes, channel"""

CONTACT_SUPPRESSION_LIST = f"""
WITH sends AS ({_SENDS}), events AS (FROM sends JOIN delivery_receipts USING (send_id) WHERE contact IS NOT NULL),
reasons AS (
    SELECT contact, 'opt_out' AS reason, min(event_time) AS since FROM events e
    WHERE status = 'BAJA' AND NOT EXISTS (
        FROM events l WHERE l.contact = e.contact AND l.event_time > e.event_time AND l.status = 'ALTA')
    GROUP BY contact
    UNION ALL
    SELECT contact, 'undeliverable', min(event_time) FROM events e
    WHERE status = 'INVALIDO' AND NOT EXISTS (
        FROM events l WHERE l.contact = e.contact AND l.event_time > e.event_time
            AND l.status IN ('ENTREGADO', 'LEIDO'))
    GROUP BY contact HAVING count(DISTINCT send_id) >= 2
)
SELECT *, (SELECT count(*) FROM sends s WHERE s.contact = r.contact AND sent_at > since) AS n_sends_after
FROM reasons r QUALIFY row_number() OVER (PARTITION BY contact ORDER BY reason) = 1"""

DAILY_CONTACT_PLAN = f"""
WITH attempts AS ({_ATTEMPTS}), listed(place, channel, identificacion, address, cuenta, amount_due) AS (
    SELECT 1, 'EMAIL', identificacion, dato_contacto, cuenta_next, saldo_asignado FROM ({EMAIL_CAMPAIGN})
        WHERE canal <> 'DELIMITAR'
    UNION ALL SELECT 2, 'SMS', identificacion, dato_contacto, cuenta_next, saldo_asignado FROM ({SMS_CAMPAIGN})
    UNION ALL SELECT 3, 'IVR', vendor_lead_code, phone_number, source_id, monto_inicial FROM ({IVR_CAMPAIGN})
    UNION ALL SELECT 4, 'BOT', identificacion, celular, cuenta, monto FROM ({BOT_SINGLE_PHONE_CAMPAIGN})
), candidates AS (
    SELECT *, lower(trim(address, ' ')) AS contact, {key("cuenta")} AS account,
        (SELECT max(made_at) FROM attempts a WHERE person = identificacion AND a.channel = l.channel) AS last_tried
    FROM listed l
)
SELECT identificacion, channel, contact, account, amount_due, last_tried FROM candidates
ANTI JOIN ({CONTACT_SUPPRESSION_LIST}) USING (contact)
ANTI JOIN (FROM ({PAYMENT_LEDGER}) WHERE amount > 0 AND paid_on >= '2024-01-25') USING (account)
ANTI JOIN (SELECT person FROM attempts WHERE reached AND made_at >= '2024-01-25') ON person = identificacion
WHERE identificacion <> '' AND account IS NOT NULL AND amount_due <> 0
QUALIFY row_number() OVER (
    PARTITION BY identificacion ORDER BY last_tried NULLS FIRST, place, amount_due DESC, account, contact) = 1"""
