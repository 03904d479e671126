"""Reference SQL (DuckDB dialect) for the jobs in ``usage`` and ``loads``.

For the approximate jobs the statements give the exact values; the tests
check the estimates against them within the stated error.
"""

from __future__ import annotations

from cellflow.plans.gold_sql import EVENT_TIME, MONEY, REG_DATE
from cellflow.plans.reports_sql import MANUFACTURER_CTE

_T = EVENT_TIME.format(c='"timestamp"')

ORIGINATIONS_CTE = f"""
o AS (
  SELECT sender AS number, imei_sender AS imei, sender_cell_site AS cell_site, receiver, event_type, amount,
         CAST(NULL AS DOUBLE) AS minutes, 'sms' AS source, {_T} AS event_time FROM @sms
  UNION ALL
  SELECT caller, device_caller, caller_cell_site, receiver, event_type, amount, call_duration_seconds, 'call',
         {_T} FROM @calls),
t AS (SELECT *, CAST(event_time AS DATE) AS event_date FROM o WHERE event_time IS NOT NULL)
"""
DISTINCT_ORIGINATIONS = ORIGINATIONS_CTE.replace("@sms", "(SELECT DISTINCT * FROM sms)").replace(
    "@calls", "(SELECT DISTINCT * FROM call_data)"
)
ALL_ORIGINATIONS = ORIGINATIONS_CTE.replace("@sms", "sms").replace("@calls", "call_data")

PARSE_EVENT_TIMES_SQL = f"""
SELECT sid, "timestamp", registration_date, {_T} AS event_timestamp,
       {REG_DATE.format(c='registration_date')} AS reg_date FROM sms
"""

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM sms"

EXACT_DAILY_ACTIVE_SUBSCRIBERS_SQL = f"""
WITH {ALL_ORIGINATIONS}
SELECT event_date, count(*) AS exact_rows, CAST(count(DISTINCT number) AS DOUBLE) AS approx_active
FROM t WHERE number IS NOT NULL GROUP BY ALL
"""

EXACT_CALL_DURATION_QUANTILES_SQL = """
SELECT call_type, count(*) AS n_calls, quantile_disc(call_duration_seconds, 0.5) AS p50,
       quantile_disc(call_duration_seconds, 0.9) AS p90, quantile_disc(call_duration_seconds, 0.99) AS p99
FROM (SELECT DISTINCT * FROM call_data)
WHERE status IN ('ringing', 'in-progress', 'completed') AND call_duration_seconds IS NOT NULL
GROUP BY ALL
"""

EXACT_DISTINCT_HANDSETS_SQL = f"""
WITH {MANUFACTURER_CTE},
i AS (SELECT imei_sender AS imei FROM sms UNION ALL SELECT device_caller FROM call_data)
SELECT coalesce(n.manufacturer, 'UNKNOWN') AS manufacturer, count(*) AS n_rows,
       CAST(count(DISTINCT imei) AS DOUBLE) AS approx_handsets
FROM i LEFT JOIN names n ON n.tac_code = substring(i.imei, 1, 8) WHERE imei IS NOT NULL GROUP BY ALL
"""

BULK_SENDER_PEAK_RATES_SQL = f"""
WITH s AS (SELECT *, {_T} AS et FROM (SELECT DISTINCT * FROM sms)),
ok AS (SELECT * FROM s WHERE sender IS NOT NULL AND et IS NOT NULL),
per AS (SELECT sender, et, count(*) AS n FROM ok GROUP BY ALL),
pk AS (SELECT sender, sum(n) AS n_sms, max(n) AS peak FROM per GROUP BY sender),
first_peak AS (SELECT p.sender, min(per.et) AS peak_second FROM pk p JOIN per ON per.sender = p.sender AND per.n = p.peak
               GROUP BY p.sender),
im AS (SELECT sender, count(DISTINCT imei_sender) AS n_imeis FROM ok GROUP BY sender)
SELECT pk.sender, CAST(pk.n_sms AS BIGINT) AS n_sms, pk.peak AS peak_per_second, f.peak_second, im.n_imeis
FROM pk JOIN first_peak f USING (sender) JOIN im USING (sender) WHERE pk.peak >= 20
"""

CALL_OUTCOMES_BY_TYPE_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_data),
g AS (SELECT call_type, status, count(*) AS n_calls, coalesce(sum(call_duration_seconds), 0.0) AS minutes FROM c GROUP BY ALL)
SELECT call_type, status, n_calls, n_calls / sum(n_calls) OVER (PARTITION BY call_type) AS share, minutes FROM g
"""

SUBSCRIBER_DAILY_USAGE_SQL = f"""
WITH {DISTINCT_ORIGINATIONS}
SELECT number, event_date, count(*) FILTER (WHERE source = 'sms') AS n_sms,
       count(*) FILTER (WHERE source = 'call') AS n_calls, coalesce(sum(minutes), 0.0) AS call_minutes,
       {MONEY.format(c='amount')} AS spend
FROM t WHERE number IS NOT NULL GROUP BY ALL
"""

HANDSET_CHANGES_SQL = f"""
WITH {ALL_ORIGINATIONS},
p AS (SELECT number, imei, count(*) AS n_events, min(event_time) AS first_seen, max(event_time) AS last_seen
      FROM t WHERE number IS NOT NULL AND imei IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY number) AS n_imeis FROM p QUALIFY count(*) OVER (PARTITION BY number) >= 2
"""

RATE_SMS_CHECK_SQL = """
WITH r AS (SELECT *, coalesce(status IN ('sent', 'delivered'), false) AS bill
           FROM (SELECT *, count(*) AS n_rows FROM sms GROUP BY ALL)),
p AS (SELECT *, CASE
    WHEN amount IS NULL THEN 'null_amount'
    WHEN NOT bill AND amount <> 0 THEN 'charged_free'
    WHEN bill AND amount = 0 THEN 'uncharged'
    WHEN bill AND (amount < 0.5 - 1e-9 OR amount > 5.0 + 1e-9 OR abs(amount - round(amount, 2)) > 1e-9)
      THEN 'out_of_range' END AS problem FROM r)
SELECT sid, status, amount, problem, n_rows FROM p WHERE problem IS NOT NULL
"""

RATE_CALL_CHECK_SQL = """
WITH r AS (SELECT *, count(*) AS n_rows FROM call_data GROUP BY ALL),
e AS (SELECT *, CASE WHEN call_duration_seconds IS NULL THEN NULL
                     WHEN coalesce(status IN ('ringing', 'in-progress', 'completed'), false)
                     THEN call_duration_seconds * 0.16 ELSE 0.0 END AS expected_amount,
             coalesce(status IN ('ringing', 'in-progress', 'completed'), false) AS bill FROM r)
SELECT sid, status, call_duration_seconds, amount, expected_amount, n_rows FROM e
WHERE amount IS NULL OR call_duration_seconds IS NULL
   OR (NOT bill AND (call_duration_seconds <> 0 OR amount <> 0)) OR abs(amount - expected_amount) > 1e-9
"""

BUSIEST_CELL_SLOTS_SQL = f"""
WITH {DISTINCT_ORIGINATIONS},
s AS (SELECT cell_site, time_bucket(INTERVAL 15 MINUTE, event_time) AS slot_start,
             count(*) FILTER (WHERE source = 'sms') AS n_sms, count(*) FILTER (WHERE source = 'call') AS n_calls
      FROM t WHERE cell_site IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_sms + n_calls DESC, cell_site, slot_start) AS INTEGER) AS rank,
       cell_site, slot_start, n_sms, n_calls, n_sms + n_calls AS n_events
FROM s QUALIFY rank <= 10
"""

TOP_SMS_SENDERS_SQL = f"""
WITH s AS (SELECT sender, CAST({_T} AS DATE) AS event_date FROM (SELECT DISTINCT * FROM sms)),
c AS (SELECT event_date, sender, count(*) AS n_sms FROM s WHERE sender IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)
SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY n_sms DESC, sender) AS INTEGER) AS rank,
       sender, n_sms FROM c QUALIFY rank <= 5
"""

SITE_CALL_FAILURE_RATES_SQL = f"""
WITH c AS (SELECT *, CAST({_T} AS DATE) AS event_date FROM (SELECT DISTINCT * FROM call_data))
SELECT event_date, caller_cell_site, count(*) AS n_calls,
       count(*) FILTER (WHERE status IN ('failed', 'busy', 'no-answer')) AS n_failed,
       count(*) FILTER (WHERE status IN ('failed', 'busy', 'no-answer')) / count(*) AS failure_rate
FROM c WHERE caller_cell_site IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
"""

OFFNET_TRAFFIC_SHARE_SQL = f"""
WITH {DISTINCT_ORIGINATIONS},
b AS (SELECT DISTINCT phone_number FROM users_extracts WHERE phone_number IS NOT NULL),
j AS (SELECT t.*, b.phone_number IS NOT NULL AS onnet FROM t LEFT JOIN b ON b.phone_number = t.receiver)
SELECT event_date, event_type, count(*) AS n_events,
       count(*) FILTER (WHERE receiver IS NOT NULL AND NOT onnet) AS n_offnet,
       count(*) FILTER (WHERE receiver IS NOT NULL AND onnet) AS n_onnet,
       count(*) FILTER (WHERE receiver IS NOT NULL AND NOT onnet) / count(*) AS offnet_share
FROM j GROUP BY ALL
"""

LOAD_RECONCILIATION_SQL = f"""
WITH s AS (SELECT *, count(*) AS c FROM sms GROUP BY ALL), k AS (SELECT *, count(*) AS c FROM call_data GROUP BY ALL)
SELECT 'sms' AS table_name, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE {_T} IS NOT NULL) AS n_loadable, count(*) FILTER (WHERE {_T} IS NULL) AS n_bad_time,
       {MONEY.format(c=f'CASE WHEN {_T} IS NOT NULL THEN amount END')} AS revenue FROM s
UNION ALL
SELECT 'call_data', CAST(sum(c) AS BIGINT), CAST(sum(c - 1) AS BIGINT), count(*) FILTER (WHERE {_T} IS NOT NULL),
       count(*) FILTER (WHERE {_T} IS NULL), {MONEY.format(c=f'CASE WHEN {_T} IS NOT NULL THEN amount END')} FROM k
"""

DORMANT_SUBSCRIBERS_SQL = f"""
WITH {ALL_ORIGINATIONS},
u AS (SELECT phone_number, min(plan_type) AS plan_type FROM users_extracts
      WHERE extracted_at = (SELECT max(extracted_at) FROM users_extracts) AND status = 'Active'
        AND phone_number IS NOT NULL GROUP BY phone_number),
recent AS (SELECT DISTINCT number FROM t WHERE number IS NOT NULL AND event_time >= TIMESTAMP '2024-03-25 00:00:00'),
last AS (SELECT number, max(event_time) AS last_event FROM t WHERE number IS NOT NULL GROUP BY number)
SELECT u.phone_number, u.plan_type, l.last_event FROM u LEFT JOIN last l ON l.number = u.phone_number
WHERE u.phone_number NOT IN (SELECT number FROM recent)
"""

LOAD_HIGH_WATER_MARKS_SQL = f"""
SELECT 'sms' AS table_name, max({_T}) AS max_event_timestamp, count({_T}) AS n_parsed FROM sms
UNION ALL SELECT 'call_data', max({_T}), count({_T}) FROM call_data
"""

EVENTS_AFTER_MARK_SQL = f"SELECT * FROM call_data WHERE {_T} > TIMESTAMP '2024-03-20 00:00:00'"

EVENTS_BY_CITY_AS_OF_SQL = None  # set below, needs the history CTEs


def _events_by_city_as_of() -> str:
    from cellflow.plans.gold_sql import USERS_HISTORY_CTES

    return f"""
WITH {USERS_HISTORY_CTES}, {DISTINCT_ORIGINATIONS}
SELECT t.event_date, h.city AS home_city, t.event_type, count(*) AS n_events, {MONEY.format(c='t.amount')} AS revenue
FROM t LEFT JOIN users_history h ON h.phone_number = t.number AND h.valid_from <= t.event_time
  AND (h.valid_to IS NULL OR t.event_time < h.valid_to)
GROUP BY ALL
"""


EVENTS_BY_CITY_AS_OF_SQL = _events_by_city_as_of()

PLAN_MISMATCH_EVENTS_SQL = f"""
WITH dumps AS (SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS valid_to
               FROM (SELECT DISTINCT extracted_at FROM users_extracts)),
plans AS (SELECT u.phone_number, d.extracted_at, d.valid_to, min(u.plan_type) AS subscriber_plan
          FROM users_extracts u JOIN dumps d USING (extracted_at) WHERE u.phone_number IS NOT NULL GROUP BY ALL),
e AS (SELECT sender AS number, event_type, sender_plan_type AS event_plan, {_T} AS t FROM (SELECT DISTINCT * FROM sms)
      UNION ALL
      SELECT caller, event_type, caller_plan_type, {_T} FROM (SELECT DISTINCT * FROM call_data)),
j AS (SELECT e.*, p.subscriber_plan FROM e LEFT JOIN plans p ON p.phone_number = e.number
        AND CAST(p.extracted_at AS TIMESTAMP) <= e.t AND (p.valid_to IS NULL OR e.t < CAST(p.valid_to AS TIMESTAMP))
      WHERE e.t IS NOT NULL AND e.number IS NOT NULL)
SELECT CAST(t AS DATE) AS event_date, event_type, event_plan, subscriber_plan, count(*) AS n_events,
       event_plan IS DISTINCT FROM subscriber_plan AS mismatch
FROM j GROUP BY ALL
"""
