"""Reference SQL (DuckDB dialect) for the bill run."""

from __future__ import annotations

from cellflow.plans.gold_sql import EVENT_TIME

_T = EVENT_TIME.format(c='"timestamp"')

MONTHLY_BILL_RUN_SQL = f"""
WITH e AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT 'sms' AS source, sender AS number, {_T} AS t, amount, currency, NULL AS minutes FROM (SELECT DISTINCT * FROM sms)
    UNION ALL SELECT 'call', caller, {_T}, amount, currency, call_duration_seconds FROM (SELECT DISTINCT * FROM call_data))),
d AS (SELECT DISTINCT CAST(extracted_at AS TIMESTAMP) AS x FROM users_extracts),
f AS (SELECT e.*, (SELECT max(x) FROM d WHERE x <= e.t) AS dump FROM e),
u AS (SELECT phone_number, CAST(extracted_at AS TIMESTAMP) AS x, count(DISTINCT customer_id) AS n, min(customer_id) AS id
      FROM users_extracts WHERE phone_number IS NOT NULL GROUP BY ALL),
r AS (SELECT f.*, u.id AS account, CASE
        WHEN t IS NULL OR t < TIMESTAMP '2024-03-01' OR t >= TIMESTAMP '2024-04-01' THEN 'bad_time'
        WHEN amount IS NULL OR NOT isfinite(amount) OR coalesce(upper(trim(currency)), '') <> 'EGP' THEN 'bad_charge'
        WHEN u.phone_number IS NULL THEN 'unknown_number' WHEN u.n <> 1 THEN 'no_single_account' END AS suspense
      FROM f LEFT JOIN u ON u.phone_number = f.number AND u.x = f.dump)
SELECT CASE WHEN suspense IS NULL THEN account END AS customer_id, suspense,
       count(*) FILTER (WHERE source = 'sms') AS n_sms, count(*) FILTER (WHERE source = 'call') AS n_calls,
       coalesce(sum(minutes) FILTER (WHERE isfinite(minutes)), 0.0) AS call_minutes,
       coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0.0) AS amount
FROM r GROUP BY ALL
"""
