"""Reference SQL (DuckDB dialect) for the report and audit jobs in ``reports``."""

from __future__ import annotations

from cellflow.plans.gold_sql import EVENT_TIME, FACT_CTES, MONEY

REPORT_CELL_SITES_SQL = f"""
WITH {FACT_CTES}
SELECT f.date_key, s.city, f.event_type, count(*) AS n_events, {MONEY.format(c='f.amount')} AS revenue
FROM fact_events f LEFT JOIN dim_cell_site s ON s.site_id = f.sender_site_id
GROUP BY ALL
"""

REPORT_OVERVIEW_SQL = f"""
WITH {FACT_CTES}
SELECT date_key, event_type, status, count(*) AS n_events, {MONEY.format(c='amount')} AS revenue,
       sum(call_duration_seconds) AS call_minutes
FROM fact_events GROUP BY ALL
"""

REPORT_USERS_SQL = f"""
WITH {FACT_CTES}
SELECT u.city, u.sex, f.plan_sender, count(DISTINCT f.sender_id) AS n_active_senders, count(*) AS n_events,
       {MONEY.format(c='f.amount')} AS spend
FROM fact_events f LEFT JOIN dim_user u ON u.user_id = f.sender_id
GROUP BY ALL
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH {FACT_CTES}
SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour_24, event_type, count(*) AS n_events,
       {MONEY.format(c='amount')} AS revenue, count(DISTINCT CAST(event_timestamp AS DATE)) AS n_days,
       count(*) / count(DISTINCT CAST(event_timestamp AS DATE)) AS avg_events_per_day
FROM fact_events WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

CITY_PAIR_TRAFFIC_SQL = f"""
WITH {FACT_CTES}
SELECT a.city AS from_city, b.city AS to_city, f.event_type, count(*) AS n_events,
       {MONEY.format(c='f.amount')} AS revenue, coalesce(a.city = b.city, false) AS same_city
FROM fact_events f
LEFT JOIN dim_cell_site a ON a.site_id = f.sender_site_id
LEFT JOIN dim_cell_site b ON b.site_id = f.receiver_site_id
GROUP BY ALL
"""

MANUFACTURER_CTE = """
names AS (
  SELECT tac_code, min(nm) AS manufacturer FROM (
    SELECT tac_code, upper(trim(manufacturer)) AS nm FROM device_tac_lookup WHERE tac_code IS NOT NULL)
  WHERE nm IS NOT NULL AND nm <> '' GROUP BY tac_code)
"""

REVENUE_BY_MANUFACTURER_SQL = f"""
WITH {FACT_CTES}, {MANUFACTURER_CTE},
imeis AS (
  SELECT DISTINCT md5(event_type || "timestamp" || imei_sender) AS event_id, imei_sender AS imei FROM sms
  UNION SELECT DISTINCT md5(event_type || "timestamp" || device_caller), device_caller FROM call_data)
SELECT coalesce(n.manufacturer, 'UNKNOWN') AS manufacturer, k.event_type, count(*) AS n_events,
       count(DISTINCT i.imei) AS n_handsets, {MONEY.format(c='k.amount')} AS revenue
FROM kept k LEFT JOIN names n ON n.tac_code = k.sender_tac LEFT JOIN imeis i ON i.event_id = k.event_id
GROUP BY ALL
"""

AUDIT_UNIQUE_KEYS_SQL = f"""
WITH {FACT_CTES},
dim_date AS (SELECT CAST(strftime(t, '%Y%m%d') AS INTEGER) AS date_key FROM (
  SELECT DISTINCT t FROM (SELECT {EVENT_TIME.format(c='"timestamp"')} AS t FROM sms
                          UNION ALL SELECT {EVENT_TIME.format(c='"timestamp"')} FROM call_data) WHERE t IS NOT NULL)),
k AS (
  SELECT 'fact_events' AS table_name, 'event_id' AS key_column, event_id AS key_value FROM fact_events
  UNION ALL SELECT 'dim_user', 'user_id', user_id FROM dim_user
  UNION ALL SELECT 'dim_cell_site', 'site_id', site_id FROM dim_cell_site
  UNION ALL SELECT 'dim_device_tac', 'tac_id', tac_id FROM dim_device_tac
  UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR) FROM dim_date)
SELECT table_name, key_column, key_value, count(*) AS n_rows FROM k GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
"""

AUDIT_FOREIGN_KEYS_SQL = f"""
WITH {FACT_CTES},
c AS (
SELECT 'sender_id' AS role, count(*) AS n_rows, count(*) FILTER (WHERE sender_id IS NULL) AS n_unresolved FROM fact_events
  UNION ALL SELECT 'receiver_id' AS role, count(*) AS n_rows, count(*) FILTER (WHERE receiver_id IS NULL) AS n_unresolved FROM fact_events
  UNION ALL SELECT 'sender_site_id' AS role, count(*) AS n_rows, count(*) FILTER (WHERE sender_site_id IS NULL) AS n_unresolved FROM fact_events
  UNION ALL SELECT 'receiver_site_id' AS role, count(*) AS n_rows, count(*) FILTER (WHERE receiver_site_id IS NULL) AS n_unresolved FROM fact_events
  UNION ALL SELECT 'sender_device_id' AS role, count(*) AS n_rows, count(*) FILTER (WHERE sender_device_id IS NULL) AS n_unresolved FROM fact_events
  UNION ALL SELECT 'receiver_device_id' AS role, count(*) AS n_rows, count(*) FILTER (WHERE receiver_device_id IS NULL) AS n_unresolved FROM fact_events
  UNION ALL SELECT 'date_key' AS role, count(*) AS n_rows, count(*) FILTER (WHERE date_key IS NULL) AS n_unresolved FROM fact_events)
SELECT role, n_rows, n_unresolved, CASE WHEN n_rows > 0 THEN n_unresolved / n_rows ELSE 0.0 END AS share FROM c
"""

SILVER_FACT_RECONCILIATION_SQL = f"""
WITH {FACT_CTES},
silver AS (
  SELECT CAST(strftime({EVENT_TIME.format(c='"timestamp"')}, '%Y%m%d') AS INTEGER) AS date_key, event_type, amount
  FROM (SELECT DISTINCT * FROM sms)
  UNION ALL
  SELECT CAST(strftime({EVENT_TIME.format(c='"timestamp"')}, '%Y%m%d') AS INTEGER), event_type, amount
  FROM (SELECT DISTINCT * FROM call_data)),
s AS (SELECT date_key, event_type, count(*) AS n, {MONEY.format(c='amount')} AS r FROM silver GROUP BY ALL),
f AS (SELECT date_key, event_type, count(*) AS n, {MONEY.format(c='amount')} AS r FROM fact_events GROUP BY ALL)
SELECT coalesce(s.date_key, f.date_key) AS date_key, coalesce(s.event_type, f.event_type) AS event_type,
       coalesce(s.n, 0) AS silver_rows, coalesce(f.n, 0) AS fact_rows, coalesce(s.n, 0) - coalesce(f.n, 0) AS lost_rows,
       coalesce(s.r, 0.0) AS silver_revenue, coalesce(f.r, 0.0) AS fact_revenue
FROM s FULL JOIN f ON s.date_key IS NOT DISTINCT FROM f.date_key AND s.event_type IS NOT DISTINCT FROM f.event_type
"""

EVENT_ID_COLLISIONS_SQL = f"""
WITH {FACT_CTES}
SELECT event_id, min(event_type) AS event_type, count(*) AS n_rows, count(DISTINCT sid) AS n_sids
FROM (SELECT DISTINCT * FROM ev WHERE event_id IS NOT NULL) GROUP BY event_id HAVING count(*) >= 2
"""
