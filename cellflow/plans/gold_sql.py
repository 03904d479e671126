"""Reference SQL (DuckDB dialect) for the gold jobs, used by the tests.

Each statement runs over the source tables registered as views under
their own names and states what the matching job in ``gold`` returns.
Event times are zone-less; the session time zone is UTC.
"""

from __future__ import annotations

# strict parse of the day-first event time (NULL unless exact and real)
EVENT_TIME = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%d-%m-%Y %H:%M:%S') END)"
)
REG_DATE = (
    "coalesce("
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END), "
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime({c}, '%d-%m-%Y') END))"
)
MONEY = "coalesce(CAST(sum(CAST({c} AS DECIMAL(28,12))) AS DOUBLE), 0.0)"

CONFORM_EVENTS_SQL = f"""
SELECT md5(event_type || "timestamp" || imei_sender) AS event_id, event_type, sid, sender, receiver,
       sender_cell_site, receiver_cell_site, substring(imei_sender, 1, 8) AS sender_tac,
       substring(imei_receiver, 1, 8) AS receiver_tac, sender_plan_type AS plan_sender,
       receiver_plan_type AS receiver_plan, CAST(NULL AS DOUBLE) AS call_duration_seconds,
       CAST(NULL AS VARCHAR) AS call_type, status, {EVENT_TIME.format(c='"timestamp"')} AS event_timestamp,
       {REG_DATE.format(c='registration_date')} AS reg_date, amount, currency
FROM sms
UNION ALL
SELECT md5(event_type || "timestamp" || device_caller), event_type, sid, caller, receiver,
       caller_cell_site, receiver_cell_site, substring(device_caller, 1, 8), substring(device_receiver, 1, 8),
       caller_plan_type, receiver_plan_type, call_duration_seconds, call_type, status,
       {EVENT_TIME.format(c='"timestamp"')}, CAST(NULL AS TIMESTAMP), amount, currency
FROM call_data
"""

UNION_EVENT_TIMES_SQL = f"""
SELECT DISTINCT t AS event_timestamp FROM (
  SELECT {EVENT_TIME.format(c='"timestamp"')} AS t FROM sms
  UNION ALL SELECT {EVENT_TIME.format(c='"timestamp"')} FROM call_data) WHERE t IS NOT NULL
"""

_CALENDAR = """
CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(day(full_date) AS INTEGER) AS day,
CAST(month(full_date) AS INTEGER) AS month, CAST(year(full_date) AS INTEGER) AS year,
dayname(full_date) AS day_name, monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
CAST(hour(full_date) AS INTEGER) AS hour_24, strftime(full_date, '%H:%M') AS hour_minute,
strftime(full_date, '%I %p') AS hour_am_pm, 'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter_name
"""

DIM_DATE_SQL = f"SELECT full_date, {_CALENDAR} FROM (SELECT event_timestamp AS full_date FROM ({UNION_EVENT_TIMES_SQL}))"

DIM_DATE_HASHED_SQL = f"""
SELECT full_date, md5(strftime(full_date, '%Y-%m-%d %H:%M:%S')) AS date_key, day, month, year, day_name,
       month_name, quarter, day_of_week, day_of_year, hour_24, hour_minute, hour_am_pm, quarter_name
FROM ({DIM_DATE_SQL})
"""

DIM_DEVICE_TAC_SQL = "SELECT md5(tac_code) AS tac_id, manufacturer, tac_code FROM device_tac_lookup"

# type-2 history: versions start where the tracked values differ from the
# key's previous conflict-free extract row
_HISTORY = """
x AS (
  SELECT * FROM (SELECT DISTINCT * FROM {table} WHERE {natural} IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY {natural}, extracted_at) = 1),
f AS (
  SELECT *, row_number() OVER w AS rn, {lags} FROM x
  WINDOW w AS (PARTITION BY {natural} ORDER BY extracted_at)),
v AS (SELECT * FROM f WHERE rn = 1 OR {changed}),
{name} AS (
  SELECT md5({natural}) AS {key}, {stored}, CAST(extracted_at AS TIMESTAMP) AS snapshot_timestamp,
         md5(md5({natural}) || strftime(CAST(extracted_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         CAST(extracted_at AS TIMESTAMP) AS valid_from,
         CAST(lead(extracted_at) OVER (PARTITION BY {natural} ORDER BY extracted_at) AS TIMESTAMP) AS valid_to
  FROM v)
"""


def _history_ctes(name, table, natural, key, stored, tracked, prefix):
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    text = _HISTORY.format(
        table=table, natural=natural, key=key, stored=", ".join(stored), lags=lags, changed=changed, name=name
    )
    return text.replace("x AS", f"{prefix}x AS").replace("FROM x", f"FROM {prefix}x").replace(
        "f AS", f"{prefix}f AS").replace("FROM f", f"FROM {prefix}f").replace("v AS", f"{prefix}v AS").replace(
        "FROM v)", f"FROM {prefix}v)")


USERS_HISTORY_CTES = _history_ctes(
    "users_history", "users_extracts", "phone_number", "user_id",
    ["first_name", "last_name", "phone_number", "city", "email", "sex"], ["city", "email"], "u",
)
CELL_SITE_HISTORY_CTES = _history_ctes(
    "cell_site_history", "cell_site_extracts", "cell_id", "site_id",
    ["cell_id", "city", "latitude", "longitude", "site_name"], ["city", "site_name", "latitude", "longitude"], "c",
)

USERS_HISTORY_SQL = f"WITH {USERS_HISTORY_CTES} SELECT * FROM users_history"
CELL_SITE_HISTORY_SQL = f"WITH {CELL_SITE_HISTORY_CTES} SELECT * FROM cell_site_history"

DIMS_CTES = f"""
{USERS_HISTORY_CTES},
{CELL_SITE_HISTORY_CTES},
dim_user AS (
  SELECT user_id, first_name, last_name, phone_number, city, email, sex FROM users_history
  WHERE valid_to IS NULL AND user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND phone_number IS NOT NULL AND city IS NOT NULL),
dim_cell_site AS (
  SELECT site_id, cell_id, city, latitude, longitude, site_name FROM cell_site_history
  WHERE valid_to IS NULL AND site_id IS NOT NULL AND cell_id IS NOT NULL),
dim_device_tac AS ({DIM_DEVICE_TAC_SQL})
"""

DIM_USER_SQL = f"WITH {DIMS_CTES} SELECT * FROM dim_user"
DIM_CELL_SITE_SQL = f"WITH {DIMS_CTES} SELECT * FROM dim_cell_site"

FACT_CTES = f"""
{DIMS_CTES},
ev AS ({CONFORM_EVENTS_SQL}),
kept AS (
  SELECT * FROM ev WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sid NULLS FIRST, event_type NULLS FIRST,
    sender NULLS FIRST, receiver NULLS FIRST, sender_cell_site NULLS FIRST, receiver_cell_site NULLS FIRST,
    sender_tac NULLS FIRST, receiver_tac NULLS FIRST, plan_sender NULLS FIRST, receiver_plan NULLS FIRST,
    call_duration_seconds NULLS FIRST, call_type NULLS FIRST, status NULLS FIRST, event_timestamp NULLS FIRST,
    reg_date NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST) = 1),
tacs AS (SELECT DISTINCT tac_code, tac_id FROM dim_device_tac WHERE tac_code IS NOT NULL),
fact_events AS (
  SELECT k.event_id, su.user_id AS sender_id, ru.user_id AS receiver_id, ss.site_id AS sender_site_id,
         rs.site_id AS receiver_site_id, st.tac_id AS sender_device_id, rt.tac_id AS receiver_device_id,
         CAST(strftime(k.event_timestamp, '%Y%m%d') AS INTEGER) AS date_key, k.plan_sender, k.receiver_plan,
         k.call_duration_seconds, k.call_type, k.status, k.reg_date, k.amount, k.currency, k.event_type,
         k.event_timestamp
  FROM kept k
  LEFT JOIN dim_user su ON su.phone_number = k.sender
  LEFT JOIN dim_user ru ON ru.phone_number = k.receiver
  LEFT JOIN dim_cell_site ss ON ss.cell_id = k.sender_cell_site
  LEFT JOIN dim_cell_site rs ON rs.cell_id = k.receiver_cell_site
  LEFT JOIN tacs st ON st.tac_code = k.sender_tac
  LEFT JOIN tacs rt ON rt.tac_code = k.receiver_tac)
"""

FACT_EVENTS_SQL = f"WITH {FACT_CTES} SELECT * FROM fact_events"

USERS_AS_OF_SQL = f"""
WITH {USERS_HISTORY_CTES}
SELECT user_id, phone_number, first_name, last_name, city, email, sex, valid_from FROM users_history
WHERE valid_from <= TIMESTAMP '2024-03-15 12:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-03-15 12:00:00')
"""

SUBSCRIBER_CITY_MOVES_SQL = f"""
WITH {USERS_HISTORY_CTES},
p AS (SELECT *, lag(city) OVER w AS old_city, row_number() OVER w AS n FROM users_history
      WINDOW w AS (PARTITION BY user_id ORDER BY valid_from))
SELECT user_id, phone_number, old_city, city AS new_city, valid_from AS changed_at FROM p
WHERE n > 1 AND city IS DISTINCT FROM old_city
"""

HISTORY_INTEGRITY_AUDIT_SQL = f"""
WITH {USERS_HISTORY_CTES}, {CELL_SITE_HISTORY_CTES}
SELECT 'users_history' AS table_name, count(DISTINCT user_id) AS n_keys, count(*) AS n_versions,
       count(*) FILTER (WHERE valid_to IS NULL) AS n_open, CAST(0 AS BIGINT) AS n_bad_keys FROM users_history
UNION ALL
SELECT 'cell_site_history', count(DISTINCT site_id), count(*), count(*) FILTER (WHERE valid_to IS NULL),
       CAST(0 AS BIGINT) FROM cell_site_history
"""

GOLD_REFRESH_SQL = f"""
WITH {FACT_CTES},
dd AS ({DIM_DATE_SQL})
SELECT 'users_history' AS table_name, count(*) AS n_rows FROM users_history
UNION ALL SELECT 'cell_site_history', count(*) FROM cell_site_history
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_cell_site', count(*) FROM dim_cell_site
UNION ALL SELECT 'dim_device_tac', count(*) FROM dim_device_tac
UNION ALL SELECT 'dim_date', count(*) FROM dd
UNION ALL SELECT 'fact_events', count(*) FROM fact_events
"""


def _change_summary(table: str, prefix: str, ctes: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(t.extracted_at AS TIMESTAMP) AS as_of,
  count(*) FILTER (WHERE f.rn = 1) AS n_new,
  count(*) FILTER (WHERE f.rn > 1 AND f.changed) AS n_changed,
  count(*) FILTER (WHERE f.rn > 1 AND NOT f.changed) AS n_unchanged,
  (SELECT count(*) FROM (SELECT min(extracted_at) AS first_at FROM {prefix}x GROUP BY ALL_KEY) k
   WHERE k.first_at < t.extracted_at) - count(*) FILTER (WHERE f.rn > 1) AS n_absent
FROM (SELECT DISTINCT extracted_at FROM {table}_extracts_all) t
LEFT JOIN (SELECT *, {{changed}} AS changed FROM {prefix}f) f ON f.extracted_at = t.extracted_at
GROUP BY t.extracted_at
"""


def _summary(name, table, natural, tracked, ctes, prefix):
    changed = "(" + " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked) + ")"
    body = _change_summary(name, prefix, ctes).replace("{changed}", changed).replace("ALL_KEY", natural)
    return body.replace(f"{name}_extracts_all", table)


HISTORY_CHANGE_SUMMARY_SQL = (
    f"WITH {USERS_HISTORY_CTES}, {CELL_SITE_HISTORY_CTES} "
    + _summary("users", "users_extracts", "phone_number", ["city", "email"], USERS_HISTORY_CTES, "u")
    + " UNION ALL "
    + _summary("cell_site", "cell_site_extracts", "cell_id", ["city", "site_name", "latitude", "longitude"],
               CELL_SITE_HISTORY_CTES, "c")
)

CELL_SITE_RELOCATIONS_SQL = f"""
WITH {CELL_SITE_HISTORY_CTES},
p AS (SELECT *, lag(latitude) OVER w AS old_latitude, lag(longitude) OVER w AS old_longitude, row_number() OVER w AS n
      FROM cell_site_history WINDOW w AS (PARTITION BY site_id ORDER BY valid_from))
SELECT site_id, cell_id, old_latitude, old_longitude, latitude AS new_latitude, longitude AS new_longitude,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(latitude) - radians(old_latitude)) / 2), 2)
         + cos(radians(old_latitude)) * cos(radians(latitude))
           * pow(sin((radians(longitude) - radians(old_longitude)) / 2), 2))) AS distance_km,
       valid_from AS moved_at
FROM p WHERE n > 1 AND (latitude IS DISTINCT FROM old_latitude OR longitude IS DISTINCT FROM old_longitude)
"""
