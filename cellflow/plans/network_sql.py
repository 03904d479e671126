"""Reference SQL (DuckDB dialect) for the jobs in ``network``."""

from __future__ import annotations

from cellflow.plans.gold_sql import DIM_CELL_SITE_SQL, EVENT_TIME

_T = EVENT_TIME.format(c='"timestamp"')

# the level right after each start is compared with all holdings of the cell, one by one
CELL_CHANNEL_LOAD_SQL = f"""
WITH c AS (SELECT *, epoch_ms({_T}) AS s, CAST(round(call_duration_seconds * 60000) AS BIGINT) AS d
           FROM (SELECT DISTINCT * FROM call_data)
           WHERE call_duration_seconds > 0 AND call_duration_seconds <= 1440 AND NOT isnan(call_duration_seconds)),
h AS (SELECT caller_cell_site AS cell, s, s + d AS e FROM c UNION ALL SELECT receiver_cell_site, s, s + d FROM c),
k AS (SELECT cell, s, e, unnest(range(s // 3600000, (e - 1) // 3600000 + 1)) AS hour
      FROM h WHERE cell IS NOT NULL AND s IS NOT NULL AND e > s),
p AS (SELECT cell, hour, greatest(s, hour * 3600000) AS s, least(e, (hour + 1) * 3600000) AS e FROM k),
l AS (SELECT a.cell, a.hour, a.s, count(*) AS n FROM (SELECT DISTINCT cell, hour, s FROM p) a
      JOIN p b ON a.cell = b.cell AND a.hour = b.hour AND b.s <= a.s AND a.s < b.e GROUP BY ALL),
m AS (SELECT cell, hour, max(n) AS peak FROM l GROUP BY ALL),
t AS (SELECT cell, hour, sum(e - s) / 3600000 AS erlangs FROM p GROUP BY ALL)
SELECT cell AS cell_site, make_timestamp(hour * 3600000000) AS hour_start, erlangs, peak AS peak_channels
FROM t JOIN m USING (cell, hour)
"""

CLONED_SIM_SUSPECTS_SQL = f"""
WITH d AS ({DIM_CELL_SITE_SQL}),
e AS (SELECT sender AS number, sender_cell_site AS cell_id, {_T} AS t FROM sms
      UNION ALL SELECT receiver, receiver_cell_site, {_T} FROM sms
      UNION ALL SELECT caller, caller_cell_site, {_T} FROM call_data
      UNION ALL SELECT receiver, receiver_cell_site, {_T} FROM call_data),
s AS (SELECT DISTINCT number, t, cell_id, latitude, longitude FROM e JOIN d USING (cell_id)
      WHERE number IS NOT NULL AND t IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
n AS (SELECT *, lead(t) OVER w AS t2, lead(cell_id) OVER w AS cell2, lead(latitude) OVER w AS lat2,
             lead(longitude) OVER w AS lon2
      FROM s WINDOW w AS (PARTITION BY number ORDER BY t, cell_id)),
k AS (SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin((radians(lat2) - radians(latitude)) / 2), 2)
             + cos(radians(latitude)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(longitude)) / 2), 2))) AS km
      FROM n WHERE t2 IS NOT NULL)
SELECT number, t AS from_time, cell_id AS from_cell, t2 AS to_time, cell2 AS to_cell, km AS distance_km
FROM k WHERE km >= 50 AND km > 1000 * (epoch_us(t2) - epoch_us(t)) / 3.6e9
"""
