"""Reference SQL (DuckDB dialect, its own JSON parser) for the jobs in ``ingest`` and ``streams``."""

from __future__ import annotations

from cellflow.plans.gold_sql import EVENT_TIME

_NUMERIC = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_PARTY = "('NULL', 'OBJECT')"

DISTINCT_RECORDS_CTE = "r AS (SELECT DISTINCT * FROM topic_messages)"

CLASSIFIED_CTE = f"""
{DISTINCT_RECORDS_CTE},
j0 AS (SELECT *, value IS NULL OR value = '' AS is_empty,
              coalesce(json_valid(value), false) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
              AS is_object FROM r),
-- JSON functions only ever see complete objects
j AS (SELECT *, CASE WHEN is_object THEN value END AS jv FROM j0),
c AS (SELECT *, CASE
  WHEN is_empty THEN 'empty'
  WHEN NOT is_object THEN 'malformed'
  WHEN coalesce(json_type(jv, '$.from') NOT IN {_PARTY}, false)
    OR coalesce(json_type(jv, '$.to') NOT IN {_PARTY}, false)
    OR coalesce(json_type(jv, '$.billing_info') NOT IN {_PARTY}, false)
    OR coalesce(json_type(jv, '$.customer_id') NOT IN {_NUMERIC}, false)
    OR coalesce(json_type(jv, '$.from.customer_id') NOT IN {_NUMERIC}, false)
    OR coalesce(json_type(jv, '$.to.customer_id') NOT IN {_NUMERIC}, false)
    OR coalesce(json_type(jv, '$.call_duration_seconds') NOT IN {_NUMERIC}, false)
    OR coalesce(json_type(jv, '$.billing_info.amount') NOT IN {_NUMERIC}, false) THEN 'bad_type'
  WHEN json_extract_string(jv, '$.event_type') IS DISTINCT FROM
       (CASE topic WHEN 'sms_event' THEN 'sms' WHEN 'call_event' THEN 'call' END) THEN 'wrong_event_type'
  WHEN {EVENT_TIME.format(c="json_extract_string(jv, '$.timestamp')")} IS NULL THEN 'bad_timestamp'
  END AS reason FROM j)
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT topic, kafka_partition, kafka_offset, value, reason FROM c WHERE reason IS NOT NULL
"""


def _s(path: str) -> str:
    return f"json_extract_string(jv, '{path}')"


def _d(path: str) -> str:
    return f"CAST(json_extract(jv, '{path}') AS DOUBLE)"


CLEAN_SMS_TO_SILVER_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT {_s('$.event_type')} AS event_type, {_s('$.sid')} AS sid, {_s('$.from.number')} AS sender,
       {_s('$.from.imei')} AS imei_sender, {_s('$.from.plan_type')} AS sender_plan_type,
       {_s('$.from.cell_site')} AS sender_cell_site, {_s('$.to.number')} AS receiver, {_s('$.to.imei')} AS imei_receiver,
       {_s('$.to.plan_type')} AS receiver_plan_type, {_s('$.to.cell_site')} AS receiver_cell_site,
       {_s('$.body')} AS body, {_s('$.status')} AS status, {_s('$.timestamp')} AS "timestamp",
       {_s('$.registration_date')} AS registration_date, {_d('$.billing_info.amount')} AS amount,
       {_s('$.billing_info.currency')} AS currency,
       {EVENT_TIME.format(c=_s('$.timestamp'))} AS event_timestamp
FROM c WHERE reason IS NULL AND topic = 'sms_event'
"""

CLEAN_CALLS_TO_SILVER_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT {_s('$.event_type')} AS event_type, {_s('$.sid')} AS sid, {_s('$.from.number')} AS caller,
       {_s('$.from.imei')} AS device_caller, {_s('$.from.plan_type')} AS caller_plan_type,
       {_s('$.from.cell_site')} AS caller_cell_site, {_s('$.to.number')} AS receiver,
       {_s('$.to.imei')} AS device_receiver, {_s('$.to.plan_type')} AS receiver_plan_type,
       {_s('$.to.cell_site')} AS receiver_cell_site, {_d('$.call_duration_seconds')} AS call_duration_seconds,
       {_s('$.call_type')} AS call_type, {_s('$.status')} AS status, {_s('$.timestamp')} AS "timestamp",
       {_d('$.billing_info.amount')} AS amount, {_s('$.billing_info.currency')} AS currency,
       {EVENT_TIME.format(c=_s('$.timestamp'))} AS event_timestamp
FROM c WHERE reason IS NULL AND topic = 'call_event'
"""

DEDUPE_LANDED_RECORDS_SQL = f"""
WITH {DISTINCT_RECORDS_CTE}
SELECT topic, value, count(*) AS n_records, CAST(min(kafka_ts) AS TIMESTAMP) AS first_kafka_ts,
       CAST(max(kafka_ts) AS TIMESTAMP) AS last_kafka_ts
FROM r WHERE value IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {CLASSIFIED_CTE},
l AS (SELECT topic, CASE WHEN is_object THEN {EVENT_TIME.format(c=_s('$.timestamp'))} END AS et,
             CAST(kafka_ts AS TIMESTAMP) AS kt FROM c),
m AS (SELECT topic, epoch_us(kt) - epoch_us(et) AS lag_us FROM l),
b AS (SELECT topic, lag_us, CASE WHEN lag_us IS NULL THEN 'unknown' WHEN lag_us < 0 THEN 'early'
        WHEN lag_us < 60000000 THEN '<1m' WHEN lag_us < 3600000000 THEN '1m-1h'
        WHEN lag_us < 86400000000 THEN '1h-1d' ELSE '>=1d' END AS lag_bucket FROM m)
SELECT topic, lag_bucket, count(*) AS n_records, CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM b GROUP BY ALL
"""

BRONZE_TO_SILVER_BATCH_SQL = f"""
WITH {CLASSIFIED_CTE},
counts AS (SELECT topic, count(*) FILTER (WHERE reason IS NULL) AS silver,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS quarantine FROM c GROUP BY topic),
deliveries AS (SELECT topic, count(*) AS n FROM topic_messages GROUP BY topic)
SELECT topic, 'silver' AS outcome, silver AS n_rows FROM counts
UNION ALL SELECT topic, 'quarantine', quarantine FROM counts
UNION ALL SELECT c.topic, 'repeat', d.n - c.silver - c.quarantine FROM counts c JOIN deliveries d USING (topic)
"""

LAND_TOPIC_MESSAGES_SQL = f"""
WITH {DISTINCT_RECORDS_CTE}
SELECT topic, kafka_partition, kafka_offset, CAST(kafka_ts AS TIMESTAMP) AS kafka_ts, value FROM r
WHERE topic IN ('sms_event', 'call_event')
"""

STREAM_EVENT_COUNTS_SQL = f"""
WITH {DISTINCT_RECORDS_CTE},
d AS (SELECT topic, count(*) AS n_deliveries FROM topic_messages GROUP BY topic),
k AS (SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE value IS NULL OR value = '') AS n_empty
      FROM r GROUP BY topic)
SELECT topic, n_deliveries, n_records, n_empty FROM d JOIN k USING (topic)
"""

STREAM_REVENUE_PER_MINUTE_SQL = f"""
WITH {CLASSIFIED_CTE},
v AS (SELECT topic, CAST(kafka_ts AS TIMESTAMP) AS kt, {EVENT_TIME.format(c=_s('$.timestamp'))} AS et,
             {_d('$.billing_info.amount')} AS amount, {_d('$.call_duration_seconds')} AS minutes
      FROM c WHERE reason IS NULL),
w AS (SELECT *, date_trunc('minute', et) AS window_start FROM v)
SELECT window_start, topic, count(*) AS n_events,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(28,12))) AS DOUBLE), 0.0) AS revenue,
       sum(CASE WHEN topic = 'call_event' THEN minutes END) AS call_minutes
FROM w WHERE kt <= window_start + INTERVAL 11 MINUTE GROUP BY ALL
"""

STREAM_LATE_RECORDS_SQL = f"""
WITH {CLASSIFIED_CTE},
v AS (SELECT topic, CAST(kafka_ts AS TIMESTAMP) AS kt, {EVENT_TIME.format(c=_s('$.timestamp'))} AS et,
             {_d('$.billing_info.amount')} AS amount
      FROM c WHERE reason IS NULL),
w AS (SELECT *, kt - (date_trunc('minute', et) + INTERVAL 1 MINUTE) AS delay FROM v)
SELECT topic, CAST(et AS DATE) AS event_date,
       CASE WHEN delay <= INTERVAL 30 MINUTE THEN '10m-30m' WHEN delay <= INTERVAL 1 HOUR THEN '30m-1h'
            WHEN delay <= INTERVAL 2 HOUR THEN '1h-2h' WHEN delay <= INTERVAL 24 HOUR THEN '2h-1d' ELSE '>1d' END AS lateness,
       count(*) AS n_records, coalesce(CAST(sum(CAST(amount AS DECIMAL(28,12))) AS DOUBLE), 0.0) AS revenue
FROM w WHERE delay > INTERVAL 10 MINUTE GROUP BY ALL
"""


def _stream_refresh_gold() -> str:
    from cellflow.plans.gold_sql import FACT_CTES

    return f"""
WITH sms AS (SELECT * EXCLUDE (event_timestamp) FROM ({CLEAN_SMS_TO_SILVER_SQL})),
call_data AS (SELECT * EXCLUDE (event_timestamp) FROM ({CLEAN_CALLS_TO_SILVER_SQL})),
{FACT_CTES}
SELECT * FROM fact_events
"""


# the fact built from the records cleaned off the topics (silver replaced by the cleaned rows)
STREAM_REFRESH_GOLD_SQL = _stream_refresh_gold()

_RAW_AMOUNT = "json_extract_string(fv, '$.billing_info.amount')"
_RAW_TIME = "json_extract_string(fv, '$.timestamp')"
_TYPE_OF_TOPIC = "(CASE topic WHEN 'sms_event' THEN 'sms' WHEN 'call_event' THEN 'call' END)"

RECOVER_QUARANTINED_MESSAGES_SQL = f"""
WITH {CLASSIFIED_CTE},
q AS (SELECT topic, kafka_partition, kafka_offset, reason, jv,
             CASE WHEN json_valid(value) THEN value END AS av FROM c WHERE reason IS NOT NULL),
l AS (SELECT *, CASE WHEN json_type(av) = 'ARRAY' AND json_array_length(av) = 1 AND json_type(av, '$[0]') = 'OBJECT'
                     THEN json_extract(av, '$[0]') ELSE jv END AS fv FROM q),
f AS (SELECT *,
  CASE WHEN json_type(fv, '$.billing_info.amount') = 'VARCHAR'
       THEN (CASE WHEN regexp_full_match({_RAW_AMOUNT}, '-?[0-9]+([.][0-9]+)?( EGP)?')
                  THEN CAST(replace({_RAW_AMOUNT}, ' EGP', '') AS DOUBLE) END)
       WHEN json_type(fv, '$.billing_info.amount') IN {_NUMERIC}
       THEN CAST(json_extract_string(fv, '$.billing_info.amount') AS DOUBLE) END AS amount,
  coalesce(
    {EVENT_TIME.format(c=_RAW_TIME)},
    CASE WHEN regexp_full_match({_RAW_TIME}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime({_RAW_TIME}, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match({_RAW_TIME}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
         THEN try_strptime({_RAW_TIME}, '%Y-%m-%dT%H:%M:%SZ') END,
    CASE WHEN regexp_full_match({_RAW_TIME}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN try_strptime({_RAW_TIME}, '%d-%m-%Y %H:%M:%S') END) AS event_timestamp FROM l),
s AS (SELECT *, coalesce(fv IS NOT NULL AND event_timestamp IS NOT NULL
    AND coalesce(json_type(fv, '$.from') IN {_PARTY}, true)
    AND coalesce(json_type(fv, '$.to') IN {_PARTY}, true)
    AND coalesce(json_type(fv, '$.billing_info') IN {_PARTY}, true)
    AND coalesce(json_type(fv, '$.customer_id') IN {_NUMERIC}, true)
    AND coalesce(json_type(fv, '$.from.customer_id') IN {_NUMERIC}, true)
    AND coalesce(json_type(fv, '$.to.customer_id') IN {_NUMERIC}, true)
    AND coalesce(json_type(fv, '$.call_duration_seconds') IN {_NUMERIC}, true)
    AND (amount IS NOT NULL OR coalesce(json_type(fv, '$.billing_info.amount'), 'NULL') = 'NULL')
    AND {_TYPE_OF_TOPIC} IS NOT NULL
    AND coalesce(lower(trim(json_extract_string(fv, '$.event_type'))), {_TYPE_OF_TOPIC}) = {_TYPE_OF_TOPIC}, false)
  AS recovered FROM f)
SELECT topic, kafka_partition, kafka_offset, reason, recovered,
       CASE WHEN recovered THEN event_timestamp END AS event_timestamp, CASE WHEN recovered THEN amount END AS amount
FROM s
"""

STREAM_SPEND_ALERTS_SQL = f"""
WITH {CLASSIFIED_CTE},
v AS (SELECT topic, value, kafka_partition AS p, kafka_offset AS o, CAST(kafka_ts AS TIMESTAMP) AS kt,
             {_s('$.from.number')} AS number, CAST(date_trunc('month', {EVENT_TIME.format(c=_s('$.timestamp'))}) AS DATE) AS month,
             coalesce(CAST(round({_d('$.billing_info.amount')}, 4) AS DECIMAL(28,4)), 0) AS amount
      FROM c WHERE reason IS NULL),
f AS (SELECT * FROM v WHERE number IS NOT NULL QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY kt, p, o) = 1),
t AS (SELECT *, sum(amount) OVER (PARTITION BY number, month ORDER BY kt, topic, p, o ROWS UNBOUNDED PRECEDING) AS total FROM f),
m AS (SELECT number, month, sum(amount) AS spend FROM f GROUP BY ALL)
SELECT number, month, kt AS alert_ts, CAST(total AS DOUBLE) AS spend_at_alert, CAST(spend AS DOUBLE) AS spend
FROM t JOIN m USING (number, month) WHERE total > 10
QUALIFY row_number() OVER (PARTITION BY number, month ORDER BY kt, topic, p, o) = 1
"""
