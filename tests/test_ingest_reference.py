"""Ingest and streaming jobs against reference SQL that uses DuckDB's own JSON parser."""

from __future__ import annotations

import pytest

from cellflow.plans import ingest, streams
from cellflow.plans import ingest_sql as q
from tests.oracle import assert_same, run_sql

CASES = [
    ("quarantine_bad_messages", ingest.quarantine_bad_messages, q.QUARANTINE_BAD_MESSAGES_SQL),
    ("clean_sms_to_silver", ingest.clean_sms_to_silver, q.CLEAN_SMS_TO_SILVER_SQL),
    ("clean_calls_to_silver", ingest.clean_calls_to_silver, q.CLEAN_CALLS_TO_SILVER_SQL),
    ("dedupe_landed_records", ingest.dedupe_landed_records, q.DEDUPE_LANDED_RECORDS_SQL),
    ("late_arrival_profile", ingest.late_arrival_profile, q.LATE_ARRIVAL_PROFILE_SQL),
    ("bronze_to_silver_batch", ingest.bronze_to_silver_batch, q.BRONZE_TO_SILVER_BATCH_SQL),
    ("stream_event_counts", streams.stream_event_counts, q.STREAM_EVENT_COUNTS_SQL),
    ("stream_revenue_per_minute", streams.stream_revenue_per_minute, q.STREAM_REVENUE_PER_MINUTE_SQL),
    ("stream_refresh_gold", streams.stream_refresh_gold, q.STREAM_REFRESH_GOLD_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    got = job(spark, path).collect()
    assert_same(got, run_sql(path, sql), label=f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_matches_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = streams.land_topic_messages(spark, path).collect()
    prefixes = {"sms_event": "sms_events_", "call_event": "call_events_"}
    for r in got:
        assert r.file_name.startswith(prefixes[r.topic])
    assert_same([tuple(r)[:5] for r in got], run_sql(path, q.LAND_TOPIC_MESSAGES_SQL), label=f"land@{folder}")
