"""Usage, rating and load jobs against their reference SQL."""

from __future__ import annotations

import pytest

from cellflow.plans import loads, usage
from cellflow.plans import usage_sql as q
from tests.oracle import assert_same, normalize, run_sql

CASES = [
    ("parse_event_times", usage.parse_event_times, q.PARSE_EVENT_TIMES_SQL),
    ("dedupe_exact_rows", usage.dedupe_exact_rows, q.DEDUPE_EXACT_ROWS_SQL),
    ("bulk_sender_peak_rates", usage.bulk_sender_peak_rates, q.BULK_SENDER_PEAK_RATES_SQL),
    ("call_outcomes_by_type", usage.call_outcomes_by_type, q.CALL_OUTCOMES_BY_TYPE_SQL),
    ("subscriber_daily_usage", usage.subscriber_daily_usage, q.SUBSCRIBER_DAILY_USAGE_SQL),
    ("handset_changes", usage.handset_changes, q.HANDSET_CHANGES_SQL),
    ("rate_sms_check", usage.rate_sms_check, q.RATE_SMS_CHECK_SQL),
    ("rate_call_check", usage.rate_call_check, q.RATE_CALL_CHECK_SQL),
    ("busiest_cell_slots", usage.busiest_cell_slots, q.BUSIEST_CELL_SLOTS_SQL),
    ("top_sms_senders", usage.top_sms_senders, q.TOP_SMS_SENDERS_SQL),
    ("site_call_failure_rates", usage.site_call_failure_rates, q.SITE_CALL_FAILURE_RATES_SQL),
    ("offnet_traffic_share", usage.offnet_traffic_share, q.OFFNET_TRAFFIC_SHARE_SQL),
    ("load_reconciliation", usage.load_reconciliation, q.LOAD_RECONCILIATION_SQL),
    ("dormant_subscribers", usage.dormant_subscribers, q.DORMANT_SUBSCRIBERS_SQL),
    ("events_by_city_as_of", usage.events_by_city_as_of, q.EVENTS_BY_CITY_AS_OF_SQL),
    ("load_high_water_marks", loads.load_high_water_marks, q.LOAD_HIGH_WATER_MARKS_SQL),
    ("events_after_mark", loads.events_after_mark, q.EVENTS_AFTER_MARK_SQL),
    ("plan_mismatch_events", usage.plan_mismatch_events, q.PLAN_MISMATCH_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    got = job(spark, path).collect()
    assert_same(got, run_sql(path, sql), label=f"{name}@{folder}")


def _by_key(rows, n_keys):
    return {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in normalize([tuple(x) for x in rows])}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_active_within_three_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = _by_key(usage.approx_daily_active_subscribers(spark, path).collect(), 1)
    exact = _by_key(run_sql(path, q.EXACT_DAILY_ACTIVE_SUBSCRIBERS_SQL), 1)
    assert got.keys() == exact.keys()
    for k, (rows, approx) in got.items():
        e_rows, e_distinct = exact[k]
        assert rows == e_rows
        assert abs(approx - e_distinct) <= 0.03 * e_distinct, (k, approx, e_distinct)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_handsets_within_tolerance(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = _by_key(usage.approx_distinct_handsets(spark, path).collect(), 1)
    exact = _by_key(run_sql(path, q.EXACT_DISTINCT_HANDSETS_SQL), 1)
    assert got.keys() == exact.keys()
    for k, (rows, approx) in got.items():
        e_rows, e_distinct = exact[k]
        assert rows == e_rows
        limit = 2 if e_distinct < 70 else 0.03 * e_distinct
        assert abs(approx - e_distinct) <= limit, (k, approx, e_distinct)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duration_quantiles_rank_within_one_percent(spark, request, folder):
    from tests.oracle import duck

    path = request.getfixturevalue(folder)
    got = usage.approx_call_duration_quantiles(spark, path).collect()
    con = duck(path)
    values = con.execute(
        "SELECT call_type, call_duration_seconds FROM (SELECT DISTINCT * FROM call_data) "
        "WHERE status IN ('ringing','in-progress','completed') AND call_duration_seconds IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for t, v in values:
        groups.setdefault(t, []).append(v)
    assert {r.call_type for r in got} == set(groups)
    for r in got:
        xs = sorted(groups[r.call_type])
        assert r.n_calls == len(xs)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = p * len(xs)
            slack = 0.01 * len(xs) + 1
            assert lo - slack <= target <= hi + slack, (r.call_type, p, v)
