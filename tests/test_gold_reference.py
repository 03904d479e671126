"""Gold jobs against their reference SQL, on regular and odd-rows data."""

from __future__ import annotations

import pytest

from cellflow.plans import gold
from cellflow.plans import gold_sql as q
from tests.oracle import assert_same, run_sql

CASES = [
    ("conform_events", gold.conform_events, q.CONFORM_EVENTS_SQL),
    ("union_event_times", gold.union_event_times, q.UNION_EVENT_TIMES_SQL),
    ("dim_date", gold.dim_date, q.DIM_DATE_SQL),
    ("dim_date_hashed", gold.dim_date_hashed, q.DIM_DATE_HASHED_SQL),
    ("dim_device_tac", gold.dim_device_tac, q.DIM_DEVICE_TAC_SQL),
    ("users_history", gold.users_history, q.USERS_HISTORY_SQL),
    ("cell_site_history", gold.cell_site_history, q.CELL_SITE_HISTORY_SQL),
    ("dim_user", gold.dim_user, q.DIM_USER_SQL),
    ("dim_cell_site", gold.dim_cell_site, q.DIM_CELL_SITE_SQL),
    ("users_as_of", gold.users_as_of, q.USERS_AS_OF_SQL),
    ("subscriber_city_moves", gold.subscriber_city_moves, q.SUBSCRIBER_CITY_MOVES_SQL),
    ("history_integrity_audit", gold.history_integrity_audit, q.HISTORY_INTEGRITY_AUDIT_SQL),
    ("fact_events", gold.fact_events, q.FACT_EVENTS_SQL),
    ("history_change_summary", gold.history_change_summary, q.HISTORY_CHANGE_SUMMARY_SQL),
    ("gold_refresh", gold.gold_refresh, q.GOLD_REFRESH_SQL),
    ("cell_site_relocations", gold.cell_site_relocations, q.CELL_SITE_RELOCATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    got = job(spark, path).collect()
    assert_same(got, run_sql(path, sql), label=f"{name}@{folder}")
