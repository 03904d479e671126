"""Report and audit jobs against their reference SQL."""

from __future__ import annotations

import pytest

from cellflow.plans import reports
from cellflow.plans import reports_sql as q
from tests.oracle import assert_same, run_sql

CASES = [
    ("report_cell_sites", reports.report_cell_sites, q.REPORT_CELL_SITES_SQL),
    ("report_overview", reports.report_overview, q.REPORT_OVERVIEW_SQL),
    ("report_users", reports.report_users, q.REPORT_USERS_SQL),
    ("hourly_traffic_profile", reports.hourly_traffic_profile, q.HOURLY_TRAFFIC_PROFILE_SQL),
    ("city_pair_traffic", reports.city_pair_traffic, q.CITY_PAIR_TRAFFIC_SQL),
    ("revenue_by_manufacturer", reports.revenue_by_manufacturer, q.REVENUE_BY_MANUFACTURER_SQL),
    ("audit_unique_keys", reports.audit_unique_keys, q.AUDIT_UNIQUE_KEYS_SQL),
    ("audit_foreign_keys", reports.audit_foreign_keys, q.AUDIT_FOREIGN_KEYS_SQL),
    ("silver_fact_reconciliation", reports.silver_fact_reconciliation, q.SILVER_FACT_RECONCILIATION_SQL),
    ("event_id_collisions", reports.event_id_collisions, q.EVENT_ID_COLLISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    got = job(spark, path).collect()
    assert_same(got, run_sql(path, sql), label=f"{name}@{folder}")
