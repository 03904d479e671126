"""The bill run against reference SQL, its control totals, and churn scores."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cellflow import session
from cellflow.plans import billing, billing_sql, churn
from cellflow.sources.tables import Tables
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bills_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(billing.monthly_bill_run(spark, path).collect(), run_sql(path, billing_sql.MONTHLY_BILL_RUN_SQL), label=folder)


def _charges(spark, rows: list[tuple], names: str):
    return spark.createDataFrame(rows, f"sid string, {names} string, timestamp string, amount double, currency string, call_duration_seconds double")


def test_events_are_suspended_for_the_first_reason(spark):
    # invented numbers and charges
    time = "15-03-2024 10:00:00"
    rows = [
        ("1", "one", time, 1.5, " egp", None),
        ("1", "one", time, 1.5, " egp", None),
        ("2", "one", "01-04-2024 00:00:00", 1.0, "EGP", None),
        ("3", "nobody", None, None, None, None),
        ("4", "one", time, float("nan"), "EGP", None),
        ("5", "one", time, 1.0, None, None),
        ("6", "nobody", time, 1.0, "EGP", None),
        ("7", None, time, 1.0, "EGP", None),
        ("8", "two", time, 1.0, "EGP", None),
        ("9", "late", time, 1.0, "EGP", None),
    ]
    calls = [("10", "one", time, 0.5, "EGP", 3.0), ("11", "one", time, float("inf"), "EGP", float("inf"))]
    dumps = [("one", 7, "2024-03-01"), ("two", 8, "2024-03-01"), ("two", 9, "2024-03-01"), ("two", None, "2024-03-01"), ("late", 5, "2024-03-20")]
    extracts = spark.createDataFrame(dumps, "phone_number string, customer_id bigint, at string").selectExpr("phone_number", "customer_id", "timestamp(at) extracted_at")
    run = billing.run_bills(_charges(spark, rows, "sender").drop("call_duration_seconds"), _charges(spark, calls, "caller"), extracts)
    assert [tuple(r) for r in run.bills.collect()] == [(7, 1, 1, 3.0, 2.0)]
    assert {r.sid: r.suspense for r in run.suspended.collect()} == {
        "2": "bad_time", "3": "bad_time", "4": "bad_charge", "5": "bad_charge", "6": "unknown_number",
        "7": "unknown_number", "8": "no_single_account", "9": "unknown_number", "11": "bad_charge",
    }
    with pytest.raises(ValueError, match="add up"):
        billing.check_totals(run.totals.drop("customer_id", "suspense").limit(1), run.totals.union(run.totals))


def test_churn_scores(spark, sf001, scratch):
    """Scores tell numbers that fall silent from others, and do not depend on what happens later."""
    scores = {r.number: r for r in churn.churn_scores(spark, sf001).collect()}
    active = run_sql(
        sf001,
        f"WITH a AS (SELECT sender AS n, {billing_sql._T} AS t FROM sms UNION ALL SELECT caller, {billing_sql._T} FROM call_data) "
        "SELECT n, max(t) FILTER (WHERE t < TIMESTAMP '2024-04-01') < TIMESTAMP '2024-03-25' FROM a WHERE n IS NOT NULL "
        "GROUP BY n HAVING min(t) < TIMESTAMP '2024-03-25'",
    )
    assert {n: r.churned for n, r in scores.items()} == dict(active)
    silent = [r.churn_score for r in scores.values() if r.churned]
    others = [r.churn_score for r in scores.values() if not r.churned]
    assert all(0 <= s <= 1 for s in silent + others)
    if len(silent) >= 100:
        wins = sum((s > o) + (s == o) / 2 for s in silent for o in others)
        assert wins >= 0.75 * len(silent) * len(others)
        assert abs((sum(silent) + sum(others)) / len(scores) - len(silent) / len(scores)) <= 0.1

    folder = os.path.join(scratch, "earlier")
    os.makedirs(folder)
    for name in ("sms", "call_data"):  # the same tables without the final week
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        late = [t is not None and t[2:10] == "-03-2024" and t[:2] >= "25" for t in table["timestamp"].to_pylist()]
        pq.write_table(table.filter([not x for x in late]), os.path.join(folder, f"{name}.parquet"))
    earlier = {r.number: r.churn_score for r in churn.churn_scores(spark, folder).collect()}
    assert earlier == {n: r.churn_score for n, r in scores.items()}


def test_churn_without_events(spark):
    activity = spark.createDataFrame([], "number string, day date, n_events bigint")
    assert churn.score_churn(activity, churn.fit_churn_model(activity, "2024-03-25"), "2024-03-25").count() == 0


def test_more_events_are_shuffled_to_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1_000)
    set_to, tasks, real = spark.conf.get("spark.sql.shuffle.partitions"), [], billing.written

    def written(df, name):
        tasks.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return real(df, name)

    monkeypatch.setattr(billing, "written", written)
    t = Tables(spark, sf001)
    billing.monthly_bill_run(spark, sf001)
    assert set(tasks) == {-(-(t.sms.count() + t.call_data.count()) // 1_000)}
    assert spark.conf.get("spark.sql.shuffle.partitions") == set_to
