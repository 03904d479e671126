"""Plan shape: built-in expressions only, no nested-loop joins, pruned scans and partitions."""

from __future__ import annotations

import re

import pytest

from cellflow.operators import silver
from cellflow.plans import gold, reports, usage
from cellflow.functions import parse_event_time
from cellflow.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")

JOBS = [
    gold.fact_events, gold.users_history, reports.report_cell_sites, reports.report_users, reports.audit_unique_keys,
    usage.events_by_city_as_of, usage.subscriber_daily_usage, usage.top_sms_senders, usage.busiest_cell_slots,
    usage.dormant_subscribers, usage.offnet_traffic_share, usage.bulk_sender_peak_rates,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_nested_loops(spark, sf001, job):
    text = plan(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} uses {op}"


def test_fact_scan_prunes_columns(spark, sf001):
    text = plan(gold.Gold(Tables(spark, sf001)).fact())
    sms_scans = [line for line in text.splitlines() if "sms.parquet" in line or ("ReadSchema" in line and "imei_sender" in line)]
    assert sms_scans and all("body" not in line for line in sms_scans)


def test_reports_look_up_only_what_they_show(spark, sf001):
    def scans(job):
        return plan(job(spark, sf001)).count("users_extracts.parquet")

    assert scans(reports.report_cell_sites) == 0
    assert scans(reports.city_pair_traffic) == 0
    assert scans(reports.report_users) == 1


def test_top_senders_limits_rows_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(usage.top_sms_senders(spark, sf001))


def test_day_read_prunes_partitions(spark, sf001, scratch):
    sms = Tables(spark, sf001).sms.withColumn("event_timestamp", parse_event_time("timestamp"))
    silver.write_batch(sms, f"{scratch}/silver", 1)
    df = silver.read_day(spark, f"{scratch}/silver", "2024-03-28")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # else printed filters are cut off
    try:
        scan = [line for line in plan(df).splitlines() if "FileScan" in line][0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert all(re.search(rf"\({c}#\d+ = {v}\)", filters) for c, v in (("year", 2024), ("month", 3), ("day", 28)))
    assert all(r.day == 28 for r in df.select("day").distinct().collect())
