"""The traffic forecast: its quality on a held-out week, and what it may depend on."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellflow.plans import forecast
from cellflow.plans.gold_sql import EVENT_TIME
from cellflow.session import use_utc
from tests.oracle import run_sql

SINCE, UNTIL = "2024-03-01 00:00:00", "2024-03-25 00:00:00"
_T = EVENT_TIME.format(c='"timestamp"')
HOURLY_SQL = f"""
WITH e AS (SELECT sender_cell_site AS cell, {_T} AS t FROM (SELECT DISTINCT * FROM sms)
           UNION ALL SELECT caller_cell_site, {_T} FROM (SELECT DISTINCT * FROM call_data))
SELECT cell, date_trunc('hour', t), count(*) FROM e WHERE cell IS NOT NULL AND t >= '2024-03-01' GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_held_out_week(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = forecast.cell_traffic_forecast(spark, path).collect()
    until = dt.datetime.fromisoformat(UNTIL)
    actual, learned = {}, defaultdict(int)
    for cell, hour, n in run_sql(path, HOURLY_SQL):
        if hour < until:
            learned[cell] += n
        else:
            actual[cell, hour] = n
    assert sorted((r.cell_site, r.hour_start) for r in got) == sorted(
        (c, until + dt.timedelta(hours=h)) for c in learned for h in range(168)
    )
    assert all(r.n_actual == actual.get((r.cell_site, r.hour_start), 0) for r in got)
    assert all(0 < r.n_forecast < math.inf for r in got)

    def loss(expected):
        return sum(expected(r) - r.n_actual * math.log(expected(r)) for r in got)

    total = sum(r.n_actual for r in got)
    assert abs(sum(r.n_forecast for r in got) - total) < 0.1 * total
    assert loss(lambda r: r.n_forecast) < loss(lambda r: learned[r.cell_site] / (24 * 24))


def made_up_counts(spark):
    """A steady cell, a quiet one with one huge hour, and one that opens only in the forecast week."""
    hour = F.expr("timestamp'2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int))")
    hours = spark.range(31 * 24).select("id", hour.alias("hour_start"))
    steady = hours.select(F.lit("steady"), "hour_start", F.when(F.hour("hour_start") < 12, 40).otherwise(80).cast("bigint"))
    quiet = hours.where("id % 24 = 3").select(F.lit("quiet"), "hour_start", F.when(F.col("id") == 27, 5000).otherwise(1).cast("bigint"))
    new = hours.where("id >= 600").select(F.lit("new"), "hour_start", F.lit(7).cast("bigint"))
    return steady.union(quiet).union(new).toDF("cell_site", "hour_start", "n")


def test_bursts_and_later_events_do_not_count(spark):
    use_utc(spark)
    counts = made_up_counts(spark)
    found = {(r.cell_site, r.hour_start): r for r in forecast.forecast_week(counts, SINCE, UNTIL).collect()}
    assert {c for c, _ in found} == {"steady", "quiet"}
    for (cell, hour), r in found.items():
        if cell == "steady":
            assert r.n_forecast == pytest.approx(40 if hour.hour < 12 else 80, rel=0.1)
    assert sum(r.n_forecast for (c, _), r in found.items() if c == "quiet") < 100
    past = forecast.forecast_week(counts.where(F.col("hour_start") < UNTIL), SINCE, UNTIL).collect()
    assert {(r.cell_site, r.hour_start): r.n_forecast for r in past} == {k: r.n_forecast for k, r in found.items()}
    assert not any(r.n_actual for r in past)


def test_without_events(spark):
    use_utc(spark)
    empty = spark.createDataFrame([], "cell_site string, hour_start timestamp, n bigint")
    assert forecast.forecast_week(empty, SINCE, UNTIL).count() == 0
