"""Spend alerts against reference SQL, and whatever order the records are read in."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from cellflow import schemas
from cellflow.plans import ingest_sql, streams
from cellflow.session import use_utc
from cellflow.streaming import spending
from cellflow.streaming.sources import file_records
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = streams.stream_spend_alerts(spark, path).collect()
    assert got
    assert_same(got, run_sql(path, ingest_sql.STREAM_SPEND_ALERTS_SQL), label=folder)


def made_up_records() -> list[tuple]:
    """Charges and refunds of three numbers around the limit, with retries and several charges at one moment."""
    rng = random.Random(7)
    out = []
    for i in range(400):
        at = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rng.randrange(600))
        event = {
            "event_type": "sms", "sid": str(rng.randrange(300)), "from": {"number": rng.choice("abc")},
            "timestamp": rng.choice(["01-03-2024 10:00:00", "29-02-2024 10:00:00"]),
            "billing_info": {"amount": rng.choice([0.1, 0.35, 3.00004, -2.5, None])},
        }
        out.append(("sms_event", i % 3, i, at, json.dumps(event)))
        if i % 5 == 0:  # the producer sends the same message again
            out.append(("sms_event", 1, 1000 + i, at + dt.timedelta(minutes=rng.randrange(-90, 90)), out[-1][4]))
    return out


def expected_alerts(records: list[tuple]) -> dict:
    seen, total, alerts = set(), {}, {}
    for topic, _, _, at, value in sorted(records, key=lambda r: (r[3], r[0], r[1], r[2])):
        if (topic, value) in seen:
            continue
        seen.add((topic, value))
        event = json.loads(value)
        key = event["from"]["number"], dt.date(2024, int(event["timestamp"][3:5]), 1)
        total[key] = total.get(key, 0) + round(Decimal(str(event["billing_info"]["amount"] or 0)), 4)
        if total[key] > spending.SPEND_LIMIT:
            alerts.setdefault(key, (at, float(total[key])))
    return {k: (*v, float(total[k])) for k, v in alerts.items()}


def test_reading_order_and_restarts(spark, scratch):
    use_utc(spark)
    records = made_up_records()
    expected = expected_alerts(records)
    assert expected
    shuffled = random.Random(1).sample(records, len(records))
    for part in range(3):  # each part arrives after the query has stopped; the last arrives in one piece with a repeat
        rows = shuffled[part::3] + shuffled[:5]
        spark.createDataFrame(rows, schemas.TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/in/topic_messages.parquet")
        found = spending.watch_spending(file_records(spark, f"{scratch}/in"), f"{scratch}/out").collect()
    assert {(r.number, r.month): (r.alert_ts, r.spend_at_alert, r.spend) for r in found} == expected
