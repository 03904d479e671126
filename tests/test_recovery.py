"""Recovery of quarantined records. The damaged records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cellflow import schemas
from cellflow.plans import ingest, ingest_sql, recovery
from cellflow.session import use_utc
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = recovery.recover_quarantined_messages(spark, path).collect()
    assert_same(got, run_sql(path, ingest_sql.RECOVER_QUARANTINED_MESSAGES_SQL), label=folder)
    assert {r.recovered for r in got} == {True, False}


def sms(**changes) -> str:
    return json.dumps({"event_type": "sms", "sid": "S", "timestamp": "01-03-2024 10:00:00", "billing_info": {"amount": 1.5}} | changes)


# value, whether it is recovered, its amount
DAMAGED = [
    (f" [ {sms(event_type=' SMS ')} ] ", True, 1.5),
    (f"[{sms()},{sms()}]", False, None),
    (f"[[{sms()}]]", False, None),
    ("[]", False, None),
    (sms()[:-1], False, None),
    ("", False, None),
    (None, False, None),
    (sms(event_type="mms"), False, None),
    (sms(event_type=None, billing_info=None), True, None),
    (sms(billing_info={"amount": "3.5"}), True, 3.5),
    (sms(billing_info={"amount": "3.5 EGP"}), True, 3.5),
    (sms(billing_info={"amount": "3,5 EGP"}), False, None),
    (sms(billing_info={"amount": "NaN"}), False, None),
    (sms(billing_info={"amount": [3.5]}), False, None),
    (sms(billing_info={"amount": True}), False, None),
    (sms(billing_info={"amount": "3.5"}, customer_id="x"), False, None),
    (sms(billing_info="3.5"), False, None),
    (sms(timestamp="2024-03-01T10:00:00Z", billing_info={"amount": 1e3}), True, 1000.0),
    (sms(timestamp="2024-03-01 10:00:00"), True, 1.5),
    (sms(timestamp="1-3-2024 10:0:0"), True, 1.5),
    (sms(timestamp="2024-02-30 10:00:00"), False, None),
    (sms(timestamp="2024-03-01T10:00:00"), False, None),
]


def test_each_repair_and_a_second_run(spark, scratch):
    use_utc(spark)
    at = dt.datetime(2024, 3, 1, 10)
    rows = [("sms_event", 0, i, at, v) for i, (v, _, _) in enumerate(DAMAGED)] + [("sms_event", 1, 0, at, sms(sid="valid"))]
    records = spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)
    store = ingest.SilverStore(spark, f"{scratch}/silver")
    ingest.clean_records(records, store, batch_id=0)

    def state():
        silver = sorted((r.sid, str(r.event_timestamp), r.timestamp, r.event_type, r.amount or 0) for r in store.sms().collect())
        return silver, sorted((r.kafka_offset, r.value or "", r.reason) for r in store.quarantine().collect())

    found = {r.kafka_offset: (r.recovered, r.amount) for r in recovery.recover(store).collect()}
    assert found == {i: (ok, amount) for i, (_, ok, amount) in enumerate(DAMAGED)}
    silver, left = state()
    good = [amount or 0 for _, ok, amount in DAMAGED if ok]
    assert silver == sorted((s, str(at), "01-03-2024 10:00:00", "sms", a) for s, a in [("valid", 1.5), *[("S", x) for x in good]])
    assert [(i, v) for i, v, _ in left] == [(i, v or "") for i, (v, ok, _) in enumerate(DAMAGED) if not ok]

    assert not any(r.recovered for r in recovery.recover(store).collect())
    assert state() == (silver, left)


def test_recovery_interrupted_before_the_quarantine_changes(spark, scratch, monkeypatch):
    use_utc(spark)
    rows = [("sms_event", 0, i, dt.datetime(2024, 3, 1), sms(event_type=t)) for i, t in enumerate(["SMS", "mms"])]
    store = ingest.SilverStore(spark, f"{scratch}/silver")
    ingest.clean_records(spark.createDataFrame(rows, schemas.TOPIC_MESSAGE), store, batch_id=3)

    def fail(*_, **__):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(store.rejected, "write", fail)
        with pytest.raises(RuntimeError):
            recovery.recover(store)
    recovery.recover(store)
    assert store.sms().count() == 1
    assert [r.kafka_offset for r in store.quarantine().collect()] == [1]
