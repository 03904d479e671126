"""Topic-record validation, decoding and landing on hand-written records.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from cellflow import schemas
from cellflow.operators import records as rec
from cellflow.plans import producer

TS = dt.datetime(2024, 3, 1, 10, 0, 5)


def sms_value(**over):
    event = {
        "event_type": "sms", "sid": "SM100000001",
        "from": {"number": "01000000001", "cell_site": "CELL00001", "imei": "359900007100005", "customer_id": 1, "plan_type": "Prepaid"},
        "to": {"number": "01000000002", "cell_site": "CELL00002", "imei": "359900007100006", "customer_id": 2, "plan_type": "Postpaid"},
        "body": "صباح \U0001F600", "status": "sent", "timestamp": "01-03-2024 10:00:00",
        "customer_id": 3, "registration_date": "2023-05-01", "billing_info": {"amount": 1.5, "currency": "EGP"},
    }
    event.update(over)
    return json.dumps(event)


def records(spark, values, topic="sms_event"):
    rows = [(topic, 0, i, TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)


def reasons(spark, values, topic="sms_event"):
    out = rec.decode_records(records(spark, values, topic)).orderBy("kafka_offset").collect()
    return [r.reason for r in out]


def test_each_failure_gets_its_first_reason(spark):
    good = sms_value()
    no_from = json.loads(good)
    del no_from["from"]
    values = [
        good,
        None,
        "",
        good[:60],
        "[" + good + "]",
        "42",
        sms_value(billing_info={"amount": "3.5 EGP", "currency": "EGP"}),
        sms_value(**{"from": "01000000001"}),
        sms_value(customer_id="x"),
        sms_value(event_type="SMS"),
        sms_value(event_type="mms"),
        sms_value(event_type=None),
        sms_value(timestamp="31-02-2024 10:00:00"),
        sms_value(timestamp=None),
        sms_value(timestamp="2024-03-01T10:00:00Z"),
        json.dumps(no_from),
        sms_value(network="4G"),
        sms_value(billing_info=None),
        sms_value(billing_info={"amount": 2, "currency": "EGP"}),
    ]
    assert reasons(spark, values) == [
        None, "empty", "empty", "malformed", "malformed", "malformed", "bad_type", "bad_type", "bad_type",
        "wrong_event_type", "wrong_event_type", "wrong_event_type", "bad_timestamp", "bad_timestamp",
        "bad_timestamp", None, None, None, None,
    ]


def test_call_record_on_sms_topic_is_wrong_type(spark):
    assert reasons(spark, [sms_value(event_type="call")]) == ["wrong_event_type"]
    assert reasons(spark, [sms_value(event_type="sms")], topic="call_event") == ["wrong_event_type"]


def test_flatten_keeps_text_exactly_and_missing_objects_as_null(spark):
    no_from = json.loads(sms_value())
    del no_from["from"]
    df = rec.decode_records(records(spark, [sms_value(), json.dumps(no_from)]))
    rows = rec.sms_rows(df).orderBy("sender").collect()
    assert rows[0].sender is None and rows[0].imei_sender is None
    full = rows[1]
    assert full.body == "صباح \U0001F600"
    assert (full.sender, full.receiver_plan_type, full.amount, full.currency) == ("01000000001", "Postpaid", 1.5, "EGP")
    assert full.event_timestamp == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert list(rows[0].asDict()) == [*schemas.SMS_COLUMNS, "event_timestamp"]


def test_only_one_whole_object_with_finite_numbers_is_valid(spark):
    """Deliberately damaged values, made up for this test."""
    v = sms_value()
    event = json.loads(v)
    event["billing_info"]["amount"] = "NaN"
    cases = {
        v: None,
        f" {v} ": None,
        v + " trailing": "malformed",
        v + v: "malformed",
        f"{v},{v}": "malformed",
        v + ',"x":{}': "malformed",
        v.replace('"', "'"): "malformed",
        f"[{v}]": "malformed",
        v[:-1]: "malformed",
        json.dumps(event): "bad_type",
        json.dumps(event).replace("NaN", "Infinity"): "bad_type",
    }
    rows = [("sms_event", 0, i, TS, text) for i, text in enumerate(cases)]
    decoded = rec.decode_records(spark.createDataFrame(rows, schemas.TOPIC_MESSAGE))
    assert {r.value: r.reason for r in decoded.select("value", "reason").collect()} == cases


def test_landed_messages_count_offsets_not_copies(spark):
    v = sms_value()
    rows = [
        ("sms_event", 0, 1, TS, v), ("sms_event", 0, 1, TS, v),  # delivered twice
        ("sms_event", 0, 7, TS + dt.timedelta(seconds=2), v),  # producer retry
        ("sms_event", 1, 3, TS, None),
        ("sms_event", 1, 4, TS, v + " "),  # other bytes, other message
    ]
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)
    got = {r.value: (r.n_records, r.first_kafka_ts, r.last_kafka_ts) for r in rec.landed_messages(df).collect()}
    assert got == {v: (2, TS, TS + dt.timedelta(seconds=2)), v + " ": (1, TS, TS)}


def test_publish_round_trip(spark):
    sms = spark.createDataFrame(
        [
            ("sms", "SM1", "010", "359900007100005", "Prepaid", "CELL1", "011", None, None, None, "hi é", "sent",
             "01-03-2024 10:00:00", "2024-01-01", 1.5, "EGP"),
            ("mms", "SM2", *([None] * 14)),
        ],
        schemas.SMS,
    )
    calls = spark.createDataFrame(
        [("call", "CA1", "012", "1", "Postpaid", "CELL2", "013", "2", "Prepaid", "CELL3", 3.25, "Local", "completed",
          "01-03-2024 10:00:01", 0.52, "EGP")],
        schemas.CALL,
    )
    out, dropped = producer.topic_records(sms, calls)
    got = {r.topic: json.loads(r.value) for r in out.collect()}
    assert dropped.count() == 1
    assert got["sms_event"]["from"] == {"number": "010", "cell_site": "CELL1", "imei": "359900007100005", "plan_type": "Prepaid"}
    assert got["sms_event"]["to"] == {"number": "011", "cell_site": None, "imei": None, "plan_type": None}
    assert got["sms_event"]["body"] == "hi é" and got["sms_event"]["billing_info"] == {"amount": 1.5, "currency": "EGP"}
    assert got["call_event"]["call_duration_seconds"] == 3.25 and got["call_event"]["call_type"] == "Local"
    assert set(got["call_event"]) == {"event_type", "sid", "from", "to", "call_duration_seconds", "status", "timestamp",
                                      "call_type", "billing_info"}


def test_published_files_are_compressed(spark, scratch):
    records = spark.createDataFrame([("sms_event", '{"sid":"SM1"}'), ("call_event", '{"sid":"é"}')], "topic string, value string")
    producer.publish(records, path=f"{scratch}/published")
    files = [f for _, _, names in os.walk(f"{scratch}/published") for f in names if f.startswith("part-")]
    assert files and all(f.endswith(".json.gz") for f in files)
    back = spark.read.schema("value string, topic string").json(f"{scratch}/published").select("topic", "value")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, records.collect()))
