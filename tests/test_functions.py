"""Column expressions on hand-written rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import hashlib

from cellflow.functions import (
    calendar_columns,
    event_id,
    parse_event_time,
    parse_reg_date,
    quarter_hour,
    rate_call_amount,
    rate_call_minutes,
    rate_sms,
    tac,
)


def test_event_time_is_strict(spark):
    cases = {
        "05-03-2024 09:07:01": dt.datetime(2024, 3, 5, 9, 7, 1),
        "29-02-2024 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "31-02-2024 10:15:00": None,
        "5-3-2024 9:07:01": None,
        "2024-03-05T09:07:01Z": None,
        "2024-03-05 09:07:01": None,
        "05-03-2024 09:07:01 ": None,
        " 05-03-2024 09:07:01": None,
        "05-03-2024 24:00:00": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_event_time("t").alias("p")).collect()}
    assert got == cases


def test_registration_date_accepts_both_orders(spark):
    cases = {
        "2024-03-05": dt.datetime(2024, 3, 5),
        "05-03-2024": dt.datetime(2024, 3, 5),
        "2024-3-5": None,
        "31-02-2024": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.p for r in df.select("d", parse_reg_date("d").alias("p")).collect()}
    assert got == cases


def test_calendar_attributes(spark):
    df = spark.createDataFrame([("07-01-2024 00:05:00",), ("16-03-2024 13:00:00",)], "t string")
    rows = df.select(*calendar_columns(parse_event_time("t"))).orderBy("date_key").collect()
    first, second = rows
    assert (first.date_key, first.day_name, first.month_name, first.day_of_week) == (20240107, "Sunday", "January", 0)
    assert (first.hour_minute, first.hour_am_pm, first.quarter_name, first.day_of_year) == ("00:05", "12 AM", "Q1", 7)
    assert (second.hour_am_pm, second.hour_24, second.day_of_week, second.day_name) == ("01 PM", 13, 6, "Saturday")


def test_event_id_and_tac(spark):
    rows = [("sms", "01-03-2024 10:00:00", "359900007100005"), ("sms", "01-03-2024 10:00:00", None), ("call", None, "12")]
    df = spark.createDataFrame(rows, "k string, t string, i string")
    got = df.select(event_id("k", "t", "i").alias("id"), tac("i").alias("tac")).collect()
    assert got[0].id == hashlib.md5(b"sms01-03-2024 10:00:00359900007100005").hexdigest()
    assert got[0].tac == "35990000"
    assert got[1].id is None and got[2].id is None
    assert got[2].tac == "12"


def test_quarter_hour(spark):
    df = spark.createDataFrame([("01-03-2024 10:14:59",), ("01-03-2024 10:15:00",), ("01-03-2024 23:59:59",)], "t string")
    got = [r.q for r in df.select(quarter_hour(parse_event_time("t")).alias("q")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10, 0), dt.datetime(2024, 3, 1, 10, 15), dt.datetime(2024, 3, 1, 23, 45)]


def test_rating_rules(spark):
    sms = spark.createDataFrame(
        [(s, 1.234) for s in ["queued", "sending", "sent", "delivered", "failed", "Delivered", None]], "s string, p double"
    )
    got = {r.s: r.a for r in sms.select("s", rate_sms("s", "p").alias("a")).collect()}
    assert got == {"queued": 0.0, "sending": 0.0, "sent": 1.23, "delivered": 1.23, "failed": 0.0, "Delivered": 0.0, None: 0.0}
    statuses = ["initiated", "ringing", "in-progress", "completed", "failed", "busy", "no-answer"]
    calls = spark.createDataFrame([(s, 10.0) for s in statuses], "s string, m double")
    got = {
        r.s: (r.m, r.a)
        for r in calls.select("s", rate_call_minutes("s", "m").alias("m"), rate_call_amount("s", "m").alias("a")).collect()
    }
    for s in statuses:
        billable = s in ("ringing", "in-progress", "completed")
        assert got[s][0] == (10.0 if billable else 0.0)
        assert abs(got[s][1] - (1.6 if billable else 0.0)) < 1e-12
