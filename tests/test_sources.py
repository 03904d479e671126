"""Event file readers, recursive Parquet reads, named views and compact writes.

The event files here are made up for the tests.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.functions.rating import minutes_to_seconds, round_money
from cellflow.functions.times import days_back, format_event_time, parse_event_time, session_label
from cellflow.sources import events, tables
from cellflow.storage import write_compact

SMS = {
    "event_type": "sms", "sid": "SM1",
    "from": {"cell_site": "CELL1", "customer_id": 1, "imei": "359900007100005", "number": "010", "plan_type": "Prepaid"},
    "to": {"cell_site": None, "customer_id": None, "imei": None, "number": "011", "plan_type": None},
    "body": "hi", "status": "sent", "timestamp": "01-03-2024 10:00:00", "customer_id": 9,
    "registration_date": "2023-01-01", "billing_info": {"amount": 1.5, "currency": "EGP"},
}


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_event_files_by_prefix_and_layout(spark, scratch):
    good = write(scratch, "sms_events_20240301_1000.json", json.dumps([SMS, SMS], indent=2))
    broken = write(scratch, "sms_events_20240301_1002.json", json.dumps([SMS, {**SMS, "billing_info": {"amount": "3.5 EGP"}}]))
    calls = write(scratch, "call_events_20240301_1000.json", "[]")
    other = write(scratch, "mms_events_20240301_1000.json", "[]")
    by_kind, quarantine, skipped = events.read_by_prefix(spark, [good, broken, calls, other])
    assert skipped == [other]
    assert by_kind["sms"].count() == 2 and by_kind["call"].count() == 0
    row = by_kind["sms"].first()
    assert (row["from"]["number"], row["to"]["imei"], row["billing_info"]["amount"]) == ("010", None, 1.5)
    assert [os.path.basename(r.file_name) for r in quarantine.collect()] == [os.path.basename(broken)]
    lines = write(scratch, "sms_lines.jsonl", json.dumps(SMS) + "\n" + '{"sid": "SM2", "billing_info": {"amount": "x"}}\n')
    rows, bad = events.read_events(spark, [lines], "sms", json_lines=True)
    assert rows.count() == 1 and [r.reason for r in bad.collect()] == ["unreadable_json"]


def test_parquet_tree_views_and_compact_writes(spark, scratch, sf001):
    df = spark.range(100).withColumn("k", (F.col("id") % 3).cast("int"))
    write_compact(df, f"{scratch}/tree/a", partition_by=("k",))
    write_compact(df, f"{scratch}/tree/b/c", single_file=True)
    files = [f for _, _, fs in os.walk(f"{scratch}/tree/b/c") for f in fs if f.endswith(".parquet")]
    assert len(files) == 1
    tree = tables.read_parquet_tree(spark, f"{scratch}/tree", "id long")
    assert tree.count() == 200 and tree.columns == ["id"]
    assert tables.read_parquet_tree(spark, f"{scratch}/absent", "id long").count() == 0
    names = tables.register_views(spark, sf001)
    assert "sms" in names and spark.sql("SELECT count(*) FROM device_tac_lookup").first()[0] == 244


def test_wire_formats(spark):
    df = spark.createDataFrame([("07-01-2024 00:05:09", 2.345, 1.5)], "t string, a double, m double")
    ts = parse_event_time("t")
    row = df.select(format_event_time(ts).alias("w"), session_label(ts).alias("s"),
                    days_back(F.to_date(ts), 3).alias("d"), round_money("a").alias("r"),
                    minutes_to_seconds("m").alias("sec")).first()
    assert (row.w, row.s, str(row.d), row.r, row.sec) == ("07-01-2024 00:05:09", "20240107_0005", "2024-01-04", 2.35, 90.0)
    assert schemas.SMS_EVENT["from"].dataType.names == ["cell_site", "customer_id", "imei", "number", "plan_type"]
