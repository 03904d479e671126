"""Silver batches, bronze manifests, JSON lookups, the incremental loader and row positions.

Files and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from cellflow import schemas
from cellflow.operators import silver
from cellflow.operators.ordinal import positions
from cellflow.plans import loads
from cellflow.sources import bronze, lookups
from cellflow.storage import LoadedTable


def sms_rows(spark, stamps):
    rows = [("sms", f"SM{i}", *([None] * 10), ts, None, 1.0, "EGP") for i, ts in enumerate(stamps)]
    return spark.createDataFrame(rows, schemas.SMS)


def test_rerunning_a_batch_replaces_only_its_partitions(spark, scratch):
    path = f"{scratch}/silver"
    day1 = sms_rows(spark, ["01-03-2024 10:00:00", "01-03-2024 11:00:00"])
    day2 = sms_rows(spark, ["02-03-2024 10:00:00"])
    for batch, df in ((1, day1), (2, day2), (1, day1)):
        silver.write_batch(df.withColumn("event_timestamp", loads.parse_event_time("timestamp")), path, batch)
    got = sorted((r.sid, r.batch_id, str(r.event_date)) for r in silver.read(spark, path).collect())
    assert got == [("SM0", 1, "2024-03-01"), ("SM0", 2, "2024-03-02"), ("SM1", 1, "2024-03-01")]


def test_rerunning_a_batch_removes_days_it_no_longer_has(spark, scratch):
    path = f"{scratch}/silver"
    for stamps in (["01-03-2024 10:00:00", "02-03-2024 10:00:00"], ["02-03-2024 11:00:00"]):
        df = sms_rows(spark, stamps)
        silver.write_batch(df.withColumn("event_timestamp", loads.parse_event_time("timestamp")), path, 1)
    assert [r.timestamp for r in silver.read(spark, path).collect()] == ["02-03-2024 11:00:00"]


def test_failed_load_leaves_the_table_as_it_was(spark, scratch):
    table = LoadedTable(spark, f"{scratch}/table", ("day",), replace_by="day")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "day int, v string")

    def values(version=None):
        return sorted(r.v for r in table.read(version).collect())

    assert table.read() is None
    first = table.write(rows)
    broken = rows.withColumn("v", F.when(F.col("day") == 2, F.raise_error(F.lit("made-up failure"))).otherwise("x"))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(broken, replaces=[1, 2, None])
    assert values() == ["a", "b", "c"]
    table.write(rows.where("day = 1").withColumn("v", F.lit("new")), replaces=[1, None, 7])
    assert values() == ["b", "new"]
    assert values(first) == ["a", "b", "c"]  # earlier versions stay readable
    table.write(rows.where("false"), replaces=[1, 2])
    assert values() == []
    assert table.read().columns == ["day", "v"]


def test_incremental_loader_is_strict_and_loads_all_without_mark(spark, scratch):
    stamps = ["01-03-2024 10:00:00", "01-03-2024 10:00:01", "01-03-2024 10:00:02", None, "bad", "02-03-2024 00:00:00"]
    df = sms_rows(spark, stamps).withColumn("event_timestamp", loads.parse_event_time("timestamp"))
    silver.write_batch(df, f"{scratch}/silver", 1)
    empty = loads.ParquetTarget(spark, f"{scratch}/empty")
    first = loads.IncrementalLoader(spark, f"{scratch}/silver", schemas.SMS_COLUMNS, empty).run()
    assert first.n_appended == 4 and first.n_rejected == 0
    target = loads.ParquetTarget(spark, f"{scratch}/target")
    target.append(sms_rows(spark, stamps[:2]))  # mark is 10:00:01
    result = loads.IncrementalLoader(spark, f"{scratch}/silver", schemas.SMS_COLUMNS, target).run()
    assert sorted(r.sid for r in result.appended.collect()) == ["SM2", "SM5"]
    assert result.n_rejected == 2  # the rows at and before the mark


def test_manifest_skips_missing_and_unknown_files(spark, scratch):
    root = f"{scratch}/bronze"
    recs = spark.createDataFrame(
        [("sms_event", 0, 1, dt.datetime(2024, 3, 1), '{"a": 1}'), ("call_event", 0, 2, dt.datetime(2024, 3, 1), None)],
        schemas.TOPIC_MESSAGE,
    )
    names = bronze.land(recs, root, "000001")
    assert names and all(n.startswith(("sms_events_", "call_events_")) for n in names)
    good, skipped = bronze.resolve(spark, root, names + ["mms_events_1/x.json", "sms_events_9/none.json"])
    assert good == names
    assert sorted(skipped) == [("mms_events_1/x.json", "unknown_prefix"), ("sms_events_9/none.json", "missing")]
    back = bronze.read(spark, root, good).orderBy("kafka_offset").collect()
    assert [(r.topic, r.value) for r in back] == [("sms_event", '{"a": 1}'), ("call_event", None)]
    # landing the same session again writes nothing new
    assert bronze.land(recs, root, "000001") == names


def test_json_array_lookups(spark, scratch):
    site = {"cell_id": "CELL1", "city": "Cairo", "site_name": "Cairo_Tower_1", "latitude": 30.123456789, "longitude": None}
    files = {
        "good.json": json.dumps([site, site], indent=4),
        "single.json": json.dumps(site),
        "empty.json": "[]",
        "broken.json": json.dumps([site], indent=4)[:-10],
        "badtype.json": json.dumps([site, {**site, "latitude": "north"}]),
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    rows, quarantine = lookups.read_json_array(spark, [os.path.join(scratch, n) for n in files], schemas.CELL_SITE_LOOKUP)
    got = rows.collect()
    assert len(got) == 3 and all(r.latitude == 30.123456789 and r.longitude is None for r in got)
    bad = sorted(os.path.basename(r.file_name) for r in quarantine.collect())
    assert bad == ["badtype.json", "broken.json"]


def test_positions_match_a_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([None, "x", "y", "z"]), rnd.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, s string, n int")
    got = positions(df, ["g"], [F.col("s").asc_nulls_last(), F.col("n")], n_slices=7).collect()
    def key(s, n):
        return (s is None, s or "", n)

    for g in ("a", "b", "c"):
        mine = sorted((r.position, key(r.s, r.n)) for r in got if r.g == g)
        expected = sorted(key(s, n) for gg, s, n in rows if gg == g)
        assert [p for p, _ in mine] == list(range(len(expected)))
        assert [k for _, k in mine] == expected


def test_bronze_cleaning_rerun_is_idempotent(spark, scratch, sf001):
    from cellflow.plans.ingest import BronzeCleaner
    from cellflow.sources.tables import Tables

    messages = Tables(spark, sf001).topic_messages
    bronze.land(messages, f"{scratch}/bronze", "000001")
    cleaner = BronzeCleaner(spark, f"{scratch}/bronze", f"{scratch}/silver")
    first = sorted(tuple(r) for r in cleaner.run().collect())
    silver_rows = sorted(tuple(r) for r in cleaner.store.sms().collect())
    quarantined = sorted(tuple(r) for r in cleaner.store.quarantine().collect())
    assert sorted(tuple(r) for r in cleaner.run().collect()) == first  # processed sessions are skipped
    again = sorted(tuple(r) for r in cleaner.run(reprocess=True).collect())
    assert again == first
    assert sorted(tuple(r) for r in cleaner.store.sms().collect()) == silver_rows
    assert sorted(tuple(r) for r in cleaner.store.quarantine().collect()) == quarantined
    totals = {}
    for topic, _, n in first:
        totals[topic] = totals.get(topic, 0) + n
    delivered = {r.topic: r["count"] for r in messages.groupBy("topic").count().collect()}
    assert totals == delivered


def test_records_of_two_sessions_count_once(spark, scratch):
    """A record that a later session lands again is a repeat, whether both are cleaned together or not."""
    from cellflow.plans.ingest import BronzeCleaner

    rows = [("sms_event", 0, i, 1_710_000_000 + i, f'{{"event_type": "sms", "sid": "{i}", "timestamp": "09-03-2024 16:00:00"}}') for i in range(20)]
    records = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, at bigint, value string")
    records = records.selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp_seconds(at) kafka_ts", "value")
    for session, part in (("000001", records.limit(15)), ("000002", records)):
        bronze.land(part, f"{scratch}/bronze", session)
    cleaner = BronzeCleaner(spark, f"{scratch}/bronze", f"{scratch}/silver")
    assert {r.outcome: r.n_rows for r in cleaner.run().collect()} == {"silver": 20, "quarantine": 0, "repeat": 15}
    bronze.land(records, f"{scratch}/bronze", "000003")
    later = {r.outcome: r.n_rows for r in cleaner.run().collect()}
    assert later == {"silver": 0, "quarantine": 0, "repeat": 20}
    assert {r.outcome: r.n_rows for r in cleaner.run().collect()} == later
    assert cleaner.store.sms().count() == 20
