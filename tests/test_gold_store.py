"""Fact dedupe, quarantine and incremental appends on hand-written events (made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from cellflow import schemas, session
from cellflow.operators import fact as fact_ops
from cellflow.plans.gold import GoldStore
from cellflow.session import joins_in_place

E = schemas.EVENT_COLUMNS


def event(eid, sid, sender="010", ts=dt.datetime(2024, 3, 1, 10), tac="35990000", amount=1.0):
    row = dict.fromkeys(E)
    row.update(event_id=eid, event_type="sms", sid=sid, sender=sender, receiver="011", sender_cell_site="CELL1",
               sender_tac=tac, receiver_tac=tac, status="sent", event_timestamp=ts, amount=amount, currency="EGP")
    return tuple(row[c] for c in E)


def frame(spark, rows):
    from pyspark.sql import types as T

    types = {"call_duration_seconds": T.DoubleType(), "amount": T.DoubleType(), "event_timestamp": T.TimestampType(),
             "reg_date": T.TimestampType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in E])
    return spark.createDataFrame(rows, schema)


def dims(spark):
    users = spark.createDataFrame([("u1", "A", "B", "010", "Cairo", None, "F")],
                                  "user_id string, first_name string, last_name string, phone_number string, city string, email string, sex string")
    sites = spark.createDataFrame([("s1", "CELL1", "Cairo", 30.0, 31.0, "Cairo_Tower_1")],
                                  "site_id string, cell_id string, city string, latitude double, longitude double, site_name string")
    # the same TAC listed twice must not multiply events
    tacs = spark.createDataFrame([("t1", "Maker", "35990000"), ("t1", "MAKER ", "35990000")],
                                 "tac_id string, manufacturer string, tac_code string")
    return users, sites, tacs


def test_one_row_per_id_and_quarantine(spark):
    rows = [event("a", "SM2"), event("a", "SM1", sender="012"), event("a", "SM1", sender="012"),
            event("b", "SM3"), event(None, "SM4")]
    events = frame(spark, rows)
    ranked = fact_ops.rank_event_rows(events)
    kept = {r.event_id: (r.sid, r.sender) for r in fact_ops.kept_events(ranked).collect()}
    assert kept == {"a": ("SM1", "012"), "b": ("SM3", "010")}
    rejected = [(r.sid, r.reason) for r in fact_ops.collisions(ranked).collect()]
    assert rejected == [("SM2", "event_id_collision")]  # the identical repeat is not a collision
    assert [r.reason for r in fact_ops.missing_ids(events).collect()] == ["null_event_id"]
    fact = fact_ops.build_fact(events, *dims(spark)).collect()
    assert len(fact) == 2
    b = [r for r in fact if r.event_id == "b"][0]
    assert (b.sender_id, b.sender_site_id, b.sender_device_id, b.receiver_id, b.date_key) == ("u1", "s1", "t1", None, 20240301)


def test_appends_are_idempotent_and_null_ids_never_block(spark, scratch):
    store = GoldStore(spark, f"{scratch}/gold")
    users, sites, tacs = dims(spark)
    store.dim_user.write(users)
    store.dim_cell_site.write(sites)
    store.devices.write(tacs)
    day2 = dt.datetime(2024, 3, 2, 9)
    batch1 = frame(spark, [event("a", "SM1"), event(None, "SM9")])
    batch2 = frame(spark, [event("a", "SM0"), event("c", "SM5", ts=day2), event(None, "SM8")])
    assert store.load_fact(batch1) == 1
    assert store.load_fact(batch1) == 0  # replay adds nothing
    assert store.load_fact(batch2) == 1  # "c" is new; "a" is replaced by its better-ranked SM0 row
    fact = sorted((r.event_id, r.date_key) for r in store.fact().collect())
    assert fact == [("a", 20240301), ("c", 20240302)]
    reasons = sorted((r.reason, r.sid) for r in store.quarantine().collect())
    assert reasons == [("event_id_collision", "SM1"), ("null_event_id", "SM8"), ("null_event_id", "SM9")]


def test_split_batches_give_the_one_batch_fact(spark, scratch):
    store = GoldStore(spark, f"{scratch}/gold")
    users, sites, tacs = dims(spark)
    store.dim_user.write(users)
    store.dim_cell_site.write(sites)
    store.devices.write(tacs)
    day2 = dt.datetime(2024, 3, 2, 9)
    batches = [
        [event("a", "SM5", sender="013"), event("b", "SM2"), event("d", "SM1", sender="014", ts=day2)],
        [event("a", "SM1", sender="010"), event("c", "SM3", ts=day2), event("d", None, sender="015", ts=day2)],
        [event("a", "SM9", sender="016"), event("b", "SM2")],
    ]
    for rows in batches:
        store.load_fact(frame(spark, rows))
    store.load_fact(frame(spark, batches[1]))  # replay
    got = sorted(tuple(r) for r in store.fact().collect())
    whole = frame(spark, [r for b in batches for r in b])
    expected = sorted(tuple(r) for r in fact_ops.build_fact(whole, *dims(spark)).collect())
    assert got == expected
    a = [r for r in store.fact().collect() if r.event_id == "a"][0]
    assert a.sender_id == "u1"  # the SM1 row (sender 010) won over SM5 and SM9
    quarantined = sorted((r.event_id, r.sid) for r in store.quarantine().collect())
    assert quarantined == [("a", "SM5"), ("a", "SM9"), ("d", "SM1")]


def test_reports_run_over_the_stored_gold_layer(spark, scratch, sf001):
    from cellflow.plans import gold, reports
    from cellflow.sources.tables import Tables
    from tests.oracle import assert_same

    store = GoldStore(spark, f"{scratch}/gold")
    gold.refresh(store, Tables(spark, sf001))
    stored = gold.StoredGold(store)
    assert_same(reports.cell_sites_report(stored).collect(), reports.report_cell_sites(spark, sf001).collect(),
                label="cell sites from store")
    assert_same(reports.unique_keys_audit(stored).collect(), reports.audit_unique_keys(spark, sf001).collect(),
                label="unique keys from store")


def test_refresh_twice_changes_no_table(spark, scratch, sf001):
    from cellflow.plans import gold
    from cellflow.sources.tables import Tables

    store = GoldStore(spark, f"{scratch}/gold")
    tables = Tables(spark, sf001)
    first = sorted(tuple(r) for r in gold.refresh(store, tables).collect())
    second = sorted(tuple(r) for r in gold.refresh(store, tables).collect())
    assert first == second
    assert dict(first)["fact_events"] > 0


def moved_columns(df):
    """The keys by which the plan of a frame shuffles rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


def test_counting_unresolved_keys_moves_event_ids_once(spark):
    events = frame(spark, [event("a", "SM1"), event("b", "SM2", sender="012"), event("c", "SM3", sender=None)])
    fact = fact_ops.build_fact(events, *dims(spark))
    counts = fact.agg(F.count_if(F.col("sender_id").isNull()).alias("s"), F.count_if(F.col("receiver_id").isNull()).alias("r"))
    assert moved_columns(counts).count("event_id") == 1
    assert tuple(counts.first()) == (2, 3)


def test_sender_attributes_come_without_the_receiver_lookup(spark):
    events = frame(spark, [event("a", "SM1"), event("b", "SM2", sender="012")])
    fact = fact_ops.build_fact(events, *dims(spark), sender_attributes=("city",))
    by_city = fact.groupBy("city").agg(F.count_distinct("sender_id").alias("n"))
    moved = moved_columns(by_city)
    assert (moved.count("event_id"), moved.count("receiver")) == (1, 0)
    assert {tuple(r) for r in by_city.collect()} == {("Cairo", 1), (None, 0)}


def test_a_load_moves_whole_events_once_and_by_day(spark):
    events = frame(spark, [event("a", "SM1"), event("b", "SM2", sender="012", ts=dt.datetime(2024, 3, 2, 9)), event("c", "SM3", ts=None)])
    ranked = fact_ops.rank_event_rows(fact_ops.by_day(events, fact_ops.event_days(events)))
    kept = fact_ops.kept_events(ranked, carry=(fact_ops.SLOT, fact_ops.ROW))
    with joins_in_place(spark):
        rows = fact_ops.resolve_keys(kept, *dims(spark))
        # keys of whole events, of their numbers in the subscriber lookup, and of what that finds
        assert [c for c in moved_columns(rows) if c in ("event_id", "_slot")] == ["_slot"] * 3
        assert {(r.event_id, r.sender_id) for r in rows.collect()} == {("a", "u1"), ("b", None), ("c", "u1")}


def test_parts_of_a_large_day_give_the_same_fact(spark, scratch, monkeypatch):
    monkeypatch.setattr(fact_ops, "SLOT_ROWS", 2)
    events = frame(spark, [event(f"e{i % 9}", f"SM{i}", sender="010" if i % 2 else "012") for i in range(20)])
    slots = fact_ops.by_day(events, fact_ops.event_days(events)).groupBy("event_id").agg(F.count_distinct(fact_ops.SLOT), F.max(fact_ops.SLOT))
    found = slots.collect()
    assert {r[1] for r in found} == {1} and len({r[2] for r in found}) > 1
    store = GoldStore(spark, f"{scratch}/gold")
    for table, rows in zip((store.dim_user, store.dim_cell_site, store.devices), dims(spark), strict=True):
        table.write(rows)
    assert store.load_fact(events) == 9
    assert sorted(map(tuple, store.fact().collect())) == sorted(map(tuple, fact_ops.build_fact(events, *dims(spark)).collect()))


def test_loads_of_new_days_are_written_where_they_were_dealt_out(spark, scratch, monkeypatch):
    store, grouped = GoldStore(spark, f"{scratch}/gold"), []
    for table, rows in zip((store.dim_user, store.dim_cell_site, store.devices), dims(spark), strict=True):
        table.write(rows)
    write = store.fact_rows.write
    monkeypatch.setattr(store.fact_rows, "write", lambda df, **how: grouped.append(how["grouped"]) or write(df, **how))
    day2 = dt.datetime(2024, 3, 2, 9)
    assert store.load_fact(frame(spark, [event("a", "SM1"), event("a", "SM3")])) == 1
    assert store.load_fact(frame(spark, [event("b", "SM4", ts=day2), event("b", "SM2", ts=day2), event("b", "SM2", ts=day2)])) == 1
    assert store.load_fact(frame(spark, [event("c", "SM5", ts=day2), event("b", "SM6", ts=day2)])) == 1
    assert grouped == [True, True, False]  # only the last has stored events to be compared with
    assert sorted(r.event_id for r in store.fact().collect()) == ["a", "b", "c"]
    assert sorted(r.sid for r in store.quarantine().collect()) == ["SM3", "SM4", "SM6"]


def test_a_large_load_is_shuffled_to_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    store, tasks, real = GoldStore(spark, f"{scratch}/gold"), [], fact_ops.by_day

    def by_day(events, sizes):
        dealt = real(events, sizes)
        tasks.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return dealt

    monkeypatch.setattr(fact_ops, "by_day", by_day)
    for table, rows in zip((store.dim_user, store.dim_cell_site, store.devices), dims(spark), strict=True):
        table.write(rows)
    assert store.load_fact(frame(spark, [event(f"e{i}", f"SM{i}") for i in range(30)])) == 30
    assert tasks == [30]


def test_reports_rank_many_events_in_more_tasks(spark, sf001, monkeypatch):
    from cellflow.plans import reports

    monkeypatch.setattr(session, "TASK_ROWS", 1_000)
    plan = reports.report_users(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    (tasks,) = re.findall(r"Exchange hashpartitioning\(event_id#\d+, (\d+)\)", plan)
    assert int(tasks) > 8
