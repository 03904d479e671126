"""Erased subscribers cannot be found in any stored file, and everything else stays."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellflow.functions import parse_event_time
from cellflow.operators import dimensions, silver
from cellflow.plans import erasure, gold
from cellflow.session import use_utc
from cellflow.sources.tables import Tables


def _store(spark, t: Tables, root: str) -> gold.GoldStore:
    for name, table in (("sms", t.sms), ("calls", t.call_data)):
        rows = table.withColumn("event_timestamp", parse_event_time("timestamp"))
        silver.write_batch(rows.where("amount > 1"), f"{root}/{name}", 1)
        silver.write_batch(rows.where("amount <= 1 or amount is null"), f"{root}/{name}", 2)
    store = gold.GoldStore(spark, f"{root}/gold")
    store.update_histories(t.users_extracts, t.cell_site_extracts)
    store.dim_user.write(dimensions.dim_user(store.users.read()))
    return store


def _stored_values(root: str) -> set:
    """All values of text columns in all Parquet files below a folder."""
    found: set = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(path).read()
        for name in set(table.column_names) & {"sender", "receiver", "caller", "phone_number"}:
            found |= set(table[name].to_pylist())
    return found


def test_no_file_holds_an_erased_number(spark, sf001, scratch):
    use_utc(spark)
    t = Tables(spark, sf001)
    store = _store(spark, t, scratch)
    gone = {r.phone_number for r in erasure.departed_numbers(t.users_extracts).collect()}
    assert gone & _stored_values(scratch)
    paths = (f"{scratch}/sms", f"{scratch}/calls")
    before = erasure.stored_events(spark, *paths).agg(F.count("*"), F.round(F.sum("amount"), 6)).first()

    assert erasure.erase_departed(t.users_extracts, *paths, store) == []
    assert not gone & _stored_values(scratch)
    events = erasure.stored_events(spark, *paths)
    assert events.agg(F.count("*"), F.round(F.sum("amount"), 6)).first() == before
    assert silver.read(spark, paths[0]).select("batch_id").distinct().count() == 2

    once = sorted(map(str, events.collect()))
    assert erasure.erase_departed(t.users_extracts, *paths, store) == []
    assert sorted(map(str, erasure.stored_events(spark, *paths).collect())) == once


def test_what_others_wrote_stays(spark, sf001, scratch, monkeypatch):
    """Versions of another process are reported, not removed."""
    from cellflow import fs

    t = Tables(spark, sf001)
    store = _store(spark, t, scratch)
    monkeypatch.setattr(fs, "_made", set())
    left = erasure.erase_departed(t.users_extracts, f"{scratch}/sms", f"{scratch}/calls", store)
    assert len(left) == 10 and all(fs.exists(spark, p) for p in left)


def test_departed_numbers(spark):
    # invented subscribers: c moved to another number, d left, e never had an account and left
    rows = [("a", 1, 1), ("a", 1, 2), ("c", 3, 1), ("c2", 3, 2), ("d", 4, 1), ("e", None, 1), (None, 9, 1), ("f", None, 2)]
    extracts = spark.createDataFrame(rows, "phone_number string, customer_id int, at int").selectExpr(
        "phone_number", "customer_id", "timestamp_seconds(at) extracted_at"
    )
    assert {r.phone_number for r in erasure.departed_numbers(extracts).collect()} == {"d", "e"}
