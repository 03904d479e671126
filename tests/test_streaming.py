"""Streaming jobs: a run stopped part-way (even between a micro-batch's writes) and
restarted from its checkpoint ends with the same rows as one uninterrupted run."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cellflow.plans import gold_sql, ingest_sql
from cellflow.session import use_utc
from cellflow.sources.tables import Tables
from cellflow.streaming import jobs
from cellflow.streaming.refresh import StreamRefresh
from cellflow.streaming.sources import file_records
from tests.oracle import assert_same, duck, run_sql

N_PARTS = 3


def split_arrivals(src: str, dest: str, n: int = N_PARTS) -> list[str]:
    """Copy the topic records into ``n`` files in broker-time order, as they would arrive."""
    table = pq.read_table(os.path.join(src, "topic_messages.parquet"))
    table = table.take(pc.sort_indices(table, [("kafka_ts", "ascending"), ("kafka_offset", "ascending")]))
    size = -(-table.num_rows // n)
    names = []
    for i in range(n):
        name = f"topic_messages_{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), os.path.join(dest, name))
        names.append(name)
    return names


@pytest.fixture()
def arrivals(scratch, sf001):
    parts = os.path.join(scratch, "parts")
    os.makedirs(parts)
    names = split_arrivals(sf001, parts)
    return parts, names


def _stage(arrivals, scratch, k):
    """A folder holding the first ``k`` arrival files (hard links, no copies)."""
    parts, names = arrivals
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox, exist_ok=True)
    for name in names[:k]:
        target = os.path.join(inbox, name)
        if not os.path.exists(target):
            os.link(os.path.join(parts, name), target)
    return inbox


def _records(spark, folder):
    return file_records(spark, folder, "topic_messages_*.parquet", max_files_per_trigger=1)


def test_landing_resumes_without_loss_or_repeats(spark, arrivals, scratch, sf001):
    use_utc(spark)
    root = os.path.join(scratch, "land")
    inbox = _stage(arrivals, scratch, 1)
    jobs.land_stream(_records(spark, inbox), f"{root}/bronze", f"{root}/ckpt")
    _stage(arrivals, scratch, N_PARTS)
    jobs.land_stream(_records(spark, inbox), f"{root}/bronze", f"{root}/ckpt")
    got = jobs.landed(spark, f"{root}/bronze").collect()
    assert_same([tuple(r)[:5] for r in got], run_sql(sf001, ingest_sql.LAND_TOPIC_MESSAGES_SQL), label="landing")
    # one file never mixes topics
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, set()).add(r.topic)
    assert all(len(t) == 1 for t in by_file.values())


def test_counts_survive_restart(spark, arrivals, scratch, sf001):
    use_utc(spark)
    out = os.path.join(scratch, "counts")
    inbox = _stage(arrivals, scratch, 2)
    jobs.count_stream(_records(spark, inbox), out)
    _stage(arrivals, scratch, N_PARTS)
    got = jobs.count_stream(_records(spark, inbox), out).collect()
    assert_same(got, run_sql(sf001, ingest_sql.STREAM_EVENT_COUNTS_SQL), label="counts")


def test_minute_revenue_survives_restart(spark, arrivals, scratch, sf001):
    use_utc(spark)
    out = os.path.join(scratch, "minutes")
    inbox = _stage(arrivals, scratch, 1)
    jobs.revenue_stream(_records(spark, inbox), out)
    _stage(arrivals, scratch, N_PARTS)
    got = jobs.revenue_stream(_records(spark, inbox), out).collect()
    assert_same(got, run_sql(sf001, ingest_sql.STREAM_REVENUE_PER_MINUTE_SQL), label="minutes")


def test_late_records_survive_restart(spark, arrivals, scratch, sf001):
    use_utc(spark)
    out = os.path.join(scratch, "minutes")
    inbox = _stage(arrivals, scratch, 1)
    jobs.late_stream(_records(spark, inbox), out)
    _stage(arrivals, scratch, N_PARTS)
    got = jobs.late_stream(_records(spark, inbox), out).collect()
    assert_same(got, run_sql(sf001, ingest_sql.STREAM_LATE_RECORDS_SQL), label="minutes")


class FailingOnce(StreamRefresh):
    """Fails the second micro-batch after its silver and dimension writes, before the fact."""

    failed = False

    def __call__(self, batch, batch_id):
        if batch_id == 1 and not FailingOnce.failed:
            original = self.gold.load_fact

            def boom(events):
                FailingOnce.failed = True
                raise RuntimeError("injected failure between writes")

            self.gold.load_fact = boom
            try:
                super().__call__(batch, batch_id)
            finally:
                self.gold.load_fact = original
        else:
            super().__call__(batch, batch_id)


def fact_over_clean_silver_sql(folder: str) -> list[tuple]:
    """The batch fact with the silver tables replaced by the records cleaned from the topics."""
    con = duck(folder)
    con.execute(f"CREATE TABLE clean_sms AS SELECT * EXCLUDE (event_timestamp) FROM ({ingest_sql.CLEAN_SMS_TO_SILVER_SQL})")
    con.execute(
        f"CREATE TABLE clean_calls AS SELECT * EXCLUDE (event_timestamp) FROM ({ingest_sql.CLEAN_CALLS_TO_SILVER_SQL})"
    )
    con.execute("DROP VIEW sms")
    con.execute("DROP VIEW call_data")
    con.execute("CREATE VIEW sms AS SELECT * FROM clean_sms")
    con.execute("CREATE VIEW call_data AS SELECT * FROM clean_calls")
    return con.execute(gold_sql.FACT_EVENTS_SQL).fetchall()


def test_refresh_gold_resumes_after_failure_between_writes(spark, arrivals, scratch, sf001):
    use_utc(spark)
    inbox = _stage(arrivals, scratch, N_PARTS)
    root = os.path.join(scratch, "gold_stream")
    refresh = FailingOnce(spark, root, Tables(spark, sf001))
    with pytest.raises(Exception):
        refresh.run(_records(spark, inbox))
    assert FailingOnce.failed
    fact = StreamRefresh(spark, root, Tables(spark, sf001)).run(_records(spark, inbox))
    assert_same(fact.collect(), fact_over_clean_silver_sql(sf001), label="stream gold")


def test_order_of_arrival_does_not_matter(spark, scratch, sf001):
    """One broker partition after the other, newest first, as a folder of part files."""
    use_utc(spark)
    inbox = os.path.join(scratch, "by_partition")
    folder = os.path.join(inbox, "topic_messages.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet"))
    partitions = sorted(p for p in pc.unique(table["kafka_partition"]).to_pylist() if p is not None)
    for i, p in enumerate(partitions):
        part = table.filter(pc.equal(table["kafka_partition"], p))
        part = part.take(pc.sort_indices(part, [("kafka_ts", "descending")]))
        for half in range(2):
            size = -(-part.num_rows // 2)
            name = os.path.join(folder, f"part-{i:02d}-{half}.parquet")
            pq.write_table(part.slice(half * size, size), name)
            os.utime(name, (1_700_000_000 + 2 * i + half,) * 2)

    def records():
        return file_records(spark, inbox, max_files_per_trigger=1)

    jobs.land_stream(records(), f"{scratch}/bronze", f"{scratch}/ckpt")
    landed = [tuple(r)[:5] for r in jobs.landed(spark, f"{scratch}/bronze").collect()]
    assert_same(landed, run_sql(sf001, ingest_sql.LAND_TOPIC_MESSAGES_SQL), label="landing")
    counts = jobs.count_stream(records(), f"{scratch}/counts").collect()
    assert_same(counts, run_sql(sf001, ingest_sql.STREAM_EVENT_COUNTS_SQL), label="counts")
    minutes = jobs.revenue_stream(records(), f"{scratch}/minutes").collect()
    assert_same(minutes, run_sql(sf001, ingest_sql.STREAM_REVENUE_PER_MINUTE_SQL), label="minutes")
    late = jobs.late_stream(records(), f"{scratch}/late").collect()
    assert_same(late, run_sql(sf001, ingest_sql.STREAM_LATE_RECORDS_SQL), label="late records")
    # every valid record is counted by exactly one of the two
    kept = [f"SELECT count(*) FROM ({q})" for q in (ingest_sql.CLEAN_SMS_TO_SILVER_SQL, ingest_sql.CLEAN_CALLS_TO_SILVER_SQL)]
    assert sum(r.n_events for r in minutes) + sum(r.n_records for r in late) == sum(run_sql(sf001, q)[0][0] for q in kept)


def test_dimensions_complete_after_failure_between_them(spark, scratch, sf001):
    use_utc(spark)
    refresh = StreamRefresh(spark, f"{scratch}/gold", Tables(spark, sf001))
    write = refresh.gold.dim_cell_site.write

    def boom(rows):
        raise RuntimeError("injected failure between dimensions")

    refresh.gold.dim_cell_site.write = boom
    with pytest.raises(RuntimeError):
        refresh.refresh_dimensions()
    refresh.gold.dim_cell_site.write = write
    refresh.refresh_dimensions()
    assert refresh.gold.dim_cell_site.read().count() > 0
    assert refresh.gold.dimensions_are_current()
