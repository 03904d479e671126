"""Network jobs against reference SQL, and the ranking of numbers against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from cellflow.plans import influence, ingest_sql, network, network_sql, streams
from tests.oracle import assert_same, run_sql

CASES = [
    ("cell_channel_load", network.cell_channel_load, network_sql.CELL_CHANNEL_LOAD_SQL),
    ("cloned_sim_suspects", network.cloned_sim_suspects, network_sql.CLONED_SIM_SUSPECTS_SQL),
    ("stream_late_records", streams.stream_late_records, ingest_sql.STREAM_LATE_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path).collect(), run_sql(path, sql), label=f"{name}@{folder}")


def exact_influence(contacts: list[tuple]) -> dict[str, tuple]:
    """The solution of the linear system, by a dense solver."""
    numbers = sorted({x for c in contacts for x in c if x is not None})
    at = {x: i for i, x in enumerate(numbers)}
    n = len(numbers)
    flow = np.zeros((n, n))
    for a, b in contacts:
        if a is not None and b is not None and a != b:
            flow[at[b], at[a]] += 1
    known_by = (flow > 0).sum(axis=1)
    made = flow.sum(axis=0)
    flow[:, made > 0] /= made[made > 0]
    flow[:, made == 0] = 1 / n
    x = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    return {k: (int(known_by[i]), x[i]) for k, i in at.items()}


def check_influence(found, contacts: list[tuple]) -> None:
    expected = exact_influence(contacts)
    assert {r.number for r in found} == set(expected)
    for r in found:
        known_by, value = expected[r.number]
        assert r.n_contacted_by == known_by
        assert abs(r.influence - value) <= 0.001 * value
    assert abs(sum(r.influence for r in found) - 1) < 0.001


def test_influence_of_a_chain_and_a_ring(spark):
    # invented numbers: a ring that keeps its influence, a chain into a dead end, a self-contact, unknown sides
    contacts = [("a", "b"), ("b", "a"), ("b", "a"), ("c", "d"), ("d", "e"), ("d", "a"), ("f", "f"), ("g", None), (None, "h"), (None, None)]
    found = influence.rank_by_contacts(spark.createDataFrame(contacts, "sender string, receiver string")).collect()
    check_influence(found, contacts)
    assert influence.rank_by_contacts(spark.createDataFrame([], "sender string, receiver string")).count() == 0


def test_influence_on_events(spark, odd):
    rows = run_sql(
        odd, "SELECT sender, receiver FROM (SELECT DISTINCT * FROM sms) UNION ALL SELECT caller, receiver FROM (SELECT DISTINCT * FROM call_data)"
    )
    check_influence(influence.contact_influence(spark, odd).collect(), rows)


def test_calls_carried_across_hours(spark):
    hour = network.HOUR_MS
    # one call over three hours, one that starts as another ends, one that ends with the hour
    calls = [("x", hour // 2, 2 * hour + 5), ("x", hour, hour + 10), ("x", hour + 10, 2 * hour), ("y", 7, 7)]
    found = network.channel_load(spark.createDataFrame(calls, "cell_site string, begin bigint, end bigint")).collect()
    assert sorted((r.cell_site, r.hour_start.hour, round(r.erlangs * hour), r.peak_channels) for r in found) == [
        ("x", 0, hour // 2, 1),
        ("x", 1, 2 * hour, 2),
        ("x", 2, 5, 1),
    ]


def test_influence_reads_the_contacts_once(spark):
    # made-up contacts, counted as they are read
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    contacts = spark.sparkContext.parallelize([("1", "2"), ("2", "1"), ("3", "1"), ("3", None), ("4", "4")], 2).map(seen)
    found = influence.rank_by_contacts(spark.createDataFrame(contacts, "sender string, receiver string")).collect()
    assert {r.number: r.n_contacted_by for r in found} == {"1": 2, "2": 1, "3": 0, "4": 0}
    assert read.value == 5
