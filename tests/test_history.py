"""Type-2 histories against a brute-force, one-extract-at-a-time implementation.

The subscriber rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest

from cellflow import schemas
from cellflow.operators import history as hist

T = [dt.datetime(2024, 3, d) for d in (1, 11, 21)] + [dt.datetime(2024, 4, 1)]
COLS = [f.name for f in schemas.USERS_EXTRACT.fields]


def brute_force(rows, spec=hist.USERS):
    """Apply extracts in time order to a list of versions, as the rules state."""
    versions = []  # dicts
    for t in sorted({r["extracted_at"] for r in rows}):
        present = {}
        seen = {}
        for r in rows:
            if r["extracted_at"] != t or r[spec.natural_key] is None:
                continue
            k = r[spec.natural_key]
            seen.setdefault(k, set()).add(tuple(r[c] for c in COLS))
            present[k] = r
        for k, distinct in seen.items():
            if len(distinct) > 1:
                continue
            r = present[k]
            open_v = [v for v in versions if v[spec.natural_key] == k and v["valid_to"] is None]
            if open_v and all(open_v[0][c] == r[c] for c in spec.tracked):
                continue
            if open_v:
                open_v[0]["valid_to"] = t
            key = hashlib.md5(k.encode()).hexdigest()
            v = {spec.key: key, **{c: r[c] for c in spec.stored}, "snapshot_timestamp": t,
                 "scd_id": hashlib.md5((key + t.strftime("%Y-%m-%d %H:%M:%S.%f")).encode()).hexdigest(),
                 "valid_from": t, "valid_to": None}
            versions.append(v)
    return sorted((tuple(v[c] for c in spec.columns) for v in versions), key=_order)


def make_rows(seed=7, n=60):
    rnd = random.Random(seed)
    cities = ["Cairo", "Giza", "Giza ", None]
    rows = []
    for t in T:
        for i in range(n):
            if rnd.random() < 0.15:
                continue  # absent from this dump
            phone = None if i == 0 else f"010{i:08d}"
            base = {"customer_id": 1000 + i, "first_name": f"F{i}", "last_name": rnd.choice(["A", "B"]),
                    "phone_number": phone, "city": rnd.choice(cities), "email": rnd.choice([None, f"u{i}@example.com"]),
                    "sex": "F", "plan_type": "Prepaid", "status": "Active", "extracted_at": t}
            rows.append(base)
            if rnd.random() < 0.05:
                rows.append(dict(base))  # an identical repeat counts once
            if i % 17 == 5 and t == T[1]:
                rows.append({**base, "city": "Elsewhere"})  # conflicting rows: absent from this dump
    return rows


def spark_rows(df, spec=hist.USERS):
    return sorted((tuple(r[c] for c in spec.columns) for r in df.collect()), key=_order)


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def test_one_pass_history_equals_brute_force(spark):
    rows = make_rows()
    extracts = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], schemas.USERS_EXTRACT)
    got = spark_rows(hist.advance_history(hist.USERS, None, extracts))
    assert got == brute_force(rows)


def test_versioned_history_applies_extracts_one_by_one_the_same(spark, scratch):
    rows = make_rows(seed=11)
    extracts = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], schemas.USERS_EXTRACT)
    store = hist.VersionedHistory(spark, f"{scratch}/users", hist.USERS)
    for t in T:
        assert store.apply(extracts.where(extracts.extracted_at == t))
    one_by_one = spark_rows(store.read())
    assert one_by_one == brute_force(rows)
    version = store.table.latest()
    # reapplying an extract already applied changes nothing
    assert not store.apply(extracts.where(extracts.extracted_at == T[2]))
    assert store.table.latest() == version
    # a new extract dated before the last applied one is rejected
    late = extracts.where(extracts.extracted_at == T[0]).selectExpr(
        *[c for c in COLS if c != "extracted_at"], "timestamp'2024-03-05 00:00:00' AS extracted_at"
    )
    with pytest.raises(ValueError):
        store.apply(late)


def test_integrity_flags_broken_chains(spark):
    spec = hist.USERS
    good = [("k1", T[0], T[1]), ("k1", T[1], None), ("k2", T[0], None)]
    bad = [("k3", T[0], None), ("k3", T[1], None), ("k4", T[0], T[1]), ("k4", T[2], None), ("k5", T[0], T[1])]
    rows = [(k, None, None, "p", None, None, None, vf, "id", vf, vt) for k, vf, vt in good + bad]
    df = spark.createDataFrame(rows, hist.history_schema(spec, spark.createDataFrame([], schemas.USERS_EXTRACT)))
    out = hist.integrity(spec, df, "users_history").collect()[0]
    assert (out.n_keys, out.n_versions, out.n_open, out.n_bad_keys) == (5, 8, 5, 3)
