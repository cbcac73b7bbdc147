"""Order-dependent pushes resolved set-at-a-time, against sequential models."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowferry.operators.constraints import all_or_nothing_inserts, delete_with_children, reload_with_children


def _delete_model(requests, pairs, exists, children):
    present = set(exists)
    out = {}
    for rid, seq, disable in sorted(requests, key=lambda r: r[1]):
        keys = {k for r, k in pairs if r == rid}
        gone = {k for k in keys if k in present}
        orphaned = sum(children.get(k, 0) for k in gone)
        applied = disable or orphaned == 0
        if applied:
            present -= gone
        out[rid] = (rid, disable, len(gone) if applied else 0, orphaned, "applied" if applied else "rejected")
    return sorted(out.values())


@pytest.mark.parametrize("seed", range(6))
def test_delete_outcomes_match_sequential_model(spark, seed):
    rng = random.Random(seed)
    requests = [(i, rng.randint(0, 1000), rng.random() < 0.4) for i in range(1, 13)]
    pairs = [(rng.randint(1, 12), rng.randint(1, 15)) for _ in range(40)]
    exists = sorted(rng.sample(range(1, 16), 11))
    children = {k: rng.choice([0, 0, 1, 3]) for k in range(1, 16)}
    got = delete_with_children(
        spark.createDataFrame(pairs, "request_id bigint, key bigint"),
        spark.createDataFrame(requests, "request_id bigint, seq bigint, disable_constraints boolean"),
        spark.createDataFrame([(k,) for k in exists], "key bigint"),
        spark.createDataFrame(list(children.items()), "key bigint, n bigint"))
    assert sorted(tuple(r) for r in got.collect()) == _delete_model(requests, set(pairs), exists, children)


def _insert_model(requests, pairs):
    taken = set()
    out = {}
    for rid, seq, error in sorted(requests, key=lambda r: r[1]):
        keys = {k for r, k in pairs if r == rid}
        applied = error is None and not (keys & taken)
        if applied:
            taken |= keys
        out[rid] = applied
    return out


@pytest.mark.parametrize("seed", range(6))
def test_all_or_nothing_inserts_match_sequential_model(spark, seed):
    rng = random.Random(100 + seed)
    requests = [(i, rng.randint(0, 1000), "bad line" if rng.random() < 0.2 else None) for i in range(1, 15)]
    clean = {r for r, _, e in requests if e is None}
    pairs = {(r, rng.randint(1, 10)) for r in clean for _ in range(rng.randint(0, 3))}
    got = all_or_nothing_inserts(
        spark.createDataFrame(sorted(pairs), "request_id bigint, key bigint"),
        spark.createDataFrame(requests, "request_id bigint, seq bigint, error string"))
    assert {r["request_id"]: r["applied"] for r in got.collect()} == _insert_model(requests, pairs)


def test_many_reloads_are_judged_together_as_one_after_the_other(spark):
    rng = random.Random(4)
    requests = [(900 - i, rng.random() < 0.1) for i in range(60)]
    loads = {r: set(rng.sample(range(6), rng.randint(2, 6))) for r, _ in requests}
    films = [(a, b, rng.randint(1, 9)) for a in range(5) for b in (None, 0, 3) if rng.random() < 0.6]
    expected, state = [], {0, 1, 2}
    for request, free in requests:
        lost = state - loads[request]
        orphaned = sum(n for a, b, n in films if a in lost or b in lost)
        applied = free or not orphaned
        expected.append((request, orphaned, applied))
        state = loads[request] if applied else state
    found = reload_with_children(spark.createDataFrame([(r, k) for r, keys in loads.items() for k in keys], "request_id long, key long"), requests,
                                 spark.createDataFrame([(0,), (1,), (2,)], "key long"), spark.createDataFrame(films, "first long, second long, n long"))
    assert found == expected
