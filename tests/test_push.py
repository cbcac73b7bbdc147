"""Write modes against a row-by-row model: random sparse changes replayed in input order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowferry.model import Column, TableSpec
from rowferry.operators import push as ops

SPEC = TableSpec("t", (Column("k", "bigint"), Column("a", "int"), Column("b", "string"),
                       Column("c", "boolean", default_json="true")), ("k",))
PAYLOAD = ["a", "b", "c"]
SCHEMA = "k bigint, a int, b string, c boolean"
CHANGE_SCHEMA = SCHEMA + ", _fields array<string>, _seq bigint"


def _target_rows(rng):
    return [(k, rng.choice([None, 1, 2, 3]), rng.choice([None, "x", " y", "Z"]), rng.choice([None, True, False]))
            for k in rng.sample(range(1, 30), 12)]


def _changes(rng, n):
    out = []
    for seq in rng.sample(range(1000), n):
        fields = sorted(rng.sample(PAYLOAD, rng.randint(0, 3)))
        row = {"k": rng.choice([None] + list(range(1, 35))),
               "a": rng.choice([None, 7, 8]) if "a" in fields else None,
               "b": rng.choice([None, "new", "é"]) if "b" in fields else None,
               "c": rng.choice([None, True, False]) if "c" in fields else None}
        out.append((row["k"], row["a"], row["b"], row["c"], ["k"] + fields, seq))
    return out


def _model(target, changes, mode):
    rows = {r[0]: dict(zip(["k"] + PAYLOAD, r)) for r in target}
    added = set()
    for k, a, b, c, fields, _ in sorted(changes, key=lambda ch: ch[5]):
        if k is None:
            continue
        values = {"a": a, "b": b, "c": c}
        if mode == "update" and k in rows:
            for f in fields[1:]:
                rows[k][f] = values[f]
        elif mode == "delete":
            rows.pop(k, None)
        elif mode == "insert" and k not in rows:
            rows[k] = {"k": k, "a": None, "b": None, "c": True}
            rows[k].update({f: values[f] for f in fields[1:]})
            added.add(k)
        elif mode == "upsert":
            if k not in rows:
                rows[k] = {"k": k, "a": None, "b": None, "c": True}
            for f in fields[1:]:
                rows[k][f] = values[f]
    return sorted((tuple(r[c] for c in ["k"] + PAYLOAD) for r in rows.values()), key=repr)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("mode", ["update", "delete", "insert", "upsert"])
def test_matches_row_by_row_replay(spark, seed, mode):
    rng = random.Random(seed * 31 + len(mode))
    target_rows = _target_rows(rng)
    change_rows = _changes(rng, 40)
    target = spark.createDataFrame(target_rows, SCHEMA)
    changes = spark.createDataFrame(change_rows, CHANGE_SCHEMA).repartition(4)
    defaults = {"c": F.lit(True)}
    result = {
        "update": lambda: ops.push_update(target, changes, SPEC),
        "delete": lambda: ops.push_delete(target, changes, SPEC),
        "insert": lambda: ops.push_insert(target, changes, SPEC, defaults),
        "upsert": lambda: ops.push_upsert(target, changes, SPEC, defaults),
    }[mode]()
    got = sorted((tuple(r) for r in result.collect()), key=repr)
    assert got == _model(target_rows, change_rows, mode)


def test_update_by_other_key_hits_every_match(spark):
    target = spark.createDataFrame([(1, 1, "m", None), (2, 1, "m", None), (3, 2, "m", None)], SCHEMA)
    changes = spark.createDataFrame([(None, 1, "n", True, ["a", "b"], 1), (None, 1, None, None, ["a", "c"], 2)],
                                    CHANGE_SCHEMA)
    got = sorted(tuple(r) for r in ops.push_update(target, changes, SPEC, keys=["a"]).collect())
    assert got == [(1, 1, "n", None), (2, 1, "n", None), (3, 2, "m", None)]


def test_net_changes_keep_null_apart_from_absent(spark):
    changes = spark.createDataFrame([(1, 5, "x", None, ["k", "a", "b"], 1), (1, None, None, None, ["k", "b"], 2),
                                     (2, None, None, None, ["k"], 3)], CHANGE_SCHEMA)
    got = {r["k"]: r for r in ops.net_changes(changes, SPEC).collect()}
    assert (got[1]["lines"], got[1]["a"], got[1]["b"], got[1]["_fields"]) == (2, 5, None, ["a", "b"])
    assert got[2]["_fields"] == []


def test_truncate_loads_first_line_per_key(spark):
    target = spark.createDataFrame([(1, 1, "old", True)], SCHEMA)
    changes = spark.createDataFrame([(5, 1, "a", None, ["k", "a", "b"], 2), (5, 2, "b", None, ["k", "a"], 3),
                                     (6, None, None, None, ["k"], 1)], CHANGE_SCHEMA)
    got = sorted(tuple(r) for r in ops.push_truncate(target, changes, SPEC, {"c": F.lit(True)}).collect())
    assert got == [(5, 1, "a", True), (6, None, None, True)]


def _mixed_changes(rng, n):
    out = []
    for seq in rng.sample(range(1000), n):
        mode = rng.choice(["insert", "update", "delete", "upsert"])
        fields = sorted(rng.sample(PAYLOAD, rng.randint(0, 3)))
        row = {"a": rng.choice([None, 7, 8]), "b": rng.choice([None, "new", "é"]), "c": rng.choice([None, True])}
        out.append((rng.choice(list(range(1, 16))), *(row[f] if f in fields else None for f in PAYLOAD),
                    ["k"] + fields, seq, mode))
    return out


def _mixed_model(target, changes):
    rows = {r[0]: dict(zip(["k"] + PAYLOAD, r)) for r in target}
    for k, a, b, c, fields, _, mode in sorted(changes, key=lambda ch: ch[5]):
        values = {"a": a, "b": b, "c": c}
        if mode == "delete":
            rows.pop(k, None)
            continue
        if k not in rows:
            if mode == "update":
                continue
            rows[k] = {"k": k, "a": None, "b": None, "c": True}
        elif mode == "insert":
            continue
        for f in fields[1:]:
            rows[k][f] = values[f]
    return sorted((tuple(r[c] for c in ["k"] + PAYLOAD) for r in rows.values()), key=repr)


@pytest.mark.parametrize("seed", range(8))
def test_mixed_modes_match_replay(spark, seed):
    rng = random.Random(1000 + seed)
    target_rows = [r for r in _target_rows(rng) if r[0] <= 15]
    change_rows = _mixed_changes(rng, 60)
    target = spark.createDataFrame(target_rows, SCHEMA)
    changes = spark.createDataFrame(change_rows, CHANGE_SCHEMA + ", mode string").repartition(3)
    got = sorted((tuple(r) for r in ops.fold_in_order(target, changes, SPEC, {"c": F.lit(True)}).collect()),
                 key=repr)
    assert got == _mixed_model(target_rows, change_rows)


def test_copies_updated_alike(spark):
    target = spark.createDataFrame([(1, 1, "a", None), (1, 1, "a", None), (2, 2, "b", None)], SCHEMA)
    changes = spark.createDataFrame([(1, None, "z", None, ["k", "b"], 1, "update"),
                                     (3, None, "q", None, ["k", "b"], 2, "update")], CHANGE_SCHEMA + ", mode string")
    got = sorted(tuple(r) for r in ops.fold_in_order(target, changes, SPEC).collect())
    assert got == [(1, 1, "z", None), (1, 1, "z", None), (2, 2, "b", None)]


@pytest.mark.parametrize("seed", range(6))
def test_request_counts_match_replay(spark, seed):
    rng = random.Random(2000 + seed)
    copies = {k: rng.choice([0, 1, 1, 3]) for k in range(1, 9)}
    target = [(k,) for k, n in copies.items() for _ in range(n)]
    modes = [rng.choice(["insert", "update", "delete", "upsert"]) for _ in range(12)]
    events = [(r, r * 100 + line, modes[r], rng.choice([None, *range(1, 12)])) for r in range(12) for line in range(rng.randint(1, 9))]
    expected = {}
    for r, mode in enumerate(modes):
        violations = unmatched = 0
        touched = {}
        for k in (e[3] for e in events if e[0] == r):
            rows = copies.get(k, 0)
            if mode in ("update", "delete"):
                unmatched += not rows
                touched[k] = max(touched.get(k, 0), rows)
                if mode == "delete":
                    copies[k] = 0
            elif k is not None:
                violations += mode == "insert" and rows > 0
                if not rows or mode == "upsert":
                    copies[k] = max(rows, 1)
                    touched[k] = copies[k]
        expected[r] = (violations, unmatched, sum(touched.values()))
    found = ops.count_in_order(spark.createDataFrame(target, "k long"),
                               spark.createDataFrame(events, "request_id long, _seq long, mode string, k long").repartition(3), ["k"])
    assert {r.request_id: (r.violations, r.unmatched, r.affected) for r in found.collect()} == expected
