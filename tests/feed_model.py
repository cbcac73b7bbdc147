"""A store of a few rows that applies push requests one after the other, and made-up feeds for it.

The feeds are full of clashes: few keys, requests that match on other columns, truncates, bad lines and missing parents.
"""

from __future__ import annotations

import json
import random
import shutil
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

KEYS = {"lang": "language_id", "store": "store_id", "film": "film_id", "renter": "renter_id", "inventory": "inventory_id",
        "rental": "rental_id", "payment": "payment_id"}
RELATIONS = [("lang", "film", "language_id"), ("lang", "film", "original_language_id"), ("store", "renter", "store_id"),
             ("film", "inventory", "film_id"), ("store", "inventory", "store_id"), ("inventory", "rental", "inventory_id"),
             ("renter", "rental", "renter_id"), ("renter", "payment", "renter_id"), ("rental", "payment", "rental_id")]
# How many keys each table draws from, and the columns that lines set.
SIZES = {"lang": 5, "store": 5, "film": 7, "renter": 9, "inventory": 9, "rental": 10, "payment": 12}
COLUMNS = {"lang": ["name"], "store": ["city", "phone"], "film": ["title", "language_id", "original_language_id"],
           "renter": ["store_id", "first_name", "email"], "inventory": ["film_id", "store_id"],
           "rental": ["inventory_id", "renter_id", "staff_id"], "payment": ["renter_id", "rental_id", "staff_id"]}
DEFAULTS = {"film": {"rental_duration": 3, "rating": "G"}, "renter": {"active": True}}
PARENTS = {(child, column): parent for parent, child, column in RELATIONS}


def value_of(rng: random.Random, table: str, column: str):
    parent = PARENTS.get((table, column))
    if parent:
        return rng.choice([None, *range(1, SIZES[parent] + 1)]) if rng.random() < 0.9 else SIZES[parent] + 1
    return rng.randrange(5) if column == "staff_id" else rng.choice([None, *"abcd"])


def made_up_feed(seed: int, count: int) -> tuple[dict[str, list[dict]], list[dict]]:
    """Random tables, and random requests with their body lines."""
    rng = random.Random(seed)
    tables = {}
    for table, key in KEYS.items():
        keys = [k for k in range(1, SIZES[table] + 1) if rng.random() < 0.7]
        keys += keys[:3] if table == "rental" else []  # an extract that holds some rentals more than once
        tables[table] = [{key: k, **{c: value_of(rng, table, c) for c in COLUMNS[table]}} for k in keys]
    requests = []
    for i in range(count):
        table = rng.choice(list(KEYS))
        mode = rng.choices(["insert", "update", "delete", "upsert", "truncate"], [5, 5, 3, 4, 0.7])[0]
        if table == "rental":
            mode = "update" if mode != "delete" else mode
        other = {("renter", "update"): [["email"], ["store_id"]], ("inventory", "delete"): [["store_id", "film_id"]],
                 ("payment", "upsert"): [["rental_id"]], ("renter", "delete"): [["email"]]}.get((table, mode))
        keys = rng.choice(other) if other and rng.random() < 0.5 else None
        lines = []
        for _ in range(rng.choice([1, 1, 1, 2, 3, 5])):
            line = {c: value_of(rng, table, c) for c in COLUMNS[table] if rng.random() < 0.6}
            if keys is None or mode == "upsert":
                line[KEYS[table]] = rng.randint(1, SIZES[table] + 2)
            for column in keys or []:
                line[column] = value_of(rng, table, column) or 1 if column != "email" else rng.choice("abcd")
            lines.append(line if rng.random() < 0.97 else None)  # None stands for a bad line
        if mode == "truncate" and rng.random() < 0.3:
            lines = []
        requests.append({"request_id": 1000 - i, "target": table, "mode": mode, "keys": keys, "disable_constraints": rng.random() < 0.3,
                         "lines": lines})
    return tables, requests


def write_feed(spark: SparkSession, source: str, folder: str, tables: dict[str, list[dict]], requests: list[dict]) -> None:
    """Write tables and feed as the library reads them, with the declarations of the sample tables."""
    for name in ("key_decl", "column_decl", "relation_decl"):
        shutil.copy(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    for table, rows in tables.items():
        schema = spark.read.parquet(f"{source}/{table}.parquet").schema
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    start = datetime(2025, 1, 1)
    rows = [(r["request_id"], r["target"], None, r["mode"], r["keys"], r["disable_constraints"], None, start + timedelta(minutes=i // 2 * 7))
            for i, r in enumerate(in_order(requests))]
    spark.createDataFrame(rows, "request_id long, target string, schema_name string, mode string, keys array<string>, disable_constraints "
                          "boolean, sent_at timestamp_ntz, received_at timestamp_ntz").write.parquet(f"{folder}/push_requests.parquet")
    lines = [(r["request_id"], n + 1, "oops" if line is None else json.dumps(line)) for r in requests for n, line in enumerate(r["lines"])]
    spark.createDataFrame(lines, "request_id long, line_no long, line string").write.parquet(f"{folder}/push_lines.parquet")


def in_order(requests: list[dict]) -> list[dict]:
    """Requests as they arrive: two at a time, the smaller id first."""
    return [r for i in range(0, len(requests), 2) for r in sorted(requests[i:i + 2], key=lambda r: r["request_id"])]


def apply_request(tables: dict[str, list[dict]], request: dict) -> dict[str, int]:
    """Apply a request's good lines to its table, one by one, and count what they do."""
    table, mode = request["target"], request["mode"]
    key, rows = KEYS[table], tables[table]
    match = request["keys"] if request["keys"] and mode not in ("insert", "truncate") else [key]
    counts = {"violations": 0, "unmatched": 0, "affected": 0}
    touched = set()
    if mode == "truncate":
        counts["affected"] += len(rows)
        rows.clear()
    for line in request["lines"]:
        if line is None:
            continue
        hit = [r for r in rows if all(line[c] is not None and r.get(c) == line[c] for c in match)] if mode not in ("insert", "truncate") else []
        if mode == "delete":
            rows[:] = [r for r in rows if not any(r is h for h in hit)]
            counts["affected"] += len(hit)
            counts["unmatched"] += not hit
        elif hit:
            for row in hit:
                row.update({c: v for c, v in line.items() if c != key and c not in match})
                touched.add(id(row))
        elif mode == "update":
            counts["unmatched"] += 1
        elif line[key] is None or any(r[key] == line[key] for r in rows):
            counts["violations"] += 1
        else:
            rows.append({**dict.fromkeys(COLUMNS[table]), **DEFAULTS.get(table, {}), **line})
            touched.add(id(rows[-1]))
    counts["affected"] += len(touched)
    return counts


def orphans(before: dict[str, list[dict]], after: dict[str, list[dict]]) -> bool:
    """Whether a request left a row it set without parent, or removed the parent of a row. Rows know their copy before it."""
    for parent, child, column in RELATIONS:
        key = KEYS[parent]
        present, was = {r[key] for r in after[parent]}, {r[key] for r in before[parent]}
        old = {r["_copy"]: r for r in before[child]}
        for row in after[child]:
            value = row[column]
            if value is not None and value not in present and (row.get("_copy") not in old or old[row["_copy"]][column] != value or value in was):
                return True
    return False


def whole_requests(tables: dict[str, list[dict]], requests: list[dict]) -> tuple[dict[str, list[dict]], dict[int, tuple]]:
    """The tables after applying each request whole or not at all, and each request's reason and rows affected."""
    outcomes, number = {}, 0
    for request in in_order(requests):
        for rows in tables.values():
            for row in rows:
                row["_copy"] = number = number + 1
        trial = {t: [dict(r) for r in rows] for t, rows in tables.items()}
        counts = apply_request(trial, request)
        reason = ("bad_line" if None in request["lines"] else "key_violation" if counts["violations"]
                  else "orphan" if not request["disable_constraints"] and orphans(tables, trial) else None)
        outcomes[request["request_id"]] = (reason, 0 if reason else counts["affected"])
        tables = tables if reason else trial
    return tables, outcomes
