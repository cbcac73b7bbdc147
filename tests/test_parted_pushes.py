"""Pushes that rewrite only some parts of a table: results, files left alone, late lines and restarts."""

from __future__ import annotations

import copy
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowferry.operators import push
from rowferry.plans import feed_jobs
from rowferry.plans.parted_pushes import day_of, push_by_day
from rowferry.sources.parted import PART, PartedTable
from rowferry.streaming.mirrors import CountsMirror, TableMirror
from tests.conftest import data_root, rows_of
from tests.feed_model import KEYS, apply_request, in_order, made_up_feed, write_feed


def test_parts_are_replaced_alone(spark, tmp_path):
    rows = spark.createDataFrame([(i, str(i % 3)) for i in range(9)], f"n int, {PART} string")
    table = PartedTable(spark, f"{tmp_path}/t", rows.drop(PART).schema)
    parts = rows.select(F.col(PART).alias("part"))
    assert table.read().count() == 0 and table.last_version() is None
    table.write(rows, parts, 0)
    one = parts.where("part = '1'")
    table.write(rows.where("n = 4"), one, 1)
    table.write(rows.where("n = 7"), one, 1)  # the same write again
    table.write(rows.limit(0), parts.where("part = '2'"), 2)
    found = {r.n for r in table.read().collect()}
    assert found in ({0, 3, 6, 4}, {0, 3, 6, 7}) and table.last_version() == 2
    assert {r.n for r in table.read(one, before=1).collect()} == {1, 4, 7}


def files(table):
    return {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_only_changed_days_are_rewritten(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    pf = feed_jobs.PushFeed(spark, folder, only="target = 'rental'")
    rental = pf.table("rental").withColumn(PART, day_of("rental_date"))
    table = PartedTable(spark, str(tmp_path), pf.spec("rental").schema)
    table.write(rental, rental.select(F.col(PART).alias("part")), 0)
    before, old = files(table), Counter(map(tuple, pf.table("rental").collect()))
    days = push_by_day(pf, "rental", "rental_date", table).collect()
    expected = feed_jobs.rental_after_feed(spark, folder)
    assert rows_of(table.read().drop(PART)) == rows_of(expected)
    new = Counter(map(tuple, expected.collect()))

    def by_day(rows):
        counts = Counter()
        for row, n in rows.items():
            counts[row[1] and row[1].date()] += n
        return counts

    counts = [by_day(c) for c in (old, new, old - new, new - old)]
    assert {r.rental_day: (r.rows_before, r.rows_after, r.removed, r.added) for r in days} == {
        day: tuple(c[day] for c in counts) for day in counts[0] | counts[1]}
    assert all(r.rewritten == (r.removed + r.added > 0) for r in days)
    kept = {f for f in before if not any(f"{PART}={r.rental_day}/" in f for r in days if r.rewritten)}
    assert kept <= files(table) and len(before - files(table)) == sum(r.rewritten and r.rows_before > 0 for r in days)


def test_a_mirror_follows_late_lines_and_repeated_batches(spark, tmp_path):
    tables, requests = made_up_feed(12, 500)
    own = [r for r in requests if r["target"] == "payment" and r["mode"] != "truncate" and not r["keys"]][:40]
    write_feed(spark, f"{data_root()}/sf0.001", str(tmp_path), tables, own)
    lines = spark.read.parquet(f"{tmp_path}/push_lines.parquet").collect()
    random.Random(2).shuffle(lines)
    mirror = TableMirror(spark, str(tmp_path), "payment", f"{tmp_path}/state", buckets=5)
    mirror.start()
    for batch, part in enumerate([lines[:1], lines[1:len(lines) // 2], lines[len(lines) // 2:]]):
        for _ in range(2 if batch == 1 else 1):  # a batch that is delivered twice
            before = files(mirror.table)
            mirror.apply(spark.createDataFrame(part, "request_id long, line_no long, line string"), batch)
            if batch == 0:
                assert len(before - files(mirror.table)) <= 1  # one key lies in one bucket
    changed_by = {}
    after = copy.deepcopy(tables)
    for request in in_order(own):
        for line in request["lines"]:
            counts = apply_request(after, {**request, "lines": [line]})
            if counts["affected"] and request["mode"] != "delete":
                changed_by[line[KEYS["payment"]]] = request["request_id"]
            elif counts["affected"]:
                changed_by.pop(line["payment_id"], None)
    found = {r.payment_id: (r.renter_id, r.rental_id, r.staff_id, r.changed_by) for r in mirror.table.read().collect()}
    assert found == {r["payment_id"]: (r["renter_id"], r["rental_id"], r["staff_id"], changed_by.get(r["payment_id"])) for r in after["payment"]}
    bad = sum(r["lines"].count(None) for r in own)
    assert mirror.quarantine.read().count() == bad


def test_few_changes_leave_the_target_where_it_lies(spark, small, capsys):
    pf = feed_jobs.PushFeed(spark, small, only="target = 'payment' and mode = 'upsert'")
    changes = feed_jobs.fd.good_changes(pf.changes("payment"))
    push.push_upsert(pf.table("payment"), changes, pf.spec("payment")).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "FullOuter" not in plan


def test_streamed_counts_equal_those_of_the_whole_feed(spark, tmp_path):
    tables, requests = made_up_feed(21, 70)
    write_feed(spark, f"{data_root()}/sf0.001", str(tmp_path), tables, requests)
    lines = spark.read.parquet(f"{tmp_path}/push_lines.parquet").collect()
    random.Random(3).shuffle(lines)
    mirror = CountsMirror(spark, str(tmp_path), f"{tmp_path}/state")
    for batch, part in ((0, lines[5:]), (1, lines[:5]), (1, lines[:5])):  # the last batch is delivered twice
        mirror.apply(spark.createDataFrame(part, "request_id long, line_no long, line string"), batch)
    found = {r.request_id: (r.received, r.bad, r.violations, r.unmatched, r.affected) for r in mirror.counts.read().collect()}
    expected = {r["request_id"]: (len(r["lines"]), r["lines"].count(None), *apply_request(tables, r).values()) for r in in_order(requests)}
    assert found == expected
