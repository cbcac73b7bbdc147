"""Whole feeds against a store that applies request by request."""

from __future__ import annotations

import copy
import json
import os
import random

import pytest

from rowferry.plans import feed_jobs
from rowferry.plans.feed_jobs import PushFeed
from tests.conftest import data_root
from tests.feed_model import COLUMNS, DEFAULTS, KEYS, apply_request, in_order, made_up_feed, write_feed

SEEDS = [int(s) for s in os.environ.get("FEED_SEEDS", "1").split(",")]


@pytest.fixture(scope="module", params=SEEDS)
def feed(spark, tmp_path_factory, request):
    """Random tables and requests, and the library's view of them."""
    folder = tmp_path_factory.mktemp("feed")
    tables, requests = made_up_feed(request.param, 90)
    write_feed(spark, f"{data_root()}/sf0.001", str(folder), tables, requests)
    return PushFeed(spark, str(folder)), tables, requests


def contents(rows, table):
    columns = [KEYS[table], *COLUMNS[table], *DEFAULTS.get(table, {})]
    return sorted((tuple(r.get(c) for c in columns) for r in rows), key=repr)


def written(frames):
    return {t: contents([r.asDict() for r in frame.collect()], t) for t, frame in frames.items()}


def test_many_requests_by_email_and_truncates_rewrite_no_table_in_between(spark, tmp_path, monkeypatch):
    tables, requests = made_up_feed(4, 700)
    requests = [r for r in requests if r["target"] in ("renter", "lang") and r["keys"] in (None, ["email"]) and (r["target"] == "lang" or r["mode"] != "truncate")]
    assert sum(r["keys"] is not None for r in requests) > 10 and sum(r["mode"] == "truncate" for r in requests) > 2
    write_feed(spark, f"{data_root()}/sf0.001", str(tmp_path), tables, requests)
    written, materialize = [], feed_jobs.materialize
    monkeypatch.setattr(feed_jobs, "materialize", lambda frame, name: written.append(name) or materialize(frame, name))
    pf = PushFeed(spark, str(tmp_path))
    found = {t: contents([r.asDict() for r in feed_jobs.apply_target_feed(pf, t).collect()], t) for t in ("renter", "lang")}
    assert not [name for name in written if name.endswith("-state")]
    for request in in_order(requests):
        apply_request(tables, request)
    assert found == {t: contents(tables[t], t) for t in found}


def test_deletes_by_store_and_film_rewrite_no_table_in_between(spark, tmp_path, monkeypatch):
    tables, requests = made_up_feed(4, 700)
    requests = [r for r in requests if r["target"] == "inventory" and r["mode"] != "truncate"]
    assert sum(r["keys"] is not None for r in requests) > 3
    write_feed(spark, f"{data_root()}/sf0.001", str(tmp_path), tables, requests)
    written, materialize = [], feed_jobs.materialize
    monkeypatch.setattr(feed_jobs, "materialize", lambda frame, name: written.append(name) or materialize(frame, name))
    found = feed_jobs.apply_target_feed(PushFeed(spark, str(tmp_path)), "inventory").collect()
    assert "inventory-state" not in written
    for request in in_order(requests):
        apply_request(tables, request)
    assert contents([r.asDict() for r in found], "inventory") == contents(tables["inventory"], "inventory")


@pytest.mark.parametrize("keys", [None, ["rental_id"]])
def test_upserts_by_rental_equal_a_replay(spark, tmp_path, keys):
    tables, requests = made_up_feed(5, 900)
    tables["payment"] = tables["payment"][:3]
    upserts = [r for r in requests if r["target"] == "payment" and r["mode"] == "upsert" and r["keys"] == keys]
    for request in upserts:
        for line in request["lines"]:
            if line and line["payment_id"] % 5 == 0:
                del line["payment_id"]
    write_feed(spark, f"{data_root()}/sf0.001", str(tmp_path), tables, upserts)
    job = feed_jobs.push_upsert_payment if keys else feed_jobs.push_upsert_payment_by_rental
    found = contents([r.asDict() for r in job(spark, str(tmp_path)).collect()], "payment")
    for request in in_order(upserts):
        lines = [line and {"payment_id": None, **line} for line in request["lines"] if line and line.get("rental_id")]
        apply_request(tables, {**request, "keys": ["rental_id"], "lines": lines})
    assert found == contents(tables["payment"], "payment")
