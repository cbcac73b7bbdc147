"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from rowferry.llm import exact_copies
from rowferry.llm.exact_copies import RepeatFilter, find_exact_copies, fit_filter


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)


@pytest.mark.parametrize("most_bits", [exact_copies.MOST_BITS, 64])
def test_copies_equal_a_plain_grouping(documents, odd_texts, most_bits):  # 64 bits let nearly every text through to the grouping
    rng = random.Random(9)
    texts = odd_texts + [rng.choice(["Hot", "hOT", "É", "é", f"text {rng.randrange(400)}", f"own {i}"]) for i in range(3000)]
    found = sorted(tuple(r) for r in find_exact_copies(documents(texts), most_bits=most_bits).collect())
    assert found == expected(list(enumerate(texts)))


def test_repeated_ids_null_ids_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "b"), (None, "c"), (3, None), (4, "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_exact_copies(table).collect()}
    assert found == {(1, 1, 2, True), (2, 2, 2, True), (None, 2, 2, False), (None, None, 1, True), (3, 4, 2, False), (4, 4, 2, True)}
    assert find_exact_copies(table.limit(0)).count() == 0


def test_the_filter_holds_every_repeated_key_and_few_others(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "SEGMENT_TEXTS", 4000)
    monkeypatch.setattr(exact_copies, "TASK_KEYS", 1500)
    keys = [(i * 7919 + 5,) for i in range(20_000)] + [(i * 7919 + 5,) for i in range(0, 20_000, 10)]
    table = spark.createDataFrame(keys, "key long").repartition(6)
    repeats = fit_filter(table, len(keys))
    held = repeats.holds(np.arange(20_000) * 7919 + 5)
    assert isinstance(repeats, RepeatFilter) and repeats.count > 1
    assert held[::10].all() and held.mean() < 0.12
