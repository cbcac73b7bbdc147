"""Periodic runs against a search of all stretches and periods."""

from __future__ import annotations

import random

import numpy as np

from rowferry.llm.periodic_runs import find_runs, longest_run, runs_of


def all_runs(words):
    """Every run, by trying each period on each stretch."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def planted(rng, length):
    """Random words with stretches that repeat, some of them inside others."""
    words = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(length)]
    for _ in range(rng.randrange(5)):
        start, period = rng.randrange(length), rng.randint(1, max(1, length // 5))
        for i in range(start + period, min(length, start + rng.randint(2, 7) * period + rng.randrange(4))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_search_of_all_stretches():
    rng = random.Random(11)
    for _ in range(3000):
        words = planted(rng, rng.choice([6, 9, 20, 45, 130, 400]))
        assert runs_of(np.array(words)) == all_runs(words), words
    for words in ([0] * 5, [0] * 300, [0, 1] * 200, ([0] * 40 + [1]) * 6, ([0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 2] * 5 + [3]) * 5):
        assert runs_of(np.array(words)) == all_runs(words)


def test_texts_collapse_to_one_period(documents, odd_texts):
    texts = ["well " * 9 + "then", "a b\n a b\ta b a b", "a\x1cb " * 3, "x y z " * 5 + "x q", *odd_texts]
    rows = {r.doc_id: r for r in find_runs(documents(texts)).withColumn("longest", longest_run()).collect()}
    assert len(rows) == len(texts)
    assert [tuple(x) for x in rows[0].runs] == [(0, 9, 1)] and rows[0].collapsed == "well then"
    assert [tuple(x) for x in rows[1].runs] == [(0, 8, 2)] and rows[1].collapsed == "a b"
    assert rows[2].runs == [] and rows[2].collapsed == "a\x1cb a\x1cb a\x1cb" and rows[2].longest is None
    assert tuple(rows[3].longest) == (0, 16, 3) and rows[3].collapsed == "x y z q"
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert [tuple(x) for x in rows[i].runs] == (all_runs(words) if len(words) < 5000 else [(0, len(words), 1)])
    assert find_runs(documents(texts).limit(0)).count() == 0
