"""Near-duplicates against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from rowferry.llm.components import connected_components
from rowferry.llm.near_copies import bucket_stars, find_near_copies
from rowferry.llm.near_vectors import link_vectors


def smallest_reachable(ids, links):
    """Each id's smallest reachable id, by following links until nothing changes."""
    found, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({x for link in links if link[0] != link[1] for x in link}, [x for x in links if x[0] != x[1]])
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("similar", [85, 80])
def test_near_copies_equal_brute_force(documents, odd_texts, similar):
    rng = random.Random(4)
    texts = [*odd_texts, "a\x00b c d", "A\x00B c d"]
    for length in (6, 9, 14, 30, 60, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 4, length // 50, length // 40):
            copy = list(base)
            for _ in range(edits):
                copy[rng.choice([0, -1, rng.randrange(length)])] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    for length in (8, 9, 24, 44, 45, 54, 104, 504):  # and a text with a fifth or sixth more shingles
        words = [f"v{rng.randrange(10 ** 6)}" for _ in range(length + length // 4)]
        texts += [" ".join(words[:size]) for size in (length, length + (length - 4) // 4, length + (length - 4) // 5)]
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= similar * len(sets[i] | sets[j])]
    expected = smallest_reachable(range(len(texts)), links)
    rows = find_near_copies(documents(texts), similar=similar).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), expected[row.doc_id], expected[row.doc_id] == row.doc_id)


def test_the_corpus_keeps_one_of_two_documents_similar_by_four_fifths(spark):
    words = [f"w{n}" for n in range(129)]
    rows = [(k, " ".join(words[:size]), "en", "web", size) for k, size in enumerate((104, 129, 52))]  # 100, 125 and 48 shingles
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[k % 6] + rng.normal(scale=0.1, size=16) * (k % 4)).tolist() for k in range(400)]
    rows = [(k, v, k % 3 if k % 50 else None) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1), (905, [1.0], 1)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for v in vectors]
    links = [(i, j) for i in range(400) for j in range(i) if rows[i][2] is not None and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98]
    expected = smallest_reachable([r[0] for r in rows], links)
    assert {k: r.component_id for k, r in found.items()} == expected
    assert {k: r.n_links for k, r in found.items()} == {r[0]: sum(r[0] in link for link in links) for r in rows}


def test_a_key_spread_over_many_tasks_links_all_its_sets(spark):
    rows = [(i, i % 700, [5, 1000 + i % 700 // 2]) for i in range(3000)] + [(5000, 800, [7]), (5001, 801, [8, 9]), (5002, 802, [])]
    stars = bucket_stars(spark.createDataFrame(rows, "doc_id long, set long, keys array<long>").repartition(5))
    found = {r.id: r.component for r in connected_components(stars).collect()}
    assert found == dict.fromkeys(range(700), 0)
