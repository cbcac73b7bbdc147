"""Repaired conversations against a search of all edits. All messages are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from rowferry.llm.conversations import apply_repairs, edits_of, plan_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def first_cheapest(kinds):
    """The first of the cheapest edits, by trying every edit at every place and comparing whole strings."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserts):
        ways = [(0, "")] if i == len(kinds) and last in ("", "a") else []
        if inserts < 2:
            cost, edits = best(i, following[last], inserts + 1)
            ways.append((cost + 2, "I" + edits))
        if i < len(kinds):
            kind = kinds[i]
            cost, edits = best(i + 1, last, 0)
            ways.append((cost + 3, "D" + edits))
            if kind != "x":
                extra = kind in "SUA_"
                cost, edits = best(i + 1, following[last], 0)
                ways.append((cost + 2 + extra, "R" + edits))
                if kind.lower() == following[last] or (kind.lower() == "s" and last == ""):
                    cost, edits = best(i + 1, kind.lower(), 0)
                    ways.append((cost + extra, "K" + edits))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)[1]


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(6)
    for size in [0, 1, 2, 3, 5, 8] * 150 + [63, 64, 65, 130, 300] * 12:
        kinds = "".join(rng.choice("suauauauauauSUA-_x") for _ in range(size))
        assert edits_of(kinds) == first_cheapest(kinds), kinds


def test_faults_and_repaired_messages(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", "Hello"),
            (2, 3, "assistant", "Yes."), (2, None, "user", "So?"), (2, None, None, None), (3, 0, "tool", "ok!"), (4, 1, "user", " \n")]
    messages = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, mark string")
    plans = plan_repairs(messages)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 1, 3, "DKK"), 3: (0, 0, 0, 0, 0, 3, "D"), 4: (0, 1, 0, 0, 0, 3, "D")}
    repaired = [tuple(r) for r in apply_repairs(messages, plans).orderBy("conv_id", "position").collect()]
    assert repaired == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (2, 0, "user", "So?"),
                        (2, 1, "assistant", "Yes.")]
    assert plan_repairs(messages.limit(0)).count() == 0
    assert apply_repairs(messages.limit(0), plans.limit(0)).count() == 0


def test_long_conversations_come_out_sound(spark):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(["", "Well", f"No {rng.random()}."]))
            for c, n in enumerate([1, 7, 500, 12_000]) for t in range(n)]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    repaired = apply_repairs(messages, plan_repairs(messages)).collect()
    for conversation in "0123":
        own = sorted((r.position, r.role[0]) for r in repaired if r.conv_id == conversation)
        assert SOUND.fullmatch("".join(initial for _, initial in own))
