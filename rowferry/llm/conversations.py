"""Repair of damaged conversations: the cheapest edits that make turns alternate again.

A sound conversation is empty, or an optional system turn followed by turns of user and assistant in pairs. Each
message is kept, given the other role or deleted, and messages with empty text are inserted where one is missing.
Which message may follow depends only on what came last, so four states describe every prefix of a conversation.

The cheapest edits are found by divide and conquer (Hirschberg): costs of reaching each state from the front meet
costs of finishing from the back in the middle of the conversation, the state to cross there is fixed, and both
halves are solved alone. That takes memory for one row of costs instead of the whole table. Among equally cheap
edits, those whose initials come first in ASCII order win; the front costs carry that order along.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # what a truncated message costs unless it is deleted
# States: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # what an edit that chooses a role makes
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Inserts that complete a conversation that ends in a state.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
LEGAL = ("su", "ua", "au")
SHORT = 64  # messages solved with a full table


def kept_state(state: int, initial: str) -> int | None:
    """The state after a kept message, or None where its role can't follow."""
    if initial == "s":
        return SYSTEM if state == START else None
    return AFTER[state] if initial == {USER: "u", ASSISTANT: "a"}[AFTER[state]] else None


@lru_cache(maxsize=None)  # a handful of kinds
def steps_over(kind: str) -> list[tuple[int, int, int, str]]:
    """Ways over one message: (state before, state after, cost, edits), inserts in front of it included.

    ``kind`` is the initial of the role (``-`` for none that a conversation has), in upper case if truncated, or
    ``x`` if the message must go.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state, inserted = before, ""
        for _ in range(3):  # two inserts lead back to the same kind of state
            ways = [(state, COSTS[DELETE], DELETE)]
            if kind != "x":
                extra = TRUNCATED * (kind.isupper() or kind == "_")
                ways.append((AFTER[state], COSTS[REROLE] + extra, REROLE))
                ways.append((kept_state(state, kind.lower()), COSTS[KEEP] + extra, KEEP))
            for after, cost, edit in ways:
                if after is not None:
                    way = (cost + COSTS[INSERT] * len(inserted), inserted + edit)
                    best[before, after] = min(best.get((before, after), way), way)
            state, inserted = AFTER[state], inserted + INSERT
    return [(before, after, *way) for (before, after), way in best.items()]


def forward(kinds: str, start: int) -> Iterator[list[tuple[float, int, int, str]]]:
    """For each message in turn, how to reach each state: (cost, rank, state before it, edits).

    Ranks order the states' edits so far as ASCII does. No edits of one state begin those of another, since all
    end with the same message, so a comparison never needs what follows.
    """
    costs, ranks = [0 if state == start else math.inf for state in STATES], [0] * 4
    for kind in kinds:
        best = [(math.inf, 0, 0, "")] * 4
        for before, after, cost, edits in steps_over(kind):
            best[after] = min(best[after], (costs[before] + cost, ranks[before], before, edits))
        order = sorted(STATES, key=lambda state: (best[state][1], best[state][3]))
        costs, ranks = [way[0] for way in best], [order.index(state) for state in STATES]
        yield [(way[0], ranks[state], way[2], way[3]) for state, way in enumerate(best)]


def backward(kinds: str, ends: tuple[float, ...]) -> list[float]:
    """The cost of finishing from each state before the first message, given what it costs after the last."""
    costs = list(ends)
    for kind in reversed(kinds):
        before = [math.inf] * 4
        for state, after, cost, _ in steps_over(kind):
            before[state] = min(before[state], cost + costs[after])
        costs = before
    return costs


def crossing(ways: list[tuple[float, int, int, str]], ends: Iterable[float]) -> int:
    """The state with the least total cost; of equals, the one whose edits come first."""
    totals = [(way[0] + end, way[1], state) for state, (way, end) in enumerate(zip(ways, ends, strict=True))]
    return min(totals)[2]


def cheapest(kinds: str, start: int, ends: tuple[float, ...]) -> tuple[str, int]:
    """The first of the cheapest edits of some messages between a state and the ends, and the state they lead to."""
    if len(kinds) <= SHORT:
        table = list(forward(kinds, start))
        state = last = crossing(table[-1], ends)
        parts = []
        for ways in reversed(table):
            _, _, state, edits = ways[state]
            parts.append(edits)
        return "".join(reversed(parts)), last
    middle = len(kinds) // 2
    for ways in forward(kinds[:middle], start):
        pass
    state = crossing(ways, backward(kinds[middle:], ends))
    left, _ = cheapest(kinds[:middle], start, tuple(0 if s == state else math.inf for s in STATES))
    right, last = cheapest(kinds[middle:], state, ends)
    return left + right, last


def edits_of(kinds: str) -> str:
    """The cheapest edits of a whole conversation, as initials."""
    if not kinds:
        return ""
    edits, state = cheapest(kinds, START, tuple(COSTS[INSERT] * len(ENDING[s]) for s in STATES))
    return edits + ENDING[state]


short_edits = lru_cache(maxsize=100_000)(edits_of)


def described(messages: Iterable[tuple]) -> dict[str, object]:
    """Faults, edits and their cost of one conversation, from each message's turn, initial, blank, truncated and mark."""
    seen, kinds, faults, illegal, last = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    last_turn, missing = None, 0
    for turn, initial, blank, truncated, mark in messages:
        if not pd.isna(turn):
            missing += max(0, turn - last_turn - 1) if last_turn is not None else 0
            last_turn = turn
        fault = "blank" if blank else "duplicate" if mark in seen else "truncated" if truncated else None
        seen.add(mark)
        illegal += last is not None and last + initial not in LEGAL
        last = initial
        kind = initial if initial in ("s", "u", "a") else "-"
        if fault:
            faults[fault] += 1
            kind = "x" if fault != "truncated" else "_" if kind == "-" else kind.upper()
        kinds.append(kind)
    edits = (short_edits if len(kinds) <= SHORT else edits_of)("".join(kinds))
    kept_truncated = sum(k.isupper() or k == "_" for k, e in zip(kinds, edits.replace(INSERT, ""), strict=True) if e != DELETE)
    return {"gaps": int(missing), **faults, "illegal": illegal,
            "cost": sum(COSTS[e] for e in edits) + TRUNCATED * kept_truncated, "audit": edits}


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _in_order(messages: DataFrame, *first: str) -> DataFrame:
    """Messages of a conversation together and in order: by turn, nulls first, then by role and a mark of the text."""
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "mark")


def _narrow(messages: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns that repairs need; null roles and texts count as one blank."""
    named = messages.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                            F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    return named.withColumn("mark", F.xxhash64("role", "text"))


def _by_conversation(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows grouped by their first column, also across batches; never more than a batch at a time."""
    rows = (row for batch in batches for row in zip(*(batch[c].array for c in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def plan_repairs(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that repair it; one row for each conversation.

    Returns conv_id and these:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate`` (role and text of an earlier message), ``truncated`` (the last sign is not one of
      ``.!?``): messages by their first fault;
    - ``illegal``: neighbours whose roles can't follow each other;
    - ``cost`` and ``audit``: the edits' total cost and their initials in order. Keep costs 0, Rerole 2, Delete 3,
      Insert 2. Blank messages and duplicates are always deleted; truncated ones that stay cost 1 more.

    Messages go by turn, null turns first; those of one turn by role, then in an order that depends on their text
    only. Null roles and texts count as one blank. An empty table gives no rows. Texts are judged where they lie;
    only roles, marks and flags are shuffled, and a task holds a mark and a letter for each message of one conversation.
    """
    narrow = _narrow(messages, conv_id, turn, role, text)
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marked = narrow.select("conv_id", "turn", "role", "mark", F.left("role", F.lit(1)).alias("initial"), (last == "").alias("blank"),
                           (~last.isin(".", "!", "?")).alias("truncated"))
    kind = marked.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        for conversation, rows in _by_conversation(batches):
            done.append({"conv_id": conversation, **described(row[1:] for row in rows)})
            if len(done) >= 10_000:
                yield pd.DataFrame(done)
                done = []
        if done:
            yield pd.DataFrame(done)

    ordered = _in_order(marked).select("conv_id", "turn", "initial", "blank", "truncated", "mark")
    return ordered.mapInPandas(plan, f"conv_id {kind}, {REPORT}")


def apply_repairs(messages: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The repaired conversations: conv_id, ``position`` (from 0), role and text of every message that they now have.

    ``plans`` comes from :func:`plan_repairs` for the same messages. Each plan travels ahead of its conversation's
    messages, which are edited as they pass, so a task holds one plan and one batch of messages. The messages of a
    conversation follow each other in the result's partitions, in order.
    """
    narrow = _narrow(messages, conv_id, turn, role, text).withColumn("planned", F.lit(1))
    kind = narrow.schema["conv_id"].dataType.simpleString()
    ahead = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                         F.lit(0).cast("long").alias("mark"), F.lit(0).alias("planned"))
    ordered = _in_order(ahead.unionByName(narrow), "planned").select("conv_id", "role", "text")

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state, (_, _, edits) = START, next(rows)
        for edit in edits:
            _, role, text = (None, None, "") if edit == INSERT else next(rows)
            if edit == KEEP:
                state = kept_state(state, role[0])
            elif edit != DELETE:
                state = AFTER[state]
                role = ROLES[state]
            if edit != DELETE:
                yield role, text

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, size = [], 0
        for conversation, rows in _by_conversation(batches):
            for position, (role, text) in enumerate(repaired(rows)):
                done.append((conversation, position, role, text))
                size += len(text)
                if len(done) >= 10_000 or size > 8_000_000:
                    yield pd.DataFrame(done, columns=["conv_id", "position", "role", "text"])
                    done, size = [], 0
        if done:
            yield pd.DataFrame(done, columns=["conv_id", "position", "role", "text"])

    return ordered.mapInPandas(apply, f"conv_id {kind}, position long, role string, text string")
