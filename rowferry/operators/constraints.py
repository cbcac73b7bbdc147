"""Pushes that are accepted or refused as a whole, in request order.

A request can be refused because of the state earlier requests left, and that
state depends on which of them were refused. These jobs resolve the chain
with per-key aggregates and joins, never by pairing rows that share a key, so
a key named by a third of all requests costs partial aggregates, not a
quadratic join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.session import materialize


def delete_with_children(pairs: DataFrame, requests: DataFrame, exists: DataFrame,
                         children: DataFrame) -> DataFrame:
    """Outcome of delete requests checked against their children, in request order.

    ``pairs``: (request_id, key) named by each request's good lines.
    ``requests``: (request_id, seq, disable_constraints) of every request.
    ``exists``: the distinct keys present before the first request.
    ``children``: (key, n) child rows per key.

    A key with children can only be removed by a request that disables
    constraints (any other request naming it while it is present is
    rejected), so the earliest such request decides where the key stops being
    present; keys without children never cause a rejection. From that, each
    request's outcome and then, for every key, the first applied request
    naming it follow with two aggregates. Returns request_id,
    disable_constraints, removed, orphaned, outcome.
    """
    p = (pairs.dropDuplicates(["request_id", "key"])
         .join(requests, "request_id")
         .join(exists.select("key", F.lit(True).alias("__exists")), "key", "left")
         .join(children, "key", "left")
         .withColumn("__exists", F.coalesce("__exists", F.lit(False)))
         .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
    p = materialize(p, "delete-pairs")
    risky = F.col("__exists") & (F.col("n") > 0)
    first_disabled = p.where(F.col("disable_constraints")).groupBy("key").agg(F.min("seq").alias("__fd"))
    with_fd = p.join(first_disabled, "key", "left")
    present_risky = risky & (F.col("__fd").isNull() | (F.col("seq") <= F.col("__fd")))
    blocked = with_fd.groupBy("request_id").agg(F.max(present_risky.cast("int")).alias("__blocked"))
    outcome = (requests.join(blocked, "request_id", "left")
               .withColumn("applied", F.col("disable_constraints") | (F.coalesce("__blocked", F.lit(0)) == 0))
               .select("request_id", "seq", "disable_constraints", "applied"))
    outcome = materialize(outcome, "delete-outcome")
    first_applied = (p.join(outcome.select("request_id", "applied"), "request_id")
                     .where(F.col("applied")).groupBy("key").agg(F.min("seq").alias("__fa")))
    present = F.col("__exists") & (F.col("__fa").isNull() | (F.col("seq") <= F.col("__fa")))
    per_request = (p.join(first_applied, "key", "left")
                   .groupBy("request_id")
                   .agg(F.count(F.when(present, 1)).alias("__present"),
                        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("bigint").alias("orphaned")))
    out = outcome.join(per_request, "request_id", "left")
    return out.select(
        "request_id", "disable_constraints",
        F.when(F.col("applied"), F.coalesce("__present", F.lit(0))).otherwise(0).cast("bigint").alias("removed"),
        F.coalesce("orphaned", F.lit(0)).cast("bigint").alias("orphaned"),
        F.when(F.col("applied"), "applied").otherwise("rejected").alias("outcome"))


def all_or_nothing_inserts(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Which insert requests apply when each is refused whole on a key already taken.

    ``pairs``: (request_id, key) of the good lines of every request that is
    clean on its own (no bad line, no key repeated inside it, no key already
    in the table). ``requests``: (request_id, seq, error) of every request;
    ``error`` is set for requests already refused on their own.

    A clean request applies unless an earlier applied request took one of its
    keys. Rounds of per-key aggregates decide requests in order: a request
    whose keys have an earlier applied holder is refused; one whose every key
    has no earlier undecided holder is applied. Each round decides at least
    the earliest undecided request, and a round reads only per-key minima, so
    no pairs of requests sharing a key are ever formed. Returns request_id,
    applied, error.
    """
    state = requests.select("request_id", "seq", F.col("error"),
                            F.when(F.col("error").isNotNull(), F.lit("refused")).alias("status"))
    state = materialize(state, "insert-requests")
    keyed = materialize(pairs.dropDuplicates(["request_id", "key"]).join(requests.select("request_id", "seq"),
                                                                           "request_id"), "insert-pairs")
    while True:
        undecided = state.where(F.col("status").isNull()).limit(1).count()
        if undecided == 0:
            break
        s = keyed.join(state.select("request_id", "status"), "request_id")
        per_key = s.groupBy("key").agg(
            F.min(F.when(F.col("status") == "applied", F.col("seq"))).alias("__applied"),
            F.min(F.when(F.col("status").isNull(), F.col("seq"))).alias("__open"))
        votes = (s.where(F.col("status").isNull()).join(per_key, "key")
                 .groupBy("request_id")
                 .agg(F.max((F.col("__applied") < F.col("seq")).cast("int")).alias("__blocked"),
                      F.max((F.col("__open") < F.col("seq")).cast("int")).alias("__waiting")))
        decided = state.join(votes, "request_id", "left").select(
            "request_id", "seq",
            F.when(F.col("status").isNull() & (F.col("__blocked") == 1), F.lit("key taken by an earlier request"))
            .otherwise(F.col("error")).alias("error"),
            F.when(F.col("status").isNotNull(), F.col("status"))
            .when(F.col("__blocked") == 1, F.lit("refused"))
            .when(F.coalesce(F.col("__waiting"), F.lit(0)) == 0, F.lit("applied")).alias("status"))
        state = materialize(decided, "insert-requests")
    return state.select("request_id", (F.col("status") == "applied").alias("applied"), "error")


def reload_with_children(loads: DataFrame, requests: list[tuple[int, bool]], before: DataFrame, children: DataFrame) -> list[tuple[int, int, bool]]:
    """Outcome of truncate-and-load requests checked against the rows they would orphan, in request order.

    ``loads``: the distinct (request_id, key) that each request loads. ``requests``: (request_id, disable_constraints) in
    order. ``before``: the keys present before the first one. ``children``: (first, second, n) child rows for each
    pair of keys that they refer to, either of which may be null.

    A request is judged on what the last applied request before it left. All requests are judged at once, at first as if
    only those that disable constraints applied, and again where this turns out to name another request. Each round
    settles at least the earliest open request. Only ids and counts of requests reach the driver. Returns
    (request_id, orphaned, applied).
    """
    spark = loads.sparkSession
    places = spark.createDataFrame([(i + 1, r) for i, (r, _) in enumerate(requests)], "place long, request_id long")
    referred = children.select(F.explode(F.array("first", "second")).alias("key")).where("key is not null").distinct()
    states = (loads.join(places, "request_id").select("place", "key").unionByName(before.select(F.lit(0).cast("long").alias("place"), "key").distinct())
              .join(referred, "key", "left_semi"))
    states = materialize(states, "loaded-keys")
    orphaned, judged = [0] * len(requests), [-1] * len(requests)
    applied = [free for _, free in requests]
    while True:
        last, previous = 0, []
        for i, done in enumerate(applied):
            previous.append(last)
            last = i + 1 if done else last
        again = [(i + 1, p) for i, p in enumerate(previous) if judged[i] != p]
        if not again:
            return [(r, n, done) for (r, _), n, done in zip(requests, orphaned, applied, strict=True)]
        turns = spark.createDataFrame(again, "place long, previous long")
        lost = (turns.join(states.select(F.col("place").alias("previous"), "key"), "previous")
                .join(states, ["place", "key"], "left_anti").select("place", "key"))
        hit = lost.join(children, (F.col("key") == F.col("first")) | (F.col("key") == F.col("second"))).select("place", "first", "second", "n").distinct()
        counts = {r.place: r.n for r in hit.groupBy("place").agg(F.sum("n").alias("n")).collect()}
        for place, p in again:
            judged[place - 1], orphaned[place - 1] = p, counts.get(place, 0)
            applied[place - 1] = requests[place - 1][1] or not counts.get(place)
