"""Write modes as pure functions: the table after insert, update, delete, upsert or truncate-and-load.

Every operator takes the target table, a change frame (typed columns of the
table plus ``_fields``, the columns each change supplied, and ``_seq``, its
position in input order) and returns the table after the change; writing the
result is up to the caller, always to a new location.

Changes are folded before they meet the target: per match key, each column
takes the value of the last change that supplied it (``max_by`` over
``_seq``). The fold is a partial aggregate, so a key changed by a third of all
lines costs one partial row per task, and the folded side holds one row per
key, so the join to the target never fans out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.model import TableSpec
from rowferry.session import materialize


def _col(name: str) -> SparkColumn:
    return F.col("`" + name.replace("`", "``") + "`")


def _supplied(name: str) -> SparkColumn:
    return F.coalesce(F.array_contains(F.col("_fields"), name), F.lit(False))


def _keys_set(keys) -> SparkColumn:
    return reduce(lambda a, b: a & b, [_col(k).isNotNull() for k in keys])


def fold_changes(changes: DataFrame, keys, columns) -> DataFrame:
    """One row per non-null match key: ``__lines`` and, per column, the last supplied value.

    Column ``c`` comes out as ``__c_<c>``: a struct holding the value of the
    last change that supplied ``c`` (possibly NULL, meaning "set to NULL"), or a
    NULL struct when no change supplied it. ``_fields`` lists the columns any
    change supplied.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("__lines")]
    for c in columns:
        aggs.append(F.max_by(F.struct(_col(c).alias("v")), F.when(_supplied(c), F.col("_seq")))
                    .alias(f"__c_{c}"))
    return changes.where(_keys_set(keys)).groupBy(*[_col(k) for k in keys]).agg(*aggs)


def net_changes(changes: DataFrame, spec: TableSpec, keys=None) -> DataFrame:
    """The net change per key: lines, the last value per column and the supplied columns."""
    keys = list(keys or spec.keys)
    payload = [c for c in spec.names if c not in keys]
    folded = fold_changes(changes, keys, payload)
    fields = F.array_compact(F.array(*[F.when(F.col(f"__c_{c}").isNotNull(), F.lit(c)) for c in payload]))
    return folded.select(*[_col(k) for k in keys], F.col("__lines").alias("lines"),
                         *[F.col(f"__c_{c}.v").alias(c) for c in payload], fields.alias("_fields"))


def _held_keys(target: DataFrame, changed: DataFrame, keys) -> DataFrame:
    """The changed keys that the target holds. Only keys are joined, and few changes go to where the target lies."""
    return target.select(*map(_col, keys)).join(changed.select(*map(_col, keys)), list(keys), "left_semi").distinct()


def push_update(target: DataFrame, changes: DataFrame, spec: TableSpec, keys=None) -> DataFrame:
    """Set the supplied columns of the rows matching each change's key; absent columns stay.

    ``keys`` overrides the match key (it need not be unique: one change may
    hit many rows). Key columns never change; NULL or unknown keys match
    nothing; a change supplying only the key changes nothing.
    """
    keys = list(keys or spec.keys)
    payload = [c for c in spec.names if c not in keys]
    folded = fold_changes(changes, keys, payload)
    renamed = folded.select(*[_col(k).alias(f"__k_{k}") for k in keys], *[f"__c_{c}" for c in payload])
    cond = reduce(lambda a, b: a & b, [target[f"`{k}`"] == renamed[f"__k_{k}"] for k in keys])
    joined = target.join(renamed, cond, "left")
    out = [(_col(c) if c in keys else
            F.when(F.col(f"__c_{c}").isNotNull(), F.col(f"__c_{c}.v")).otherwise(target[f"`{c}`"])).alias(c)
           for c in spec.names]
    return joined.select(*out)


def push_delete(target: DataFrame, changes: DataFrame, spec: TableSpec, keys=None) -> DataFrame:
    """Remove the rows whose match key a change names; other fields are ignored."""
    keys = list(keys or spec.keys)
    gone = changes.where(_keys_set(keys)).select(*[_col(k).alias(f"__k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [target[f"`{k}`"] == gone[f"__k_{k}"] for k in keys])
    return target.join(gone, cond, "left_anti")


def with_defaults(rows: DataFrame, spec: TableSpec, defaults: dict[str, SparkColumn]) -> DataFrame:
    """Rows of the table: supplied columns keep their value, absent ones take the default."""
    out = []
    for c in spec.columns:
        default = defaults.get(c.name, F.lit(None).cast(c.type_name))
        out.append(F.when(_supplied(c.name), _col(c.name)).otherwise(default).cast(c.type_name).alias(c.name))
    return rows.select(*out)


def first_per_key(changes: DataFrame, spec: TableSpec, keys=None) -> DataFrame:
    """The earliest change per non-null key (later ones would repeat the key)."""
    keys = list(keys or spec.keys)
    rest = [c for c in changes.columns if c not in keys]
    first = changes.where(_keys_set(keys)).groupBy(*[_col(k) for k in keys]).agg(
        F.min_by(F.struct(*[_col(c) for c in rest]), F.col("_seq")).alias("__first"))
    return first.select(*[_col(k) for k in keys], *[F.col(f"__first.`{c}`").alias(c) for c in rest])


def insert_rows(target: DataFrame, changes: DataFrame, spec: TableSpec,
                defaults: dict[str, SparkColumn]) -> DataFrame:
    """The rows an insert adds: the first change per key whose key the target lacks."""
    keys = list(spec.keys)
    first = materialize(first_per_key(changes, spec), "inserted-rows")
    return with_defaults(first.join(_held_keys(target, first, keys), keys, "left_anti"), spec, defaults)


def push_insert(target: DataFrame, changes: DataFrame, spec: TableSpec,
                defaults: dict[str, SparkColumn] | None = None) -> DataFrame:
    """Add one row per change, absent columns taking their defaults.

    A change whose key the target already holds, or an earlier change added,
    is a key violation and adds nothing, so the key stays unique.
    """
    added = insert_rows(target, changes, spec, defaults or {})
    return target.select(*[_col(c) for c in spec.names]).unionByName(added)


def push_truncate(target: DataFrame, changes: DataFrame, spec: TableSpec,
                  defaults: dict[str, SparkColumn] | None = None) -> DataFrame:
    """Empty the table, then insert the changes (first change per key wins)."""
    empty = target.select(*[_col(c) for c in spec.names]).limit(0)
    return push_insert(empty, changes, spec, defaults)


def push_upsert(target: DataFrame, changes: DataFrame, spec: TableSpec,
                defaults: dict[str, SparkColumn] | None = None) -> DataFrame:
    """Update the supplied columns of existing rows; add rows for keys the target lacks.

    A new row takes the last supplied value per column and the default where
    no change supplied the column.
    """
    return fold_in_order(target, changes.withColumn("mode", F.lit("upsert")), spec, defaults)


def _first_come(proposals: DataFrame) -> DataFrame:
    """Pairs of ``__value`` and ``__key`` made in ``_seq`` order, each value and each key in the first pair that finds both free.

    A proposal that comes first for its value and for its key can't be contested, so each round takes all of these at
    once and drops what they rule out. Rounds follow the longest chain of proposals that wait for each other.
    """
    open_ = materialize(proposals.groupBy("__value", "__key").agg(F.min("_seq").alias("_seq")), "proposals")
    made = open_.limit(0)
    while not open_.isEmpty():
        won = open_
        for side in ("__value", "__key"):
            won = won.join(open_.groupBy(side).agg(F.min("_seq").alias("_seq")), [side, "_seq"], "left_semi")
        won = materialize(won.select(*open_.columns), "accepted-proposals")
        made = made.unionByName(won)
        open_ = materialize(open_.join(won, "__value", "left_anti").join(won, "__key", "left_anti").select(*open_.columns), "proposals")
    return made


def push_upsert_by(target: DataFrame, changes: DataFrame, spec: TableSpec, keys,
                   defaults: dict[str, SparkColumn] | None = None) -> DataFrame:
    """Upsert matched on other columns than the key: update every row with the change's values there, or add one.

    A change that finds no row adds one, unless its key is absent or taken: then it is a key violation and adds
    nothing. Later changes find added rows. Neither the match columns nor the key of a row ever change. Which change
    adds the row for its values is settled for all values at once (:func:`_first_come`).
    """
    keys, frozen = list(keys), list(spec.keys)
    value, key = F.struct(*map(_col, keys)), F.struct(*map(_col, frozen))
    rows = target.select(*map(_col, spec.names))
    lines = changes.where(_keys_set(keys)).withColumns({"__value": value, "__key": key})
    held = rows.select(value.alias("__value")).distinct()
    free = materialize(lines.join(held, "__value", "left_anti"), "unmatched-upserts")
    taken = rows.select(key.alias("__key")).distinct()
    made = _first_come(free.where(_keys_set(frozen)).join(taken, "__key", "left_anti"))
    added = with_defaults(free.join(made.select("__value", "_seq"), ["__value", "_seq"], "left_semi"), spec, defaults or {})
    later = free.join(made.select("__value", F.col("_seq").alias("__made")), "__value").where(F.col("_seq") > F.col("__made")).drop("__made")
    updates = lines.join(held, "__value", "left_semi").unionByName(later)
    return push_update(rows.unionByName(added), without_fields(updates, frozen), spec, keys=keys)


def without_fields(changes: DataFrame, names) -> DataFrame:
    """Changes that leave some columns alone, whatever their lines supply."""
    return changes.withColumn("_fields", F.array_except("_fields", F.array(*map(F.lit, names))))


CREATING = ["insert", "upsert"]
MODIFYING = ["update", "upsert"]


def fold_requests(events: DataFrame, spec: TableSpec, keys=None) -> DataFrame:
    """One row for each request and non-null key: ``mode``, ``__turn`` and what its lines leave of each column.

    ``keys`` are the columns that the requests match on, if not the table's key. The key itself never changes.

    ``__turn`` is the place of the request's first line for the key. ``__c_<column>`` is a struct with the value, or null
    if no line supplied it: the first line's for an insert, since the others repeat its key, else the last supplied one.
    Changes without ``request_id`` are requests of their own.
    """
    keys = list(keys or spec.keys)
    payload = [c for c in spec.names if c not in keys and c not in spec.keys]
    request = F.col("request_id" if "request_id" in events.columns else "_seq").alias("__request")
    supplied = [F.when(_supplied(c), F.struct(_col(c).alias("v"))).alias(f"__c_{c}") for c in payload]
    lines = events.where(_keys_set(keys)).select(*map(_col, keys), "mode", request, "_seq", *supplied)
    first = F.min_by(F.struct(*[f"__c_{c}" for c in payload]), "_seq").alias("__first")
    last = [F.max_by(f"__c_{c}", F.when(F.col(f"__c_{c}").isNotNull(), F.col("_seq"))).alias(f"__c_{c}") for c in payload]
    folded = lines.groupBy(*map(_col, keys), "mode", "__request").agg(F.min("_seq").alias("__turn"), first, *last)
    return folded.select(*map(_col, keys), "mode", "__turn",
                         *[F.when(F.col("mode") == "insert", F.col(f"__first.__c_{c}")).otherwise(F.col(f"__c_{c}")).alias(f"__c_{c}") for c in payload])


def fold_in_order(target: DataFrame, events: DataFrame, spec: TableSpec,
                  defaults: dict[str, SparkColumn] | None = None) -> DataFrame:
    """The table after key-matched insert, update, delete and upsert changes, in ``_seq`` order.

    The lines of each request are first reduced to one row for each key (:func:`fold_requests`), so a key that a third
    of all lines name costs one row for each request from there on. Of a key's history, only three facts matter: the
    last delete (``__d``); the first insert or upsert after it, which creates the row anew (``__c``; with no delete and
    an existing row, later inserts are key violations); and, per column, the last value supplied by an update or upsert
    (``__b_<column>``), which counts on a recreated row only from its creation on. The result equals replaying every
    change row by row, in any partitioning.

    These facts are written before they meet the target, so Spark knows their size: where they are few, they go to the
    target's rows, which stay where they are. A target with repeated keys (an extract holding copies) gets each copy
    updated alike.
    """
    return _fold_steps(target, materialize(fold_requests(events, spec), "request-steps"), spec, defaults or {})


def _fold_steps(target: DataFrame, steps: DataFrame, spec: TableSpec, defaults: dict[str, SparkColumn]) -> DataFrame:
    """:func:`fold_in_order` for the rows that :func:`fold_requests` makes."""
    keys = list(spec.keys)
    payload = [c for c in spec.names if c not in keys]
    mode, turn = F.col("mode"), F.col("__turn")
    deletes = steps.where(mode == "delete").groupBy(*map(_col, keys)).agg(F.max(turn).alias("__d"))
    creates = mode.isin(*CREATING) & (F.col("__d").isNull() | (turn > F.col("__d")))
    aggs = [F.max("__d").alias("__d"), F.min_by(F.struct(turn.alias("__turn"), *[f"__c_{c}" for c in payload]), F.when(creates, turn)).alias("__c")]
    for c in payload:
        given = F.col(f"__c_{c}").isNotNull() & mode.isin(*MODIFYING)
        aggs.append(F.max_by(F.struct(F.col(f"__c_{c}.v").alias("v"), turn.alias("turn")), F.when(given, turn)).alias(f"__b_{c}"))
    net = materialize(steps.join(deletes, keys, "left").groupBy(*map(_col, keys)).agg(*aggs), "net-changes")
    kept_columns = [target[f"`{c}`"] for c in spec.names]
    facts = net.select(*[_col(k).alias(f"__k_{k}") for k in keys], "__d", *[f"__b_{c}" for c in payload], "__c")
    cond = reduce(lambda a, b: a & b, [target[f"`{k}`"] == facts[f"__k_{k}"] for k in keys])
    kept = target.join(facts, cond, "left").where(F.col("__d").isNull()).select(
        *[c if name in keys else F.when(F.col(f"__b_{name}").isNotNull(), F.col(f"__b_{name}.v")).otherwise(c).alias(name)
          for name, c in zip(spec.names, kept_columns, strict=True)])
    held = _held_keys(target, net.where(F.col("__d").isNull() & F.col("__c").isNotNull()), keys)
    created = net.where(F.col("__c").isNotNull()).join(held, keys, "left_anti")
    out = []
    for c in spec.columns:
        value = _col(c.name)
        if c.name not in keys:
            b, first = F.col(f"__b_{c.name}"), F.col(f"__c.__c_{c.name}")
            value = (F.when(b["turn"] >= F.col("__c.__turn"), b["v"]).when(first.isNotNull(), first["v"])
                     .otherwise(defaults.get(c.name, F.lit(None)).cast(c.type_name)))
        out.append(value.cast(c.type_name).alias(c.name))
    return kept.select(*[_col(c.name).cast(c.type_name).alias(c.name) for c in spec.columns]).unionByName(created.select(*out))


def _reaching(target: DataFrame, steps: DataFrame, matching: DataFrame, spec: TableSpec, match: list[str],
              defaults: dict[str, SparkColumn]) -> DataFrame:
    """The steps in ``matching`` for every changed key whose row may at some time hold the values they match on.

    A row may hold what the target has and any value that its own steps give it.
    """
    keys = list(spec.keys)
    moving = [m for m in match if m not in keys]
    given = steps.groupBy(*map(_col, keys)).agg(*[F.collect_set(F.col(f"__c_{m}.v")).alias(f"__given{i}") for i, m in enumerate(moving)])
    held = target.select(*map(_col, keys), *[_col(m).alias(f"__held{i}") for i, m in enumerate(moving)]).distinct()
    possible = given.join(held, keys, "left")
    for i, m in enumerate(moving):
        default = defaults.get(m, F.lit(None)).cast(spec.schema[m].dataType)
        possible = possible.withColumn(f"__m_{m}", F.explode(F.array_distinct(F.array_compact(F.concat(f"__given{i}", F.array(f"__held{i}", default))))))
    possible = possible.select(*map(_col, keys), *[_col(m).alias(f"__m_{m}") if m in keys else _col(f"__m_{m}") for m in match]).distinct()
    wanted = matching.select(*[_col(m).alias(f"__m_{m}") for m in match], "mode", "__turn",
                             *[F.struct(_col(c).alias("v")).alias(f"__c_{c}") if c in match else _col(f"__c_{c}") for c in spec.names if c not in keys])
    return possible.join(wanted, [f"__m_{m}" for m in match]).drop(*[f"__m_{m}" for m in match])


def _replay_keys(rows: DataFrame, steps: DataFrame, spec: TableSpec, match: list[str], defaults: dict[str, SparkColumn]) -> DataFrame:
    """The rows of some keys after their steps one by one; steps with ``__matches`` concern rows with their values in ``match`` only."""
    keys = list(spec.keys)
    payload = [c for c in spec.columns if c.name not in keys]
    compared = [m for m in match if m not in keys]
    before = rows.groupBy(*map(_col, keys)).agg(F.collect_list(F.struct(*[_col(c.name).cast(c.type_name).alias(c.name) for c in payload])).alias("__rows"))
    history = F.array_sort(F.collect_list(F.struct("__turn", "mode", "__matches", *[_col(f"__c_{c.name}") for c in payload])))
    both = steps.groupBy(*map(_col, keys)).agg(history.alias("__steps")).join(before, keys, "left")

    def given(step, column, otherwise):
        value = step[f"__c_{column.name}"]
        return F.when(value.isNotNull(), value["v"]).otherwise(otherwise).cast(column.type_name).alias(column.name)

    def applied(held, step):
        def found(row):
            return ~step["__matches"] | reduce(lambda a, b: a & b, [F.coalesce(row[m] == step[f"__c_{m}"]["v"], F.lit(False)) for m in compared], F.lit(True))

        created = F.array(F.struct(*[given(step, c, defaults.get(c.name, F.lit(None))) for c in payload]))
        changed = F.transform(held, lambda row: F.when(found(row), F.struct(*[given(step, c, row[c.name]) for c in payload])).otherwise(row))
        return (F.when(step["mode"] == "delete", F.filter(held, lambda row: ~found(row)))
                .when(~step["__matches"] & step["mode"].isin(*CREATING) & (F.size(held) == 0), created)
                .when(step["mode"].isin(*MODIFYING), changed).otherwise(held))

    nothing = F.array().cast(both.schema["__rows"].dataType)
    after = both.select(*map(_col, keys), F.explode(F.aggregate("__steps", F.coalesce("__rows", nothing), applied)).alias("__row"))
    return after.select(*[(_col(c.name) if c.name in keys else F.col(f"__row.`{c.name}`")).cast(c.type_name).alias(c.name) for c in spec.columns])


def fold_matching(target: DataFrame, events: DataFrame, matching: DataFrame, spec: TableSpec, match,
                  defaults: dict[str, SparkColumn] | None = None) -> DataFrame:
    """:func:`fold_in_order` with updates and deletes among the changes that match on other columns than the key.

    ``matching`` holds these, all matched on the columns ``match``, which they never change. Most rows have no change of
    their own, so they keep their values in these columns and take the net effect of all requests at once. Only keys
    that do change, and whose rows may hold a value that is matched on, replay their own history, all keys side by side.
    """
    defaults, match, keys = defaults or {}, list(match), list(spec.keys)
    steps = materialize(fold_requests(events, spec), "request-steps")
    found = materialize(fold_requests(matching, spec, match), "matching-steps")
    own = steps.withColumn("__matches", F.lit(False))
    reaching = materialize(_reaching(target, steps, found, spec, match, defaults).withColumn("__matches", F.lit(True)), "reaching-steps")
    reached = materialize(reaching.select(*map(_col, keys)).distinct(), "reached-keys")
    replayed = _replay_keys(target.join(reached, keys, "left_semi"), own.join(reached, keys, "left_semi").unionByName(reaching), spec, match, defaults)
    rest = push_delete(target.join(reached, keys, "left_anti"), matching.where("mode = 'delete'"), spec, match)
    rest = push_update(rest, without_fields(matching.where("mode = 'update'"), keys), spec, match)
    return _fold_steps(rest, steps.join(reached, keys, "left_anti"), spec, defaults).unionByName(replayed)


def count_in_order(target: DataFrame, events: DataFrame, keys) -> DataFrame:
    """How the requests of an ordered history fare: ``request_id``, ``violations``, ``unmatched``, ``affected``.

    ``events`` are changes in ``_seq`` order with ``request_id`` and ``mode`` (insert, update, delete or upsert;
    one for each request) that match on ``keys``. An insert whose key is present is a violation; an update or
    delete that finds no row is unmatched, also if its key is NULL. ``affected`` counts the target rows added,
    changed or removed, each once for a request. A request's changes of a key are first reduced to one row, so
    that a hot key costs a row for each request, and only the target's rows with changed keys are counted.
    """
    keys = list(keys)
    by_key = [_col(k) for k in keys]
    mode = F.col("mode")
    steps = events.groupBy("request_id", "mode", *by_key).agg(F.count(F.lit(1)).alias("__lines"), F.min("_seq").alias("__seq"))
    found = (target.select(*by_key).join(steps.select(*by_key).distinct(), keys, "left_semi")
             .groupBy(*by_key).agg(F.count(F.lit(1)).alias("__rows")))
    earlier = Window.partitionBy(*by_key).orderBy("__seq").rowsBetween(Window.unboundedPreceding, -1)
    steps = (steps.withColumn("__last", F.last(F.when(mode != "update", mode), ignorenulls=True).over(earlier))
             .withColumn("__deleted", F.coalesce(F.max(mode == "delete").over(earlier), F.lit(False))))
    at_first = F.coalesce("__rows", F.lit(0))
    present = (F.when(F.col("__last").isNull(), at_first).when(F.col("__last") == "delete", 0)
               .when(F.col("__deleted"), 1).otherwise(F.greatest(at_first, F.lit(1))))
    lines, rows, keyed = F.col("__lines"), F.col("__present"), _keys_set(keys)
    judged = steps.join(found, keys, "left").withColumn("__present", F.when(keyed, present).otherwise(0))
    violations = F.when((mode == "insert") & keyed, F.when(rows > 0, lines).otherwise(lines - 1)).otherwise(0)
    unmatched = (F.when(mode.isin("update", "delete") & (rows == 0), lines)
                 .when(mode == "delete", lines - 1).otherwise(0))
    affected = (F.when(mode.isin("update", "delete"), rows).when(~keyed, 0)
                .when(mode == "upsert", F.greatest(rows, F.lit(1))).otherwise((rows == 0).cast("int")))
    return judged.groupBy("request_id").agg(F.sum(violations).alias("violations"), F.sum(unmatched).alias("unmatched"),
                                            F.sum(affected).alias("affected"))
