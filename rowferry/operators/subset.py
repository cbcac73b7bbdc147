"""Extract a connected part of a database: some start rows, all that belongs to them, and every parent they need.

Keys spread along the declared relations in rounds. Each round only follows the keys that the last one added, so a
relation is read again only while keys still arrive at its other end, and what is joined is keys, never whole rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.model import Relation, TableSpec
from rowferry.session import materialize


def _keyed(table: DataFrame, spec: TableSpec, keys: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The distinct non-null values that some columns have in the rows with given keys."""
    found = keys if set(columns) <= set(spec.keys) else table.join(keys, list(spec.keys), "left_semi")
    return found.select(*columns).dropna().distinct()


def _spread(tables: dict[str, DataFrame], specs: dict[str, TableSpec], known: dict[str, DataFrame],
            reached: Callable[[Relation, DataFrame], DataFrame], routes: list[tuple[Relation, str, str]]) -> dict[str, DataFrame]:
    """Follow routes (relation, table it starts from, table it leads to) from all known keys until none adds a key.

    Returns the added keys of each table.
    """
    added, latest = {t: [] for t in tables}, dict(known)
    while latest:
        found: dict[str, list[DataFrame]] = {}
        for relation, start, end in routes:
            if start in latest:
                found.setdefault(end, []).append(reached(relation, latest[start]))
        latest = {}
        for table, parts in found.items():
            keys = list(specs[table].keys)
            new = reduce(DataFrame.unionByName, parts).distinct()
            for old in [known.get(table), *added[table]]:
                new = new if old is None else new.join(old, keys, "left_anti")
            new = materialize(new.select(*keys), f"subset-{table}")
            if not new.isEmpty():
                latest[table] = new
                added[table].append(new)
    return {t: reduce(DataFrame.unionByName, parts) for t, parts in added.items() if parts}


def subset_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec], relations: list[Relation],
                start: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The keys of a connected part of a database, with their ``role``.

    ``start`` holds the first keys of some tables. Rows that refer to a start key, or to a key so found, come ``down``
    with it. Then every row that the part refers to comes ``up``, and what these refer to, but nothing that refers to
    them. References without a stored parent add nothing. A key stands for all rows that hold it.
    """
    def children(relation: Relation, parents: DataFrame) -> DataFrame:
        spec = specs[relation.child]
        values = _keyed(tables[relation.parent], specs[relation.parent], parents, relation.parent_columns)
        named = values.toDF(*relation.child_columns)
        return tables[relation.child].join(named, list(relation.child_columns), "left_semi").select(*spec.keys)

    def parents(relation: Relation, children: DataFrame) -> DataFrame:
        spec = specs[relation.parent]
        values = _keyed(tables[relation.child], specs[relation.child], children, relation.child_columns)
        named = values.toDF(*relation.parent_columns)
        return tables[relation.parent].join(named, list(relation.parent_columns), "left_semi").select(*spec.keys)

    down = _spread(tables, specs, start, children, [(r, r.parent, r.child) for r in relations])
    inside = {t: reduce(DataFrame.unionByName, [part[t] for part in (start, down) if t in part]) for t in {*start, *down}}
    up = _spread(tables, specs, inside, parents, [(r, r.child, r.parent) for r in relations])
    roles = (("start", start), ("down", down), ("up", up))
    return {t: reduce(DataFrame.unionByName, [part[t].withColumn("role", F.lit(role)) for role, part in roles if t in part])
            for t in tables if any(t in part for _, part in roles)}


def loading_order(names: list[str], relations: list[Relation]) -> list[str]:
    """Tables so that each comes after all that it refers to. Raises ValueError where tables refer to each other in a circle."""
    left, order = list(names), []
    while left:
        ready = [t for t in left if not any(r.child == t and r.parent in left and r.parent != t for r in relations)]
        if not ready:
            raise ValueError(f"no order loads these tables without breaking a relation: {', '.join(left)}")
        order += ready
        left = [t for t in left if t not in ready]
    return order
