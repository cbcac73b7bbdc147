"""Subsets and candidate relations against plain searches of the sample tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from rowferry.model import Relation
from rowferry.operators.subset import loading_order
from rowferry.plans import extracts
from tests.conftest import duck, duck_rows
from tests.feed_model import KEYS, RELATIONS


def store(folder):
    con = duck(folder)
    columns = {t: [KEYS[t], *dict.fromkeys(c for _, child, c in RELATIONS if child == t)] for t in KEYS}
    return {t: [dict(zip(own, row, strict=True)) for row in duck_rows(con, f"SELECT {', '.join(own)} FROM {t}")] for t, own in columns.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_subset_equals_a_graph_search(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = store(folder)
    roles = {("store", 1): "start"} if any(r["store_id"] == 1 for r in tables["store"]) else {}
    children, parents = defaultdict(set), defaultdict(set)
    present = {(t, r[KEYS[t]]) for t, rows in tables.items() for r in rows}
    for parent, child, column in RELATIONS:
        for row in tables[child]:
            if (parent, row[column]) in present:
                children[parent, row[column]].add((child, row[KEYS[child]]))
                parents[child, row[KEYS[child]]].add((parent, row[column]))
    for role, links in (("down", children), ("up", parents)):
        todo = list(roles)
        while todo:
            new = [n for n in links[todo.pop()] if n not in roles]
            roles.update(dict.fromkeys(new, role))
            todo += new
    stored = Counter((t, r[KEYS[t]]) for t, rows in tables.items() for r in rows)
    found = extracts.extract_store_subset(spark, folder).collect()
    assert {(r.table_name, r.key_value): (r.role, r.row_count) for r in found} == {k: (role, stored[k]) for k, role in roles.items()}
    assert len(found) == len(roles)


def test_subset_is_written_with_its_loading_order(spark, small):
    start = spark.createDataFrame([(2,)], "store_id long")
    keys, out = extracts.extract_subset(spark, small, "store", start)
    order = [line.value.split()[1] for line in spark.read.text(f"{out}/order").collect()]
    assert all(order.index(parent) < order.index(child) for parent, child, _ in RELATIONS)
    rows = {r.table_name: r.n for r in keys.groupBy("table_name").agg({"row_count": "sum"}).withColumnRenamed("sum(row_count)", "n").collect()}
    assert {t: spark.read.text(f"{out}/{t}").count() for t in KEYS} == {t: rows.get(t, 0) for t in KEYS}


def test_no_loading_order_for_tables_in_a_circle():
    circle = [Relation("x", "a", ("i",), "b", ("i",)), Relation("y", "b", ("i",), "a", ("i",)), Relation("z", "a", ("i",), "a", ("j",))]
    assert loading_order(["b", "a"], [circle[0], circle[2]]) == ["a", "b"]
    with pytest.raises(ValueError, match="breaking a relation"):
        loading_order(["a", "b"], circle)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_candidates_equal_a_comparison_of_each_pair(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    names = duck_rows(con, "SELECT DISTINCT table_name, column_name FROM column_decl WHERE type_name IN ('bigint', 'int', 'smallint')")
    values = {(t, c): Counter(v for (v,) in duck_rows(con, f"SELECT {c} FROM {t}") if v is not None) for t, c in names}
    expected = set()
    for parent, key in KEYS.items():
        known = set(values[parent, key])
        for (table, column), held in values.items():
            matched = known & set(held)
            if matched and (table, column) != (parent, key):
                orphans = sum(n for v, n in held.items() if v not in known)
                expected.add((table, column, parent, key, len(held), len(matched), len(matched) / len(held), orphans,
                              any((p, t, c) == (parent, table, column) for p, t, c in RELATIONS)))
    assert {tuple(r) for r in extracts.relation_candidates(spark, folder).collect()} == expected
