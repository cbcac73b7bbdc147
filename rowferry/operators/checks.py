"""Table checks: describe tables from their data, and check primary and foreign keys.

Parquet records no keys and Spark enforces none, so keys are checked as jobs
over the data. Every check aggregates before it shuffles: key groups are
counted map-side first, so a key held by a third of all rows costs one partial
count per task, never one task holding the group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowferry.model import Relation
from rowferry.session import materialize


def _col(name: str) -> SparkColumn:
    return F.col("`" + name.replace("`", "``") + "`")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _any_null(names) -> SparkColumn:
    return reduce(lambda a, b: a | b, [_col(n).isNull() for n in names])


def _all_set(names) -> SparkColumn:
    return reduce(lambda a, b: a & b, [_col(n).isNotNull() for n in names])


def key_groups(df: DataFrame, keys) -> DataFrame:
    """Rows per key tuple, with ``__null`` marking tuples with a NULL part."""
    keys = list(keys)
    return (df.select(*[_col(k) for k in keys], _any_null(keys).alias("__null"))
            .groupBy(*keys, "__null").agg(F.count(F.lit(1)).alias("__n")))


def check_keys(df: DataFrame, keys, table_name: str = "") -> DataFrame:
    """One row: rows, null_keys, distinct_keys, duplicated_keys, rows_in_duplicates, ok.

    Key values compare by value; exact copies of a row count as duplicates.
    A table without a declared key has nothing to check and reports ``ok``.
    """
    keys = list(keys)
    if not keys:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table_name).alias("table_name"), "rows",
            *[F.lit(0).cast("bigint").alias(c) for c in
              ("null_keys", "distinct_keys", "duplicated_keys", "rows_in_duplicates")],
            F.lit(True).alias("ok"))
    g = key_groups(df, keys)
    dup = ~F.col("__null") & (F.col("__n") > 1)
    stats = g.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~F.col("__null"), 1)).alias("distinct_keys"),
        F.count(F.when(dup, 1)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("__n"))), F.lit(0)).cast("bigint").alias("rows_in_duplicates"))
    return stats.select(F.lit(table_name).alias("table_name"), "rows", "null_keys", "distinct_keys",
                        "duplicated_keys", "rows_in_duplicates",
                        ((F.col("null_keys") == 0) & (F.col("duplicated_keys") == 0)).alias("ok"))


def check_all_keys(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """:func:`check_keys` for every table that has a key declaration, one row each."""
    return _union([check_keys(tables[t], k, t) for t, k in keys.items() if t in tables])


def orphan_groups(child: DataFrame, parent: DataFrame, relation: Relation) -> DataFrame:
    """Child key tuples (NULL-free) with their row count ``__n`` and ``__orphan``.

    The child side is counted per key tuple before the join and the parent side
    reduced to distinct keys, so neither hot child keys nor repeated parent keys
    multiply rows; Catalyst broadcasts the parent keys only when measured small.
    """
    ccols, pcols = list(relation.child_columns), list(relation.parent_columns)
    groups = (child.where(_all_set(ccols)).groupBy(*[_col(c) for c in ccols])
              .agg(F.count(F.lit(1)).alias("__n")))
    pkeys = parent.select(*[_col(p).alias(f"__p{i}") for i, p in enumerate(pcols)]).distinct()
    cond = reduce(lambda a, b: a & b, [groups[f"`{c}`"] == pkeys[f"__p{i}"] for i, c in enumerate(ccols)])
    found = groups.join(pkeys, cond, "left")
    return found.select(*[_col(c) for c in ccols], "__n", F.col("__p0").isNull().alias("__orphan"))


def check_relation(child: DataFrame, parent: DataFrame, relation: Relation) -> DataFrame:
    """One row: relation_name, parent_table, child_table, child_rows, orphan_rows, orphan_keys."""
    g = orphan_groups(child, parent, relation)
    stats = g.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("__orphan"), F.col("__n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(F.col("__orphan"), 1)).alias("orphan_keys"))
    return stats.select(F.lit(relation.name).alias("relation_name"),
                        F.lit(relation.parent).alias("parent_table"),
                        F.lit(relation.child).alias("child_table"),
                        "child_rows", "orphan_rows", "orphan_keys")


def check_relations(tables: dict[str, DataFrame], relations: list[Relation]) -> DataFrame:
    """:func:`check_relation` for every relation whose tables are given."""
    return _union([check_relation(tables[r.child], tables[r.parent], r) for r in relations
                   if r.child in tables and r.parent in tables])


def orphan_rows(child: DataFrame, parent: DataFrame, relation: Relation) -> DataFrame:
    """The child rows (NULL-free key) that have no parent row: an anti join."""
    ccols, pcols = list(relation.child_columns), list(relation.parent_columns)
    pkeys = parent.select(*[_col(p).alias(f"__p{i}") for i, p in enumerate(pcols)])
    live = child.where(_all_set(ccols))
    cond = reduce(lambda a, b: a & b, [live[f"`{c}`"] == pkeys[f"__p{i}"] for i, c in enumerate(ccols)])
    return live.join(pkeys, cond, "left_anti")


def describe_table(df: DataFrame, table_name: str, keys=()) -> DataFrame:
    """One row per column: ordinal, name, Spark type, key position and data figures.

    A single aggregate scan computes the row count, each column's NULL count
    and, for strings and arrays, the greatest length (code points or elements);
    the one-row result is then unpivoted to a row per column.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = _col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"__nulls{i}"))
        if isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)):
            aggs.append(F.max(F.char_length(c)).cast("int").alias(f"__len{i}"))
        elif isinstance(f.dataType, T.ArrayType):
            aggs.append(F.max(F.when(c.isNotNull(), F.size(c))).cast("int").alias(f"__len{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"__len{i}"))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("type_name"),
                        F.lit(keys.index(f.name) + 1 if f.name in keys else None).cast("int").alias("key_position"),
                        F.col(f"__nulls{i}").alias("null_count"), F.col(f"__len{i}").alias("max_length"))
               for i, f in enumerate(df.schema.fields)]
    return (one.select("__rows", F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.ordinal", "e.column_name", "e.type_name",
                    "e.key_position", F.col("__rows").alias("row_count"), "e.null_count", "e.max_length"))


def describe_tables(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """:func:`describe_table` for every given table, unioned."""
    return _union([describe_table(df, t, keys.get(t, ())) for t, df in tables.items()])


def table_descriptors(key_decl: DataFrame, column_decl: DataFrame) -> DataFrame:
    """The table listing: table_name, keys in key order, columns in ordinal order.

    Built from the declaration tables with one grouping; repeated declaration
    rows count once. Tables without a key declaration get an empty key list.
    """
    cols = (column_decl.dropDuplicates(["table_name", "column_name"])
            .groupBy("table_name")
            .agg(F.array_sort(F.collect_list(F.struct(
                "ordinal", F.col("column_name").alias("name"), F.col("type_name").alias("type"),
                F.col("size").cast("int").alias("size")))).alias("c")))
    keys = key_decl.select("table_name", F.col("key_columns").alias("k"))
    return (cols.join(keys, "table_name", "left")
            .select("table_name",
                    F.coalesce(F.col("k"), F.array().cast("array<string>")).alias("keys"),
                    F.transform("c", lambda s: F.struct(s["name"].alias("name"), s["type"].alias("type"),
                                                        s["size"].alias("size"))).alias("columns")))


def relation_candidates(columns: dict[str, DataFrame], parents: list[tuple[str, str]]) -> DataFrame:
    """Which columns could refer to which keys, judged by the values they hold.

    ``columns`` holds for each table the columns to compare, all of one type; ``parents`` lists the (table, column)
    pairs that others may refer to. Returns one row for each parent and other column that share a value: child_table,
    child_column, parent_table, parent_column, ``child_values`` (distinct), ``matched_values``, ``coverage`` and
    ``orphan_rows``. Every table is read once and reduced to its columns' distinct values; each value then knows all
    columns that hold it, so no pair of columns needs a join, and a frequent value is one row for each column.
    """
    held = _union([
        df.select(F.lit(name).alias("t"), F.explode(F.array(*[F.struct(F.lit(c).alias("c"), _col(c).alias("v")) for c in df.columns])).alias("e"))
        for name, df in columns.items()])
    held = held.select(F.struct("t", "e.c").alias("place"), "e.v").where("v is not null")
    held = materialize(held.groupBy("place", "v").agg(F.count(F.lit(1)).alias("n")), "distinct-values")
    totals = held.groupBy(F.col("place").alias("child")).agg(F.count(F.lit(1)).alias("child_values"), F.sum("n").alias("rows"))
    is_parent = reduce(lambda a, b: a | b, [(F.col("parent.t") == t) & (F.col("parent.c") == c) for t, c in parents])
    together = held.groupBy("v").agg(F.collect_list(F.struct("place", "n")).alias("all"))  # one entry for each column at most
    pairs = (together.select("all", F.explode("all.place").alias("parent")).where(is_parent)
             .select("parent", F.explode("all").alias("child")).where("child.place <> parent")
             .groupBy("parent", F.col("child.place").alias("child")).agg(F.count(F.lit(1)).alias("matched_values"), F.sum("child.n").alias("matched")))
    return pairs.join(totals, "child").select(
        F.col("child.t").alias("child_table"), F.col("child.c").alias("child_column"), F.col("parent.t").alias("parent_table"),
        F.col("parent.c").alias("parent_column"), "child_values", "matched_values",
        (F.col("matched_values") / F.col("child_values")).alias("coverage"), (F.col("rows") - F.col("matched")).alias("orphan_rows"))
