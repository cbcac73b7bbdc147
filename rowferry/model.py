"""Table, column and relation declarations.

Parquet records no primary or foreign keys, no declared string lengths and no
column defaults, so they are declared: either in Python, or loaded from three
small declaration tables (``key_decl``, ``column_decl``, ``relation_decl``).
The declarations are metadata of fixed size, read once on the driver to build
the plans; no data rows ever pass through the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """One declared column: Spark type text, declared length and default."""

    name: str
    type_name: str
    size: int | None = None
    default_json: str | None = None

    @property
    def data_type(self) -> T.DataType:
        return T._parse_datatype_string(self.type_name)

    @property
    def default(self):
        """The default as a Python value, or None when there is none."""
        return None if self.default_json is None else json.loads(self.default_json)


@dataclass(frozen=True)
class TableSpec:
    """A table: its columns in table order and its primary key in key order."""

    name: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"table {self.name} has no column {name!r}")

    def ordinal(self, name: str) -> int:
        return self.names.index(name) + 1

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type_name}" for c in self.columns)

    def in_table_order(self, names) -> list[str]:
        wanted = set(names)
        return [n for n in self.names if n in wanted]

    def with_keys(self, keys) -> "TableSpec":
        return TableSpec(self.name, self.columns, tuple(keys))

    @staticmethod
    def from_schema(name: str, schema: T.StructType, keys=()) -> "TableSpec":
        cols = tuple(Column(f.name, f.dataType.simpleString()) for f in schema.fields)
        return TableSpec(name, cols, tuple(keys))


@dataclass(frozen=True)
class Relation:
    """A foreign key: child columns referencing parent columns, paired in order."""

    name: str
    parent: str
    parent_columns: tuple[str, ...]
    child: str
    child_columns: tuple[str, ...]


@dataclass
class Catalog:
    """Declared tables and relations of one database."""

    tables: dict[str, TableSpec] = field(default_factory=dict)
    relations: list[Relation] = field(default_factory=list)

    def spec(self, name: str) -> TableSpec:
        return self.tables[name]

    def children_of(self, parent: str) -> list[Relation]:
        return [r for r in self.relations if r.parent == parent]

    def parents_of(self, child: str) -> list[Relation]:
        return [r for r in self.relations if r.child == child]

    def relation(self, name: str) -> Relation:
        for r in self.relations:
            if r.name == name:
                return r
        raise KeyError(f"no relation {name!r}")

    @staticmethod
    def from_declarations(
        key_decl: DataFrame, column_decl: DataFrame, relation_decl: DataFrame | None = None
    ) -> "Catalog":
        """Build a catalog from the declaration tables.

        ``column_decl`` may hold exact copies of a row; they count once.
        Tables in ``key_decl`` without columns in ``column_decl`` are skipped.
        """
        keys = {r["table_name"]: tuple(r["key_columns"] or ()) for r in key_decl.collect()}
        cols: dict[str, dict[str, tuple]] = {}
        for r in column_decl.dropDuplicates(["table_name", "column_name"]).collect():
            cols.setdefault(r["table_name"], {})[r["column_name"]] = (
                r["ordinal"], r["type_name"], r["size"], r["default_json"])
        tables = {}
        for t, by_name in cols.items():
            ordered = sorted(by_name.items(), key=lambda kv: kv[1][0])
            columns = tuple(Column(n, v[1], v[2], v[3]) for n, v in ordered)
            tables[t] = TableSpec(t, columns, keys.get(t, ()))
        relations = []
        if relation_decl is not None:
            for r in relation_decl.orderBy("relation_name").collect():
                relations.append(Relation(r["relation_name"], r["parent_table"],
                                          tuple(r["parent_columns"]), r["child_table"],
                                          tuple(r["child_columns"])))
        return Catalog(tables, relations)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Catalog":
        """Read ``key_decl``, ``column_decl`` and ``relation_decl`` from a Parquet folder."""
        from rowferry.sources.tables import read_table

        return Catalog.from_declarations(read_table(spark, folder, "key_decl"),
                                         read_table(spark, folder, "column_decl"),
                                         read_table(spark, folder, "relation_decl"))
