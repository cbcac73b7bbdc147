"""Ready-made jobs over a rental-store database held as one Parquet file per table.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame; jobs that produce files write them to a fresh folder under the
session's checkpoint folder and return what they wrote, read back. The
declarations (keys, columns, relations) come from the ``key_decl``,
``column_decl`` and ``relation_decl`` tables of the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.model import Catalog
from rowferry.operators import checks, pull as P, subset, versions
from rowferry.functions.coerce import coerce_vendor_types
from rowferry.session import configure_session, materialize, new_work_dir
from rowferry.sources import ndjson
from rowferry.sources.tables import read_table, scan_table, write_new

STORE_TABLES = ["lang", "store", "film", "renter", "inventory", "rental", "payment"]
FEED_TABLES = ["push_requests", "push_lines"]


def _catalog(spark: SparkSession, folder: str) -> Catalog:
    configure_session(spark)
    return Catalog.load(spark, folder)


def _table(spark: SparkSession, folder: str, name: str, catalog: Catalog | None = None) -> DataFrame:
    spec = catalog.tables.get(name) if catalog is not None else None
    return read_table(spark, folder, name, spec)


def _tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def _declared_keys(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]]:
    return {r["table_name"]: tuple(r["key_columns"] or ())
            for r in read_table(spark, folder, "key_decl").collect()}


# ------------------------------------------------------------------ pulls

def scan_table_film(spark: SparkSession, folder: str) -> DataFrame:
    """Every film row and column, in table order."""
    cat = _catalog(spark, folder)
    return scan_table(_table(spark, folder, "film", cat), cat.spec("film"))


def select_columns_film(spark: SparkSession, folder: str) -> DataFrame:
    """Film projected on a column list with a repeat, returned once each in table order."""
    cat = _catalog(spark, folder)
    return P.select_columns(_table(spark, folder, "film", cat), ["title", "film_id", "title", "rating"],
                            cat.spec("film"))


def filter_values_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of store ``"0x1"`` (hex text, typed to 1) and film 11."""
    cat = _catalog(spark, folder)
    spec = cat.spec("inventory")
    return P.pull(_table(spark, folder, "inventory", cat), spec, values={"store_id": "0x1", "film_id": 11})


def filter_where_rental(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals still out that started before June 2026, by a free predicate."""
    cat = _catalog(spark, folder)
    return P.pull(_table(spark, folder, "rental", cat), cat.spec("rental"),
                  where="return_date IS NULL AND rental_date < TIMESTAMP_NTZ '2026-06-01 00:00:00'")


def limit_rows_payment(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 payments with the smallest key."""
    cat = _catalog(spark, folder)
    return P.pull(_table(spark, folder, "payment", cat), cat.spec("payment"), limit=1000,
                  order_by=["payment_id"])


def pull_film_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The full pull: values, a predicate parenthesised as a whole, a projection, no limit."""
    cat = _catalog(spark, folder)
    return P.pull(_table(spark, folder, "film", cat), cat.spec("film"),
                  columns=["rental_rate", "film_id", "title", "length"],
                  values={"rating": "PG-13"}, where="length > 120 OR rental_rate < 1", limit=0)


def pull_rentals_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals of every renter of store 1, as one semi join instead of a pull per key."""
    cat = _catalog(spark, folder)
    renters = P.filter_values(_table(spark, folder, "renter", cat), {"store_id": 1}, cat.spec("renter"))
    return P.pull_by_keys(_table(spark, folder, "rental", cat), renters, ["renter_id"])


def pull_related_children(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of the rentals still out, through the payment-to-rental relation."""
    cat = _catalog(spark, folder)
    out = P.filter_where(_table(spark, folder, "rental", cat), "return_date IS NULL")
    return P.pull_related(out, _table(spark, folder, "payment", cat), cat.relation("payment_rental_fk"),
                          "children")


def pull_related_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Renters holding a rental still out, through the rental-to-renter relation."""
    cat = _catalog(spark, folder)
    out = P.filter_where(_table(spark, folder, "rental", cat), "return_date IS NULL")
    return P.pull_related(out, _table(spark, folder, "renter", cat), cat.relation("rental_renter_fk"),
                          "parents")


def coerce_vendor_types_film(spark: SparkSession, folder: str) -> DataFrame:
    """Film with its text array as array<string> and its search vector as plain text."""
    cat = _catalog(spark, folder)
    return coerce_vendor_types(scan_table(_table(spark, folder, "film", cat), cat.spec("film")))


# ---------------------------------------------------------------- exports

def _export_to_new_folder(spark: SparkSession, df: DataFrame, spec, name: str) -> DataFrame:
    path = new_work_dir(spark, name)
    ndjson.write_lines(ndjson.export_lines(df, spec), path)
    return ndjson.read_lines(spark, path)


def export_film_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Film as NDJSON text files in a new folder; returns the lines written."""
    cat = _catalog(spark, folder)
    return _export_to_new_folder(spark, _table(spark, folder, "film", cat), cat.spec("film"), "film-ndjson")


def export_rental_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Rental as NDJSON text files in a new folder; returns the lines written."""
    cat = _catalog(spark, folder)
    return _export_to_new_folder(spark, _table(spark, folder, "rental", cat), cat.spec("rental"),
                                 "rental-ndjson")


def pull_to_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """A pulled, projected slice of renter written as NDJSON; returns the lines written."""
    cat = _catalog(spark, folder)
    spec = cat.spec("renter")
    rows = P.pull(_table(spark, folder, "renter", cat), spec,
                  columns=["email", "renter_id", "last_name", "email"],
                  values={"store_id": "1", "active": True}, where="create_date >= DATE '2025-01-01'")
    path = new_work_dir(spark, "renter-pull")
    ndjson.write_lines(rows.select(ndjson.json_line(rows).alias("line")), path)
    return ndjson.read_lines(spark, path)


def incremental_pull_rental(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals changed after 2026-01-01, written as NDJSON; returns the rows with their line.

    The rows are parsed back from the written files, so the source is scanned
    once and the result is what the extract holds.
    """
    cat = _catalog(spark, folder)
    spec = cat.spec("rental")
    rows = P.pull(_table(spark, folder, "rental", cat), spec,
                  where="last_update > TIMESTAMP_NTZ '2026-01-01 00:00:00'")
    path = new_work_dir(spark, "rental-incremental")
    ndjson.write_lines(ndjson.export_lines(rows, spec), path)
    return ndjson.parse_lines(ndjson.read_lines(spark, path), spec, keep=["line"])


# ----------------------------------------------------------------- checks

def list_table_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared table with its key in key order and its columns in table order."""
    return checks.table_descriptors(read_table(spark, folder, "key_decl"),
                                    read_table(spark, folder, "column_decl"))


def describe_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A row per column of every data table: type, key position and data figures."""
    configure_session(spark)
    return checks.describe_tables(_tables(spark, folder, STORE_TABLES + FEED_TABLES),
                                  _declared_keys(spark, folder))


def check_store_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null and duplicated primary keys of every declared table."""
    configure_session(spark)
    keys = _declared_keys(spark, folder)
    return checks.check_all_keys(_tables(spark, folder, list(keys)), keys)


def check_store_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows and orphans of every declared foreign key."""
    cat = _catalog(spark, folder)
    return checks.check_relations(_tables(spark, folder, STORE_TABLES), cat.relations)


# --------------------------------------------------------------- versions

def rental_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rental ids held by several rows, with their distinct versions."""
    cat = _catalog(spark, folder)
    return versions.duplicate_keys(_table(spark, folder, "rental", cat), "rental_id", "last_update")


def rental_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per rental, the latest version winning; written to a new location."""
    cat = _catalog(spark, folder)
    folded = versions.latest_versions(
        _table(spark, folder, "rental", cat), "rental_id",
        ["last_update", "return_date", "rental_date", "inventory_id", "renter_id", "staff_id"])
    return write_new(folded, new_work_dir(spark, "rental-latest"), (f"{folder}/rental.parquet",))


def truncate_cascade_store(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate store with cascade: every table reached through child relations, emptied.

    The reach is walked over the declared relations (metadata); each emptied
    table is written empty, with its schema, to a new location, and the rows it
    held are counted.
    """
    cat = _catalog(spark, folder)
    depth = {"store": 0}
    frontier = ["store"]
    while frontier:
        nxt = []
        for parent in frontier:
            for rel in cat.children_of(parent):
                if rel.child not in depth:
                    depth[rel.child] = depth[parent] + 1
                    nxt.append(rel.child)
        frontier = nxt
    parts = []
    for name, d in depth.items():
        df = _table(spark, folder, name, cat)
        write_new(df.limit(0), new_work_dir(spark, f"{name}-truncated"), (f"{folder}/{name}.parquet",))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_removed"))
                     .select(F.lit(name).alias("table_name"), F.lit(d).alias("depth"), "rows_removed"))
    return checks._union(parts)


def migrate_film_via_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Copy film through its NDJSON export and a truncate-and-load import; report differences.

    The export goes to a new folder, the import types the lines with the push
    rules and loads them into an empty film, the loaded table is written to a
    new location, and any row that differs from the source (either way) is
    written to a report folder. Returns the loaded table.
    """
    from rowferry.operators import feed as fd
    from rowferry.operators import push as ops

    cat = _catalog(spark, folder)
    spec = cat.spec("film")
    film = _table(spark, folder, "film", cat)
    lines = _export_to_new_folder(spark, film, spec, "film-migration-ndjson")
    changes = materialize(fd.import_lines(lines, spec, mode="truncate"), "film-import")
    changes = changes.where(F.col("_error").isNull())
    loaded = write_new(ops.push_truncate(film, changes, spec), new_work_dir(spark, "film-migrated"),
                       (f"{folder}/film.parquet",))
    source = scan_table(film, spec)
    differs = (loaded.exceptAll(source).withColumn("side", F.lit("loaded"))
               .unionByName(source.exceptAll(loaded).withColumn("side", F.lit("source"))))
    differs.write.mode("errorifexists").parquet(new_work_dir(spark, "film-migration-differences"))
    return loaded


def relation_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that could refer to a table's key, for stores that declare no foreign keys; declared ones are marked."""
    cat = _catalog(spark, folder)
    columns = {t: [c.name for c in cat.spec(t).columns if c.type_name in ("bigint", "int", "smallint")] for t in STORE_TABLES}
    tables = {t: _table(spark, folder, t, cat).select(*[F.col(c).cast("bigint") for c in names]) for t, names in columns.items() if names}
    parents = [(t, cat.spec(t).keys[0]) for t in tables if len(cat.spec(t).keys) == 1 and cat.spec(t).keys[0] in columns[t]]
    declared = [(r.child, *r.child_columns, r.parent, *r.parent_columns) for r in cat.relations if len(r.child_columns) == 1]
    place = F.array("child_table", "child_column", "parent_table", "parent_column")
    known = F.array(*[F.array(*map(F.lit, names)) for names in declared]) if declared else F.lit(None).cast("array<array<string>>")
    return checks.relation_candidates(tables, parents).withColumn("declared", F.coalesce(F.array_contains(known, place), F.lit(False)))


def extract_subset(spark: SparkSession, folder: str, table: str, keys: DataFrame) -> tuple[DataFrame, str]:
    """Extract some rows of a table with all that belongs to them and every parent they need.

    Writes each table's rows as NDJSON to ``<table>`` in a new folder, and the order in which to push the tables to
    ``order`` there. Returns the keys taken (table_name, key_value, role, row_count) and the folder.
    """
    cat = _catalog(spark, folder)
    tables = {t: _table(spark, folder, t, cat) for t in STORE_TABLES}
    relations = [r for r in cat.relations if r.child in tables and r.parent in tables]
    taken = subset.subset_keys(tables, cat.tables, relations, {table: keys})
    out, parts = new_work_dir(spark, f"{table}-subset"), []
    order = subset.loading_order(STORE_TABLES, relations)
    for name in order:
        spec = cat.spec(name)
        rows = tables[name].join(taken[name], list(spec.keys)) if name in taken else tables[name].limit(0).withColumn("role", F.lit(""))
        ndjson.write_lines(ndjson.export_lines(rows, spec), f"{out}/{name}")
        parts.append(rows.groupBy(F.lit(name).alias("table_name"), F.col(spec.keys[0]).cast("bigint").alias("key_value"), "role")
                     .agg(F.count(F.lit(1)).alias("row_count")))
    spark.createDataFrame([(f"{i + 1} {name}",) for i, name in enumerate(order)], "value string").coalesce(1).write.text(f"{out}/order")
    return materialize(checks._union(parts), "subset-keys"), out


def extract_store_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Store 1 with all rows that belong to it and every parent row they need, ready to push into an empty database."""
    stores = read_table(spark, folder, "store").where(F.col("store_id") == 1).select("store_id")
    return extract_subset(spark, folder, "store", stores)[0]
