"""Parquet and catalog tables: read by name, scan in table order, write to new locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.model import TableSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read one Parquet table of a folder; with a spec, read it with the declared schema.

    Reading with the declared schema makes the scan fail loudly when the file
    and the declaration disagree, instead of typing values differently.
    """
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(folder, name))


def scan_table(df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Every row and column, columns in table order (the pull without a filter)."""
    if spec is None:
        return df
    return df.select(*[F.col(f"`{n}`") for n in spec.names])


def scan_catalog_table(spark: SparkSession, name: str, spec: TableSpec | None = None) -> DataFrame:
    """A catalog table (``ns.table``) scanned in table order."""
    return scan_table(spark.table(name), spec)


def write_new(df: DataFrame, path: str, source_paths: tuple[str, ...] = ()) -> DataFrame:
    """Write a result as Parquet to a new location and return it read back.

    Writing over a path that the plan reads destroys the data mid-job, so the
    target must not be one of the sources; ``errorifexists`` refuses any
    existing folder.
    """
    norm = path.rstrip("/")
    for src in source_paths:
        if norm == src.rstrip("/"):
            raise ValueError(f"refusing to write over the source {src}")
    df.write.mode("errorifexists").parquet(norm)
    return df.sparkSession.read.parquet(norm)
