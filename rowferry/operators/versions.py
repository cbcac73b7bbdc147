"""Repeated extracts: rows sharing a key, and folding them to the latest version.

An extract taken more than once holds exact copies and later versions of the
same key. These jobs group by the key with partial (map-side) aggregation, so
a key repeated many times costs a partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _col(name: str) -> SparkColumn:
    return F.col("`" + name.replace("`", "``") + "`")


def duplicate_keys(df: DataFrame, key: str, stamp: str) -> DataFrame:
    """Key values held by two or more rows: rows, versions, min and max of ``stamp``.

    ``versions`` counts distinct rows comparing every column with NULLs equal:
    rows are first grouped on all columns (grouping treats NULLs as equal),
    then the distinct rows are grouped on the key.
    """
    distinct_rows = df.groupBy(*[_col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (distinct_rows.groupBy(_col(key))
            .agg(F.sum("__n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min(_col(stamp)).alias(f"min_{stamp}"),
                 F.max(_col(stamp)).alias(f"max_{stamp}"))
            .where(F.col("rows") > 1))


def latest_versions(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the whole row greatest by ``order``, then by every other column.

    The winner is the maximum of a struct led by the ordering columns, so
    columns are never mixed across rows; struct order puts NULL fields lowest.
    Exact copies collapse to one row. The aggregate is partial per task.
    """
    rest = [c for c in df.columns if c not in order and c != key]
    ranked = F.struct(*[_col(c) for c in order + rest])
    winners = df.groupBy(_col(key)).agg(F.max(ranked).alias("__w"))
    return winners.select(*[(_col(key) if c == key else F.col(f"__w.`{c}`")).alias(c) for c in df.columns])
