"""Bounded samples of labelled rows, for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 1 << 30


def bounded_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """At most ``size`` rows of each label, with distinct keys (texts or ids), chosen evenly by the key's hash.

    Rows with a null label or key are left out. One count for each label passes through the driver,
    so labels must be few, as classes are. The choice does not depend on how the rows are partitioned.
    """
    keyed = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull()).withColumn("_order", F.xxhash64(key))
    counts = keyed.groupBy(label).agg(F.approx_count_distinct("_order").alias("n")).collect()
    if not counts:
        return keyed.drop("_order")
    reach: Column | None = None
    for value, n in counts:  # 3 times the rows wanted, so that the hash's unevenness leaves enough
        limit = F.lit(min(STEPS, STEPS * (3 * size + 50) // max(1, n)))
        reach = F.when(F.col(label) == value, limit) if reach is None else reach.when(F.col(label) == value, limit)
    near = keyed.where(F.pmod("_order", F.lit(STEPS)) < reach).dropDuplicates([label, "_order"])
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.pmod("_order", F.lit(STEPS)), "_order"))
    return near.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_rank", "_order")
