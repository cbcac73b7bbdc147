"""Tables stored in parts, of which a change rewrites only those it touches.

Every write goes to a new folder; a log then says which parts it replaces. A reader takes each part from the write that
replaced it last, so until the log has its entry a write changes nothing, and files of untouched parts stay as they are.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowferry.session import sql_conf

LOG = "version long, path string, part string"
PART = "__part"


class PartedTable:
    """A table under a folder, stored by the text in a column ``__part``, which is never null.

    ``schema`` is that of the table without this column. Versions only order the writes: a write that is repeated under
    its version replaces what the first attempt wrote.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def last_version(self) -> int | None:
        """The latest version that is in force, or None before the first write."""
        return self._log().agg(F.max("version")).first()[0]

    def write(self, rows: DataFrame, parts: DataFrame, version: int) -> None:
        """Replace some parts by new rows; ``parts`` lists them in a column ``part``, also those that end up empty."""
        path = f"{self.root}/rows-{uuid.uuid4().hex[:12]}"
        names = [F.col(f"`{f.name}`") for f in self.schema]
        with sql_conf(self.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):  # many small parts need many tasks
            rows.select(*names, F.col(PART).cast("string")).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        entry = parts.select(F.lit(version).cast("long").alias("version"), F.lit(path).alias("path"), F.col("part").cast("string"))
        entry.distinct().coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def read(self, parts: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The table as it stands, or some parts of it; ``before`` leaves out a version and all later ones.

        Only the log's entries for the parts wanted reach the driver, to name their folders.
        """
        log = self._log() if before is None else self._log().where(F.col("version") < before)
        sizes = log.groupBy("path").agg(F.count(F.lit(1)).alias("size"))
        if parts is not None:
            log = log.join(parts.select(F.col("part").cast("string")).distinct(), "part", "left_semi")
        latest = log.groupBy("part").agg(F.max(F.struct("version", "path")).alias("last"))
        latest = latest.groupBy(F.col("last.path").alias("path")).agg(F.collect_list("part").alias("parts")).join(sizes, "path")
        full = T.StructType([*self.schema.fields, T.StructField(PART, T.StringType())])
        frames = []
        for row in latest.collect():
            rows = self.spark.read.schema(full).parquet(row.path)
            frames.append(rows if len(row.parts) == row["size"] else rows.where(F.col(PART).isin(list(row.parts))))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], full)
