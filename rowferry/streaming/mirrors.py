"""Results kept current while a push feed streams in: tables, and what each request did.

State is stored in parts, by key or by table. A batch reads and rewrites only the parts its lines concern, under its own
batch id, so a batch that is delivered again changes nothing.
"""

from __future__ import annotations

import copy
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowferry.model import Catalog, Column, TableSpec
from rowferry.operators import feed as fd
from rowferry.plans.feed_jobs import TARGETS, PushFeed, apply_target_feed, without_copies
from rowferry.plans.feed_outcomes import request_counts, valid_requests
from rowferry.plans.parted_pushes import depends_on_all_rows
from rowferry.session import configure_session, lasting_dir, materialize, side_by_side
from rowferry.sources.parted import PART, PartedTable
from rowferry.streaming.feed_stream import QUARANTINE_SCHEMA, run_until_caught_up, stream_table


def follow(spark: SparkSession, folder: str, apply, root: str) -> None:
    """Give every batch of pushed lines that has arrived since the last call to a function of (lines, batch id)."""
    lines = stream_table(spark, folder, "push_lines", fd.LINES_SCHEMA)
    run_until_caught_up(lines.writeStream.foreachBatch(apply), f"{root}/checkpoint")


class TableMirror:
    """A table kept current while its feed streams in, at a cost that follows each batch.

    The table and the changes received so far are stored in ``buckets`` by key. A batch reads and rewrites only the
    buckets of the keys it names, from the rows before the feed and all their changes in request order, so it doesn't
    matter in which order lines arrive. A batch that is delivered again starts from the versions before it.
    ``changed_by`` tells the last request that added a row or matched it with an update or upsert.
    """

    def __init__(self, spark: SparkSession, folder: str, target: str, root: str, buckets: int = 64):
        configure_session(spark)
        self.spark, self.folder, self.target, self.root, self.buckets = spark, folder, target, root, buckets
        spec = Catalog.load(spark, folder).spec(target)
        self.spec = TableSpec(target, (*spec.columns, Column("changed_by", "bigint")), spec.keys)
        request = "request_id long, line_no long, mode string, keys array<string>, overrides_key boolean, _seq struct<received_at:timestamp_ntz,request_id:long,line_no:long>"
        more = T._parse_datatype_string(f"{request}, _fields array<string>, _error string").fields
        named = {f.name for f in more}
        self.changes = PartedTable(spark, f"{root}/changes", T.StructType([*[f for f in self.spec.schema if f.name not in named], *more]))
        self.before = PartedTable(spark, f"{root}/before", self.spec.schema)
        self.table = PartedTable(spark, f"{root}/table", self.spec.schema)
        self.quarantine = PartedTable(spark, f"{root}/quarantine", T._parse_datatype_string(QUARANTINE_SCHEMA))

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.spec.keys), F.lit(self.buckets)).cast("string")

    def start(self) -> None:
        """Store the table as it is before the feed, unless that is done."""
        every = self.spark.range(self.buckets).select(F.col("id").cast("string").alias("part"))
        for table in (self.before, self.table):
            if table.last_version() is None:
                rows = self.spark.read.schema(self.spec.schema).parquet(f"{self.folder}/{self.target}.parquet")
                table.write(rows.withColumn("changed_by", F.lit(None).cast("long")).withColumn(PART, self.bucket()), every, -1)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Apply a batch of pushed lines."""
        pf = PushFeed(self.spark, self.folder, lines=lines, only=f"target = '{self.target}'")
        own = self.spark.range(1).select(F.lit(str(batch_id)).alias("part"))
        self.quarantine.write(pf.quarantine([self.target]).withColumn(PART, F.lit(str(batch_id))), own, batch_id)
        new = pf.changes(self.target).where(F.col("_error").isNull()).withColumn("changed_by", F.col("request_id"))
        new = new.withColumns({"_fields": F.array_append("_fields", F.lit("changed_by")), PART: self.bucket()})
        new = materialize(new.select(*[f"`{f.name}`" for f in self.changes.schema], PART), "batch-changes")
        touched = new.select(F.col(PART).alias("part")).distinct()
        if depends_on_all_rows(pf, self.target):
            touched = self.spark.range(self.buckets).select(F.col("id").cast("string").alias("part"))
        touched = materialize(touched, "touched-buckets")
        if touched.isEmpty():
            return
        known = self.changes.read(touched, before=batch_id).unionByName(new).dropDuplicates(["request_id", "line_no"])
        known = materialize(known, "known-changes")
        self.changes.write(known, touched, batch_id)
        current = copy.copy(pf)
        current.catalog = Catalog({**pf.catalog.tables, self.target: self.spec}, pf.catalog.relations)
        current._changes = {self.target: known.drop(PART)}
        rows = apply_target_feed(current, self.target, self.before.read(touched).drop(PART))
        self.table.write(rows.withColumn(PART, self.bucket()), touched, batch_id)


def stream_payment_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Payment as the streamed feed leaves it, with the request that changed each row last. Called again, it resumes."""
    root = lasting_dir(spark, "payment-mirror", folder)
    mirror = TableMirror(spark, folder, "payment", root)
    mirror.start()
    follow(spark, folder, mirror.apply, root)
    return mirror.table.read().drop(PART)


def apply_push_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole feed to all tables in one stream; returns each table's rows. Called again, it resumes."""
    root = lasting_dir(spark, "feed-mirror", folder)
    mirrors = {target: TableMirror(spark, folder, target, f"{root}/{target}") for target in TARGETS}
    side_by_side(lambda target: mirrors[target].start(), TARGETS)

    def apply(lines: DataFrame, batch_id: int) -> None:
        lines = materialize(lines, "received-lines")
        side_by_side(lambda target: mirrors[target].apply(lines, batch_id), TARGETS)

    follow(spark, folder, apply, root)
    return reduce(DataFrame.unionByName, [m.table.read().agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(m.target).alias("table_name"), "rows_after")
                                          for m in mirrors.values()])


class CountsMirror:
    """What each push request did, kept current while the lines arrive.

    A late line can change what became of later requests to its table, but not to others. So lines and counts are stored
    by table, and a batch counts anew only for the tables that it has lines for.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str):
        configure_session(spark)
        self.spark, self.folder = spark, folder
        self.lines = PartedTable(spark, f"{root}/lines", T._parse_datatype_string(fd.LINES_SCHEMA))
        counts = "request_id long, target string, mode string, received long, bad long, violations long, unmatched long, affected long"
        self.counts = PartedTable(spark, f"{root}/counts", T._parse_datatype_string(counts))

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Count anew for the tables that some new lines are pushed to. The first batch counts for all tables."""
        requests = valid_requests(PushFeed(self.spark, self.folder)).select("request_id", F.col("target").alias(PART))
        new = materialize(lines.select("request_id", "line_no", "line").join(requests, "request_id"), "received-lines")
        first = self.counts.read(before=batch_id).isEmpty()
        targets = TARGETS if first else [r[PART] for r in new.select(PART).distinct().collect()]  # seven at most
        if not targets:
            return
        parts = self.spark.createDataFrame([(t,) for t in targets], "part string")
        known = without_copies(self.lines.read(parts, before=batch_id).unionByName(new.select("request_id", "line_no", "line", PART)))
        self.lines.write(known, parts, batch_id)
        names = ", ".join(f"'{t}'" for t in targets)
        pf = PushFeed(self.spark, self.folder, lines=known, only=f"target in ({names})")
        self.counts.write(request_counts(pf, targets).withColumn(PART, F.col("target")), parts, batch_id)


def stream_push_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What each push request did, counted while the feed streams in. Called again, it resumes."""
    root = lasting_dir(spark, "push-counts", folder)
    mirror = CountsMirror(spark, folder, root)
    follow(spark, folder, mirror.apply, root)
    if mirror.counts.last_version() is None:  # no line has arrived, but requests without lines may truncate
        mirror.apply(spark.createDataFrame([], fd.LINES_SCHEMA), -1)
    return mirror.counts.read().drop(PART)
