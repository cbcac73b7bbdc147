"""Structured Streaming forms of the export and push jobs.

Each job reads its source as a stream of arriving files, keeps a checkpoint,
and processes micro-batches with ``foreachBatch``. ``foreachBatch`` delivers a
batch at least once, so every batch writes under its own batch id, replacing
what a replay of the same batch wrote before: a restart from the checkpoint
neither loses nor repeats work. Results that depend on the whole feed so far
(a pushed table) are recomputed from everything received, so they do not
depend on how lines were split into batches or in which order they arrived.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.model import Catalog
from rowferry.operators import feed as fd
from rowferry.operators import push as ops
from rowferry.session import configure_session, lasting_dir, materialize
from rowferry.sources import ndjson


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A table of a folder read as a stream of arriving files.

    The table is ``<name>.parquet``, a file or a folder of part files, and any later
    ``<name>.<part>.parquet``. A batch takes all files that have arrived, since some jobs work through what they have
    received so far once for each batch.
    """
    return spark.readStream.schema(schema).parquet(f"{folder}/{name}{{,.*}}.parquet")


def run_until_caught_up(writer, checkpoint: str):
    """Process everything available now, then stop; returns the finished query."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_export(spark: SparkSession, folder: str, table: str, out: str, checkpoint: str) -> DataFrame:
    """Export a table to NDJSON text files as its files arrive; returns the lines written.

    The file sink commits each batch in its metadata log, so a restart from
    the checkpoint neither loses nor repeats a line.
    """
    cat = Catalog.load(spark, folder)
    spec = cat.spec(table)
    rows = stream_table(spark, folder, table, spec.schema)
    lines = rows.select(ndjson.json_line(rows, spec.names).alias("value"))
    run_until_caught_up(lines.writeStream.format("text").option("path", out), checkpoint)
    return ndjson.read_lines(spark, out)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def stream_quarantine(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Set aside bad push lines as they arrive, appending to a quarantine table.

    Returns the quarantine table; a line repeated across batches (an exact
    copy) is listed once.
    """
    from rowferry.plans.feed_jobs import PushFeed

    configure_session(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pf = PushFeed(spark, folder, lines=materialize(batch, "received-lines"))
        pf.quarantine().write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    lines = stream_table(spark, folder, "push_lines", fd.LINES_SCHEMA)
    run_until_caught_up(lines.writeStream.foreachBatch(handle), checkpoint)
    return read_batches(spark, out, QUARANTINE_SCHEMA).dropDuplicates(["request_id", "line_no"])


QUARANTINE_SCHEMA = "request_id bigint, line_no bigint, line string, reason string, column_name string"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every batch written under a folder, as one table (empty when none was written yet)."""
    try:
        return spark.read.schema(schema).parquet(root).select(*[c.split()[0] for c in schema.split(", ")])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finish_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Note that a batch's table is written, which may have no rows to tell so."""
    spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(_batch_dir(f"{root}-finished", batch_id))


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The greatest batch id whose table is written under a folder, or None."""
    return read_batches(spark, f"{root}-finished", "id bigint").agg(F.max("id")).first()[0]


def _latest_table(spark: SparkSession, folder: str, target: str, tables_root: str) -> DataFrame:
    """The table written by the last batch, or the source table when no batch has run."""
    spec = Catalog.load(spark, folder).spec(target)
    last = last_batch(spark, tables_root)
    if last is None:
        return spark.read.schema(spec.schema).parquet(f"{folder}/{target}.parquet")
    return spark.read.schema(spec.schema).parquet(_batch_dir(tables_root, last))


def stream_update_only(spark: SparkSession, folder: str, target: str, out: str, checkpoint: str) -> DataFrame:
    """Apply only a target's key-matched update requests as their lines arrive."""
    from rowferry.plans.feed_jobs import PushFeed

    configure_session(spark)
    changes_root, tables_root, quarantine_root = f"{out}/changes", f"{out}/tables", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        pf = PushFeed(spark, folder, lines=materialize(batch, "received-lines"))
        pf.quarantine().write.mode("overwrite").parquet(_batch_dir(quarantine_root, batch_id))
        fd.good_changes(pf.changes(target), "update").write.mode("overwrite").parquet(
            _batch_dir(changes_root, batch_id))
        received = spark.read.parquet(changes_root).drop("batch")
        ops.push_update(pf.table(target), received, pf.spec(target)).write.mode("overwrite").parquet(
            _batch_dir(tables_root, batch_id))
        finish_batch(spark, tables_root, batch_id)

    lines = stream_table(spark, folder, "push_lines", fd.LINES_SCHEMA)
    run_until_caught_up(lines.writeStream.foreachBatch(handle), checkpoint)
    return _latest_table(spark, folder, target, tables_root)


# ----------------------------------------------------------- ready jobs

def stream_export_rental_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Rental exported to NDJSON as a stream. Called again, it exports what has arrived since."""
    return stream_export(spark, folder, "rental", lasting_dir(spark, "rental-ndjson-stream", folder),
                         lasting_dir(spark, "rental-ndjson-stream-checkpoint", folder))


def stream_quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bad push lines set aside as they stream in. Called again, it resumes."""
    return stream_quarantine(spark, folder, lasting_dir(spark, "quarantine-stream", folder),
                             lasting_dir(spark, "quarantine-stream-checkpoint", folder))


def push_stream_renter_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Renter after its update requests, applied as the lines stream in. Called again, it resumes."""
    return stream_update_only(spark, folder, "renter", lasting_dir(spark, "renter-update-stream", folder),
                              lasting_dir(spark, "renter-update-stream-checkpoint", folder))
