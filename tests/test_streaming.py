"""Streams stopped and restarted from their checkpoint give the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rowferry.operators import feed as fd
from rowferry.plans import extracts, feed_jobs
from rowferry.streaming import feed_stream
from tests.conftest import rows_of

TABLES = ["key_decl", "column_decl", "relation_decl", "renter", "rental", "push_requests"]


def _split_copy(spark, source: str) -> tuple[str, object]:
    """A copy of the tables whose push lines arrive later in a second file."""
    folder = tempfile.mkdtemp(prefix="rowferry-stream-")
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/stage-{name}")
        _single_file(spark, f"{folder}/stage-{name}", f"{folder}/{name}.parquet")
    lines = spark.read.parquet(f"{source}/push_lines.parquet")
    later = lines.where(F.col("request_id") % 2 == 0)
    lines.where(F.col("request_id") % 2 == 1).coalesce(1).write.parquet(f"{folder}/stage-lines-1")
    _single_file(spark, f"{folder}/stage-lines-1", f"{folder}/push_lines.parquet")

    def arrive():
        later.coalesce(1).write.parquet(f"{folder}/stage-lines-2")
        _single_file(spark, f"{folder}/stage-lines-2", f"{folder}/push_lines.2.parquet")

    return folder, arrive


def _single_file(spark, staged: str, target: str) -> None:
    import glob
    import shutil

    part = [p for p in glob.glob(f"{staged}/part-*.parquet")][0]
    shutil.copyfile(part, target)


def test_update_stream_restarts_to_batch_result(spark, small):
    folder, arrive = _split_copy(spark, small)
    out, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="cp-")
    first = feed_stream.stream_update_only(spark, folder, "renter", out, checkpoint)
    first.count()
    arrive()
    final = feed_stream.stream_update_only(spark, folder, "renter", out, checkpoint)
    assert rows_of(final) == rows_of(feed_jobs.push_update_renter(spark, small))
    again = feed_stream.stream_update_only(spark, folder, "renter", out, checkpoint)
    assert rows_of(again) == rows_of(final)


def test_quarantine_stream_neither_loses_nor_repeats(spark, small):
    folder, arrive = _split_copy(spark, small)
    out, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="cp-")
    feed_stream.stream_quarantine(spark, folder, out, checkpoint).count()
    arrive()
    got = feed_stream.stream_quarantine(spark, folder, out, checkpoint)
    assert rows_of(got) == rows_of(feed_jobs.quarantine_push_lines(spark, small))


def test_export_stream_equals_batch_export(spark, small):
    got = feed_stream.stream_export_rental_ndjson(spark, small)
    assert rows_of(got) == rows_of(extracts.export_rental_ndjson(spark, small))


def test_export_stream_reads_a_folder_of_part_files_and_resumes(spark, small):
    folder = tempfile.mkdtemp(prefix="rowferry-stream-")
    for name in TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    out, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="cp-")
    expected = rows_of(extracts.export_rental_ndjson(spark, small))
    assert rows_of(feed_stream.stream_export(spark, folder, "rental", out, checkpoint)) == expected
    assert rows_of(feed_stream.stream_export(spark, folder, "rental", out, checkpoint)) == expected


def test_last_batch_counts_though_its_table_is_empty(spark):
    root = tempfile.mkdtemp(prefix="batches-") + "/tables"
    assert feed_stream.last_batch(spark, root) is None
    for batch, rows in ((0, 3), (1, 0)):
        spark.range(rows).write.parquet(f"{root}/batch={batch}")
        feed_stream.finish_batch(spark, root, batch)
    assert feed_stream.last_batch(spark, root) == 1


def test_a_batch_takes_all_files_that_have_arrived(spark):
    folder, batches = tempfile.mkdtemp(prefix="rowferry-stream-"), []
    lines = spark.range(0, 70, 1, 70).select("id", F.lit(1).cast("long").alias("line_no"), F.lit("{}").alias("line"))
    lines.withColumnRenamed("id", "request_id").write.parquet(f"{folder}/push_lines.parquet")
    stream = feed_stream.stream_table(spark, folder, "push_lines", fd.LINES_SCHEMA)
    feed_stream.run_until_caught_up(stream.writeStream.foreachBatch(lambda rows, _: batches.append(rows.count())), f"{folder}/checkpoint")
    assert batches == [70]
