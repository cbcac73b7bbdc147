"""Pushes into a large table stored by day that rewrite only the days they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators import feed as fd
from rowferry.plans.feed_jobs import PushFeed, apply_target_feed
from rowferry.session import materialize, new_work_dir
from rowferry.sources.parted import PART, PartedTable

NO_DAY = "none"  # the part of rows without a date


def depends_on_all_rows(pf: PushFeed, target: str) -> bool:
    """Whether a valid request to a table can reach rows whose key it doesn't name."""
    requests = fd.request_frame(pf.requests, pf.catalog).where(F.col("valid") & (F.col("target") == target))
    return not requests.where("mode = 'truncate' or (overrides_key and mode <> 'insert')").isEmpty()


def day_of(column: str) -> F.Column:
    return F.coalesce(F.to_date(column).cast("string"), F.lit(NO_DAY))


def push_by_day(pf: PushFeed, target: str, column: str, table: PartedTable) -> DataFrame:
    """Apply a target's feed to its table stored by day, rewriting only days whose rows change.

    Returns for each day its rows before and after, rows removed and added, and whether it was rewritten. Only rows
    whose keys the feed names are compared. New days are written first and count only once all of them are there.
    """
    spec, stored = pf.spec(target), table.read()
    names = [f"`{n}`" for n in spec.names]
    before = stored
    if not depends_on_all_rows(pf, target):
        keys = pf.changes(target).where(F.col("_error").isNull()).select(*spec.keys).distinct()
        before = stored.join(keys, list(spec.keys), "left_semi")
    before = materialize(before.select(*names), f"{target}-touched")
    after = materialize(apply_target_feed(pf, target, before), f"{target}-changed")
    moved = (before.select(*names, F.lit(-1).alias("__n")).unionByName(after.select(*names, F.lit(1).alias("__n")))
             .groupBy(*names).agg(F.sum("__n").alias("__n")).where("__n <> 0").withColumn(PART, day_of(column)))
    changed = materialize(moved.groupBy(PART).agg(F.coalesce(F.sum(F.when(F.col("__n") < 0, -F.col("__n"))), F.lit(0)).alias("removed"),
                                                  F.coalesce(F.sum(F.when(F.col("__n") > 0, F.col("__n"))), F.lit(0)).alias("added")), "changed-days")
    counts = materialize(stored.groupBy(PART).agg(F.count(F.lit(1)).alias("rows_before")), "rows-by-day")
    days = changed.select(F.col(PART).alias("part"))
    untouched = table.read(days).select(*names, PART)
    if not depends_on_all_rows(pf, target):
        untouched = untouched.join(before.select(*spec.keys).distinct(), list(spec.keys), "left_anti")
    else:
        untouched = untouched.limit(0)
    new = untouched.select(*names, PART).unionByName(after.withColumn(PART, day_of(column)).join(changed.select(PART), PART, "left_semi").select(*names, PART))
    table.write(new, days, (table.last_version() or 0) + 1)
    out = counts.join(changed, PART, "full")
    number = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("rows_before", "removed", "added")}
    return out.select(F.when(F.col(PART) != NO_DAY, F.col(PART)).cast("date").alias(f"{target}_day"), number["rows_before"].alias("rows_before"),
                      (number["rows_before"] - number["removed"] + number["added"]).alias("rows_after"), number["removed"].alias("removed"),
                      number["added"].alias("added"), F.col("added").isNotNull().alias("rewritten"))


def push_rental_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rental stored by day, after the feed's changes to it: which days were rewritten, and what changed in them."""
    pf = PushFeed(spark, folder, only="target = 'rental'")
    materialize(pf.quarantine(["rental"]), "quarantine")
    rental = pf.table("rental").withColumn(PART, day_of("rental_date"))
    table = PartedTable(spark, new_work_dir(spark, "rental-by-day"), pf.spec("rental").schema)
    table.write(rental, rental.select(F.col(PART).alias("part")).distinct(), 0)
    return materialize(push_by_day(pf, "rental", "rental_date", table), "rental-days")
