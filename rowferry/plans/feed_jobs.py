"""Jobs over the push feed: judge, type, profile and apply pushed NDJSON lines.

A :class:`PushFeed` reads the two feed tables with their declared layout and
joins each body line to its request. Each target's lines are parsed and typed
in one pass and written to the checkpoint folder once, so every job below reads
small, typed, already-judged tables; later filters on computed columns (such as
the reason a line is bad) read the written table instead of re-expanding the
parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.coerce import default_literal
from rowferry.functions.jsonline import trim_line
from rowferry.model import Catalog, TableSpec
from rowferry.operators import checks
from rowferry.operators import feed as fd
from rowferry.operators import push as ops
from rowferry.operators.pull import rows_exist
from rowferry.session import configure_session, materialize, new_work_dir, side_by_side
from rowferry.sources.tables import read_table, write_new

TARGETS = ["lang", "store", "film", "renter", "inventory", "rental", "payment"]
INTEGER_TYPES = ("bigint", "int", "smallint")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def without_copies(lines: DataFrame) -> DataFrame:
    """Pushed lines, each once: rows with the same request and line number are copies.

    Lines are long to sort, so copies are only dropped if a look at these two numbers finds any.
    """
    place = ["request_id", "line_no"]
    if lines.groupBy(*place).count().where("count > 1").isEmpty():
        return lines
    return materialize(lines.dropDuplicates(place), "received-lines")


class PushFeed:
    """The push feed of one database folder, each target's lines parsed and typed once.

    ``only`` is a condition on requests: lines of others are neither read into the feed nor parsed.
    """

    def __init__(self, spark: SparkSession, folder: str, lines: DataFrame | None = None, only: str | None = None):
        configure_session(spark)
        self.spark = spark
        self.folder = folder
        self.catalog = Catalog.load(spark, folder)
        self.requests = spark.read.schema(fd.REQUESTS_SCHEMA).parquet(f"{folder}/push_requests.parquet")
        if only is not None:
            self.requests = self.requests.where(only)
        self.lines = (spark.read.schema(fd.LINES_SCHEMA).parquet(f"{folder}/push_lines.parquet")
                      if lines is None else lines.select("request_id", "line_no", "line"))
        self._received: DataFrame | None = None
        self._feed: DataFrame | None = None
        self._changes: dict[str, DataFrame] = {}

    @property
    def received(self) -> DataFrame:
        """Every line of a known request with its request, not parsed. Repeated lines are copies and count once."""
        if self._received is None:
            self._received = fd.received_lines(without_copies(self.lines), self.requests, self.catalog)
        return self._received

    @property
    def feed(self) -> DataFrame:
        """The received lines with their parsed fields, written once for jobs that look at all fields as they are."""
        if self._feed is None:
            self._feed = materialize(fd.parsed_lines(self.received), "push-feed")
        return self._feed

    def spec(self, name: str) -> TableSpec:
        return self.catalog.spec(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.spec(name))

    def changes(self, target: str) -> DataFrame:
        """The typed change set of one target, bad lines kept with ``_error``; its lines are parsed and typed in one pass."""
        if target not in self._changes:
            typed = fd.typed_changes(fd.parsed_lines(self.received), self.spec(target))
            self._changes[target] = materialize(typed, f"changes-{target}")
        return self._changes[target]

    def type_all(self, targets: list[str] = TARGETS) -> None:
        """Type the lines to some tables side by side."""
        _ = self.received  # looked at for copies once, before the tables share it
        side_by_side(self.changes, targets)

    def defaults(self, target: str) -> dict:
        return {c.name: default_literal(c, self.spark) for c in self.spec(target).columns
                if c.default_json is not None}

    def judged(self, targets: list[str] = TARGETS) -> DataFrame:
        """Every non-blank line of a valid request to some tables, with its reason (NULL if good)."""
        self.type_all(targets)
        return _union([self.changes(t).select("request_id", "line_no", "line", "target", "mode",
                                              F.col("_error").alias("reason"),
                                              F.col("_error_column").alias("column_name"))
                       for t in targets])

    def quarantine(self, targets: list[str] = TARGETS) -> DataFrame:
        """Every bad line of a valid request with its original text, reason and offending column."""
        return self.judged(targets).where(F.col("reason").isNotNull()).select(
            "request_id", "line_no", "line", "reason", "column_name")

    def parsed_fields(self) -> DataFrame:
        """One row per field name of each parsed line of a valid request: its target,
        request, line, mode, name as written and whether its (last) value is JSON null."""
        rows = self.feed.where(F.col("valid") & ~F.col("blank") & F.col("obj").isNotNull())
        entries = rows.select("request_id", "line_no", "target", "mode",
                              F.explode(F.map_entries("obj")).alias("e"))
        return entries.select("request_id", "line_no", "target", "mode",
                              F.col("e.key").alias("field_name"),
                              (F.schema_of_variant(F.col("e.value")) == "VOID").alias("is_null"))

    def known_field(self, field: str = "field_name") -> F.Column:
        """Whether the target has a declared column of exactly that name."""
        expr = None
        for name, spec in self.catalog.tables.items():
            test = F.col(field).isin(*spec.names)
            expr = F.when(F.col("target") == name, test) if expr is None else expr.when(F.col("target") == name, test)
        return F.coalesce(expr, F.lit(False))


def _write(spark: SparkSession, df: DataFrame, name: str, folder: str, source: str) -> DataFrame:
    return write_new(df, new_work_dir(spark, name), (f"{folder}/{source}.parquet",))


# --------------------------------------------------------------- judging

def quarantine_push_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad line of a valid request with its reason and column, written to a quarantine table."""
    pf = PushFeed(spark, folder)
    return materialize(pf.quarantine(), "quarantine")


def validate_push_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: valid target and mode, line, blank and bad counts, and a status."""
    pf = PushFeed(spark, folder)
    req = fd.request_frame(pf.requests, pf.catalog)
    body = (pf.lines.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(trim_line(F.col("line")) == "", 1)).alias("blank")))
    bad = pf.quarantine().groupBy("request_id").agg(F.count(F.lit(1)).alias("bad"))
    out = req.join(body, "request_id", "left").join(bad, "request_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    blank = F.coalesce(F.col("blank"), F.lit(0)).cast("bigint")
    bad_n = F.when(F.col("valid"), F.coalesce(F.col("bad"), F.lit(0))).otherwise(0).cast("bigint")
    status = F.when(~F.col("valid"), "rejected").when(bad_n > 0, "dirty").otherwise("clean")
    return out.select("request_id", "target", "mode", lines.alias("lines"), blank.alias("blank"),
                      bad_n.alias("bad"), status.alias("status"))


def _change_columns(pf: PushFeed, target: str) -> DataFrame:
    spec = pf.spec(target)
    return pf.changes(target).select("request_id", "line_no", "mode", *spec.names, "_fields", "_error")


def import_renter_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The typed renter change set: absent and null told apart, input order kept."""
    return _change_columns(PushFeed(spark, folder, only="target = 'renter'"), "renter")


def coerce_rows_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines pushed to payment typed to payment's columns, bad lines marked."""
    return _change_columns(PushFeed(spark, folder, only="target = 'payment'"), "payment")


def coerce_rows_film_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines pushed to film typed to film's columns, bad lines marked."""
    return _change_columns(PushFeed(spark, folder, only="target = 'film'"), "film")


def _field_values(spark: SparkSession, folder: str, type_names) -> DataFrame:
    pf = PushFeed(spark, folder)
    out = fd.field_values(pf.feed, pf.catalog, type_names)
    return out.select("request_id", "line_no", "column_name", "value", "valid")


def coerce_integer_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every pushed integer field decoded (decimal, hex or octal text) and range-checked."""
    return _field_values(spark, folder, INTEGER_TYPES)


def coerce_timestamp_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every pushed timestamp field typed as a local date-time, offsets dropped."""
    return _field_values(spark, folder, ("timestamp_ntz",))


def coerce_date_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every pushed date field typed, date-times cut to their date."""
    return _field_values(spark, folder, ("date",))


# ------------------------------------------------------------- profiling

def unknown_change_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pushed field names of non-delete lines that match no column of their target."""
    pf = PushFeed(spark, folder)
    fields = pf.parsed_fields().where((F.col("mode") != "delete") & ~pf.known_field())
    return (fields.groupBy("target", "field_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("request_id").alias("requests"),
                 F.min("request_id").alias("first_request_id")))


def describe_change_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and pushed field name: lines, nulls, requests and whether the column exists."""
    pf = PushFeed(spark, folder)
    fields = pf.parsed_fields().withColumn("known", pf.known_field())
    return (fields.groupBy("target", "field_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("is_null"), 1)).alias("nulls"),
                 F.count_distinct("request_id").alias("requests"), F.first("known").alias("known")))


def _single_key(pf: PushFeed, target: str) -> str:
    keys = pf.spec(target).keys
    if len(keys) != 1:
        raise ValueError(f"{target} has no single-column key")
    return keys[0]


def repeated_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys changed by several lines of one update or upsert request."""
    pf = PushFeed(spark, folder)
    parts = []
    for t in TARGETS:
        key = _single_key(pf, t)
        good = fd.good_changes(pf.changes(t)).where(F.col("mode").isin("update", "upsert") & F.col(key).isNotNull())
        parts.append(good.groupBy("request_id", F.col(key).cast("bigint").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"),
                          F.max("line_no").alias("last_line"))
                     .where(F.col("lines") > 1)
                     .select("request_id", F.lit(t).alias("target"), "key_value", "lines", "first_line",
                             "last_line"))
    return _union(parts)


def rows_exist_renter_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each good renter change keyed on renter_id, and whether that renter exists."""
    pf = PushFeed(spark, folder, only="target = 'renter'")
    probe = fd.good_changes(pf.changes("renter")).select("request_id", "line_no", "mode", "renter_id")
    return rows_exist(probe, pf.table("renter"), ["renter_id"], "exists").select(
        "request_id", "line_no", "mode", "renter_id", "exists")


def insert_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert lines whose key the target already holds, or an earlier insert line supplied.

    The earliest line per key is found with a partial aggregate and joined
    back, so a hot key never lands as one sorted group in one task.
    """
    pf = PushFeed(spark, folder)
    parts = []
    for t in TARGETS:
        key = _single_key(pf, t)
        good = fd.good_changes(pf.changes(t), "insert").where(F.col(key).isNotNull()).select(
            "request_id", "line_no", F.col(key).cast("bigint").alias("key_value"), "_seq")
        first = good.groupBy("key_value").agg(F.min("_seq").alias("__first"))
        have = pf.table(t).select(F.col(key).cast("bigint").alias("key_value")).distinct().withColumn(
            "__have", F.lit(True))
        judged = good.join(first, "key_value").join(have, "key_value", "left")
        conflict = (F.when(F.col("__have").isNotNull(), "existing")
                    .when(F.col("_seq") != F.col("__first"), "repeated"))
        parts.append(judged.select("request_id", "line_no", F.lit(t).alias("target"), "key_value",
                                   conflict.alias("conflict")).where(F.col("conflict").isNotNull()))
    return _union(parts)


def unmatched_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Update and delete lines whose key is NULL or matches no row: the silent no-ops."""
    pf = PushFeed(spark, folder)
    parts = []
    for t in TARGETS:
        key = _single_key(pf, t)
        good = fd.good_changes(pf.changes(t)).where(F.col("mode").isin("update", "delete")).select(
            "request_id", "line_no", "mode", F.col(key).cast("bigint").alias("key_value"))
        have = pf.table(t).select(F.col(key).cast("bigint").alias("__k"))
        missing = good.join(have, good["key_value"] == have["__k"], "left_anti")
        parts.append(missing.select("request_id", "line_no", F.lit(t).alias("target"), "mode", "key_value"))
    return _union(parts)


def net_renter_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One net change per renter from the update lines: the last value per column."""
    pf = PushFeed(spark, folder, only="target = 'renter' and mode = 'update'")
    return ops.net_changes(fd.good_changes(pf.changes("renter"), "update"), pf.spec("renter"))


# ---------------------------------------------------------------- pushes

def push_update_renter(spark: SparkSession, folder: str) -> DataFrame:
    """Renter after its update requests, written to a new location."""
    pf = PushFeed(spark, folder, only="target = 'renter' and mode = 'update'")
    out = ops.push_update(pf.table("renter"), fd.good_changes(pf.changes("renter"), "update"), pf.spec("renter"))
    return _write(spark, out, "renter-updated", folder, "renter")


def push_update_renter_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Renter after its update requests matched on email, written to a new location."""
    pf = PushFeed(spark, folder, only="target = 'renter' and mode = 'update'")
    changes = fd.good_changes(pf.changes("renter"), "update", ["email"])
    out = ops.push_update(pf.table("renter"), changes, pf.spec("renter"), keys=["email"])
    return _write(spark, out, "renter-updated-by-email", folder, "renter")


def push_insert_renter(spark: SparkSession, folder: str) -> DataFrame:
    """Renter after its insert requests, defaults filled, key violations refused."""
    pf = PushFeed(spark, folder, only="target = 'renter' and mode = 'insert'")
    out = ops.push_insert(pf.table("renter"), fd.good_changes(pf.changes("renter"), "insert"),
                          pf.spec("renter"), pf.defaults("renter"))
    return _write(spark, out, "renter-inserted", folder, "renter")


def push_delete_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory after its delete requests, written to a new location."""
    pf = PushFeed(spark, folder, only="target = 'inventory' and mode = 'delete'")
    out = ops.push_delete(pf.table("inventory"), fd.good_changes(pf.changes("inventory"), "delete"),
                          pf.spec("inventory"))
    return _write(spark, out, "inventory-deleted", folder, "inventory")


def push_delete_inventory_by_store_film(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory after its deletes matched on store and film, every copy removed."""
    pf = PushFeed(spark, folder, only="target = 'inventory' and mode = 'delete'")
    keys = ["store_id", "film_id"]
    changes = fd.good_changes(pf.changes("inventory"), "delete", keys)
    out = ops.push_delete(pf.table("inventory"), changes, pf.spec("inventory"), keys=keys)
    return _write(spark, out, "inventory-deleted-by-store-film", folder, "inventory")


def push_upsert_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Payment after its upsert requests, written to a new location."""
    pf = PushFeed(spark, folder, only="target = 'payment' and mode = 'upsert'")
    return _write(spark, apply_target_feed(pf, "payment"), "payment-upserted", folder, "payment")


def push_upsert_payment_by_rental(spark: SparkSession, folder: str) -> DataFrame:
    """Payment after its upsert requests matched on the rental, for a source that numbers its payments differently.

    Lines are judged by that match key too: one without a rental is bad, one without a payment_id is not.
    """
    pf = PushFeed(spark, folder, only="target = 'payment' and mode = 'upsert' and keys is null")
    pf.requests = pf.requests.withColumn("keys", F.array(F.lit("rental_id")))
    lines = fd.good_changes(pf.changes("payment"), "upsert", ["rental_id"])
    out = ops.push_upsert_by(pf.table("payment"), lines, pf.spec("payment"), ["rental_id"], pf.defaults("payment"))
    return _write(spark, out, "payment-upserted-by-rental", folder, "payment")


def last_request(changes: DataFrame, requests: DataFrame, target: str, mode: str) -> DataFrame:
    """The id of the latest valid request of a target and mode, as a one-row frame."""
    reqs = requests.where((F.col("target") == target) & (F.col("mode") == mode))
    return reqs.orderBy(F.col("received_at").desc(), F.col("request_id").desc()).limit(1).select("request_id")


def push_truncate_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Lang as its last truncate-and-load request leaves it (unchanged without one)."""
    pf = PushFeed(spark, folder, only="target = 'lang' and mode = 'truncate'")
    spec = pf.spec("lang")
    last = last_request(pf.changes("lang"), pf.requests, "lang", "truncate")
    if last.count() == 0:
        out = pf.table("lang")
    else:
        body = fd.good_changes(pf.changes("lang")).where(F.col("mode") == "truncate").join(last, "request_id",
                                                                                          "left_semi")
        out = ops.push_truncate(pf.table("lang"), body, spec, pf.defaults("lang"))
    return _write(spark, out, "lang-reloaded", folder, "lang")


# ------------------------------------------------------ the whole feed

def _matching_runs(requests: list, columns: list[str]) -> list[list]:
    """Requests in order that match on other columns than the key, cut where these columns change.

    An upsert stands alone, since it may add rows that later ones find. Requests that match on a column the table lacks find nothing.
    """
    runs: list[list] = []
    for request in requests:
        if not set(request["keys"]) <= set(columns):
            continue
        if runs and "upsert" not in (request["mode"], runs[-1][0]["mode"]) and runs[-1][0]["keys"] == request["keys"]:
            runs[-1].append(request)
        else:
            runs.append([request])
    return runs


def apply_target_feed(pf: PushFeed, target: str, state: DataFrame | None = None) -> DataFrame:
    """One table after all its valid requests, in arrival order.

    Only the last truncate-and-load matters: it leaves nothing of the table and of earlier requests, and its lines are
    inserts. The requests after it are folded set-at-a-time (:func:`rowferry.operators.push.fold_in_order`), together
    with updates and deletes that match on other columns than the key (:func:`rowferry.operators.push.fold_matching`).
    The table is rewritten only where requests begin to match on different columns, and for each upsert that matches on
    other columns.
    """
    spec = pf.spec(target)
    defaults = pf.defaults(target)
    state = pf.table(target) if state is None else state
    good = pf.changes(target).where(F.col("_error").isNull())
    valid = fd.request_frame(pf.requests, pf.catalog).where(F.col("valid") & (F.col("target") == target))
    position = F.struct(F.col("_seq.received_at").alias("t"), F.col("_seq.request_id").alias("r"))

    def at(request):
        return F.struct(F.lit(request["received_at"].isoformat(sep=" ")).cast("timestamp_ntz").alias("t"),
                        F.lit(request["request_id"]).cast("bigint").alias("r"))

    other = valid.where("overrides_key and mode not in ('insert', 'truncate')")
    last = valid.where("mode = 'truncate'").orderBy(F.desc("received_at"), F.desc("request_id")).select("received_at", "request_id").first()
    if last is not None:
        state = state.where(F.lit(False))
        good = good.where(position >= at(last)).withColumn("mode", F.when(F.col("mode") == "truncate", "insert").otherwise(F.col("mode")))
        other = other.where(F.struct("received_at", "request_id") > at(last))
    runs = _matching_runs(other.select("request_id", "received_at", "mode", "keys").orderBy("received_at", "request_id").collect(), spec.names)
    matches = F.col("overrides_key") & (F.col("mode") != "insert")
    keyed, matching = good.where(~matches), good.where(matches)
    if not runs or runs[0][0]["mode"] == "upsert":
        state = ops.fold_in_order(state, keyed.where(position < at(runs[0][0])) if runs else keyed, spec, defaults)
    for i, run in enumerate(runs):
        first, following = run[0], runs[i + 1][0] if i + 1 < len(runs) else None
        until = F.lit(True) if following is None else position < at(following)
        since = F.lit(True) if i == 0 and first["mode"] != "upsert" else position >= at(first)
        segment, body = keyed.where(since & until), matching.where(since & until & (F.col("keys") == F.array(*map(F.lit, first["keys"]))))
        if i > 0 or first["mode"] == "upsert":
            state = materialize(state, f"{target}-state")
        if first["mode"] == "upsert":
            state = materialize(ops.push_upsert_by(state, body, spec, first["keys"], defaults), f"{target}-state")
            state = ops.fold_in_order(state, segment, spec, defaults)
        else:
            state = ops.fold_matching(state, segment, body, spec, first["keys"], defaults)
    return state


def _after_feed(spark: SparkSession, folder: str, target: str) -> DataFrame:
    pf = PushFeed(spark, folder, only=f"target = '{target}'")
    materialize(pf.quarantine([target]), "quarantine")
    return _write(spark, apply_target_feed(pf, target), f"{target}-after-feed", folder, target)


def renter_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Renter after every valid request to it, in arrival order; bad lines quarantined."""
    return _after_feed(spark, folder, "renter")


def film_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Film after every valid request to it, in arrival order; bad lines quarantined."""
    return _after_feed(spark, folder, "film")


def inventory_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory after every valid request to it, in arrival order; bad lines quarantined."""
    return _after_feed(spark, folder, "inventory")


def payment_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Payment after every valid request to it, in arrival order; bad lines quarantined."""
    return _after_feed(spark, folder, "payment")


def store_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Store after every valid request to it, in arrival order; bad lines quarantined."""
    return _after_feed(spark, folder, "store")


def rental_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rental after its requests; an update reaches every stored copy of a rental."""
    return _after_feed(spark, folder, "rental")


def tables_after_feed(pf: PushFeed) -> dict[str, DataFrame]:
    """Every target table after the whole feed, each written once to a new location."""
    _ = pf.received  # looked at for copies once, before the tables share it
    return side_by_side(lambda t: _write(pf.spark, apply_target_feed(pf, t), f"{t}-after-feed", pf.folder, t), TARGETS)


def orphans_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows and orphans of every declared relation on the tables the feed leaves."""
    pf = PushFeed(spark, folder)
    return checks.check_relations(tables_after_feed(pf), pf.catalog.relations)


def change_parent_check(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted or upserted values of a foreign key that point at no parent row."""
    pf = PushFeed(spark, folder)
    parts = []
    for rel in pf.catalog.relations:
        if rel.child not in TARGETS:
            continue
        if len(rel.child_columns) != 1:
            raise ValueError(f"relation {rel.name} has several columns; only single-column keys can be reported")
        col, pcol = rel.child_columns[0], rel.parent_columns[0]
        good = (fd.good_changes(pf.changes(rel.child)).where(F.col("mode").isin("insert", "upsert"))
                .where(F.array_contains("_fields", col) & F.col(col).isNotNull())
                .select("request_id", "line_no", F.col(col).cast("bigint").alias("child_value")))
        parents = pf.table(rel.parent).select(F.col(pcol).cast("bigint").alias("__p"))
        missing = good.join(parents, good["child_value"] == parents["__p"], "left_anti")
        parts.append(missing.select("request_id", "line_no", F.lit(rel.name).alias("relation_name"),
                                    "child_value"))
    return _union(parts)


# ------------------------------------------------- checked pushes

def _valid_requests(pf: PushFeed, target: str, mode: str, keys_null: bool = True) -> DataFrame:
    req = fd.request_frame(pf.requests, pf.catalog).where(
        F.col("valid") & (F.col("target") == target) & (F.col("mode") == mode))
    if keys_null:
        req = req.where(F.col("keys").isNull())
    return req.withColumn("seq", F.struct(F.col("received_at").alias("t"), F.col("request_id").alias("r")))


def push_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Renter delete requests checked against rentals and payments, in request order."""
    from rowferry.operators.constraints import delete_with_children

    pf = PushFeed(spark, folder, only="target = 'renter' and mode = 'delete'")
    requests = _valid_requests(pf, "renter", "delete").select("request_id", "seq", "disable_constraints")
    pairs = (fd.good_changes(pf.changes("renter"), "delete").where(F.col("renter_id").isNotNull())
             .select("request_id", F.col("renter_id").alias("key")))
    exists = pf.table("renter").select(F.col("renter_id").alias("key")).distinct()
    children = (pf.table("rental").select("renter_id").unionAll(pf.table("payment").select("renter_id"))
                .groupBy(F.col("renter_id").alias("key")).agg(F.count(F.lit(1)).alias("n")))
    return delete_with_children(pairs, requests, exists, children)


def push_insert_renter_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Renter after its insert requests, each applied whole or refused whole.

    A request is refused on its first error: a bad line, a key already in
    renter, a key repeated inside the request, or a key an earlier applied
    request took. Refused requests and their errors are written to a report.
    """
    from rowferry.operators.constraints import all_or_nothing_inserts

    pf = PushFeed(spark, folder, only="target = 'renter' and mode = 'insert'")
    spec = pf.spec("renter")
    requests = _valid_requests(pf, "renter", "insert", keys_null=False).select("request_id", "seq")
    lines = pf.changes("renter").where(F.col("mode") == "insert")
    have = pf.table("renter").select(F.col("renter_id").alias("__have")).distinct()
    first_in_request = lines.where(F.col("_error").isNull()).groupBy("request_id", "renter_id").agg(
        F.min("line_no").alias("__first"))
    judged = (lines.join(have, lines["renter_id"] == have["__have"], "left")
              .join(first_in_request, ["request_id", "renter_id"], "left"))
    error = (F.when(F.col("_error").isNotNull(), F.concat(F.lit("bad line: "), F.col("_error")))
             .when(F.col("__have").isNotNull(), F.lit("key already present"))
             .when(F.col("line_no") != F.col("__first"), F.lit("key repeated in the request")))
    first_error = (judged.where(error.isNotNull()).groupBy("request_id")
                   .agg(F.min_by(error, F.col("line_no")).alias("error")))
    requests = requests.join(first_error, "request_id", "left")
    clean = requests.where(F.col("error").isNull()).select("request_id")
    pairs = lines.where(F.col("_error").isNull()).join(clean, "request_id").select(
        "request_id", F.col("renter_id").alias("key"))
    outcome = all_or_nothing_inserts(pairs, requests)
    outcome.where(~F.col("applied")).select("request_id", "error").write.parquet(
        new_work_dir(spark, "renter-refused-inserts"))
    applied = outcome.where(F.col("applied")).select("request_id")
    good = lines.where(F.col("_error").isNull()).join(applied, "request_id", "left_semi")
    out = ops.push_insert(pf.table("renter"), good, spec, pf.defaults("renter"))
    return _write(spark, out, "renter-inserted-strict", folder, "renter")


def truncate_lang_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lang truncate-and-load requests checked against the films they would orphan, each on the lang that earlier ones left."""
    from rowferry.operators.constraints import reload_with_children

    pf = PushFeed(spark, folder, only="target = 'lang' and mode = 'truncate'")
    order = (_valid_requests(pf, "lang", "truncate", keys_null=False)
             .orderBy("received_at", "request_id").select("request_id", "disable_constraints").collect())
    films = materialize(pf.table("film").groupBy(F.col("language_id").alias("first"), F.col("original_language_id").alias("second"))
                        .agg(F.count(F.lit(1)).alias("n")), "film-languages")
    good = pf.changes("lang").where("_error is null and language_id is not null")
    loads = materialize(good.select("request_id", F.col("language_id").alias("key")).distinct(), "lang-loads")
    judged = reload_with_children(loads, [tuple(r) for r in order], pf.table("lang").select(F.col("language_id").alias("key")), films)
    free = dict(map(tuple, order))
    outcomes = spark.createDataFrame([(r, free[r], n, "applied" if done else "rejected") for r, n, done in judged],
                                     "request_id bigint, disable_constraints boolean, orphaned bigint, outcome string")
    sizes = loads.groupBy("request_id").agg(F.count(F.lit(1)).alias("size"))
    loaded = F.when(F.col("outcome") == "applied", F.coalesce("size", F.lit(0))).otherwise(0).cast("bigint").alias("loaded")
    return outcomes.join(sizes, "request_id", "left").select("request_id", "disable_constraints", loaded, "orphaned", "outcome")
