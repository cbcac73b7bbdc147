"""The push feed: requests, their raw NDJSON body lines, checks and typed change sets.

A push request names a target table, a mode and optionally a match key; its
body is one JSON object per line. This module turns the feed into:

- a line frame: each line joined to its request, trimmed, parsed once;
- line checks: why a line is bad (``malformed``, ``unknown_column``,
  ``missing_key``, ``invalid_value``) and the offending column;
- typed change frames: one column per target column with the supplied value
  typed to it, ``_fields`` (the columns the line supplied, in table order) and
  ``_error``; ``_seq`` orders changes by arrival (received_at, request_id,
  line_no).

Absent and null stay distinct: ``_fields`` lists what a line supplied, and a
supplied column whose value is NULL was set to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.coerce import column_typing, kind_of, run_stages, stage_names
from rowferry.functions.jsonline import is_blank, parse_object, trim_line
from rowferry.model import Catalog, TableSpec

# Column layout of the two feed tables.
REQUESTS_SCHEMA = ("request_id bigint, target string, schema_name string, mode string, keys array<string>, "
                   "disable_constraints boolean, sent_at timestamp_ntz, received_at timestamp_ntz")
LINES_SCHEMA = "request_id bigint, line_no bigint, line string"

MODES = ["insert", "update", "delete", "upsert", "truncate"]
# Modes in which a line creates a row, so its key must be present and not null.
CREATING_MODES = ["insert", "truncate", "upsert"]


def _names_lit(names) -> SparkColumn:
    return F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")


def _case_by_target(catalog: Catalog, build, otherwise=None) -> SparkColumn:
    expr = None
    for name, spec in catalog.tables.items():
        value = build(spec)
        expr = F.when(F.col("target") == name, value) if expr is None else expr.when(F.col("target") == name, value)
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(otherwise) if otherwise is not None else expr


def request_frame(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Requests with ``valid`` (exact target and mode), ``match_keys`` and ``overrides_key``.

    The match key is the request's ``keys`` or else the target's declared key;
    ``overrides_key`` marks requests matching on other columns than the key.
    """
    table_keys = _case_by_target(catalog, lambda s: _names_lit(s.keys))
    valid = F.col("target").isin(*catalog.tables.keys()) & F.col("mode").isin(*MODES)
    return (requests
            .withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumn("table_keys", table_keys)
            .withColumn("match_keys", F.coalesce(F.col("keys"), F.col("table_keys")))
            .withColumn("overrides_key", F.col("keys").isNotNull() & (F.col("keys") != F.col("table_keys"))))


def received_lines(lines: DataFrame, requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Each body line with its request and a blank flag, not parsed yet. Lines of unknown requests are dropped."""
    req = request_frame(requests, catalog).select(
        "request_id", "target", "mode", "keys", "match_keys", "overrides_key",
        "disable_constraints", "received_at", "valid")
    return (lines.select("request_id", "line_no", "line").join(req, "request_id")
            .withColumn("blank", is_blank(F.col("line")))
            .withColumn("_seq", F.struct("received_at", "request_id", "line_no")))


def parsed_lines(received: DataFrame) -> DataFrame:
    """Received lines with their parsed fields in ``obj``. Blank lines and those of rejected requests are kept unparsed."""
    return received.withColumn("obj", F.when(F.col("valid") & ~F.col("blank"), parse_object(trim_line(F.col("line")))))


def _considered(name: str) -> SparkColumn:
    """Delete lines use their match-key fields only; other modes use every field."""
    return (F.col("mode") != "delete") | F.array_contains(F.col("match_keys"), name)


def _staged(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add per-column ``__v{i}`` (the raw value), ``__s{i}`` (supplied and used),
    ``__x{i}`` (typed value) and ``__ok{i}`` (acceptable) in separate projections.

    Staging keeps every expression small: each typing rule refers to the raw
    value by name instead of repeating the parse, and the optimizer does not
    inline the expensive parse into its many uses.
    """
    obj = F.col("obj")
    stage1 = rows.select(
        "*",
        *[F.try_element_at(obj, F.lit(c.name)).alias(f"__v{i}") for i, c in enumerate(spec.columns)],
        *[(F.coalesce(F.map_contains_key(obj, F.lit(c.name)), F.lit(False)) & _considered(c.name)).alias(f"__s{i}")
          for i, c in enumerate(spec.columns)])
    stage2 = stage1.select(
        "*",
        *[kind_of(F.col(f"__v{i}")).alias(f"__k{i}") for i in range(len(spec.columns))])
    stage3 = stage2.select(
        "*",
        *[F.when(F.col(f"__k{i}") == "STRING", F.try_variant_get(F.col(f"__v{i}"), "$", "string")).alias(f"__t{i}")
          for i in range(len(spec.columns))])
    typings = [column_typing(f"__r{i}", F.col(f"__v{i}"), F.col(f"__k{i}"), F.col(f"__t{i}"), c)
               for i, c in enumerate(spec.columns)]
    typed = run_stages(stage3, typings)
    results = [F.col(t.value).cast(c.type_name).alias(f"__x{i}") for i, (t, c) in enumerate(zip(typings, spec.columns))]
    results += [F.col(t.ok).alias(f"__ok{i}") for i, t in enumerate(typings)]
    return typed.select(*[F.col(n) for n in typed.columns if n not in set(stage_names(typings))], *results)


def _checks(spec: TableSpec) -> tuple[SparkColumn, SparkColumn]:
    """``(reason, column_name)`` over the staged columns of :func:`_staged`.

    The first reason that applies wins: malformed, unknown_column (not for
    delete), missing_key, invalid_value. The column is the smallest unknown name
    by code point, or the first offending column in table order.
    """
    obj = F.col("obj")
    names = _names_lit(spec.names)
    unknown = F.array_except(F.map_keys(obj), names)
    any_unknown = (F.col("mode") != "delete") & (F.size(unknown) > 0)
    creating = F.col("mode").isin(*CREATING_MODES)
    missing_cols = []
    for i, c in enumerate(spec.columns):
        absent = ~F.coalesce(F.map_contains_key(obj, F.lit(c.name)), F.lit(False))
        missing = absent | (creating & (F.col(f"__k{i}") == "VOID"))
        missing_cols.append(F.when(F.array_contains(F.col("match_keys"), c.name) & missing, F.lit(c.name)))
    missing_other = F.array_min(F.filter(
        F.col("match_keys"), lambda k: ~F.array_contains(names, k) & ~F.map_contains_key(obj, k)))
    first_missing = F.coalesce(*missing_cols, missing_other)
    first_invalid = F.coalesce(*[F.when(F.col(f"__s{i}") & ~F.col(f"__ok{i}"), F.lit(c.name))
                                 for i, c in enumerate(spec.columns)])
    reason = (F.when(obj.isNull(), F.lit("malformed"))
              .when(any_unknown, F.lit("unknown_column"))
              .when(first_missing.isNotNull(), F.lit("missing_key"))
              .when(first_invalid.isNotNull(), F.lit("invalid_value")))
    column_name = (F.when(obj.isNull(), F.lit(None).cast("string"))
                   .when(any_unknown, F.array_min(unknown))
                   .when(first_missing.isNotNull(), first_missing)
                   .otherwise(first_invalid))
    return reason, column_name


def _target_rows(feed: DataFrame, spec: TableSpec) -> DataFrame:
    return feed.where(F.col("valid") & ~F.col("blank") & (F.col("target") == spec.name))


def typed_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """The change frame of one target: typed columns, ``_fields``, ``_error``, ``_seq``.

    One row per non-blank line of a valid request to the table, bad lines
    included: ``_error`` holds the reason (NULL for a good line) and
    ``_error_column`` the offending column. A column is NULL when absent, null
    or invalid; delete lines carry their match-key columns only.
    """
    staged = _staged(_target_rows(feed, spec), spec)
    reason, column_name = _checks(spec)
    typed = [F.when(F.col(f"__s{i}") & F.col(f"__ok{i}"), F.col(f"__x{i}")).alias(c.name)
             for i, c in enumerate(spec.columns)]
    fields = F.array_compact(F.array(*[F.when(F.col(f"__s{i}"), F.lit(c.name))
                                       for i, c in enumerate(spec.columns)]))
    return staged.select(
        "request_id", "line_no", "line", "target", "mode", "keys", "match_keys", "overrides_key",
        "disable_constraints", "received_at", "_seq", *typed,
        F.coalesce(fields, F.array().cast("array<string>")).alias("_fields"),
        reason.alias("_error"), column_name.alias("_error_column"))


def good_changes(changes: DataFrame, mode: str | None = None, keys: list[str] | None = None) -> DataFrame:
    """Good lines of a change frame, optionally of one mode and one match-key override.

    ``keys=None`` keeps requests matching on the table's own key; a list keeps
    requests whose ``keys`` equal it. Inserts and truncates match nothing, so all of
    them are kept without ``keys``.
    """
    out = changes.where(F.col("_error").isNull())
    if mode is not None:
        out = out.where(F.col("mode") == mode)
    if keys is None:
        out = out.where(F.col("keys").isNull() | F.col("mode").isin("insert", "truncate"))
    else:
        out = out.where(F.col("keys") == F.array(*[F.lit(k) for k in keys]))
    return out


def field_values(feed: DataFrame, catalog: Catalog, type_names: tuple[str, ...]) -> DataFrame:
    """One row per supplied field naming a column of the given types, typed.

    Over parsed (not blank, not malformed) lines of valid requests; delete
    lines contribute their match-key fields only; a repeated name counts once
    with its last value. Columns: request_id, line_no, target, column_name,
    value, valid. The value column takes the type of the first listed type.
    """
    out_type = type_names[0]
    parts = []
    for spec in catalog.tables.values():
        idx = [i for i, c in enumerate(spec.columns) if c.type_name in type_names]
        if not idx:
            continue
        rows = _target_rows(feed, spec).where(F.col("obj").isNotNull())
        staged = _staged(rows, spec)
        items = F.array_compact(F.array(*[
            F.when(F.col(f"__s{i}"), F.struct(F.lit(spec.columns[i].name).alias("column_name"),
                                              F.col(f"__x{i}").cast(out_type).alias("value"),
                                              F.col(f"__ok{i}").alias("valid")))
            for i in idx]))
        parts.append(staged.select("request_id", "line_no", "target", F.explode(items).alias("f"))
                     .select("request_id", "line_no", "target", "f.column_name", "f.value", "f.valid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def import_lines(lines: DataFrame, spec: TableSpec, mode: str = "insert", keys=None,
                 column: str = "line") -> DataFrame:
    """NDJSON lines (one JSON object each) to a typed change frame of one table.

    The same parsing, checks and typing as the push feed, for lines that come
    from files instead of push requests. ``_seq`` is the line's position in
    the input (file, then offset), so the frame can be applied in order.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    match = list(keys) if keys else list(spec.keys)
    rows = (lines.select(F.col(column).alias("line"))
            .withColumn("line_no", F.monotonically_increasing_id())
            .select(F.lit(0).cast("bigint").alias("request_id"), "line_no", "line",
                    F.lit(spec.name).alias("target"), F.lit(mode).alias("mode"),
                    (F.array(*[F.lit(k) for k in keys]) if keys else F.lit(None).cast("array<string>")).alias("keys"),
                    F.array(*[F.lit(k) for k in match]).alias("match_keys"),
                    F.lit(bool(keys) and list(keys) != list(spec.keys)).alias("overrides_key"),
                    F.lit(False).alias("disable_constraints"),
                    F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(True).alias("valid"))
            .withColumn("blank", is_blank(F.col("line")))
            .withColumn("_seq", F.struct("received_at", "request_id", "line_no")))
    return typed_changes(parsed_lines(rows), spec)
