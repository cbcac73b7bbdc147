"""Typing pushed values to column types, with built-in column expressions only.

Every rule yields two columns: the typed value (NULL when invalid) and whether
the input is acceptable for the column. A JSON ``null`` is acceptable and types
to NULL. Inputs are either a variant holding
one parsed JSON value (from :mod:`rowferry.functions.jsonline`) or plain text.

The text rules:

- integers: optional ``+``/``-``, then ``0``, a decimal numeral without a
  leading zero, ``0x``/``0X``/``#`` and hex digits, or ``0`` and octal digits;
  range-checked for 64, 32 or 16 bits. ``"010"`` is 8, ``"#1f"`` is 31, while
  ``"08"``, ``"1.0"`` and ``" 7"`` are invalid. A plain Spark cast differs
  (it reads ``"010"`` as 10 and accepts blanks), so it is not used directly.
- timestamps: ISO local date-time ``yyyy-MM-ddTHH:mm[:ss[.f{1,9}]]``, with an
  optional offset and, after it, an optional bracketed zone id; the offset and
  zone are dropped, not applied, and fractions are cut to microseconds.
- dates: ``yyyy-MM-dd``, or an accepted date-time cut to its date.
- decimals: a JSON number, or a plain decimal numeral as text, rounded half away
  from zero to the column's scale and range-checked for its precision.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.model import Column

INT_BITS = {"bigint": 64, "long": 64, "int": 32, "integer": 32, "smallint": 16, "short": 16,
            "tinyint": 8, "byte": 8}
# Variant type names of JSON numbers without fraction or exponent that fit 64 bits.
VARIANT_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

# Patterns end with \z: $ would also match before a line break at the end.
TIMESTAMP_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt]([0-9]{2}:[0-9]{2})"
                  r"(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?"
                  r"(?:([Zz]|[+-]([0-9]{2}):([0-9]{2}))(?:\[([^\[\]]+)\])?)?\z")
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_DECIMAL_TYPE = re.compile(r"^decimal\((\d+),\s*(\d+)\)$")


def kind_of(v: SparkColumn) -> SparkColumn:
    """The variant's type name (``BIGINT``, ``STRING``, ``VOID`` for JSON null, ...)."""
    return F.schema_of_variant(v)


def _vget(v: SparkColumn, type_name: str) -> SparkColumn:
    return F.try_variant_get(v, "$", type_name)


# ------------------------------------------------------------------ stages
#
# A typing rule is written as a few successive projections ("levels") of small
# named columns, each computed once and referred to by name afterwards. Written
# as one nested expression, the rules would repeat their sub-expressions many
# times over (the range check alone reads the decoded integer three times);
# Catalyst keeps a projection separate when merging it would repeat a
# non-trivial expression, so staging keeps every generated method small.

@dataclass
class Typing:
    """The levels of one column's typing rule and the names of its results."""

    levels: list[list[tuple[str, SparkColumn]]]
    value: str
    ok: str


def run_stages(df: DataFrame, typings: list[Typing]) -> DataFrame:
    """Add every rule's columns to ``df``, one projection per level across all rules."""
    depth = max((len(t.levels) for t in typings), default=0)
    for i in range(depth):
        cols = [c.alias(n) for t in typings if i < len(t.levels) for n, c in t.levels[i]]
        if cols:
            df = df.select("*", *cols)
    return df


def stage_names(typings: list[Typing]) -> list[str]:
    """Every intermediate column the rules add (to drop them afterwards)."""
    return [n for t in typings for level in t.levels for n, _ in level]


# One pattern splits integer text into sign, hex digits, octal digits or decimal
# digits, with leading zeros of hex and octal digits already dropped.
INTEGER_PARTS = r"^([+-]?)(?:(?:0[xX]|#)0*([0-9a-fA-F]+)|0+([0-7]+)|(0|[1-9][0-9]*))\z"


def _c(name: str) -> SparkColumn:
    return F.col(f"`{name}`")


def integer_typing(p: str, v: SparkColumn, k: SparkColumn, s: SparkColumn, bits: int,
                   type_name: str) -> Typing:
    """Integers: a JSON integer number as is, or signed decimal, hex or octal text; range-checked."""
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    level0 = [(f"{p}_sign", F.regexp_extract(s, INTEGER_PARTS, 1)),
              (f"{p}_hex", F.regexp_extract(s, INTEGER_PARTS, 2)),
              (f"{p}_oct", F.regexp_extract(s, INTEGER_PARTS, 3)),
              (f"{p}_dec", F.regexp_extract(s, INTEGER_PARTS, 4)),
              (f"{p}_form", F.coalesce(s.rlike(INTEGER_PARTS), F.lit(False))),
              (f"{p}_num", F.when(k.isin(*VARIANT_INTEGER_KINDS), _vget(v, "decimal(20,0)")))]
    hexd, octd, decd = _c(f"{p}_hex"), _c(f"{p}_oct"), _c(f"{p}_dec")
    # conv() overflows past 64 unsigned bits, so longer digit strings are out of
    # range before they reach it; 22 octal digits fit only when the first is 1.
    magnitude = (
        F.when(~_c(f"{p}_form"), F.lit(None))
        .when(hexd != "", F.when(F.length(hexd) <= 16, F.conv(hexd, 16, 10)))
        .when(octd != "", F.when((F.length(octd) < 22) | ((F.length(octd) == 22) & octd.startswith("1")),
                                 F.conv(octd, 8, 10)))
        .otherwise(F.when(F.length(decd) <= 20, decd))
    ).try_cast("decimal(20,0)")
    level1 = [(f"{p}_mag", magnitude)]
    mag = _c(f"{p}_mag")
    level2 = [(f"{p}_x", F.when(k.isin(*VARIANT_INTEGER_KINDS), _c(f"{p}_num"))
               .when(k == "STRING", F.when(_c(f"{p}_sign") == "-", -mag).otherwise(mag)))]
    x = _c(f"{p}_x")
    in_range = (x >= F.lit(lo).cast("decimal(20,0)")) & (x <= F.lit(hi).cast("decimal(20,0)"))
    level3 = [(f"{p}_value", F.when(in_range, x.cast(type_name))),
              (f"{p}_ok", (k == "VOID") | F.coalesce(in_range, F.lit(False)))]
    return Typing([level0, level1, level2, level3], f"{p}_value", f"{p}_ok")


def _timestamp_levels(p: str, s: SparkColumn) -> list[list[tuple[str, SparkColumn]]]:
    """Levels reading ISO date-time text into ``{p}_ts`` (timestamp_ntz or NULL)."""
    def part(i):
        return F.regexp_extract(s, TIMESTAMP_TEXT, i)

    level0 = [(f"{p}_form", F.coalesce(s.rlike(TIMESTAMP_TEXT), F.lit(False))),
              (f"{p}_d", part(1)), (f"{p}_hm", part(2)), (f"{p}_ss", part(3)), (f"{p}_f", part(4)),
              (f"{p}_oh", part(6)), (f"{p}_om", part(7)), (f"{p}_zone", part(8))]
    seconds = F.when(_c(f"{p}_ss") == "", F.lit("00")).otherwise(_c(f"{p}_ss"))
    local = F.concat(_c(f"{p}_d"), F.lit(" "), _c(f"{p}_hm"), F.lit(":"), seconds, F.lit("."),
                     F.rpad(F.substring(_c(f"{p}_f"), 1, 6), 6, "0"))
    oh, om, zone = _c(f"{p}_oh"), _c(f"{p}_om"), _c(f"{p}_zone")
    offset_ok = (oh == "") | ((oh.try_cast("int") * 60 + om.try_cast("int") <= 18 * 60)
                              & (om.try_cast("int") <= 59))
    zone_ok = (zone == "") | F.try_to_timestamp(
        F.concat(F.lit("2000-01-01 00:00 "), zone), F.lit("yyyy-MM-dd HH:mm VV")).isNotNull()
    # The parser ignores the case of zone ids; this function takes them only as they are.
    zone_ok &= (zone == "") | F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), zone).isNotNull()
    level1 = [(f"{p}_good", _c(f"{p}_form") & offset_ok & zone_ok), (f"{p}_local", local)]
    level2 = [(f"{p}_ts", F.when(_c(f"{p}_good"), _c(f"{p}_local").try_cast("timestamp_ntz")))]
    return [level0, level1, level2]


def timestamp_typing(p: str, k: SparkColumn, s: SparkColumn, type_name: str = "timestamp_ntz") -> Typing:
    """Timestamps: ISO local date-time text, any offset or zone dropped, not applied."""
    levels = _timestamp_levels(p, s)
    ts = F.when(k == "STRING", _c(f"{p}_ts"))
    levels.append([(f"{p}_value", ts.cast(type_name)), (f"{p}_ok", (k == "VOID") | ts.isNotNull())])
    return Typing(levels, f"{p}_value", f"{p}_ok")


def date_typing(p: str, k: SparkColumn, s: SparkColumn) -> Typing:
    """Dates: ``yyyy-MM-dd``, or an accepted ISO date-time cut to its date part as written."""
    levels = _timestamp_levels(p, s)
    levels[0].append((f"{p}_isdate", F.coalesce(s.rlike(DATE_TEXT), F.lit(False))))
    date = F.when(k == "STRING", F.when(_c(f"{p}_isdate"), s.try_cast("date"))
                  .otherwise(_c(f"{p}_ts").cast("date")))
    levels.append([(f"{p}_date", date)])
    levels.append([(f"{p}_value", _c(f"{p}_date")), (f"{p}_ok", (k == "VOID") | _c(f"{p}_date").isNotNull())])
    return Typing(levels, f"{p}_value", f"{p}_ok")


def _decimal_bounds(precision: int, scale: int) -> str:
    return "9" * (precision - scale) + ("." + "9" * scale if scale else "")


def _is_number(k: SparkColumn) -> SparkColumn:
    return k.isin(*VARIANT_INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def decimal_typing(p: str, v: SparkColumn, k: SparkColumn, s: SparkColumn, precision: int,
                   scale: int) -> Typing:
    """Decimals: a JSON number, or a plain decimal numeral as text, rounded half away
    from zero to the scale and range-checked for the precision."""
    wide_type = f"decimal(38,{scale})"
    wide = (F.when(_is_number(k), _vget(v, wide_type))
            .when((k == "STRING") & s.rlike(DECIMAL_TEXT), s.try_cast(wide_type)))
    limit = F.lit(_decimal_bounds(precision, scale)).cast(f"decimal({precision},{scale})")
    w = _c(f"{p}_wide")
    fits = F.coalesce(F.abs(w) <= limit, F.lit(False))
    return Typing([[(f"{p}_wide", wide)],
                   [(f"{p}_value", F.when(fits, w.cast(f"decimal({precision},{scale})"))),
                    (f"{p}_ok", (k == "VOID") | fits)]], f"{p}_value", f"{p}_ok")


def _simple(p: str, k: SparkColumn, value: SparkColumn) -> Typing:
    return Typing([[(f"{p}_value", value)],
                   [(f"{p}_ok", (k == "VOID") | _c(f"{p}_value").isNotNull())]], f"{p}_value", f"{p}_ok")


def column_typing(p: str, v: SparkColumn, k: SparkColumn, s: SparkColumn, column: Column) -> Typing:
    """The typing rule of one declared column over a parsed JSON value.

    ``v`` is the variant, ``k`` its kind (:func:`kind_of`) and ``s`` its text
    when it is a JSON string; all three should be plain column references.
    The result names a value column (NULL when absent, null or invalid) and an
    ``ok`` column (the value is acceptable; JSON null is).
    """
    t = column.type_name.strip().lower()
    if t in INT_BITS:
        return integer_typing(p, v, k, s, INT_BITS[t], t)
    if t in ("timestamp_ntz", "timestamp"):
        return timestamp_typing(p, k, s, t)
    if t == "date":
        return date_typing(p, k, s)
    m = _DECIMAL_TYPE.match(t)
    if m:
        return decimal_typing(p, v, k, s, int(m.group(1)), int(m.group(2)))
    if t in ("string", "varchar", "char") or t.startswith(("varchar(", "char(")):
        fits = (k == "STRING") if column.size is None else ((k == "STRING") & (F.char_length(s) <= column.size))
        return _simple(p, k, F.when(fits, s))
    if t == "boolean":
        return _simple(p, k, F.when(k == "BOOLEAN", _vget(v, "boolean")))
    if t in ("double", "float", "real"):
        return _simple(p, k, F.when(_is_number(k), _vget(v, t)))
    if t == "array<string>":
        arr = _vget(v, "array<variant>")
        all_strings = F.forall(arr, lambda x: F.schema_of_variant(x) == "STRING")
        return _simple(p, k, F.when(k.startswith("ARRAY") & all_strings,
                                    F.transform(arr, lambda x: F.try_variant_get(x, "$", "string"))))
    if t == "binary":
        return _simple(p, k, F.when(k == "STRING", F.try_to_binary(s, F.lit("base64"))))
    return _simple(p, k, _vget(v, column.type_name))


def _typed_rows(df: DataFrame, v: SparkColumn, k: SparkColumn, s: SparkColumn,
                column: Column) -> tuple[DataFrame, str, str]:
    typing = column_typing("__c", v, k, s, column)
    return run_stages(df, [typing]), typing.value, typing.ok


def coerce_literal(value, column: Column, spark) -> SparkColumn:
    """Type a Python filter value exactly as a pushed JSON value would be typed.

    The value is typed by a one-row Spark job and comes back as a typed
    literal, so the comparison it goes into still pushes down to the scan.
    """
    one = spark.range(1).select(F.parse_json(F.lit(json.dumps(value))).alias("__v"))
    one = one.select("__v", kind_of(F.col("__v")).alias("__k"))
    one = one.select("__v", "__k", F.when(F.col("__k") == "STRING", _vget(F.col("__v"), "string")).alias("__s"))
    typed, value_name, _ = _typed_rows(one, F.col("__v"), F.col("__k"), F.col("__s"), column)
    result = typed.select(value_name).first()[0]
    return F.lit(result).cast(column.type_name)


def default_literal(column: Column, spark) -> SparkColumn:
    """The declared default of a column as a typed literal, or a typed NULL."""
    if column.default_json is None:
        return F.lit(None).cast(column.type_name)
    return coerce_literal(json.loads(column.default_json), column, spark)


# ------------------------------------------------- whole-column coercions

def _coerce_text_columns(df: DataFrame, columns, make) -> DataFrame:
    """Replace each text column by its typed value, keeping column order."""
    typings = {c: make(f"__c{i}", F.col(f"`{c}`")) for i, c in enumerate(columns)}
    staged = run_stages(df, list(typings.values()))
    out = [(_c(typings[n].value) if n in typings else _c(n)).alias(n) for n in df.columns]
    return staged.select(*out)


def coerce_integers(df: DataFrame, columns, bits: int = 64) -> DataFrame:
    """Decode integer text columns (signed decimal, hex, octal) in place; invalid becomes NULL."""
    type_name = {64: "bigint", 32: "int", 16: "smallint", 8: "tinyint"}[bits]
    return _coerce_text_columns(df, columns, lambda p, s: integer_typing(
        p, F.lit(None).cast("variant"), F.lit("STRING"), s, bits, type_name))


def coerce_timestamps(df: DataFrame, columns) -> DataFrame:
    """Type ISO date-time text columns to timestamp_ntz in place; invalid becomes NULL."""
    return _coerce_text_columns(df, columns, lambda p, s: timestamp_typing(p, F.lit("STRING"), s))


def coerce_dates(df: DataFrame, columns) -> DataFrame:
    """Type date text columns in place, accepting date-times cut to their date."""
    return _coerce_text_columns(df, columns, lambda p, s: date_typing(p, F.lit("STRING"), s))


def coerce_vendor_types(df: DataFrame) -> DataFrame:
    """Read database-specific types portably.

    SQL arrays become ``array<string>``; structs and maps become JSON text;
    everything else (including text-search vectors already read as strings) is
    left unchanged.
    """
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType) and not isinstance(f.dataType.elementType, T.StringType):
            c = c.cast("array<string>")
        elif isinstance(f.dataType, (T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
