"""Judging of pushed lines against a plain-Python restatement of the rules, line by line."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from rowferry.functions.jsonline import parse_object, trim_line
from rowferry.operators import feed as fd
from rowferry.plans import feed_jobs

MODES = {"insert", "update", "delete", "upsert", "truncate"}
CREATING = {"insert", "truncate", "upsert"}
INTEGER = re.compile(r"^([+-]?)(?:(?:0[xX]|#)0*([0-9a-fA-F]+)|0+([0-7]+)|(0|[1-9][0-9]*))\Z")
STAMP = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?"
                   r"(?:([Zz]|[+-]([0-9]{2}):([0-9]{2}))(?:\[([^\[\]]+)\])?)?\Z")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?\Z")
BITS = {"bigint": 64, "int": 32, "smallint": 16}


class _Bad(Exception):
    pass


def _parse(text):
    def pairs(items):
        return dict(items)
    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_float=Decimal,
                           parse_constant=lambda c: (_ for _ in ()).throw(_Bad()))
    except (ValueError, _Bad):
        return None
    return value if isinstance(value, dict) else None


def _integer_ok(v, bits):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        n = v
    elif isinstance(v, str):
        m = INTEGER.match(v)
        if not m:
            return False
        sign, hexd, octd, decd = m.groups()
        n = int(hexd, 16) if hexd else int(octd, 8) if octd else int(decd)
        n = -n if sign == "-" else n
    else:
        return False
    return -(2 ** (bits - 1)) <= n < 2 ** (bits - 1)


def _zone_ok(zone):
    from zoneinfo import ZoneInfo
    try:
        ZoneInfo(zone)
        return True
    except Exception:
        return False


def _stamp_ok(v):
    if not isinstance(v, str):
        return False
    m = STAMP.match(v)
    if not m:
        return False
    day, hh, mm, ss, _, off, oh, om, zone = m.groups()
    try:
        dt.datetime.strptime(f"{day} {hh}:{mm}:{ss or '00'}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    if off and off not in "Zz" and (int(oh) * 60 + int(om) > 18 * 60 or int(om) > 59):
        return False
    return zone is None or _zone_ok(zone)


def _date_ok(v):
    if isinstance(v, str) and DATE.match(v):
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return _stamp_ok(v)


def _decimal_ok(v, precision, scale):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str) and DECIMAL.match(v):
        d = Decimal(v)
    else:
        return False
    try:
        q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return abs(q) < Decimal(10) ** (precision - scale)


def _value_ok(v, type_name, size):
    if v is None:
        return True
    if type_name in BITS:
        return _integer_ok(v, BITS[type_name])
    if type_name == "timestamp_ntz":
        return _stamp_ok(v)
    if type_name == "date":
        return _date_ok(v)
    if type_name.startswith("decimal("):
        p, s = map(int, type_name[8:-1].split(","))
        return _decimal_ok(v, p, s)
    if type_name == "string":
        return isinstance(v, str) and (size is None or len(v) <= size)
    if type_name == "boolean":
        return isinstance(v, bool)
    if type_name == "array<string>":
        return isinstance(v, list) and all(isinstance(x, str) for x in v)
    raise AssertionError(type_name)


def _judge(line, mode, match_keys, columns):
    obj = _parse(line)
    if obj is None:
        return ("malformed", None)
    names = [c[0] for c in columns]
    unknown = sorted(k for k in obj if k not in names)
    if mode != "delete" and unknown:
        return ("unknown_column", unknown[0])
    for name in names:
        if name in match_keys and (name not in obj or (mode in CREATING and obj[name] is None)):
            return ("missing_key", name)
    other = sorted(k for k in match_keys if k not in names and k not in obj)
    if other:
        return ("missing_key", other[0])
    for name, type_name, size in columns:
        if mode == "delete" and name not in match_keys:
            continue
        if name in obj and not _value_ok(obj[name], type_name, size):
            return ("invalid_value", name)
    return None


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_quarantine_matches_line_by_line_rules(spark, request, which):
    medium = request.getfixturevalue(which)
    con = duckdb.connect()
    columns = {}
    for t, n, ty, size in con.sql(f"SELECT table_name, column_name, type_name, size FROM "
                                  f"(SELECT DISTINCT * FROM '{medium}/column_decl.parquet') "
                                  f"ORDER BY table_name, ordinal").fetchall():
        columns.setdefault(t, []).append((n, ty, size))
    keys = dict(con.sql(f"SELECT table_name, key_columns FROM '{medium}/key_decl.parquet'").fetchall())
    rows = con.sql(f"""SELECT DISTINCT l.request_id, l.line_no, l.line, r.target, r.mode, r.keys
                       FROM '{medium}/push_lines.parquet' l JOIN '{medium}/push_requests.parquet' r
                       USING (request_id)""").fetchall()
    expected = set()
    for rid, no, line, target, mode, req_keys in rows:
        if target not in columns or mode not in MODES:
            continue
        text = re.sub(r"^\s+|\s+$", "", line)
        if text == "":
            continue
        verdict = _judge(text, mode, list(req_keys) if req_keys is not None else keys[target], columns[target])
        if verdict:
            expected.add((rid, no, verdict[0], verdict[1]))
    got = {(r["request_id"], r["line_no"], r["reason"], r["column_name"])
           for r in feed_jobs.quarantine_push_lines(spark, medium).collect()}
    assert got == expected


def _typed(v, type_name):
    """A judged-good JSON value typed to its column, the way a push stores it."""
    if v is None:
        return None
    if type_name in BITS:
        if isinstance(v, int):
            return v
        sign, hexd, octd, decd = INTEGER.match(v).groups()
        n = int(hexd, 16) if hexd else int(octd, 8) if octd else int(decd)
        return -n if sign == "-" else n
    if type_name in ("timestamp_ntz", "date"):
        if type_name == "date" and DATE.match(v):
            return dt.date.fromisoformat(v)
        day, hh, mm, ss, frac = STAMP.match(v).groups()[:5]
        stamp = dt.datetime.strptime(f"{day} {hh}:{mm}:{ss or '00'}", "%Y-%m-%d %H:%M:%S")
        stamp = stamp.replace(microsecond=int((frac or "").ljust(6, "0")[:6]))
        return stamp.date() if type_name == "date" else stamp
    return v


def test_renter_updates_match_line_by_line_replay(spark, medium):
    con = duckdb.connect()
    columns = [(n, ty, size) for n, ty, size in con.sql(
        f"SELECT column_name, type_name, size FROM (SELECT DISTINCT * FROM '{medium}/column_decl.parquet') "
        f"WHERE table_name = 'renter' ORDER BY ordinal").fetchall()]
    names = [c[0] for c in columns]
    rows = {r[0]: list(r) for r in con.sql(f"SELECT * FROM '{medium}/renter.parquet'").fetchall()}
    lines = con.sql(f"""SELECT DISTINCT r.received_at, l.request_id, l.line_no, l.line
                        FROM '{medium}/push_lines.parquet' l JOIN '{medium}/push_requests.parquet' r
                        USING (request_id)
                        WHERE r.target = 'renter' AND r.mode = 'update' AND r.keys IS NULL
                        ORDER BY 1, 2, 3""").fetchall()
    for _, _, _, line in lines:
        text = re.sub(r"^\s+|\s+$", "", line)
        if text == "" or _judge(text, "update", ["renter_id"], columns):
            continue
        obj = _parse(text)
        key = _typed(obj["renter_id"], "bigint")
        if key not in rows:
            continue
        for i, (name, type_name, _) in enumerate(columns):
            if name != "renter_id" and name in obj:
                rows[key][i] = _typed(obj[name], type_name)
    got = {tuple(r) for r in feed_jobs.push_update_renter(spark, medium).select(*names).collect()}
    assert got == {tuple(r) for r in rows.values()}


def test_long_white_space_inside_a_line(spark):
    gap = " " * 400_000
    lines = spark.createDataFrame([(f' \t{{"a":{gap}1}}\r\n',), (" \v\f\n",), (gap,)], "line string")
    rows = lines.select(trim_line(F.col("line")).alias("text")).select("text", F.map_keys(parse_object(F.col("text"))).alias("names")).collect()
    assert [(r.text, r.names) for r in rows] == [(f'{{"a":{gap}1}}', ["a"]), ("", None), ("", None)]


def test_lines_are_sorted_only_if_some_are_repeated(spark, small):
    requests = [r.request_id for r in spark.read.parquet(f"{small}/push_requests.parquet").orderBy("request_id").limit(2).collect()]
    lines = [(requests[0], 1, "{}"), (requests[0], 2, "{}"), (requests[1], 1, "{}"), (-1, 1, "{}")]

    def received(rows):
        return feed_jobs.PushFeed(spark, small, lines=spark.createDataFrame(rows, fd.LINES_SCHEMA)).received

    once, repeated = received(lines), received(lines + lines[:2])
    assert "Aggregate" not in once._jdf.queryExecution().toString()
    for frame in (once, repeated):
        assert sorted((r.request_id, r.line_no) for r in frame.collect()) == sorted(line[:2] for line in lines[:3])
