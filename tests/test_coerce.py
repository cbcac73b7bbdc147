"""Typing rules for pushed values, checked value by value."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowferry.functions.coerce import (coerce_dates, coerce_integers, coerce_timestamps, column_typing,
                                       kind_of, run_stages)
from rowferry.model import Column

INTEGER_TEXTS = [
    ("7\n", None), ("0x1F\n", None),
    ("010", 8), ("0x1F", 31), ("#1f", 31), ("-0x10", -16), ("+5", 5), ("0", 0), ("-0", 0), ("7", 7),
    ("0X00ff", 255), ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808),
    ("9223372036854775808", None), ("08", None), ("1.0", None), (" 7", None), ("", None), ("0x", None),
    ("1e3", None), ("--1", None), ("0xFFFFFFFFFFFFFFFFF", None),
]


def test_integer_texts(spark):
    df = spark.createDataFrame([(s,) for s, _ in INTEGER_TEXTS], "s string")
    got = [r[0] for r in coerce_integers(df, ["s"]).collect()]
    assert got == [v for _, v in INTEGER_TEXTS]


def test_integer_range_by_width(spark):
    df = spark.createDataFrame([("32767",), ("32768",), ("-0x8000",)], "s string")
    assert [r[0] for r in coerce_integers(df, ["s"], bits=16).collect()] == [32767, None, -32768]


TIMESTAMP_TEXTS = [
    ("2021-10-12T14:49\n", None), ("2021-10-12T14:49:00+02:00[europe/paris]", None),
    ("2021-10-12T14:49:45+02:00[Europe/Paris]", dt.datetime(2021, 10, 12, 14, 49, 45)),
    ("2021-10-12T14:49", dt.datetime(2021, 10, 12, 14, 49)),
    ("2021-10-12t14:49:45z", dt.datetime(2021, 10, 12, 14, 49, 45)),
    ("2021-10-12T14:49:45.123456789", dt.datetime(2021, 10, 12, 14, 49, 45, 123456)),
    ("2021-10-12T14:49:45.5-05:30", dt.datetime(2021, 10, 12, 14, 49, 45, 500000)),
    ("2021-10-12", None), ("2021-10-12 14:49:45", None), ("2021-02-30T00:00", None),
    ("2021-10-12T25:00", None), ("2021-10-12T14:49:45[Nowhere/Land]", None), ("x", None),
]


def test_timestamp_texts(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIMESTAMP_TEXTS], "s string")
    got = [r[0] for r in coerce_timestamps(df, ["s"]).collect()]
    assert got == [v for _, v in TIMESTAMP_TEXTS]


DATE_TEXTS = [
    ("2021-10-12\n", None),
    ("2021-10-12", dt.date(2021, 10, 12)),
    ("2021-10-12T23:49:45.000+02:00", dt.date(2021, 10, 12)),
    ("2021-10-12 23:49", None), ("12-10-2021", None), ("2021-10-12T23:49.5", None),
    ("2021-02-29", None), ("2024-02-29", dt.date(2024, 2, 29)),
]


def test_date_texts(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_TEXTS], "s string")
    got = [r[0] for r in coerce_dates(df, ["s"]).collect()]
    assert got == [v for _, v in DATE_TEXTS]


def _typed(spark, values, column: Column):
    df = spark.createDataFrame([(json.dumps(v) if not isinstance(v, RawJson) else v.text,) for v in values],
                               "j string")
    df = df.select(F.parse_json("j").alias("v"))
    df = df.select("v", kind_of(F.col("v")).alias("k"))
    df = df.select("v", "k", F.when(F.col("k") == "STRING", F.try_variant_get("v", "$", "string")).alias("s"))
    t = column_typing("c", F.col("v"), F.col("k"), F.col("s"), column)
    return [(r[0], r[1]) for r in run_stages(df, [t]).select(t.value, t.ok).collect()]


class RawJson:
    def __init__(self, text: str):
        self.text = text


def test_json_integers(spark):
    got = _typed(spark, [5, "0x10", None, 1.5, True, [1], RawJson("1.0"), 2 ** 40],
                 Column("n", "int"))
    assert got == [(5, True), (16, True), (None, True), (None, False), (None, False), (None, False),
                   (None, False), (None, False)]


def test_json_decimals(spark):
    got = _typed(spark, [1.005, "1.99", 1234.5, "-999.994", "1e2", 12, "x"], Column("amount", "decimal(5,2)"))
    assert got == [(Decimal("1.01"), True), (Decimal("1.99"), True), (None, False), (Decimal("-999.99"), True),
                   (None, False), (Decimal("12.00"), True), (None, False)]


def test_json_strings_and_sizes(spark):
    got = _typed(spark, [" Ann ", "été", "x" * 6, 7, None], Column("name", "string", size=5))
    assert got == [(" Ann ", True), ("été", True), (None, False), (None, False), (None, True)]


def test_json_booleans_and_arrays(spark):
    assert _typed(spark, [True, "yes", 1], Column("a", "boolean")) == [(True, True), (None, False), (None, False)]
    got = _typed(spark, [["b", "a"], [], ["a", 1], "a"], Column("f", "array<string>"))
    assert got == [(["b", "a"], True), ([], True), (None, False), (None, False)]
