"""One JSON object per line, parsed once into a ``map<string, variant>``.

``try_parse_json`` stops after the first JSON value and ignores what follows,
so ``{"a":1} x`` would parse. To accept exactly one value, the line is parsed
inside a two-element array closed by a sentinel string: trailing text, a second
value or an early ``]`` all break the array or lose the sentinel. A repeated
field name keeps its last value (``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

import json

from pyspark.sql import Column as SparkColumn
from pyspark.sql import functions as F

SENTINEL = "\u0001rowferry-end-of-line\u0001"
_SENTINEL_JSON = json.dumps(SENTINEL)

WHITE_SPACE = " \t\n\v\f\r"


def trim_line(line: SparkColumn) -> SparkColumn:
    """The line without leading and trailing white space."""
    return F.trim(line, F.lit(WHITE_SPACE))


def is_blank(line: SparkColumn) -> SparkColumn:
    """Whether a line has nothing but white space. Only its start is looked at, while trimming reads all of it."""
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""


def parse_object(text: SparkColumn) -> SparkColumn:
    """The fields of a line holding exactly one JSON object, else NULL (malformed).

    The parsed line is the argument of a function, since an expression that names it several times parses it each time.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))

    def only_object(items: SparkColumn) -> SparkColumn:
        closed = (F.size(items) == 2) & (
            F.try_variant_get(F.get(items, 1), "$", "string") == F.lit(SENTINEL))
        return F.when(closed, F.try_variant_get(F.get(items, 0), "$", "map<string,variant>"))

    return F.get(F.transform(F.array(F.try_variant_get(wrapped, "$", "array<variant>")), only_object), 0)


def is_json_null(v: SparkColumn) -> SparkColumn:
    return F.schema_of_variant(v) == "VOID"
