"""rowferry: extract slices of keyed tables and apply change sets to them, on Spark.

The library pulls rows by column, value, predicate or related key; imports and
exports newline-delimited JSON with schema-driven typing; applies batch or
streaming pushes in insert, update, delete, upsert or truncate-and-load mode;
and checks primary and foreign keys. Every operator is a DataFrame-to-DataFrame
function built from Spark's own expressions, so Catalyst plans the work.
"""

from rowferry.model import Catalog, Column, Relation, TableSpec
from rowferry.session import configure_session

__all__ = ["Catalog", "Column", "Relation", "TableSpec", "configure_session"]
