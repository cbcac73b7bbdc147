"""Exact copies of documents, found with two passes over their digests and a Bloom filter.

The first pass puts a digest of every text into a Bloom filter; a digest whose places are all taken already was
possibly seen before and goes into a second filter. The second pass looks every document up there. Most documents
are not found: they have no copy, and stay where they are. Only the others are shuffled and grouped by their whole
digest, so a false hit costs time but never changes a result.

The first filter is cut into segments by digest, each built by its own task from eight bytes per document. The second
has a fixed greatest size, since every task needs all of it; with more repeated texts than that serves well, more
documents without a copy are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.texts import mix
from rowferry.session import materialize

BITS_PER_TEXT = 16
PLACES = 3  # bits set for each text
SEGMENT_TEXTS = 2**21
MOST_BITS = 2**28  # of the second filter: 32 MB
TASK_KEYS = 2**21  # keys that a task sorts at once
HOT_GROUPS = 1000


def power_of_two(least: int) -> int:
    return 1 << max(0, int(least) - 1).bit_length()


def places_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The places of each key in a filter of ``bits`` bits, a power of two: one row for each of a key's places."""
    first, step = mix(keys), mix(keys ^ np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PLACES)]).astype(np.int64)


def seen_twice(packets: Iterator[tuple[bytes, bytes]], bits: int) -> np.ndarray:
    """The filter of keys that were possibly seen before, from packets of keys that a task met once, and more often."""
    seen, again = np.zeros(bits, bool), np.zeros(bits, bool)
    for once, often in packets:
        places = places_of(np.frombuffer(once, np.uint64), bits)
        again[places[:, seen[places].all(axis=0)]] = True
        seen[places] = True
        places = places_of(np.frombuffer(often, np.uint64), bits)
        seen[places] = again[places] = True
    return again


class RepeatFilter:
    """Tells which keys possibly occur more than once: all that do, and few others."""

    def __init__(self, segments: dict[int, bytes], count: int, bits: int):
        empty = bytes(bits // 8)
        self.count, self.bits = count, bits
        self.filter = np.frombuffer(b"".join(segments.get(i, empty) for i in range(count)), np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        places = places_of(keys, self.bits) + (keys % np.uint64(self.count)).astype(np.int64) * self.bits
        return ((self.filter[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=0)


def fit_filter(keyed: DataFrame, rows: int, most_bits: int = MOST_BITS) -> RepeatFilter:
    """Build the filter of repeated keys from a table of so many rows with a long column ``key``."""
    count = power_of_two(rows / SEGMENT_TEXTS)
    bits = power_of_two(BITS_PER_TEXT * max(64, rows / count))
    kept_bits = max(8, min(bits, most_bits // count))

    def packets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def packed() -> pd.DataFrame:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            segment = (keys % np.uint64(count)).astype(np.int64)
            rows = []
            for part in np.unique(segment):
                inside = segment == part if count > 1 else slice(None)
                own, often = keys[inside], counts[inside] > 1
                rows.append((part, own[~often].tobytes(), own[often].tobytes()))
            return pd.DataFrame(rows, columns=["segment", "once", "often"])

        for batch in batches:
            held.append(batch["key"].to_numpy().astype(np.uint64))
            size += len(batch)
            if size >= TASK_KEYS:
                yield packed()
                held, size = [], 0
        if size:
            yield packed()

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["segment"], batch["once"], batch["often"], strict=True))
        for segment, own in groupby(rows, key=lambda row: row[0]):
            again = seen_twice((row[1:] for row in own), bits)
            folded = again.reshape(-1, kept_bits).any(axis=0)  # a place keeps its last digits, so no key is lost
            yield pd.DataFrame({"segment": [segment], "bits": [np.packbits(folded).tobytes()]})

    sent = keyed.select("key").mapInPandas(packets, "segment long, once binary, often binary")
    built = sent.repartition("segment").sortWithinPartitions("segment").mapInPandas(filters, "segment long, bits binary")
    return RepeatFilter({row.segment: bytes(row.bits) for row in built.collect()}, count, kept_bits)


def find_exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents with the same text but for the case of A to Z; the greatest doc_id of each group stays.

    Returns one row for each row of the table: doc_id, ``keep_id`` (the doc_id that stays), ``group_size`` (rows with
    this text), ``kept`` and ``text_sha256`` (of the lower-cased text). Null counts as an empty text. Rows that repeat
    both id and text count as copies, and all rows with the id that stays are marked as kept; null ids stay only where
    a group has no other. An empty table gives no rows.

    Texts are read once, to work out their digests. A group that holds a large part of all rows is not shuffled to one
    task: there are at most 1,000 groups with a thousandth of the rows each, and these few results go to all tasks.
    ``most_bits`` bounds the filter that every task needs; it never changes the result.
    """
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    hashed = materialize(documents.select(F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(lowered, 256)).alias("digest")), "text-digests")
    keyed = hashed.withColumn("key", F.xxhash64("digest"))
    rows = hashed.count()
    repeats = hashed.sparkSession.sparkContext.broadcast(fit_filter(keyed, rows, most_bits))
    possible = F.pandas_udf(lambda keys: pd.Series(repeats.value.holds(keys.to_numpy())), "boolean")("key")
    judged = materialize(keyed.select("doc_id", "digest", possible.alias("possible")), "possible-copies")
    alone = judged.where("not possible").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    found = judged.where("possible").select("doc_id", "digest")
    groups = materialize(found.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    is_hot = F.col("group_size") * HOT_GROUPS >= rows
    hot = F.broadcast(groups.where(is_hot))
    grouped = found.join(hot, "digest").unionByName(found.join(hot, "digest", "left_anti").join(groups.where(~is_hot), "digest"))
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
