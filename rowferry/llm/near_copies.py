"""Near-copies among documents, by MinHash over five-word shingles.

One hash of each shingle serves all bins of a document's signature (one-permutation hashing). Empty bins
borrow from bins drawn at random until one is full (optimal densification). Bands of bins are bucket keys,
and each bucket links its documents to its first only, so the number of candidates is bounded by the
number of keys. What such stars connect is a family: only within families are full shingle sets compared,
each document with all others of like size, in blocks that bound a task's work.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.components import connected_components
from rowferry.llm.texts import blocks, bound_batches, hashed_words, mix, ragged
from rowferry.session import materialize

SHINGLE = 5
ROWS = 8  # bins in each band
MISSED = 1 / 90_000  # how often two sets that are just similar enough may share no band
# Sets of up to SHORT shingles find each other by their smallest hashes, of which similar sets share one for certain.
SHORT = 40
BLOCK = 200_000  # shingles on each side of a comparison
SENT = 500_000  # documents' places in comparisons that may go to every task, at most 64 bytes each

# Words are all but blanks; A to Z fold to a to z. The byte 0 is hashed as 255, which UTF-8 never uses.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[0] = 255
WORD_BYTES[65:91] += 32
WORD_BYTES[[*range(9, 14), 32]] = 0


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A text of fewer than five words has one shingle, all its words; a text without words has none.
    """
    words, sizes = hashed_words(texts, WORD_BYTES)
    ends = np.cumsum(sizes)
    sums = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        sums[:len(words) - k] += mix(words[k:] + np.uint64(k + 1)) if k < len(words) else np.uint64(0)
    hashes = mix(sums)
    sets = []
    for start, end in zip(ends - sizes, ends, strict=True):
        if 0 < end - start < SHINGLE:
            whole = hashlib.blake2b(words[start:end].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, np.uint64))
        else:
            sets.append(np.unique(hashes[start:max(start, end - SHINGLE + 1)]))
    return sets


def bands_for(similar: int) -> int:
    """The bands that sets of this similarity, in percent, need to share one but for MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - (similar / 100) ** ROWS))


@lru_cache(maxsize=1)
def _draws(bins: int) -> np.ndarray:
    """For each attempt (rows), the bin that each empty bin asks."""
    return np.random.default_rng(11).integers(0, bins, (4096, bins))


def signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """The smallest hash in each bin of each set; none may be empty."""
    values = np.zeros((len(sets), n_bins), np.uint64)
    full = np.zeros((len(sets), n_bins), bool)
    for k, own in enumerate(sets):
        bins = ((own >> np.uint64(32)) * np.uint64(n_bins)) >> np.uint64(32)  # in order, as the hashes are
        first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        values[k, bins[first]], full[k, bins[first]] = own[first], True
    row, empty = np.nonzero(~full)
    draws, attempt = _draws(n_bins), 0
    while len(row):
        asked = draws[attempt % len(draws), empty]
        got = full[row, asked]
        values[row[got], empty[got]] = values[row[got], asked[got]]
        row, empty, attempt = row[~got], empty[~got], attempt + 1
    return values


def bucket_keys(sets: list[np.ndarray], similar: int) -> list[np.ndarray]:
    """Keys of which similar sets share at least one, but for equal sets, which need none."""
    n_bands = bands_for(similar)
    keys = [[] for _ in sets]
    banded = [k for k, own in enumerate(sets) if len(own) > SHORT]
    if banded:
        bands = signatures([sets[k] for k in banded], n_bands * ROWS).reshape(len(banded), n_bands, ROWS)
        salts = np.arange(1, ROWS + 1, dtype=np.uint64)
        mixed = mix(mix(bands + salts).sum(axis=2) + np.arange(n_bands, dtype=np.uint64))
        for k, own in zip(banded, mixed, strict=True):
            keys[k].append(own)
    for k, own in enumerate(sets):
        # A set may differ from a similar one in fewer hashes than this, so one of its smallest is shared.
        # Still smaller sets are similar only to equal ones.
        if similar <= (100 - similar) * len(own) and len(own) <= SHORT * 100 // similar + 1:
            keys[k].append(mix(own[:len(own) - -(-similar * len(own) // 100) + 1] ^ np.uint64(0xC0FFEE)))
    return [np.concatenate(own).astype(np.int64) if own else np.zeros(0, np.int64) for own in keys]


def sketch(texts: pd.Series, similar: int) -> pd.DataFrame:
    rows = []
    for block in blocks(texts):
        sets = shingle_sets(block)
        rows += [(len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), keys)
                 for own, keys in zip(sets, bucket_keys(sets, similar), strict=True)]
    return pd.DataFrame(rows, columns=["n", "digest", "keys"])


def hashes_of(texts: pd.Series) -> pd.Series:
    return pd.Series([own.tobytes() for block in blocks(texts) for own in shingle_sets(block)], dtype=object)


def similar_sets(sets: list[np.ndarray], groups: np.ndarray, similar: int) -> np.ndarray:
    """For each set the first that it is connected with by links between similar sets of the same group."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    apart = np.concatenate(sets) ^ np.repeat(mix(groups.astype(np.uint64)), sizes)  # groups share no hash
    order = np.argsort(apart, kind="stable")
    owners = owner[order]
    edges = np.flatnonzero(np.append(True, apart[order][1:] != apart[order][:-1]))
    run = np.repeat(edges, np.diff(np.append(edges, len(order))))
    run_end = np.repeat(np.append(edges[1:], len(order)), np.diff(np.append(edges, len(order))))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    root = np.arange(len(sets))
    starts = np.cumsum(sizes) - sizes
    for k in range(len(sets)):
        own = place[starts[k]:starts[k] + sizes[k]]
        later = run_end[own] - own - 1  # each hash's later owners
        shared = owners[ragged(own + 1, later)]
        if not len(shared):
            continue
        low = int(shared.min())
        common = np.bincount(shared - low)
        others = np.flatnonzero(common)
        common, others = common[others], others + low
        others = others[100 * common >= similar * (sizes[k] + sizes[others] - common)]
        if len(others):
            joined = np.unique(root[np.append(others, k)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return root


def compare(rows: pd.DataFrame, similar: int) -> pd.DataFrame:
    """Links (doc_id, root) between documents of the same unit, one at most for each."""
    rows = rows.sort_values(["unit", "doc_id"], kind="stable")
    ids = rows.doc_id.to_numpy()
    root = similar_sets([np.frombuffer(x, np.uint64) for x in rows.hashes], rows.unit.to_numpy(), similar)
    return pd.DataFrame({"doc_id": ids, "root": ids[root]})[ids != ids[root]]


def stars_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the sets of each run of equal keys to the run's first. The task's first and last run may go on in
    other tasks: their first sets are returned with their keys."""
    key = centre = None
    for batch in batches:
        if batch.empty:
            continue
        keys, sets = batch.key.to_numpy(), batch.set.to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        centres = sets[starts]
        if key is None:
            yield pd.DataFrame({"set": centres[:1], "centre": centres[:1], "open": keys[:1]})
        elif key == keys[0]:
            centres[0] = centre
        key, centre = keys[-1], centres[-1]
        links = pd.DataFrame({"set": sets, "centre": np.repeat(centres, np.diff(np.append(starts, len(keys))))})
        yield links[links.set != links.centre].drop_duplicates().assign(open=None)
    if key is not None:
        yield pd.DataFrame({"set": [centre], "centre": [centre], "open": [key]})


def bucket_stars(keyed: DataFrame) -> DataFrame:
    """Links (set, centre) that connect all sets with a common key, from rows of ``doc_id``, ``set`` and ``keys``.

    Keys are sorted over all tasks, in one shuffle. Rows of a hot key spread over several tasks, also those of
    one set, by a part of their document's hash.
    """
    rows = keyed.select("set", F.pmod(F.xxhash64("doc_id"), F.lit(1024)).alias("part"), F.explode("keys").alias("key"))
    stars = materialize(rows.repartitionByRange("key", "part").sortWithinPartitions("key", "set").select("key", "set")
                        .mapInPandas(stars_in_order, "set long, centre long, open long"), "stars")
    # At most two rows of each task are open.
    ends = stars.where("open is not null").select("open", "set")
    joined = ends.join(ends.groupBy("open").agg(F.min("set").alias("centre")), "open").where("set != centre")
    return stars.where("open is null").select("set", "centre").union(joined.select("set", "centre")).distinct()


def find_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similar: int = 85) -> DataFrame:
    """Link documents whose shingle sets have at least ``similar`` percent of their union in common; one row for each.

    Returns doc_id, ``n_shingles``, ``component_id`` (smallest doc_id reachable by links) and ``kept``
    (whether it is its own). Whole texts count. Documents with null text or without words have no shingles
    and link with nothing; documents with equal sets always link, also the shortest.
    ``similar`` is from 70 to 99: the lower it is, the more keys each document needs.
    """
    if not 70 <= similar <= 99:
        raise ValueError("similar must be from 70 to 99 percent")

    def sketched_texts(texts: pd.Series) -> pd.DataFrame:
        return sketch(texts, similar)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        return compare(rows, similar)

    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = materialize(rows.select("doc_id", F.pandas_udf(sketched_texts, "n long, digest binary, keys array<long>")("text").alias("s"))
                           .select("doc_id", "s.*"), "sketches")

    # Documents with equal sets go on as one. Repeated sets are written before the join: Spark can then split
    # the rows of a hot one.
    repeated = materialize(sketched.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                           .where("copies > 1").select("digest", "first"), "repeated-sets")
    copies = materialize(sketched.select("doc_id", "n", "digest").join(repeated, "digest", "left").select(
        "doc_id", "n", F.coalesce("first", "doc_id").alias("first"), F.xxhash64("digest").alias("set")), "copies")
    families = connected_components(bucket_stars(sketched.select("doc_id", F.xxhash64("digest").alias("set"), "keys")))

    # Similar sets are of like size: each document meets those of its own size class and of the next.
    member = (copies.where("doc_id = first").join(families.select(F.col("id").alias("set"), F.col("component").alias("family")), "set")
              .select("doc_id", "n", "family")
              .withColumn("size_class", F.floor(F.log("n") / -np.log(similar / 100 - 0.01)))
              .select("*", F.explode(F.array(F.col("size_class"), F.col("size_class") - 1)).alias("class")))
    weights = (member.groupBy("family", "class").agg(F.sum("n").alias("weight"), F.count("*").alias("members")).where("members > 1")
               .select("family", "class", F.ceil(F.col("weight") / BLOCK).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    units = materialize(
        member.join(weights, ["family", "class"]).withColumn("part", part)
        .select("doc_id", "n", "family", "class", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("doc_id", "n", F.xxhash64("family", "class", F.least("part", "other"), F.greatest("part", "other")).alias("unit")), "units")
    shingles, members = units.agg(F.sum("n"), F.count("*")).first()
    tasks = (shingles or 0) // (2 * BLOCK) + 1

    places = units.groupBy("doc_id").agg(F.collect_list("unit").alias("units"))
    if members <= SENT:  # else texts and places are shuffled to each other
        places = F.broadcast(places)
    hashed = rows.join(places, "doc_id").select("doc_id", "units", F.pandas_udf(hashes_of, "binary")("text").alias("hashes"))
    links = (hashed.select("doc_id", "hashes", F.explode("units").alias("unit")).groupBy(F.pmod("unit", F.lit(tasks)).alias("task"))
             .applyInPandas(compared, "doc_id long, root long"))
    groups = connected_components(links)
    return (copies.join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
