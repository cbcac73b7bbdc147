"""Near-duplicates among embedding vectors.

Spherical k-means on a bounded sample gives cells. Every vector is at home in the cell of its nearest
centre and visits each further cell where a vector similar enough to link with it could be at home. Cells
are compared in blocks of cosine products, so a cell that holds a large part of all rows is spread over
many tasks, and what leaves a task is a count and one link for each vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.components import connected_components
from rowferry.llm.sampling import STEPS
from rowferry.session import materialize

BLOCK = 1500  # vectors on each side of a product


def spherical_centres(vectors: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centres of unit length that k-means by cosine finds; at most ``count``."""
    random = np.random.default_rng(seed)
    centres = vectors[random.permutation(len(vectors))[:count]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)  # an empty cell keeps its centre
    return centres


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def places_of(vectors: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which cells may be home to a vector with a cosine of ``least`` or more.

    Such a vector lies within r = sqrt(2 - 2 * least). On the way there, the preference for one centre over
    another changes by no more than r times the distance between the two centres.
    """
    nearness = vectors @ centres.T
    home = nearness.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(2 - 2 * least) * apart[home]
    return home, nearness.max(axis=1, keepdims=True) - nearness <= reach + 1e-9


def linked(left: np.ndarray, left_ids: np.ndarray, right: np.ndarray, right_ids: np.ndarray, least: float) -> pd.DataFrame:
    """For each id: how many of the right side it links with from the left, and the smallest id linked within the block."""
    ids, place = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    a, b = np.nonzero(left @ right.T >= least)
    a, b = place[:len(left_ids)][a], place[len(left_ids):][b]
    a, b = a[a != b], b[a != b]
    counts = np.bincount(a, minlength=len(ids))
    root = np.arange(len(ids))
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        if np.array_equal(lower, root):
            return pd.DataFrame({"vec_id": ids, "n_links": counts, "root": ids[root]})
        root = lower[lower]


def link_vectors(embeddings: DataFrame, least: float = 0.98, sample: int = 20_000, most_cells: int = 1024,
                 vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``least``; one row for each vector.

    Returns vec_id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id
    reachable by links) and ``kept`` (whether it is its own). Every link is found; centres, fitted on about
    ``sample`` vectors, only decide how much is compared. Vectors that are null, empty, zero, without label
    or with null or non-finite components link with nothing, and so do vectors of different length.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"), F.col(label).alias("label"))
    sound = rows.where(F.expr("vec_id is not null and label is not null and size(vector) > 0 and exists(vector, x -> x != 0) and "
                              "forall(vector, x -> coalesce(abs(double(x)) < double('infinity'), false))"))
    sound = sound.withColumn("width", F.size("vector"))
    widths = {row.width: row["count"] for row in sound.groupBy("width").count().collect()}
    centres = {}
    for width, count in widths.items():
        share = min(STEPS, STEPS * sample // count + 1)
        chosen = sound.where((F.col("width") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(STEPS)) < share)).select("vector").toPandas()
        cells = max(1, min(most_cells, round(count ** 0.5 / 8)))
        centres[width] = spherical_centres(unit(chosen.vector), cells) if len(chosen) else np.eye(1, width)
    shared = spark.sparkContext.broadcast(centres)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                vectors = unit(part.vector)
                home, near = places_of(vectors, shared.value[width], least)
                row, cell = np.nonzero(near)
                yield pd.DataFrame({"vec_id": part.vec_id.to_numpy()[row], "label": part.label.to_numpy()[row], "width": width,
                                    "cell": cell, "home": cell == home[row], "vector": [vectors[k].tobytes() for k in row]})

    kind = dict(sound.dtypes)["label"]
    placed = materialize(sound.mapInPandas(place, f"vec_id long, label {kind}, width int, cell int, home boolean, vector binary"), "vectors")
    cell = ["label", "width", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("lefts"), F.ceil(F.count_if("home") / BLOCK).alias("rights"))
    sized = placed.join(sizes.where("rights > 0"), cell)
    spread = F.xxhash64("vec_id")
    left = sized.select("*", F.pmod(spread, "lefts").alias("l"), F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("r"), F.lit(True).alias("left"))
    right = sized.where("home").select("*", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("l"), F.pmod(spread, "rights").alias("r"), F.lit(False).alias("left"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sides = [block[block.left], block[~block.left]]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"vec_id": [], "n_links": [], "root": []}).astype("int64")
        vectors = [np.frombuffer(b"".join(side.vector), float).reshape(len(side), -1) for side in sides]
        return linked(vectors[0], sides[0].vec_id.to_numpy(), vectors[1], sides[1].vec_id.to_numpy(), least)

    needed = [*cell, "l", "r", "left", "vec_id", "vector"]
    found = materialize(left.select(needed).unionByName(right.select(needed)).groupBy(*cell, "l", "r")
                        .applyInPandas(compare, "vec_id long, n_links long, root long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("vec_id != root").select("vec_id", "root"))
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
