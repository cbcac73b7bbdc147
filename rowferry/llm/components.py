"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id: columns ``id`` and ``component``, its smallest id.

    ``links`` has two columns of ids, in any order and with repeats. In each round every node points to its
    smallest neighbour, pointers are followed to their end, and each tree so found becomes one node of the
    next round's graph. Rounds grow with the logarithm of the nodes at most; star-shaped links take one. A
    node with very many neighbours costs no more than others: its neighbours are first reduced in each task.
    """
    a, b = links.columns
    # Written first: each round reads the links more than once.
    edges = materialize(links.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b")), "components")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        parents = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("parent")), "components")
        if parents.isEmpty():
            return parents.select("id", F.col("parent").alias("component")) if labels is None else labels
        while True:  # halve the way to each tree's root
            above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
            jumped = materialize(parents.join(above, "parent").select("id", F.col("next").alias("parent"),
                                                                      (F.col("next") != F.col("parent")).alias("moved")), "components")
            parents = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        roots = parents.select(F.col("id").alias("component"), F.col("parent").alias("root"))
        labels = parents.select("id", F.col("parent").alias("component")) if labels is None else materialize(
            labels.join(roots, "component", "left").select("id", F.coalesce("root", "component").alias("component")), "components")
        edges = materialize(
            edges.join(parents.select(F.col("id").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parents.select(F.col("id").alias("b"), F.col("parent").alias("pb")), "b").where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "components")
