"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachboard.sources.workspace import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it reaches.

    ``edges`` has two long columns ``src`` and ``dst``; direction, repeats and
    loops do not matter, and edges with a NULL end are ignored. Returns
    ``node`` and ``component``.

    Works by alternating "star" steps: each node hands its neighbours over to
    the smallest neighbour, first the larger ones, then the smaller ones,
    until every component is a star around its smallest node. The number of
    rounds grows with the logarithm of the longest chain, the edge table never
    grows, and minima are combined before the shuffle, so a node with very many
    neighbours is no bottleneck. Each round is checkpointed to the shared
    folder, so a lost executor repeats one round only.
    """
    shared_root(edges.sparkSession)
    stars = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        state = stars.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))
        ).first()
        if state == before:
            break
        before = state
    centres = stars.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        centres.distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (
        both.join(least, "src")
        .where("dst > src")
        .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    Edges point from the larger node to the smaller one.
    """
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").where("dst > low").select(F.col("dst").alias("src"), "low")
    return moved.union(least.select("src", "low")).toDF("src", "dst").distinct()
