"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdline.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node of its component, for every node of ``links`` (``a``, ``b``).

    Each round hooks every node's neighbours to the least node among them, first
    the greater neighbours, then the lesser ones. Paths shorten to stars within a
    number of rounds that grows with the logarithm of their length. Neighbours
    are never gathered in one place, so a node may have any number of them.
    """
    hooks = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    hooks = reliable_checkpoint(hooks)
    while not _only_stars(hooks):
        both = hooks.unionByName(hooks.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = hooks.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a")
        hooks = larger.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        least = hooks.groupBy("a").agg(F.min("b").alias("least"))
        lesser = hooks.join(least, "a")
        hooked = lesser.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        hooks = reliable_checkpoint(hooked.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    centres = hooks.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return hooks.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _only_stars(hooks: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none."""
    places = hooks.select("a", F.lit(1).alias("hangs"), F.lit(0).alias("carries")).unionByName(
        hooks.select(F.col("b").alias("a"), F.lit(0).alias("hangs"), F.lit(1).alias("carries"))
    )
    sums = places.groupBy("a").agg(F.sum("hangs").alias("hangs"), F.max("carries").alias("carries"))
    return sums.where("hangs > 1 OR (hangs = 1 AND carries = 1)").isEmpty()


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least one that the links ``a`` - ``b`` lead to, for graphs that fit one task."""
    root = np.arange(n)
    while True:
        new = root.copy()
        least = np.minimum(root[a], root[b])
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
