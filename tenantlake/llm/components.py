"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is the smallest node it can reach.

    Each step first hangs every node's larger neighbours on its smallest
    neighbour, then does the same with its smaller ones, until the graph is a
    set of stars.  That takes a number of steps logarithmic in the longest
    chain.  Nodes with very many neighbours are only aggregated and joined,
    never gathered.  Links of a node with itself and nulls are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "components")


def least_reached(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric neighbour matrix, the smallest row connected to it.

    Linking each row to that one keeps components whole without listing all pairs.
    """
    label = np.arange(len(near))
    linked = np.flatnonzero(near.any(axis=1))
    rows = [np.flatnonzero(near[i]) for i in linked]
    while True:
        least = label.copy()
        least[linked] = [min(label[i], label[row].min()) for i, row in zip(linked, rows)]
        least = least[least]
        if (least == label).all():
            return label
        label = least
