"""Near-duplicate vectors by a forest of random-projection trees.

Every tree projects the vectors on a random direction and splits at the median,
again and again; vectors within the link distance of a split go to both sides.
Two similar vectors therefore share a leaf in nearly every tree, however
densely others lie around them.  Within leaves all pairs are compared exactly,
so no false link is ever made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.components import connected_components, least_reached
from tenantlake.llm.tables import stored
from tenantlake.operators.ordinal import with_ordinal

TREES, DEPTH, LEAF = 4, 12, 1000
# Vectors used to place the splits, about; all vectors are then indexed.
SAMPLE = 20_000
# Share of a branch of evenly spread vectors that one side of a split gets at the default link distance.
SIDE = 0.58


def unit_vectors(column: pd.Series) -> list[np.ndarray | None]:
    """Each vector at length one in double precision; None if null, empty, zero or not finite throughout."""
    found = []
    for vector in column:
        v = None if vector is None else np.asarray(vector, float)
        if v is not None and v.size and np.isfinite(v).all() and (peak := np.abs(v).max()) > 0:
            v = v / peak
            found.append(v / np.sqrt(v @ v))
        else:
            found.append(None)
    return found


def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A 128-bit key of each usable vector's own values, null for the others."""
    for batch in batches:
        keys = [None if unit is None else hashlib.blake2b(np.asarray(v, float).tobytes(), digest_size=16).hexdigest()
                for v, unit in zip(batch["embedding"], unit_vectors(batch["embedding"]))]
        yield batch.assign(key=keys)


class Forest:
    """Random directions, one for each tree and level, and the split points that a sample gives.

    Along a standard normal direction, 95% of the pairs at distance ``reach`` lie
    less than twice ``reach`` apart, so a margin of ``reach`` on either side of a
    split keeps them together.  A dense group fits into the margins; where that
    leaves no fewer pairs to compare than before, the branch stays whole.
    """

    def __init__(self, sample: np.ndarray, reach: float, seed: int = 5):
        self.directions = np.random.default_rng(seed).standard_normal((TREES, DEPTH, sample.shape[1]))
        self.splits: list[dict[int, tuple[float, float]]] = []
        for tree in range(TREES):
            splits, branches = {}, {1: np.arange(len(sample))}
            for level in range(DEPTH):
                along, below = sample @ self.directions[tree, level], {}
                for branch, rows in branches.items():
                    if len(rows) >= 40:
                        middle = np.median(along[rows])
                        left, right = rows[along[rows] <= middle + reach], rows[along[rows] >= middle - reach]
                        if len(left) ** 2 + len(right) ** 2 < len(rows) ** 2:
                            splits[branch] = (middle - reach, middle + reach)
                            below[2 * branch], below[2 * branch + 1] = left, right
                        else:  # all go left, and the next level tries another direction
                            splits[branch] = (np.inf, np.inf)
                            below[2 * branch] = rows
                branches = below
            self.splits.append(splits)

    def leaves(self, vector: np.ndarray, depth: int) -> list[int]:
        """The leaves of all trees, cut at ``depth``, that the vector lies in; the numbers differ between trees."""
        found = []
        for tree in range(TREES):
            branches = [1]
            along = self.directions[tree, :depth] @ vector
            for level in range(depth):
                split, below = self.splits[tree], []
                for b in branches:
                    if b not in split:
                        found.append(TREES * b + tree)
                        continue
                    if along[level] <= split[b][1]:
                        below.append(2 * b)
                    if along[level] >= split[b][0]:
                        below.append(2 * b + 1)
                branches = below
            found += [TREES * b + tree for b in branches]
        return sorted(found)


def leaf_links(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """For every vector of a leaf: the links that are counted here and the smallest vector it reaches.

    A pair that shares several leaves is counted only in the first of them.
    A leaf cut into blocks counts pairs within a block where that block is alone.
    """
    unit = np.stack(unit_vectors(group["embedding"]))
    node, size = group["node"].to_numpy(), group["n"].to_numpy(float)
    leaf, own = int(group["leaf"].iloc[0]), group["own"].to_numpy()
    earlier = [[x for x in leaves if x < leaf] for leaves in group["leaves"]]
    names = {x: i for i, x in enumerate(sorted({x for xs in earlier for x in xs}))}
    member = np.zeros((len(group), max(1, len(names))), np.float32)
    for i, xs in enumerate(earlier):
        member[i, [names[x] for x in xs]] = 1
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    if group["low"].iloc[0] != group["high"].iloc[0]:
        near &= own[:, None] != own[None, :]
    links = (near & (member @ member.T == 0)) @ size
    return pd.DataFrame({"node": node, "links": links.astype(np.int64), "root": node[least_reached(near)]})


def similar_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and not null, their lengths are
    equal and their cosine is ``least`` or more.  Vectors that are null, empty, zero
    or hold a null, infinite or NaN component link with nothing.  ``component_id`` is
    the smallest vec_id within reach.  Each row is a vector of its own, also where
    several share an id or have none.
    """
    spark = vectors.sparkSession
    columns = ", ".join(f"{c} {dict(vectors.dtypes)[c]}" for c in ("vec_id", "label", "embedding"))
    rows = stored(vectors.select("vec_id", "label", "embedding").mapInPandas(keyed, columns + ", key string"), "vector-keys")
    # One row for each class of equal vectors, with any of them.
    alike = rows.where("key is not null and label is not null").groupBy("label", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first"), F.first("embedding").alias("embedding"))
    alike = stored(with_ordinal(alike, ["label", "key"], "node"), "vector-classes")
    chosen = alike.withColumn("dims", F.size("embedding"))
    sizes = chosen.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("rows"))
    # A label's trees end where its leaves hold about LEAF vectors.
    depth = F.least(F.lit(DEPTH), F.greatest(F.lit(0), F.ceil(F.log(F.col("rows") / LEAF) / -np.log(SIDE))))
    placed = chosen.join(sizes.select("label", "dims", depth.cast("int").alias("depth")), ["label", "dims"])
    share = min(1.0, SAMPLE / max(1, chosen.count()))
    drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = chosen.where(drawn).select("embedding").toPandas()["embedding"]
    forests, reach = {}, float(np.sqrt(max(0.0, 2 - 2 * least)))
    for dims in {len(v) for v in sample}:
        units = [u for u in unit_vectors(v for v in sample if len(v) == dims) if u is not None]
        forests[dims] = Forest(np.stack(units), reach)
    shared = spark.sparkContext.broadcast(forests)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit_vectors(batch["embedding"])
            # A length too rare to be sampled has a single leaf.
            yield batch.assign(leaves=[
                [0] if u is None or len(u) not in shared.value else shared.value[len(u)].leaves(u, d)
                for u, d in zip(units, batch["depth"])])

    columns = f"label {dict(vectors.dtypes)['label']}, dims int, node bigint, n bigint, embedding {dict(vectors.dtypes)['embedding']}"
    routed = placed.select("label", "dims", "node", "n", "embedding", "depth").mapInPandas(
        route, columns + ", depth int, leaves array<bigint>")
    routed = stored(routed.withColumn("leaf", F.explode("leaves")), "vector-leaves")
    # A leaf of n blocks becomes one task for each pair of blocks, so none ever holds more than two.
    leaf = ["label", "dims", "leaf"]
    blocks = routed.groupBy(*leaf).agg(F.ceil(F.count(F.lit(1)) / F.lit(2 * LEAF)).alias("blocks"))
    cut = (routed.join(blocks, leaf).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
           .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    found = stored(cut.groupBy(*leaf, "low", "high").applyInPandas(
        lambda g: leaf_links(g, least), "node bigint, links bigint, root bigint"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = (alike.join(links, "node").join(groups, "node", "left")
              .select("label", "key", "first", (F.col("links") + F.col("n") - 1).alias("n_links"),
                      F.coalesce("root", "node").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(rooted.join(smallest, "root").drop("first", "root"), ["label", "key"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
