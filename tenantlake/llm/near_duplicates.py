"""Near-duplicate texts by SimHash fingerprints, compared in vantage-point trees.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at
most ``max_bits // 2`` bits in one of their 32-bit halves.  Each half has a tree
whose levels each split by the Hamming distance to one vantage point: near
goes inside, far goes outside.  By the triangle inequality only a fingerprint
just outside a level's radius can have a partner inside, so only those also
visit the inner branch.  Every pair within reach meets in some leaf, where
the whole fingerprints are compared exactly.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.components import connected_components, least_reached
from tenantlake.llm.tables import HASH, once_each, stored, text_hash, with_facts

# Fingerprints that one leaf task compares with each other; larger leaves are cut into pairs of blocks.
LEAF = 2000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bitwise majority of the shingles' 64-bit hashes, as a signed integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    ones, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, text hash and fingerprint of every row."""
    @F.pandas_udf("bigint")
    def of_text(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", text_hash().alias(HASH), of_text("text").alias("fingerprint"))


def _half(side: int) -> Column:
    return F.shiftrightunsigned("fingerprint", 32 * side).bitwiseAND(F.lit(0xFFFFFFFF))


def _leaves(prints: DataFrame, levels: int, reach: int) -> DataFrame:
    """Each fingerprint with every leaf, in either half's tree, that it lies in or visits."""
    rng = random.Random(levels)
    vantage = [[rng.getrandbits(32) for _ in range(levels)] for _ in range(2)]
    distance = [[F.bit_count(_half(s).bitwiseXOR(F.lit(v))) for v in vantage[s]] for s in range(2)]
    # Each level splits at its median distance, so that both sides stay even whatever the bits' balance.
    radius = prints.agg(*(F.percentile_approx(d, 0.5) for side in distance for d in side)).first() if levels else ()
    radius = [r or 0 for r in radius]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for side in range(2):
                prints = batch["fingerprint"].to_numpy(np.int64)
                leaf = np.full(len(prints), side + 2, np.int64)
                for v, r in zip(vantage[side], radius[side * levels:(side + 1) * levels]):
                    half = (prints.view(np.uint64) >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)
                    away = np.bitwise_count(half ^ np.uint64(v)).astype(np.int64) - r
                    visits = (away > 0) & (away <= reach)
                    leaf = np.concatenate([2 * leaf + (away > 0), 2 * leaf[visits]])
                    prints = np.concatenate([prints, prints[visits]])
                yield pd.DataFrame({"leaf": leaf, "fingerprint": prints})

    return prints.mapInPandas(route, "leaf bigint, fingerprint bigint")


def close_pairs(prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links that connect every two of ``prints`` within ``max_bits``: each with the smallest it reaches here."""
    prints = np.unique(prints)
    bits, n = prints.view(np.uint64), len(prints)
    near = np.empty((n, n), bool)
    for i in range(0, n, 256):
        near[i:i + 256] = np.bitwise_count(bits[i:i + 256, None] ^ bits[None, :]) <= max_bits
    return pd.DataFrame({"a": prints, "b": prints[least_reached(near)]}).query("a != b")


def similar_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` whose connected components are those of all pairs within ``max_bits``."""
    reach = max_bits // 2
    # A level halves a leaf and repeats about an eighth of its rows, so it leaves 0.57 of them.
    levels = max(0, math.ceil(math.log(max(1, prints.count()) / LEAF) / -math.log(0.57)))
    placed = stored(_leaves(prints, levels, reach), "leaves")
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(LEAF * 2)).alias("n"))
    # A leaf of n blocks becomes one task for each pair of blocks, so none ever holds more than two.
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("n")).alias("own"), F.explode(F.expr("sequence(0, n - 1)"))
    cut = (placed.join(blocks, "leaf").select("leaf", "fingerprint", own, other.alias("other"))
           .select("leaf", "fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return cut.groupBy("leaf", "low", "high").applyInPandas(
        lambda g: close_pairs(g["fingerprint"].to_numpy(np.int64), max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, text hash, fingerprint, ``root`` and ``component_id`` of every row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits.
    ``root`` names the connected group and ``component_id`` is its smallest
    doc_id (null only if the group has no other).  Null and empty texts have
    fingerprint 0 and link like any other; repeated rows each get a row.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(similar_fingerprints(prints.select("fingerprint"), max_bits))
    rooted = (prints.join(groups, prints["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(rooted.select("fingerprint", "root").join(smallest, "root"), "fingerprint")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of every group the one with the smallest doc_id stays."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", HASH)
    kept = groups.groupBy("root").agg(F.min(order).alias("first")).select("first.doc_id", f"first.{HASH}")
    return once_each(with_facts(docs, kept, "inner")).select(docs.columns)
