"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of the mix.  Its documents are laid side by
side, each as long as its expected number of copies, and one copy is taken
wherever a whole number, shifted by one random offset, falls.  The documents
lie in order of size, so every size is taken in proportion and the words
taken come close to the target.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.llm.tables import HASH, WORD, once_each, stored, text_hash, with_facts
from tenantlake.operators.ordinal import with_ordinal


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in order of name, null last, take ``weights`` in turn and divide
    ``share`` times the total size.  No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight.  These windows run over one
    row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = (sizes.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")).cast("double"))
               .withColumn("cap", most * F.col("source_size")))
    # In order of cap per weight the first sources are the full ones.  The level is what a unit of weight
    # gets when exactly those before a row are full; it is right at the first row whose cap lies above it.
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levelled = weighed.withColumn("level", level)
    chosen = F.min(F.when(F.col("level") * F.col("w") <= F.col("cap"), F.struct(F.col("cap") / F.col("w"), "level")))
    return (levelled.withColumn("level", chosen.over(everything)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("level") * F.col("w")), F.lit(0.0)).alias("target")))


def word_count(text: Column | str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def sample_copies(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                  seed: int = 7) -> DataFrame:
    """How often the mix takes each row: ``doc_id``, text hash, ``size, source_size, target, copies``.

    A size is the text's number of words, 0 for null.  Repeated rows are
    sampled one by one.  The same input and seed give the same mix.
    """
    sized = stored(docs.select("doc_id", text_hash().alias(HASH), "source", word_count().alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    # A hashed tie-break keeps documents of one size from lying in the order in which they were collected.
    placed = with_ordinal(sized.withColumn("tie", F.xxhash64(F.lit(seed), "doc_id", HASH)),
                          ["source", "size", "tie", "doc_id", HASH], "place")
    firsts = placed.groupBy("source").agg(F.min("place").alias("first"))
    # One row per source.  The offset is a multiple of 2 ** -20, so that sums with whole numbers stay exact.
    plan = targets.join(firsts, targets["source"].eqNullSafe(firsts["source"])).select(
        targets["source"].alias("of"), "source_size", "target", "first",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    offset = random.Random(seed).getrandbits(20) / 2**20
    start = F.floor((F.col("place") - F.col("first")) * F.col("rate") + offset)
    end = F.floor((F.col("place") - F.col("first") + 1) * F.col("rate") + offset)
    return (placed.join(plan, placed["source"].eqNullSafe(plan["of"]))
            .select("doc_id", HASH, "source", "size", "source_size", "target", (end - start).alias("copies")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as :func:`sample_copies` takes it, with its own columns."""
    copies = (sample_copies(docs, weights, share, most, seed).groupBy("doc_id", HASH)
              .agg(F.sum("copies").cast("int").alias("__copies")).where("__copies > 0"))
    taken = once_each(with_facts(docs, copies, "inner"))
    return taken.withColumn("__copies", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)
