"""Exact, repeatable sampling.

Every draw orders rows by a hash of (seed, salt, key), so the same seed and
input give the same rows on any number of partitions, and each row is
equally likely.  ``DataFrame.sample`` is neither exact nor stable under
repartitioning, so it is not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.hashing import hash_rank, shuffle_rounds, shuffled
from tenantlake.functions.text import DEFAULT_PREFIX, has_prefix
from tenantlake.operators.ordinal import with_ordinal, with_running_total

# Ranges of the draw that are counted at a time while looking for the last row of a sample.
STEP_BITS, DRAW_BITS = 10, 60


def sample_exact(df: DataFrame, k: int, seed: int, key: Sequence[str] | str = "id", salt: str = "sample",
                 where: Column | None = None) -> DataFrame:
    """``min(k, N)`` distinct rows of the pool (rows passing ``where``), uniformly without replacement.

    The sample is the rows with the ``k`` smallest draws.  Counting the rows in 1,024
    ranges of the draw finds the range in which the k-th lies, and counting inside
    that range narrows it down to a limit with exactly ``k`` rows below it.  The
    sample is then a filter: nothing is sorted, and no task receives more rows
    than there are ranges, however large ``k`` is.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pool = df if where is None else df.where(where)
    if k <= 0:
        return pool.limit(0)
    ranked = pool.withColumn("_draw", hash_rank(seed, salt, *keys))
    low, missing = 0, k
    for shift in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = F.col("_draw").between(low, low + (1 << (shift + STEP_BITS)) - 1)
        counts = dict(ranked.where(inside).groupBy(F.shiftright(F.col("_draw") - low, shift)).count().collect())
        for step in sorted(counts):
            if missing < counts[step]:
                low += step << shift
                break
            missing -= counts[step]
        else:  # only the whole pool can fall short
            return pool
        if not missing:
            return ranked.where(F.col("_draw") < low).drop("_draw")
    # Rows with equal draws, which are copies but for rare chance, are told apart by their key.
    tied = ranked.where(F.col("_draw") == low).orderBy(*keys).limit(missing)
    return ranked.where(F.col("_draw") < low).unionByName(tied).drop("_draw")


def sample_prefixed(df: DataFrame, k: int, seed: int, prefix: str = DEFAULT_PREFIX, name_col: str = "name",
                    salt: str = "sample") -> DataFrame:
    """``sample_exact`` over rows whose name starts with ``prefix-``."""
    return sample_exact(df.select("id", "guid", name_col), k, seed, "id", salt, has_prefix(name_col, prefix))


# Positions per block when drawn positions look for the list that they fall into.
BLOCK = 1024


def sample_by_fanout(parents: DataFrame, parent_key: str, links: str, k: int, seed: int, salt: str = "fanout") -> DataFrame:
    """``min(k, N)`` distinct entries of the lists in ``links``: the parent's key, the 0-based position and the ``entry``.

    Every entry is equally likely, so a value is drawn in proportion to its
    number of links.  The lists are laid end to end by adding up their lengths, and
    ``k`` positions are drawn from the whole length, each of which points into one
    list.  No list is taken apart.  ``parent_key`` must be unique.
    """
    lengths = parents.select(F.col(parent_key).alias("_key"), F.size(links).cast("bigint").alias("_length")).where("_length > 0")
    placed = with_running_total(lengths, ["_key"], "_length", "_first")
    n = placed.agg(F.coalesce(F.sum("_length"), F.lit(0))).first()[0]
    at = shuffled(F.col("id"), max(n, 1), shuffle_rounds(seed, salt, max(n, 1)))
    drawn = parents.sparkSession.range(max(0, min(k, n))).select(at.alias("_at")).withColumn("_block", F.expr(f"_at div {BLOCK}"))
    blocks = placed.withColumn("_block", F.explode(F.expr(f"sequence(_first div {BLOCK}, (_first + _length - 1) div {BLOCK})")))
    hits = (drawn.join(blocks, "_block").where((F.col("_at") >= F.col("_first")) & (F.col("_at") < F.col("_first") + F.col("_length")))
            .select("_key", (F.col("_at") - F.col("_first")).cast("int").alias("position")))
    return (hits.join(parents.select(F.col(parent_key).alias("_key"), F.col(links).alias("_links")), "_key")
            .select(F.col("_key").alias(parent_key), "position", F.get("_links", "position").alias("entry")))


def sample_per_group(groups: DataFrame, group_key: str, pool: DataFrame, pool_key: str, k: int, seed: int,
                     salt: str = "per-group") -> DataFrame:
    """For each group, ``min(k, N)`` distinct pool rows, uniformly and repeatably.

    The pool is numbered once.  Each group takes the first rows of a shuffle of its
    own, computed only for the positions that it takes.  Any set of rows can come
    up, and the work is groups x k plus the numbering, never groups x pool.
    """
    numbered = with_ordinal(pool.select(F.col(pool_key).alias("_member")), ["_member"], "_slot")
    # The pool size is a single number; numbering already materialized the pool, so counting it is cheap.
    n = numbered.count()
    if n == 0 or k <= 0:
        return groups.select(F.col(group_key), F.lit(None).cast(pool.schema[pool_key].dataType).alias(pool_key)).limit(0)
    rounds = groups.select(F.col(group_key).alias("_group")).distinct().withColumn("_rounds", shuffle_rounds(seed, salt, n, "_group"))
    first = F.sequence(F.lit(0).cast("bigint"), F.lit(min(k, n) - 1).cast("bigint"))
    picks = rounds.select("_group", F.explode(F.transform(first, lambda j: shuffled(j, n, F.col("_rounds")))).alias("_slot"))
    return (picks.join(numbered, "_slot").select(F.col("_group").alias(group_key), F.col("_member").alias(pool_key)))
