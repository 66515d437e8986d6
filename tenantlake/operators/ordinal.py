"""Dense zero-based ordinals over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned on the order, sorted within each
range, and numbered locally; a tiny table of per-range counts gives each
range its starting offset, which is broadcast back.  The numbered ranges are
checkpointed to the shared checkpoint folder first, so the counts and the
local numbers come from one materialization and survive executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.session import ensure_checkpoint_dir


def with_ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal", partitions: int | None = None,
                 descending: bool = False) -> DataFrame:
    """Add ``name``: the number of rows before each row in ``order`` (0 to n-1, no gaps).

    ``order`` must end in a unique key so the order is total; the result
    then does not depend on how the input is split.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys: list[Column] = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # monotonically_increasing_id is (partition index << 33) + row number within the partition.
    local = (ranged.withColumn("_bucket", F.spark_partition_id().cast("bigint"))
             .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_bucket"), 33)))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    offsets = offsets.select("_bucket", F.coalesce("_offset", F.lit(0)).cast("bigint").alias("_offset"))
    # One row per range partition: bounded by the partition count, so broadcasting it is safe.
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    A window partitioned by the group would put a group holding a third of
    all rows into one task.  Instead every row gets a dense global ordinal
    over (group, order), which range partitioning spreads evenly, and the
    rank is that ordinal minus the group's first ordinal.  ``order`` must
    end in a unique key.
    """
    numbered = with_ordinal(df, [*group, *order], "_global")
    firsts = numbered.groupBy(*group).agg(F.min("_global").alias("_first"))
    return (numbered.join(firsts, list(group))
            .withColumn(name, F.col("_global") - F.col("_first") + 1)
            .drop("_global", "_first"))


def with_running_total(df: DataFrame, order: Sequence[str], value: str, name: str = "before",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row in ``order``.

    The same bucketed prefix sum as :func:`with_ordinal`: range partitions
    sum locally, and a table with one row per partition gives each its
    starting total.  ``order`` must end in a unique key.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in order]
    ranged = df.repartitionByRange(n, *keys).withColumn("_bucket", F.spark_partition_id().cast("bigint"))
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum(value).over(Window.partitionBy("_bucket").orderBy(*keys)
                                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint"))
    local = local.checkpoint(eager=True)
    totals = local.groupBy("_bucket").agg(F.sum(value).cast("bigint").alias("_n"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("bigint").alias("_offset"))
    # One row per range partition, so the broadcast is bounded by the partition count.
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))
