"""Paging, totals and top-k per group.

Per-group top-k uses ``row_number``/``dense_rank`` filtered by a constant,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle: each
map task ships at most k rows per group, so a group holding a third of all
rows costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.functions.text import ceil_div


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    # The filter stays directly on the row number so the optimizer can keep only k rows per group
    # before the shuffle; the cast to bigint comes after it.
    ranked = df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
    return ranked.withColumn(rank_name, F.col(rank_name).cast("bigint"))


def page_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], page: int, size: int,
                   position_name: str = "position") -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows within each group.

    Positions count over the group's whole ordered listing.  A page past the
    end of a group gives that group no rows.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    last = page * size
    ranked = top_per_group(df, group, order, last, position_name)
    return ranked.where(F.col(position_name) > (page - 1) * size)


def range_width(table: DataFrame, key: str, ranges: int = 1024) -> int:
    """How wide a key range is when ``ranges`` of them cover the whole numbers in ``key``."""
    low, high = table.agg(F.min(key), F.max(key)).first()
    return 1 if low is None else (high - low) // ranges + 1


def page_by_position(df: DataFrame, group: str, key: str, page: int, size: int, width: int,
                     position_name: str = "position") -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows of each group in order of the whole number ``key``, at any depth.

    Counting each group's rows by key range, ``width`` keys wide, tells at which
    position a range begins.  Only the rows of the ranges that hold the page are
    then sorted and numbered, so page 1,000 costs no more than page 1.  ``df`` must be
    distinct on (group, key).
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    rows = df.withColumn("_range", F.expr(f"{key} div {width}"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    index = (rows.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    wanted = index.where((F.col("_before") < page * size) & (F.col("_before") + F.col("_rows") > (page - 1) * size))
    within = Window.partitionBy(group, "_range").orderBy(key)
    return (rows.join(wanted.drop("_rows"), [group, "_range"])
            .withColumn(position_name, F.col("_before") + F.row_number().over(within))
            .where(F.col(position_name).between((page - 1) * size + 1, page * size))
            .select(*df.columns, position_name))


def totals_per_group(df: DataFrame, group: Sequence[str], key: str, size: int) -> DataFrame:
    """``total_results`` (distinct ``key`` values) and ``total_pages`` per group."""
    return (df.groupBy(*group).agg(F.count_distinct(key).alias("total_results"))
            .withColumn("total_pages", ceil_div(F.col("total_results"), size)))


def first_page_with_totals(df: DataFrame, group: str, key: str, order: Sequence[str | Column], size: int,
                           rank_name: str = "rank") -> DataFrame:
    """The first page of each group joined to that group's totals.

    ``df`` must already be distinct on (group, key).
    """
    page = top_per_group(df, [group], order, size, rank_name)
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("total_results"))
    return page.join(totals, group, "inner").withColumn("total_pages", ceil_div(F.col("total_results"), size))


def global_top(df: DataFrame, order: Sequence[str | Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` over the whole input, numbered from 1.

    ``orderBy().limit()`` becomes ``TakeOrderedAndProject``: every task keeps
    its own top k and only those reach the final merge.
    """
    top = df.orderBy(*_cols(order)).limit(k)
    w = Window.orderBy(*_cols(order))
    return top.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
