"""Audit-log paging: newest events per organization, the last page, and dense positions.

The log may carry exact copies of a row (same id).  Top-k uses
``dense_rank`` so that copies share a rank: the partial window limit before
the shuffle keeps at most k distinct events per group and task, and copies
are dropped afterwards among those few rows instead of deduplicating the
whole log first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.functions.text import ceil_div
from tenantlake.operators.ordinal import with_ordinal


def latest_events(events: DataFrame, k: int = 50) -> DataFrame:
    """(organization_guid, id, type, timestamp, rank): each organization's k newest distinct events."""
    w = Window.partitionBy("organization_guid").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    ranked = (events.where(F.col("organization_guid").isNotNull())
              .select("organization_guid", "id", "type", "timestamp")
              .withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k))
    return ranked.dropDuplicates(["organization_guid", "id"]).select("organization_guid", "id", "type", "timestamp",
                                                                     F.col("rank").cast("bigint").alias("rank"))


def last_page(events: DataFrame, k: int) -> DataFrame:
    """(id, type, timestamp, position, total_results, total_pages): the final page by id ascending.

    The last page holds the r = n - (pages - 1) * k highest ids, so it is the
    top-r in descending id order; no deep offset is ever materialized.
    """
    if k < 1:
        raise ValueError("page size starts at 1")
    w = Window.orderBy(F.col("id").desc())
    top = (events.select("id", "type", "timestamp").withColumn("_desc", F.dense_rank().over(w))
           .where(F.col("_desc") <= k).dropDuplicates(["id"]))
    # The total is one number, counted first; the page size of the last page follows from it.
    total = events.agg(F.count_distinct("id")).first()[0] or 0
    out = (top.withColumn("total_results", F.lit(total).cast("bigint"))
           .withColumn("total_pages", ceil_div(F.col("total_results"), k)))
    last_size = F.col("total_results") - (F.col("total_pages") - 1) * k
    out = out.where((F.col("total_results") > 0) & (F.col("_desc") <= last_size))
    return out.select("id", "type", "timestamp",
                      (F.col("total_results") - F.col("_desc") + 1).cast("bigint").alias("position"),
                      "total_results", "total_pages")


def event_ordinals(events: DataFrame) -> DataFrame:
    """(id, ordinal): dense 0-based position of each distinct event by (timestamp, id)."""
    distinct = events.select("id", "timestamp").dropDuplicates(["id"])
    return with_ordinal(distinct, ["timestamp", "id"]).select("id", "ordinal")
