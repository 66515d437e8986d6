"""Delete the routes and apps that captured destination requests worked on, with all their mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.json import is_json_object
from tenantlake.functions.text import path_part

DESTINATIONS_PATH = "^/v3/routes/([^/?]+)/destinations(?:/[^/?]+)?$"
DESTINATIONS_BODY = "struct<destinations:array<struct<app:struct<guid:string>>>>"


def touched_resources(calls: DataFrame) -> DataFrame:
    """(kind, guid): every route and app named by a destination request, whether or not it succeeded."""
    requests = calls.where(F.col("path").rlike(DESTINATIONS_PATH))
    body = F.from_json(F.when(is_json_object(F.col("request_body")), F.col("request_body")), DESTINATIONS_BODY)
    routes = requests.select(F.lit("route").alias("kind"), path_part("path", DESTINATIONS_PATH).alias("guid"))
    apps = requests.select(F.lit("app").alias("kind"), F.explode(body["destinations"]["app"]["guid"]).alias("guid"))
    return routes.unionByName(apps).where(F.col("guid").isNotNull()).distinct()


def tear_down_destinations(mappings: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (outcome per route and app, next mappings).

    Routes go first, so a mapping of a deleted route counts for the route and
    not for its app.  Mappings are counted per (route, app) pair before any
    join, so an app with very many mappings is a few rows by then.
    """
    gone = touched_resources(calls)
    routes = gone.where(F.col("kind") == "route").select(F.col("guid").alias("route_guid"))
    apps = gone.where(F.col("kind") == "app").select(F.col("guid").alias("app_guid"))
    pairs = (mappings.groupBy("route_guid", "app_guid").agg(F.count(F.lit(1)).alias("_rows"))
             .join(routes.withColumn("_route_gone", F.lit(True)), "route_guid", "left"))
    per_route = pairs.groupBy(F.lit("route").alias("kind"), F.col("route_guid").alias("guid")).agg(
        F.sum("_rows").alias("_removed"))
    left_for_app = F.when(F.col("_route_gone").isNull(), F.col("_rows")).otherwise(F.lit(0))
    per_app = pairs.groupBy(F.lit("app").alias("kind"), F.col("app_guid").alias("guid")).agg(
        F.sum(left_for_app).alias("_removed"))
    outcome = gone.join(per_route.unionByName(per_app), ["kind", "guid"], "left").select(
        "kind", "guid", F.col("_removed").isNotNull().alias("found"),
        F.coalesce("_removed", F.lit(0)).cast("bigint").alias("mappings_removed"))
    kept = mappings.join(routes, "route_guid", "left_anti").join(apps, "app_guid", "left_anti")
    return outcome, kept.select(*mappings.columns)
