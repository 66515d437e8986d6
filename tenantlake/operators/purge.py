"""Purging test data: resources named with the test prefix, and their dependent rows.

Removal is decided on the input snapshot: the doomed keys of each parent
table are found once, and every child table drops rows that point at them
with a ``left_anti`` join.  List columns are cleaned in place.  The input is
never changed; the result is the next snapshot, and purging it again
removes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.text import DEFAULT_PREFIX, has_prefix
from tenantlake.sources.tables import Tables

# Tables whose own ``name`` marks a test resource.
NAMED_TABLES = ("quota_definitions", "service_plans", "organizations", "spaces", "service_instances",
                "service_keys", "domains")
PURGED_TABLES = ("quota_definitions", "service_plans", "organizations", "spaces", "users", "role_grants",
                 "service_instances", "service_keys", "domains", "route_mappings", "audit_events")


def _drop_listed(df: DataFrame, key: str, list_col: str, doomed: DataFrame, element: str = "_v") -> DataFrame:
    """Remove from ``list_col`` every element found in ``doomed`` (one column), keeping list order.

    Elements are exploded with their positions, anti-joined with the doomed
    keys and regrouped; rows are never dropped, NULL lists stay NULL and
    emptied lists become empty.
    """
    dtype = df.schema[list_col].dataType
    exploded = df.select(F.col(key).alias("_k"), F.posexplode(list_col).alias("_pos", element))
    d = doomed.select(F.col(doomed.columns[0]).alias(element)).distinct()
    kept = exploded.join(d, element, "left_anti")
    lists = (kept.groupBy("_k").agg(F.sort_array(F.collect_list(F.struct("_pos", element))).alias("_l"))
             .select("_k", F.transform("_l", lambda e: e[element]).alias("_new")))
    empty = F.array().cast(dtype)
    return (df.join(lists, df[key] == lists["_k"], "left")
            .withColumn(list_col, F.when(F.col(list_col).isNull(), F.col(list_col))
                        .otherwise(F.coalesce(F.col("_new").cast(dtype), empty)))
            .select(*df.columns))


def _anti_nullable(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``keys``; NULLs are kept without entering the join,
    so they never pile onto one reducer."""
    k = keys.select(F.col(keys.columns[0]).alias(column))
    return (df.where(F.col(column).isNull())
            .unionByName(df.where(F.col(column).isNotNull()).join(k, column, "left_anti").select(*df.columns)))


def purge_perf_data(t: Tables, prefix: str = DEFAULT_PREFIX) -> dict[str, DataFrame]:
    """The next snapshot of every purged table, as a map from table name to DataFrame."""
    doomed = {name: t[name].where(has_prefix("name", prefix)).select("id", "guid") for name in NAMED_TABLES}
    keep = {name: t[name].where(~has_prefix("name", prefix)) for name in NAMED_TABLES}
    out = dict(keep)
    gone_spaces = doomed["spaces"]
    gone_orgs = doomed["organizations"]
    out["spaces"] = keep["spaces"].withColumn(
        "security_groups", F.filter("security_groups", lambda g: ~has_prefix(g["name"], prefix)))
    out["service_instances"] = _drop_listed(keep["service_instances"], "id", "shared_space_guids",
                                            gone_spaces.select("guid"))
    out["organizations"] = _drop_listed(keep["organizations"], "id", "visible_plan_ids",
                                        doomed["service_plans"].select("id"))
    space_ids = gone_spaces.select(F.col("id").alias("default_space_id"), F.lit(True).alias("_gone"))
    users = t["users"]
    cleared = (users.where(F.col("default_space_id").isNotNull()).join(space_ids, "default_space_id", "left")
               .withColumn("default_space_id", F.when(F.col("_gone").isNull(), F.col("default_space_id")))
               .select(*users.columns))
    out["users"] = users.where(F.col("default_space_id").isNull()).unionByName(cleared)
    grants = _anti_nullable(t["role_grants"], "organization_id", gone_orgs.select("id"))
    out["role_grants"] = _anti_nullable(grants, "space_id", gone_spaces.select("id"))
    routes = t["route_mappings"].where(~has_prefix("host", prefix))
    out["route_mappings"] = routes.join(gone_spaces.select(F.col("id").alias("space_id")), "space_id",
                                        "left_anti").select(*t["route_mappings"].columns)
    out["audit_events"] = t["audit_events"].where(~has_prefix("actee_name", prefix))
    return {name: out[name] for name in PURGED_TABLES}


def purge_events(events: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The events on no test resource.  Generated events have only a guid to tell them by, not a name."""
    return events.where(~has_prefix("actee_name", prefix) & ~has_prefix("actee", prefix))


def purge_identity_users(users: DataFrame, role_grants: DataFrame,
                         prefix: str = f"{DEFAULT_PREFIX}-user") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(removed users, next users, next role_grants) for users whose username starts with ``prefix-``."""
    test_user = has_prefix("username", prefix)
    removed = users.where(test_user).select("id", "guid", "username")
    next_users = users.where(~test_user)
    next_grants = role_grants.join(removed.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(
        *role_grants.columns)
    return removed, next_users, next_grants
