"""Aggregate reports over a snapshot: membership, tenant sizes, plan adoption, quotas,
data quality and audit-log statistics.

Counts are pre-aggregated before any join (keys per instance before the
instance join, events per organization before the organization join), so a
hot key costs one partial aggregate per task instead of a skewed shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.functions.text import ORG_ROLES
from tenantlake.operators.access import org_plan_grants
from tenantlake.operators.roles import readable_orgs, readable_spaces
from tenantlake.sources.tables import Tables


def _with_group_total(pairs: DataFrame, group: str, name: str) -> DataFrame:
    totals = pairs.groupBy(group).agg(F.count(F.lit(1)).alias(name))
    return pairs.join(totals, group)


def org_users(t: Tables) -> DataFrame:
    """(organization_id, user_id, username, total_users) for users holding any org role in an org."""
    pairs = readable_orgs(t["role_grants"], t["users"], t["organizations"]).withColumnRenamed("viewer_id", "user_id")
    users = t["users"].select(F.col("id").alias("user_id"), "username")
    return (_with_group_total(pairs, "organization_id", "total_users").join(users, "user_id")
            .select("organization_id", "user_id", "username", "total_users"))


def space_users(t: Tables) -> DataFrame:
    """(space_id, user_id, username, total_users) for users holding any space role in a space."""
    pairs = readable_spaces(t["role_grants"], t["users"], t["spaces"]).withColumnRenamed("viewer_id", "user_id")
    users = t["users"].select(F.col("id").alias("user_id"), "username")
    return (_with_group_total(pairs, "space_id", "total_users").join(users, "user_id")
            .select("space_id", "user_id", "username", "total_users"))


def _count_into(base: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    return base.join(counts, "organization_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def tenant_summary(t: Tables) -> DataFrame:
    """Per organization: spaces, members, service instances, private domains and audit events."""
    orgs = t["organizations"].select(F.col("id").alias("organization_id"), F.col("guid").alias("organization_guid"))
    spaces = t["spaces"].select(F.col("id").alias("space_id"), "organization_id")
    n_spaces = spaces.groupBy("organization_id").agg(F.count(F.lit(1)).alias("spaces"))
    g = t["role_grants"]
    org_members = (g.where(F.col("role").startswith("org_") & F.col("organization_id").isNotNull())
                   .select("organization_id", "user_id"))
    space_members = (g.where(F.col("role").startswith("space_") & F.col("space_id").isNotNull())
                     .select("space_id", "user_id").distinct().join(spaces, "space_id")
                     .select("organization_id", "user_id"))
    members = (org_members.unionByName(space_members).groupBy("organization_id")
               .agg(F.count_distinct("user_id").alias("members")))
    per_space = t["service_instances"].groupBy("space_id").agg(F.count(F.lit(1)).alias("_n"))
    instances = (per_space.join(spaces, "space_id").groupBy("organization_id")
                 .agg(F.sum("_n").cast("bigint").alias("instances")))
    domains = (t["domains"].where(F.col("owning_organization_id").isNotNull())
               .groupBy(F.col("owning_organization_id").alias("organization_id"))
               .agg(F.count(F.lit(1)).alias("private_domains")))
    events = (t["audit_events"].where(F.col("organization_guid").isNotNull())
              .groupBy("organization_guid").agg(F.count_distinct("id").alias("events")))
    out = orgs
    for counts, name in ((n_spaces, "spaces"), (members, "members"), (instances, "instances"),
                         (domains, "private_domains")):
        out = _count_into(out, counts, name)
    out = out.join(events, "organization_guid", "left").withColumn("events", F.coalesce("events", F.lit(0)))
    return out.select("organization_id", "spaces", "members", "instances", "private_domains",
                      F.col("events").cast("bigint").alias("events"))


def plan_adoption(t: Tables) -> DataFrame:
    """Per plan: visibility kind, granting organizations, instances on it and organizations using it."""
    plans = t["service_plans"].select("id", "public")
    granted = (org_plan_grants(t["organizations"]).groupBy(F.col("plan_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("granted_orgs")))
    si = t["service_instances"].select(F.col("service_plan_id").alias("id"), "space_id")
    per_space = si.groupBy("id", "space_id").agg(F.count(F.lit(1)).alias("_n"))
    spaces = t["spaces"].select(F.col("id").alias("space_id"), "organization_id")
    instances = per_space.groupBy("id").agg(F.sum("_n").cast("bigint").alias("instances"))
    using = (per_space.join(spaces, "space_id").groupBy("id")
             .agg(F.count_distinct("organization_id").alias("using_orgs")))
    out = plans.join(granted, "id", "left").join(instances, "id", "left").join(using, "id", "left")
    kind = (F.when(F.col("public"), F.lit("public"))
            .when(F.coalesce(F.col("granted_orgs"), F.lit(0)) > 0, F.lit("organization")).otherwise(F.lit("admin")))
    return out.select("id", kind.alias("kind"), F.coalesce("granted_orgs", F.lit(0)).alias("granted_orgs"),
                      F.coalesce("instances", F.lit(0)).alias("instances"),
                      F.coalesce("using_orgs", F.lit(0)).alias("using_orgs"))


def keys_per_org(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """(organization_id, keys_used): keys counted per instance first, then rolled up to the owning org."""
    keys = t["service_keys"] if keys is None else keys
    per_instance = keys.groupBy(F.col("service_instance_id").alias("instance_id")).agg(F.count(F.lit(1)).alias("_n"))
    instances = t["service_instances"].select(F.col("id").alias("instance_id"), "space_id")
    spaces = t["spaces"].select(F.col("id").alias("space_id"), "organization_id")
    return (per_instance.join(instances, "instance_id").join(spaces, "space_id")
            .groupBy("organization_id").agg(F.sum("_n").cast("bigint").alias("keys_used")))


def org_key_limits(t: Tables) -> DataFrame:
    """(organization_id, quota_id, key_limit): NULL limit when the quota id is NULL or unknown."""
    quotas = t["quota_definitions"].select(F.col("id").alias("quota_id"), F.col("total_service_keys").alias("key_limit"))
    return (t["organizations"].select(F.col("id").alias("organization_id"), F.col("quota_definition_id").alias("quota_id"))
            .join(quotas, "quota_id", "left"))


def service_key_usage_by_org(t: Tables) -> DataFrame:
    """Per organization: keys used against its quota's key limit."""
    out = org_key_limits(t).join(keys_per_org(t), "organization_id", "left")
    used = F.coalesce("keys_used", F.lit(0)).cast("bigint")
    over = F.when(F.col("key_limit").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.col("key_limit") != -1) & (used > F.col("key_limit")))
    return out.select("organization_id", used.alias("keys_used"), "key_limit", over.alias("over_limit"))


# Every foreign reference a snapshot carries: (child table, column, parent table, parent key, is a list).
REFERENCES = (
    ("organizations", "quota_definition_id", "quota_definitions", "id", False),
    ("users", "default_space_id", "spaces", "id", False),
    ("role_grants", "user_id", "users", "id", False),
    ("role_grants", "organization_id", "organizations", "id", False),
    ("role_grants", "space_id", "spaces", "id", False),
    ("service_instances", "space_id", "spaces", "id", False),
    ("service_instances", "service_plan_id", "service_plans", "id", False),
    ("service_keys", "service_instance_id", "service_instances", "id", False),
    ("domains", "owning_organization_id", "organizations", "id", False),
    ("organizations", "visible_plan_ids", "service_plans", "id", True),
    ("service_instances", "shared_space_guids", "spaces", "guid", True),
)


def dangling_reference_report(t: Tables) -> DataFrame:
    """(table_name, column_name, missing_value, rows) for every reference naming a missing row.

    Each reference is counted per value first, and only the distinct values
    meet the parent keys in an anti join.
    """
    parts = []
    for child, column, parent, key, is_list in REFERENCES:
        values = t[child].select(F.explode(column).alias("v") if is_list else F.col(column).alias("v"))
        counts = values.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
        parents = t[parent].select(F.col(key).alias("v"))
        missing = counts.join(parents, "v", "left_anti")
        parts.append(missing.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                    F.col("v").cast("string").alias("missing_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_type_weights(events: DataFrame) -> DataFrame:
    """(type, events, share): distinct events per type and their share of all distinct events.

    The per-type table has one row per type, so the share's total is taken
    over that small table.
    """
    per_type = events.where(F.col("type").isNotNull()).groupBy("type").agg(F.count_distinct("id").alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return per_type.select("type", "events", (F.col("events") / total).cast("double").alias("share"))


# Relative standard deviation of the optional distinct-count sketch.
ACTOR_SKETCH_RSD = 0.02


def approx_distinct_actors_by_org(events: DataFrame, method: str = "exact", rsd: float = ACTOR_SKETCH_RSD) -> DataFrame:
    """(organization_guid, actors, events): distinct actors and distinct events per organization.

    ``method="exact"`` (the default) counts distinct (organization, actor)
    pairs with a two-phase aggregate: pairs are deduplicated inside each task
    and shuffled on the pair, so a hot organization spreads over all reducers.
    ``method="sketch"`` uses HyperLogLog instead, which ships a fixed-size
    sketch per group but can miss a 5% bound on small groups, where a single
    register collision is already a large relative error.
    """
    scoped = events.where(F.col("organization_guid").isNotNull())
    n_events = scoped.select("organization_guid", "id").distinct().groupBy("organization_guid").agg(
        F.count(F.lit(1)).alias("events"))
    if method == "sketch":
        actors = scoped.groupBy("organization_guid").agg(F.approx_count_distinct("actor", rsd).alias("actors"))
    elif method == "exact":
        actors = (scoped.where(F.col("actor").isNotNull()).select("organization_guid", "actor").distinct()
                  .groupBy("organization_guid").agg(F.count(F.lit(1)).alias("actors")))
    else:
        raise ValueError(f"unknown method {method!r}")
    return (n_events.join(actors, "organization_guid", "left")
            .select("organization_guid", F.coalesce(F.col("actors"), F.lit(0)).cast("double").alias("actors"), "events"))


def heavy_hitter_orgs(events: DataFrame, share: float = 0.01) -> DataFrame:
    """(organization_guid, events) for organizations holding more than ``share`` of all distinct events.

    Distinct (organization, event) pairs are counted with a two-phase
    aggregate, so the hot organization is spread over every task before the
    final per-organization sum; the total is one more tiny aggregate.
    """
    pairs = events.select("organization_guid", "id").distinct()
    per_org = (pairs.where(F.col("organization_guid").isNotNull()).groupBy("organization_guid")
               .agg(F.count(F.lit(1)).alias("events")))
    # The total is one number, counted first and compared as a literal.
    total = events.agg(F.count_distinct("id")).first()[0] or 0
    return (per_org.where(F.col("events") > F.lit(total).cast("bigint") * F.lit(share))
            .select("organization_guid", F.col("events").cast("double").alias("events")))


def fanout_profile(t: Tables) -> DataFrame:
    """(relation, children, parents): how many parents of each relation have that many children, 0 included.

    Children are counted per parent key before they meet the parents, so a
    parent with very many children costs one partial count per task.
    """
    grants = t["role_grants"].where(F.col("role").isin(*ORG_ROLES)).select("organization_id", "user_id").distinct()
    plans = t["organizations"].select(F.explode(F.array_distinct("visible_plan_ids")).alias("plan_id"))
    relations = {
        "quota_organizations": ("quota_definitions", t["organizations"], "quota_definition_id"),
        "organization_spaces": ("organizations", t["spaces"], "organization_id"),
        "organization_domains": ("organizations", t["domains"], "owning_organization_id"),
        "organization_members": ("organizations", grants.where(F.col("user_id").isNotNull()), "organization_id"),
        "space_instances": ("spaces", t["service_instances"], "space_id"),
        "plan_organizations": ("service_plans", plans, "plan_id"),
        "plan_instances": ("service_plans", t["service_instances"], "service_plan_id"),
        "instance_keys": ("service_instances", t["service_keys"], "service_instance_id"),
    }
    sizes = []
    for relation, (parent, children, key) in relations.items():
        counted = children.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("children"))
        sizes.append(t[parent].select("id").join(counted, "id", "left").select(
            F.lit(relation).alias("relation"), F.coalesce("children", F.lit(0)).cast("bigint").alias("children")))
    groups = F.array_distinct(F.filter(F.transform("security_groups", lambda g: g["guid"]), lambda g: g.isNotNull()))
    sizes.append(t["spaces"].select(F.lit("space_security_groups").alias("relation"),
                                    F.when(F.col("security_groups").isNull(), F.lit(0)).otherwise(F.size(groups))
                                    .cast("bigint").alias("children")))
    return reduce(DataFrame.unionByName, sizes).groupBy("relation", "children").agg(F.count(F.lit(1)).alias("parents"))
