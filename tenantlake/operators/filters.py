"""Filters by key lists, names, types, times and scopes.

List parameters follow one rule everywhere: ``None`` is no filter, an empty
list matches nothing, values within a list are ORed, separate lists are
ANDed, and repeated values count once.  A Python list becomes an ``isin``
predicate, which reaches the Parquet scan as a pushed filter; a DataFrame of
keys becomes a ``left_semi`` join, which adaptive execution broadcasts when
its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.text import DEFAULT_PREFIX, has_prefix
from tenantlake.operators.access import distinct_events, org_plan_grants, space_security_groups
from tenantlake.operators.paging import global_top
from tenantlake.operators.roles import all_roles, readable_orgs
from tenantlake.sources.tables import Tables

Keys = Sequence | DataFrame | None


def match_keys(df: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``keys``."""
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        first = keys.columns[0]
        k = keys.select(F.col(first).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        return df.join(k, df[column] == k["_key"], "left_semi")
    values = list(dict.fromkeys(v for v in keys if v is not None))
    return df.where(F.col(column).isin(values))


def key_values(spark, keys: Keys, name: str, dtype: str = "string") -> DataFrame | None:
    """The distinct keys as a one-column DataFrame, or ``None`` for no filter."""
    if keys is None:
        return None
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast(dtype).alias(name)).where(F.col(name).isNotNull()).distinct()
    values = list(dict.fromkeys(v for v in keys if v is not None))
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def display_name(df: DataFrame) -> Column:
    """``name``, falling back to ``username`` when the name is empty; users show their username."""
    cols = set(df.columns)
    if "name" in cols and "username" in cols:
        return F.when(F.col("name").isNull() | (F.col("name") == ""), F.col("username")).otherwise(F.col("name"))
    if "name" in cols:
        return F.col("name")
    return F.col("username")


def filter_by_prefix(df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """(id, guid, display_name) of rows whose display name starts with ``prefix-`` exactly."""
    shown = df.select("id", "guid", display_name(df).alias("display_name"))
    return shown.where(has_prefix("display_name", prefix))


def lookup_by_name(df: DataFrame, kind: str, names: Keys, name_col: str = "name") -> DataFrame:
    """(kind, requested_name, id, guid, matches) for resources whose name equals a requested name.

    The table is cut to the requested names first, so counting duplicates
    per name only touches matching rows.
    """
    hits = match_keys(df.select("id", "guid", F.col(name_col).alias("requested_name"))
                      .where(F.col("requested_name").isNotNull()), "requested_name", names)
    counts = hits.groupBy("requested_name").agg(F.count(F.lit(1)).alias("matches"))
    return hits.join(counts, "requested_name").select(F.lit(kind).alias("kind"), "requested_name", "id", "guid",
                                                      "matches")


def events_by_type(events: DataFrame, types: Keys, k: int) -> DataFrame:
    """The newest ``k`` distinct events of the listed types, with their rank and the match total."""
    matching = distinct_events(match_keys(events, "type", types), "type", "actor", "actee", "timestamp")
    top = global_top(matching, [F.col("timestamp").desc(), F.col("id").desc()], k, "rank")
    # The match total is one number, counted first and attached to the page as a literal.
    total = matching.count()
    return top.select("id", "type", "actor", "actee", "timestamp", "rank",
                      F.lit(total).cast("bigint").alias("total_results"))


def events_by_target(events: DataFrame, targets: Keys) -> DataFrame:
    """Distinct events whose ``actee`` is listed."""
    return distinct_events(match_keys(events, "actee", targets), "actee", "actee_type", "type", "timestamp")


def events_after(events: DataFrame, instant: str, types: Keys = None) -> DataFrame:
    """Distinct events of the listed types with ``timestamp`` strictly after ``instant`` (UTC).

    On an audit table partitioned by ``event_date`` (as the streaming ingest
    writes it), the same bound on the date prunes every earlier partition
    before any file is opened.
    """
    bound = F.lit(instant).cast("timestamp_ntz")
    recent = events.where(F.col("timestamp") > bound)
    if "event_date" in events.columns:
        recent = recent.where(F.col("event_date") >= F.to_date(bound))
    recent = match_keys(recent, "type", types)
    return distinct_events(recent, "type", "timestamp", "created_at")


def roles_by_type(role_grants: DataFrame, spaces: DataFrame, types: Keys) -> DataFrame:
    """Distinct grants whose role is listed, with a space role's organization from its space."""
    grants = all_roles(match_keys(role_grants, "role", types), spaces)
    return grants.select("role", "user_id", "organization_id", "space_id")


def _guid_ids(table: DataFrame, guids: Keys, id_name: str) -> DataFrame | None:
    if guids is None:
        return None
    return match_keys(table.select("id", "guid"), "guid", guids).select(F.col("id").alias(id_name))


def roles_by_scope(t: Tables, org_guids: Keys = None, space_guids: Keys = None) -> DataFrame:
    """Distinct grants in listed organizations and on listed spaces (both lists ANDed).

    A space role belongs to its space's organization for the org filter.
    """
    grants = all_roles(t["role_grants"], t["spaces"]).select("role", "user_id", "organization_id", "space_id")
    org_ids = _guid_ids(t["organizations"], org_guids, "organization_id")
    if org_ids is not None:
        grants = grants.join(org_ids, "organization_id", "left_semi")
    space_ids = _guid_ids(t["spaces"], space_guids, "space_id")
    if space_ids is not None:
        grants = grants.where(~F.col("role").startswith("org_")).join(space_ids, "space_id", "left_semi")
    return grants.select("role", "user_id", "organization_id", "space_id")


def org_domains(t: Tables, org_guids: Keys, viewer_id: int | None = None) -> DataFrame:
    """(organization_guid, domain_id, domain_name, shared) for each listed existing organization:
    its private domains plus every shared domain.  With a viewer, organizations that user cannot
    read give no rows."""
    orgs = match_keys(t["organizations"].select(F.col("id").alias("organization_id"),
                                                F.col("guid").alias("organization_guid")), "organization_guid", org_guids)
    orgs = orgs.distinct()
    readable = _viewer_orgs(t, viewer_id)
    if readable is not None:
        orgs = orgs.join(readable, "organization_id", "left_semi")
    d = t["domains"].select(F.col("id").alias("domain_id"), F.col("name").alias("domain_name"),
                            F.col("owning_organization_id").alias("organization_id"))
    private = (d.where(F.col("organization_id").isNotNull()).join(orgs, "organization_id")
               .select("organization_guid", "domain_id", "domain_name", F.lit(False).alias("shared")))
    shared_domains = d.where(F.col("organization_id").isNull()).drop("organization_id")
    # The result is every such pair, so there is no key to join on.
    shared = (orgs.select("organization_guid").crossJoin(shared_domains)
              .select("organization_guid", "domain_id", "domain_name", F.lit(True).alias("shared")))
    return private.unionByName(shared)


def _viewer_orgs(t: Tables, viewer_id: int | None) -> DataFrame | None:
    if viewer_id is None:
        return None
    pairs = readable_orgs(t["role_grants"], t["users"], t["organizations"])
    return pairs.where(F.col("viewer_id") == F.lit(viewer_id)).select("organization_id")


def segment_orgs(t: Tables, segment_guids: Keys, viewer_id: int | None = None) -> DataFrame:
    """(segment_guid, organization_id, organization_name) for listed segments and readable organizations."""
    orgs = t["organizations"].select(F.col("isolation_segment_guid").alias("segment_guid"),
                                     F.col("id").alias("organization_id"), F.col("name").alias("organization_name"))
    orgs = match_keys(orgs.where(F.col("segment_guid").isNotNull()), "segment_guid", segment_guids)
    readable = _viewer_orgs(t, viewer_id)
    if readable is not None:
        orgs = orgs.join(readable, "organization_id", "left_semi")
    return orgs


def security_groups_by_space(spaces: DataFrame, space_guids: Keys) -> DataFrame:
    """(guid, name, spaces) for groups running in any listed space."""
    listed = match_keys(spaces, "guid", space_guids)
    return (space_security_groups(listed).groupBy("guid")
            .agg(F.min("name").alias("name"), F.count_distinct("space_id").alias("spaces")))


def _instances(t: Tables) -> DataFrame:
    return t["service_instances"].select("id", "guid", "name", "space_id", "service_plan_id", "shared_space_guids")


def _shared_into(instances: DataFrame) -> DataFrame:
    return (instances.select(F.col("id").alias("instance_id"), F.explode("shared_space_guids").alias("space_guid"))
            .where(F.col("space_guid").isNotNull()).distinct())


def instances_by_org(t: Tables, org_guids: Keys, include_shared: bool = False) -> DataFrame:
    """Instances whose owning space is in a listed organization (optionally also those shared
    into such a space), with the owning space's organization."""
    org_ids = _guid_ids(t["organizations"], org_guids, "organization_id")
    spaces = t["spaces"].select(F.col("id").alias("space_id"), F.col("guid").alias("space_guid"), "organization_id")
    listed_spaces = spaces if org_ids is None else spaces.join(org_ids, "organization_id", "left_semi")
    si = _instances(t)
    owned = si.join(listed_spaces.select("space_id"), "space_id", "left_semi").select("id")
    hits = owned
    if include_shared:
        shared = (_shared_into(si).join(listed_spaces.select("space_guid"), "space_guid", "left_semi")
                  .select(F.col("instance_id").alias("id")))
        hits = owned.unionByName(shared).distinct()
    return (si.join(hits, "id", "left_semi").join(spaces.select("space_id", "organization_id"), "space_id", "left")
            .select("id", "guid", "name", "space_id", "organization_id"))


def instances_by_space(t: Tables, space_guids: Keys, include_shared: bool = False) -> DataFrame:
    """Instances owned by a listed space (optionally also those shared into one)."""
    space_ids = _guid_ids(t["spaces"], space_guids, "space_id")
    si = _instances(t)
    owned = si if space_ids is None else si.join(space_ids, "space_id", "left_semi")
    hits = owned.select("id")
    if include_shared:
        shared = match_keys(_shared_into(si), "space_guid", space_guids).select(F.col("instance_id").alias("id"))
        hits = hits.unionByName(shared).distinct()
    return si.join(hits, "id", "left_semi").select("id", "guid", "name", "space_id", "service_plan_id")


def instances_by_plan(t: Tables, plan_guids: Keys = None, plan_names: Keys = None) -> DataFrame:
    """Instances on plans picked by guid and by exact name (the two lists ANDed)."""
    plans = t["service_plans"].select(F.col("id").alias("service_plan_id"), "guid", F.col("name").alias("plan_name"))
    plans = match_keys(match_keys(plans, "guid", plan_guids), "plan_name", plan_names)
    return (_instances(t).join(plans.select("service_plan_id", "plan_name"), "service_plan_id")
            .select("id", "guid", "name", "service_plan_id", "plan_name"))


def visible_plan_ids(t: Tables, viewer_id: int | None) -> DataFrame:
    """Ids of the plans a viewer sees: every plan for the administrator (``None``), else public
    plans plus plans granted to an organization the viewer reads."""
    plans = t["service_plans"].select("id", "public")
    if viewer_id is None:
        return plans.select("id")
    readable = _viewer_orgs(t, viewer_id)
    granted = org_plan_grants(t["organizations"]).join(readable, "organization_id", "left_semi")
    return (plans.where(F.col("public")).select("id")
            .unionByName(granted.select(F.col("plan_id").alias("id"))).distinct())


def plans_by_offering(t: Tables, service_guids: Keys, viewer_id: int | None = None) -> DataFrame:
    """Visible plans of the listed service offerings."""
    plans = match_keys(t["service_plans"].select("id", "guid", "name", "service_guid", "public"), "service_guid",
                       service_guids)
    return plans.join(visible_plan_ids(t, viewer_id), "id", "left_semi")


def plans_by_instance(t: Tables, instance_guids: Keys, viewer_id: int | None = None) -> DataFrame:
    """Distinct visible plans behind the listed instances, with how many listed instances use each."""
    listed = match_keys(t["service_instances"].select("id", "guid", "service_plan_id"), "guid", instance_guids)
    per_plan = listed.groupBy(F.col("service_plan_id").alias("id")).agg(F.count_distinct("id").alias("instances"))
    plans = t["service_plans"].select("id", "guid", "name").join(visible_plan_ids(t, viewer_id), "id", "left_semi")
    return plans.join(per_plan, "id").select("id", "guid", "name", "instances")


def plans_by_scope(t: Tables, org_guids: Keys = None, space_guids: Keys = None) -> DataFrame:
    """Plans that are public, or granted both to a listed org and to the org of a listed space."""
    plans = t["service_plans"].select("id", "guid", "name", "public")
    grants = org_plan_grants(t["organizations"])
    passing = plans.select("id")
    org_ids = _guid_ids(t["organizations"], org_guids, "organization_id")
    if org_ids is not None:
        by_org = grants.join(org_ids, "organization_id", "left_semi").select(F.col("plan_id").alias("id"))
        passing = passing.join(by_org, "id", "left_semi")
    if space_guids is not None:
        space_orgs = (match_keys(t["spaces"].select("guid", "organization_id"), "guid", space_guids)
                      .select("organization_id").distinct())
        by_space = grants.join(space_orgs, "organization_id", "left_semi").select(F.col("plan_id").alias("id"))
        passing = passing.join(by_space, "id", "left_semi")
    public = plans.where(F.col("public")).select("id")
    keep = passing.unionByName(public).distinct()
    return plans.join(keep, "id", "left_semi")


def plan_visibility(t: Tables, plan_guids: Keys, viewer_id: int | None = None) -> DataFrame:
    """(plan_guid, kind, orgs) for listed plans the viewer sees.

    ``kind`` is ``public``, ``organization`` (granted to some org) or
    ``admin``; ``orgs`` lists, ascending, the granted organizations the
    viewer reads (all of them for the administrator), empty unless the kind
    is ``organization``.
    """
    plans = match_keys(t["service_plans"].select("id", F.col("guid").alias("plan_guid"), "public"), "plan_guid",
                       plan_guids)
    plans = plans.join(visible_plan_ids(t, viewer_id), "id", "left_semi")
    grants = org_plan_grants(t["organizations"]).join(plans.select(F.col("id").alias("plan_id")), "plan_id",
                                                     "left_semi")
    granted_any = grants.select(F.col("plan_id").alias("id")).distinct().withColumn("granted", F.lit(True))
    readable = _viewer_orgs(t, viewer_id)
    seen = grants if readable is None else grants.join(readable, "organization_id", "left_semi")
    org_guid = t["organizations"].select(F.col("id").alias("organization_id"), F.col("guid").alias("org_guid"))
    seen_guids = (seen.join(org_guid, "organization_id")
                  .groupBy(F.col("plan_id").alias("id")).agg(F.sort_array(F.collect_set("org_guid")).alias("seen")))
    kind = (F.when(F.col("public"), F.lit("public"))
            .when(F.col("granted").isNotNull(), F.lit("organization")).otherwise(F.lit("admin")))
    empty = F.array().cast("array<string>")
    return (plans.join(granted_any, "id", "left").join(seen_guids, "id", "left")
            .select("plan_guid", kind.alias("kind"),
                    F.when(kind == "organization", F.coalesce("seen", empty)).otherwise(empty).alias("orgs")))
