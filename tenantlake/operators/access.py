"""Per-user visibility: what every user can read, answered in one job for all users.

Each function takes a :class:`~tenantlake.sources.tables.Tables` map and
returns one row per (viewer, resource).  Readable organizations come from
organization roles and readable spaces from space roles; the two are never
mixed.  Visibility through several keys is a union of equi-joins on narrow
key columns, deduplicated once, with wide payload columns joined last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.operators.paging import top_per_group
from tenantlake.operators.roles import all_roles, readable_orgs, readable_spaces
from tenantlake.sources.tables import Tables

# Events of one organization that meet its viewers in one go.
EVENTS_PER_SHARE = 1000


def _orgs(t: Tables) -> DataFrame:
    return readable_orgs(t["role_grants"], t["users"], t["organizations"])


def _spaces(t: Tables) -> DataFrame:
    return readable_spaces(t["role_grants"], t["users"], t["spaces"])


def visible_orgs(t: Tables) -> DataFrame:
    """(viewer_id, id, guid, name, quota_definition_id) for every readable organization."""
    orgs = t["organizations"].select(F.col("id").alias("organization_id"), "guid", "name", "quota_definition_id")
    return (_orgs(t).join(orgs, "organization_id")
            .select("viewer_id", F.col("organization_id").alias("id"), "guid", "name", "quota_definition_id"))


def visible_spaces(t: Tables) -> DataFrame:
    """(viewer_id, id, guid, name, organization_id) for every readable space."""
    spaces = t["spaces"].select(F.col("id").alias("space_id"), "guid", "name", "organization_id")
    return (_spaces(t).join(spaces, "space_id")
            .select("viewer_id", F.col("space_id").alias("id"), "guid", "name", "organization_id"))


def visible_quotas(t: Tables) -> DataFrame:
    """Quotas used by a readable organization; NULL or unknown quota ids give nothing."""
    org_quota = t["organizations"].select(F.col("id").alias("organization_id"),
                                          F.col("quota_definition_id").alias("quota_id"))
    pairs = (_orgs(t).join(org_quota, "organization_id").where(F.col("quota_id").isNotNull())
             .select("viewer_id", "quota_id").distinct())
    quotas = t["quota_definitions"].select(F.col("id").alias("quota_id"), "guid", "name", "total_service_keys",
                                           "total_routes")
    return pairs.join(quotas, "quota_id").select("viewer_id", F.col("quota_id").alias("id"), "guid", "name",
                                                 "total_service_keys", "total_routes")


def visible_domains(t: Tables) -> DataFrame:
    """Shared domains once with a NULL viewer (they stand for every viewer), plus private
    domains per viewer that reads the owning organization.

    Shared domains are never multiplied by the number of viewers.
    """
    d = t["domains"].select("id", "guid", "name", "owning_organization_id")
    shared = (d.where(F.col("owning_organization_id").isNull())
              .select(F.lit(None).cast("bigint").alias("viewer_id"), "id", "guid", "name",
                      F.lit(True).alias("shared")))
    private = d.where(F.col("owning_organization_id").isNotNull()).withColumnRenamed(
        "owning_organization_id", "organization_id")
    readable = (_orgs(t).join(private, "organization_id")
                .select("viewer_id", "id", "guid", "name", F.lit(False).alias("shared")))
    return shared.unionByName(readable)


def visible_isolation_segments(t: Tables) -> DataFrame:
    """(viewer_id, segment_guid, orgs): segments linked to readable organizations."""
    links = (t["organizations"].where(F.col("isolation_segment_guid").isNotNull())
             .select(F.col("id").alias("organization_id"), F.col("isolation_segment_guid").alias("segment_guid")))
    return (_orgs(t).join(links, "organization_id")
            .groupBy("viewer_id", "segment_guid").agg(F.count_distinct("organization_id").alias("orgs")))


def space_security_groups(spaces: DataFrame) -> DataFrame:
    """Distinct (space_id, guid, name) entries of every space's security group list."""
    return (spaces.select(F.col("id").alias("space_id"), F.explode("security_groups").alias("g"))
            .select("space_id", F.col("g.guid").alias("guid"), F.col("g.name").alias("name"))
            .where(F.col("guid").isNotNull()).distinct())


def visible_security_groups(t: Tables) -> DataFrame:
    """(viewer_id, guid, name) for groups running in a readable space."""
    groups = space_security_groups(t["spaces"])
    return (_spaces(t).join(groups, "space_id")
            .groupBy("viewer_id", "guid").agg(F.min("name").alias("name")))


def instance_space_links(t: Tables) -> DataFrame:
    """(instance_id, space_id, owned): the owning space, and every existing space it is shared into.

    A share into the owning space is the same link as owning it.
    """
    si = t["service_instances"]
    owned = si.select(F.col("id").alias("instance_id"), "space_id", F.lit(True).alias("owned"))
    shared_guids = (si.select(F.col("id").alias("instance_id"), F.col("space_id").alias("owner_space_id"),
                              F.explode("shared_space_guids").alias("space_guid"))
                    .where(F.col("space_guid").isNotNull()).distinct())
    space_ids = t["spaces"].select(F.col("guid").alias("space_guid"), F.col("id").alias("space_id"))
    shared = (shared_guids.join(space_ids, "space_guid")
              .select("instance_id", "space_id", (F.col("space_id") == F.col("owner_space_id")).alias("owned")))
    return owned.unionByName(shared)


def reachable_instances(t: Tables) -> DataFrame:
    """(viewer_id, instance_id, owned) for instances owned by, or shared into, a readable space."""
    return (_spaces(t).join(instance_space_links(t), "space_id")
            .groupBy("viewer_id", "instance_id").agg(F.max(F.col("owned").cast("int")).alias("owned")))


def visible_service_instances(t: Tables) -> DataFrame:
    """(viewer_id, id, guid, name, space_id, service_plan_id, shared) for instances owned by,
    or shared into, a readable space.  ``shared`` is true when sharing is the only way in."""
    reach = reachable_instances(t)
    payload = t["service_instances"].select(F.col("id").alias("instance_id"), "guid", "name", "space_id",
                                            "service_plan_id")
    return (reach.join(payload, "instance_id")
            .select("viewer_id", F.col("instance_id").alias("id"), "guid", "name", "space_id", "service_plan_id",
                    (F.col("owned") == 0).alias("shared")))


def org_plan_grants(organizations: DataFrame) -> DataFrame:
    """Distinct (organization_id, plan_id) pairs from each organization's granted plan list."""
    return (organizations.select(F.col("id").alias("organization_id"), F.explode("visible_plan_ids").alias("plan_id"))
            .where(F.col("plan_id").isNotNull()).distinct())


def visible_service_plans(t: Tables) -> DataFrame:
    """Public plans once with a NULL viewer, plus private plans per viewer reading a granted org."""
    plans = t["service_plans"].select("id", "guid", "name", "service_label", "public")
    public = plans.where(F.col("public")).select(F.lit(None).cast("bigint").alias("viewer_id"), "id", "guid", "name",
                                                 "service_label", "public")
    granted = (_orgs(t).join(org_plan_grants(t["organizations"]), "organization_id")
               .select("viewer_id", F.col("plan_id").alias("id")).distinct())
    private = granted.join(plans.where(~F.col("public")), "id").select("viewer_id", "id", "guid", "name",
                                                                        "service_label", "public")
    return public.unionByName(private)


def distinct_events(events: DataFrame, *columns: str, within: Sequence[str] = ()) -> DataFrame:
    """Events with repeated rows collapsed: rows equal in id are copies.

    Copies are equal in all other columns too, so events that are dealt out by the
    columns ``within`` need not be shuffled again to find them.
    """
    cols = list(dict.fromkeys(("id",) + columns))
    return events.select(*cols).dropDuplicates([*within, "id"])


def org_viewers(t: Tables) -> DataFrame:
    """Distinct (viewer_id, organization_guid) of readable organizations, as events name them."""
    guids = t["organizations"].select(F.col("id").alias("organization_id"), F.col("guid").alias("organization_guid"))
    return _orgs(t).join(guids, "organization_id").select("viewer_id", "organization_guid").distinct()


def space_viewers(t: Tables) -> DataFrame:
    """Distinct (viewer_id, space_guid) of readable spaces, as events name them."""
    guids = t["spaces"].select(F.col("id").alias("space_id"), F.col("guid").alias("space_guid"))
    return _spaces(t).join(guids, "space_id").select("viewer_id", "space_guid").distinct()


def event_classes(t: Tables) -> DataFrame:
    """(organization_guid, space_guid, _n): how many events name the same organization, if any, and the same space."""
    return (t["audit_events"].where(F.col("space_guid").isNotNull()).groupBy("organization_guid", "space_guid")
            .agg(F.count(F.lit(1)).alias("_n")))


def space_only_viewers(t: Tables) -> DataFrame:
    """Distinct (organization_guid, space_guid, viewer_id, _n): who can read the ``_n`` events of an
    organization and space through the space, but not through the organization.

    Events that name the same organization and the same space are readable by
    the same users, so who they are is settled once for all of them.
    """
    return event_classes(t).join(space_viewers(t), "space_guid").join(
        org_viewers(t), ["viewer_id", "organization_guid"], "left_anti")


def meet_in_shares(events: DataFrame, viewers: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """(viewer_id, id, type, timestamp) for every distinct event and each of the ``viewers`` equal to it in ``keys``.

    ``_n`` is the number of events with the same keys, in ``viewers`` and in ``counts``.  Many such
    events are cut into shares of about ``EVENTS_PER_SHARE``, each of which meets all its viewers, so no
    task makes all of their pairs.  Copies of an event fall into the same share and are dropped there.
    """
    shares = F.ceil(F.col("_n") / EVENTS_PER_SHARE)
    # At most one row for every EVENTS_PER_SHARE events, so broadcasting it is safe.
    crowded = F.broadcast(counts.where(F.col("_n") > EVENTS_PER_SHARE).select(*keys, shares.alias("_shares")))
    # A given number of partitions is kept: the pairs are many more than the rows that they are made of.
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [*keys, "_share"]
    dealt = (events.join(crowded, keys, "left")
             .withColumn("_share", F.pmod(F.xxhash64("id"), F.coalesce("_shares", F.lit(1))))
             .select(*by, "id", "type", "timestamp").repartition(parts, *by))
    readers = viewers.select("viewer_id", *keys, F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)).alias("_share"))
    return distinct_events(dealt, *by, "type", "timestamp", within=by).join(readers, by).select(
        "viewer_id", "id", "type", "timestamp")


def visible_events(t: Tables) -> DataFrame:
    """(viewer_id, id, type, timestamp) for every readable event.

    Events meet those who read their organization, then those who read only their
    space, so every pair of viewer and event is made just once and never shuffled.
    """
    by_org = t["audit_events"].where(F.col("organization_guid").isNotNull())
    per_org = by_org.groupBy("organization_guid").agg(F.count(F.lit(1)).alias("_n"))
    from_org = meet_in_shares(by_org, org_viewers(t).join(per_org, "organization_guid"), per_org, ["organization_guid"])

    def keyed(rows: DataFrame) -> DataFrame:
        """With ``_org``, equal where both name the same organization or both name none."""
        return rows.withColumn("_org", F.coalesce(F.concat(F.lit("/"), "organization_guid"), F.lit("")))

    by_space = t["audit_events"].where(F.col("space_guid").isNotNull())
    from_space = meet_in_shares(keyed(by_space), keyed(space_only_viewers(t)), keyed(event_classes(t)), ["_org", "space_guid"])
    return from_org.unionByName(from_space)


def visible_roles(t: Tables) -> DataFrame:
    """(viewer_id, role, user_id, organization_id, space_id): any user's org-role grants in
    readable organizations and space-role grants in readable spaces."""
    grants = all_roles(t["role_grants"], t["spaces"]).drop("first_granted_at")
    org_grants = grants.where(F.col("role").startswith("org_") & F.col("organization_id").isNotNull())
    space_grants = grants.where(~F.col("role").startswith("org_") & F.col("space_id").isNotNull())
    by_org = _orgs(t).join(org_grants, "organization_id")
    by_space = _spaces(t).join(space_grants, "space_id")
    cols = ["viewer_id", "role", "user_id", "organization_id", "space_id"]
    return by_org.select(*cols).unionByName(by_space.select(*cols))


def newest_visible_events(t: Tables, k: int) -> DataFrame:
    """(viewer_id, id, type, timestamp, rank, total_results): every user's ``k`` newest readable events.

    A user's newest events are among the newest ``k`` of the organizations and
    spaces that user can read, so only those meet the viewers, never all pairs
    of viewer and event.  Totals add up event counts: those of readable
    organizations and of readable spaces, less those counted by both.
    """
    newest = [F.col("timestamp").desc(), F.col("id").desc()]
    events = distinct_events(t["audit_events"], "organization_guid", "space_guid", "type", "timestamp")
    sides = [(org_viewers(t), "organization_guid"), (space_viewers(t), "space_guid")]
    counts = events.groupBy("organization_guid", "space_guid").agg(F.count(F.lit(1)).alias("n"))
    pages, sums = [], []
    for viewers, key in sides:
        top = top_per_group(events.where(F.col(key).isNotNull()), [key], newest, k, "_newest")
        pages.append(viewers.join(top, key).select("viewer_id", "id", "type", "timestamp"))
        sums.append(viewers.join(counts.groupBy(key).agg(F.sum("n").alias("n")), key).select("viewer_id", "n"))
    both = sides[1][0].join(counts, "space_guid").join(sides[0][0], ["viewer_id", "organization_guid"])
    totals = (sums[0].unionByName(sums[1]).unionByName(both.select("viewer_id", (-F.col("n")).alias("n")))
              .groupBy("viewer_id").agg(F.sum("n").alias("total_results")))
    page = top_per_group(pages[0].unionByName(pages[1]).dropDuplicates(["viewer_id", "id"]), ["viewer_id"], newest, k)
    return page.join(totals, "viewer_id")
