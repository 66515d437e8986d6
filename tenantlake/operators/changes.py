"""Bulk changes: captured change requests applied to a snapshot as set operations.

A change job takes the current tables and a table of requests and returns
the next tables plus a per-request outcome.  Requests apply in the order of
``started_at`` then ``call_id``; where only the last request per key
matters, that is a ``max_by`` per key rather than a sequential replay, so
the work is a few joins and aggregates however many requests there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.hashing import hash_guid
from tenantlake.functions.text import path_part
from tenantlake.operators.lookups import look_up
from tenantlake.operators.ordinal import rank_within_groups, with_ordinal
from tenantlake.operators.summaries import keys_per_org
from tenantlake.session import ensure_checkpoint_dir
from tenantlake.sources.tables import Tables

GUID = "[0-9A-Za-z-]+"
KEY_REQUEST_PATH = "/v3/service_credential_bindings"
SEED = 42


def request_order() -> Column:
    """A sortable (started_at, call_id) pair: the order in which requests apply."""
    return F.struct("started_at", "call_id")


def body_field(path: str) -> Column:
    return F.get_json_object(F.col("request_body"), path)


# ---------------------------------------------------------------- column updates


def update_columns(df: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                   order: str | None = None) -> DataFrame:
    """``df`` with ``columns`` taken from ``updates`` on rows whose ``key`` matches.

    A matched row takes the update's value even when it is NULL, which a
    ``coalesce`` could not do; unmatched rows are unchanged.  When a key is
    updated more than once, the update with the largest ``order`` wins.
    """
    if order is None:
        latest = updates.select(key, *columns).dropDuplicates([key])
    else:
        latest = updates.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("_u")).select(
            key, *[F.col(f"_u.{c}").alias(c) for c in columns])
    staged = latest.select(F.col(key).alias("_key"), F.lit(True).alias("_matched"),
                           *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = df.join(staged, df[key] == staged["_key"], "left")
    return joined.select(*[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(
        df.schema[c].dataType).alias(c) if c in columns else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- service keys


def key_requests(calls: DataFrame) -> DataFrame:
    """(call_id, started_at, service_instance_guid, key_name) of captured key creations."""
    return (calls.where((F.col("method") == "POST") & (F.col("path") == KEY_REQUEST_PATH))
            .select("call_id", "started_at",
                    body_field("$.relationships.service_instance.data.guid").alias("service_instance_guid"),
                    body_field("$.name").alias("key_name")))


def admit_service_keys(t: Tables, calls: DataFrame | None = None) -> DataFrame:
    """(call_id, service_instance_guid, organization_id, accepted, reason, service_instance_id, key_name, started_at).

    An instance resolves to its space, organization and quota.  Requests of
    one organization are ranked by (started_at, call_id); a request is
    accepted when the key limit is -1 or existing keys + rank stay within it.
    """
    req = key_requests(t["api_calls"] if calls is None else calls)
    instances = t["service_instances"].select(F.col("guid").alias("service_instance_guid"),
                                              F.col("id").alias("service_instance_id"), "space_id")
    spaces = t["spaces"].select(F.col("id").alias("space_id"), F.col("organization_id").alias("space_org"))
    orgs = t["organizations"].select(F.col("id").alias("space_org"), F.lit(True).alias("_org_ok"),
                                     F.col("quota_definition_id").alias("quota_id"))
    quotas = t["quota_definitions"].select(F.col("id").alias("quota_id"), F.col("total_service_keys").alias("key_limit"))
    resolved = look_up(req, instances.dropDuplicates(["service_instance_guid"]), "service_instance_guid", "call_id")
    for parents, column in ((spaces, "space_id"), (orgs, "space_org"), (quotas, "quota_id")):
        resolved = look_up(resolved, parents, column, "call_id")
    resolved = resolved.withColumn("organization_id", F.when(F.col("_org_ok"), F.col("space_org")))
    # The resolved requests are sized by the request batch; materializing them once spares the ranking's
    # sampling, numbering and final join from resolving them again.
    ensure_checkpoint_dir(resolved.sparkSession)
    resolved = resolved.checkpoint(eager=True)
    known = resolved.where(F.col("organization_id").isNotNull())
    ranked = rank_within_groups(known.select("call_id", "started_at", "organization_id"), ["organization_id"],
                                ["started_at", "call_id"], "rank")
    used = keys_per_org(t)
    out = (look_up(resolved.join(ranked.select("call_id", "rank"), "call_id", "left"), used, "organization_id", "call_id")
           .withColumn("keys_used", F.coalesce("keys_used", F.lit(0))))
    fits = (F.col("key_limit") == -1) | (F.col("keys_used") + F.col("rank") <= F.col("key_limit"))
    reason = (F.when(F.col("organization_id").isNull(), F.lit("unknown_instance"))
              .when(F.col("key_limit").isNull(), F.lit("no_quota"))
              .when(fits, F.lit("accepted")).otherwise(F.lit("quota_exceeded")))
    return out.select("call_id", "service_instance_guid", "organization_id", (reason == "accepted").alias("accepted"),
                      reason.alias("reason"), "service_instance_id", "key_name", "started_at")


def append_with_ids(table: DataFrame, rows: DataFrame, seq: str = "seq", id_col: str = "id") -> DataFrame:
    """``rows`` with new ids: max(existing id, 0) + 1, + 2, ... in ``seq`` order, ties by the other columns.

    The ids are consecutive with no gaps; numbering uses the distributed
    dense ordinal, and the current maximum is one aggregate.
    """
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max")).first()["_max"]
    base = max(int(top), 0)
    others = [c for c in rows.columns if c != seq]
    numbered = with_ordinal(rows, [seq, *others], "_ord")
    return numbered.withColumn(id_col, F.col("_ord") + F.lit(base + 1)).drop("_ord")


def accepted_key_rows(admitted: DataFrame, keys: DataFrame, seed: int = SEED) -> DataFrame:
    """New service_keys rows for accepted requests, with fresh ids after the existing ones."""
    new = (admitted.where(F.col("accepted"))
           .select(F.col("call_id").alias("seq"), hash_guid(seed, "service_key", "call_id").alias("guid"),
                   F.coalesce("key_name", F.concat(F.lit("key-"), F.col("call_id").cast("string"))).alias("name"),
                   "service_instance_id", F.lit("").alias("credentials"), F.col("started_at").alias("created_at")))
    return append_with_ids(keys, new).select("id", "guid", "name", "service_instance_id", "credentials", "created_at")


# ---------------------------------------------------------------- route destinations


def destination_requests(calls: DataFrame) -> DataFrame:
    """(call_id, started_at, op, route_guid, mapping_guid, apps) for captured destination changes."""
    ok = calls.where(F.col("exit_code") == 0)
    list_path = f"^/v3/routes/({GUID})/destinations$"
    one_path = f"^/v3/routes/({GUID})/destinations/({GUID})$"
    op = (F.when((F.col("method") == "POST") & F.col("path").rlike(list_path), F.lit("add"))
          .when((F.col("method") == "PATCH") & F.col("path").rlike(list_path), F.lit("replace"))
          .when((F.col("method") == "DELETE") & F.col("path").rlike(one_path), F.lit("remove")))
    body = F.from_json(F.col("request_body"), "struct<destinations:array<struct<app:struct<guid:string>>>>")
    apps = F.transform(body["destinations"], lambda d: d["app"]["guid"])
    return (ok.withColumn("op", op).where(F.col("op").isNotNull())
            .select("call_id", "started_at", "op",
                    F.coalesce(path_part("path", one_path, 1), path_part("path", list_path, 1)).alias("route_guid"),
                    path_part("path", one_path, 2).alias("mapping_guid"),
                    F.when(F.col("op") != "remove", apps).alias("apps")))


def check_destination_requests(mappings: DataFrame, calls: DataFrame) -> DataFrame:
    """Captured destination requests with ``reason`` set when one must be rejected, else null."""
    req = destination_requests(calls).withColumn("ord", request_order())
    routes = mappings.select("route_guid").distinct().withColumn("_route_ok", F.lit(True))
    apps_known = mappings.select(F.col("app_guid").alias("app")).distinct().withColumn("_app_ok", F.lit(True))
    map_known = (mappings.select(F.col("guid").alias("mapping_guid"), F.col("route_guid").alias("_map_route"),
                                 F.col("app_guid").alias("_map_app")).dropDuplicates(["mapping_guid"]))
    named = req.where(F.col("op") != "remove").select("call_id", F.explode_outer("apps").alias("app"))
    listed = (look_up(named, apps_known, "app", "call_id")
              .groupBy("call_id").agg(F.count_if(F.col("app").isNotNull() & F.col("_app_ok").isNull()).alias("_bad_apps")))
    # Only removals name a mapping.
    checked = look_up(req.join(routes, "route_guid", "left"), map_known, "mapping_guid", "call_id").join(listed, "call_id", "left")
    reason = (F.when(F.col("_route_ok").isNull(), F.lit("unknown_route"))
              .when((F.col("op") != "remove") & F.col("apps").isNull(), F.lit("malformed_request"))
              .when((F.col("op") != "remove") & (F.col("_bad_apps") > 0), F.lit("unknown_app"))
              .when((F.col("op") == "remove") & (F.col("_map_route").isNull()
                                                  | (F.col("_map_route") != F.col("route_guid"))),
                    F.lit("unknown_mapping")))
    return checked.withColumn("reason", reason)


def destination_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("call_id", "op", "route_guid", "reason")


def apply_checked_destinations(mappings: DataFrame, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the accepted requests of ``checked``; return (pairs, next mappings).

    Per route the final set is: the apps of the last accepted replace (or the
    current pairs if there is none), then for each app the last add or
    remove after that replace decides.  Requests on different routes never
    interact, so this equals replaying them in order.
    """
    ensure_checkpoint_dir(checked.sparkSession)
    # Accepted requests, the last replace per route and the per-pair outcomes are sized by the
    # request batch, not by the mappings; each is materialized once so the branches below share it.
    good = (checked.where(F.col("reason").isNull())
            .select("call_id", "op", "route_guid", "apps", "_map_app", "ord").checkpoint(eager=True))
    last_replace = (good.where(F.col("op") == "replace").groupBy("route_guid")
                    .agg(F.max("ord").alias("_replace_ord")).checkpoint(eager=True))
    replace_apps = (good.where(F.col("op") == "replace").join(last_replace, "route_guid")
                    .where(F.col("ord") == F.col("_replace_ord"))
                    .select("route_guid", F.explode("apps").alias("app_guid"))
                    .where(F.col("app_guid").isNotNull()))
    touches = (good.where(F.col("op") == "add").select("route_guid", F.explode("apps").alias("app_guid"), "ord", "op")
               .where(F.col("app_guid").isNotNull())
               .unionByName(good.where(F.col("op") == "remove")
                            .select("route_guid", F.col("_map_app").alias("app_guid"), "ord", "op")))
    touches = (touches.join(last_replace, "route_guid", "left")
               .where(F.col("_replace_ord").isNull() | (F.col("ord") > F.col("_replace_ord")))
               .groupBy("route_guid", "app_guid").agg(F.max_by("op", "ord").alias("last_op"),
                                                      F.max("ord").alias("last_ord"))
               .checkpoint(eager=True))
    current = mappings.select("route_guid", "app_guid").distinct()
    untouched_routes = current.join(last_replace, "route_guid", "left_anti")
    base = untouched_routes.unionByName(replace_apps).distinct()
    added = touches.where(F.col("last_op") == "add").select("route_guid", "app_guid")
    removed = touches.where(F.col("last_op") == "remove").select("route_guid", "app_guid")
    pairs = base.unionByName(added).distinct().join(removed, ["route_guid", "app_guid"], "left_anti")
    kept_rows = mappings.join(pairs, ["route_guid", "app_guid"], "left_semi")
    fresh = pairs.join(current, ["route_guid", "app_guid"], "left_anti")
    route_attrs = (mappings.groupBy("route_guid")
                   .agg(F.min("host").alias("host"), F.min("domain_id").alias("domain_id"),
                        F.min("space_id").alias("space_id")))
    stamped = (fresh.join(touches.select("route_guid", "app_guid", "last_ord"), ["route_guid", "app_guid"], "left")
               .join(last_replace, "route_guid", "left")
               .withColumn("created_at", F.coalesce(F.col("last_ord.started_at"), F.col("_replace_ord.started_at"))))
    new_rows = (stamped.join(route_attrs, "route_guid", "left")
                .select(hash_guid(SEED, "route_mapping", "route_guid", "app_guid").alias("guid"), "route_guid", "host",
                        "domain_id", "space_id", "app_guid", F.lit("web").alias("process_type"),
                        F.lit(None).cast("int").alias("weight"), "created_at"))
    next_mappings = kept_rows.select(*new_rows.columns).unionByName(new_rows)
    return pairs, next_mappings


def apply_destination_changes(mappings: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply add, replace and remove requests; return (pairs, next mappings, rejects)."""
    checked = check_destination_requests(mappings, calls)
    pairs, next_mappings = apply_checked_destinations(mappings, checked)
    return pairs, next_mappings, destination_rejects(checked)


# ---------------------------------------------------------------- annotations


def annotation_patches(calls: DataFrame) -> DataFrame:
    """(call_id, started_at, resource_type, resource_guid, entries) for captured annotation patches."""
    dom = "^/v3/domains/([^/?]+)$"
    seg = "^/v3/isolation_segments/([^/?]+)$"
    ok = calls.where((F.col("exit_code") == 0) & (F.col("method") == "PATCH"))
    rtype = F.when(F.col("path").rlike(dom), F.lit("domain")).when(F.col("path").rlike(seg), F.lit("isolation_segment"))
    body = F.from_json(F.col("request_body"), "struct<metadata:struct<annotations:map<string,string>>>")
    return (ok.withColumn("resource_type", rtype).where(F.col("resource_type").isNotNull())
            .select("call_id", "started_at", "resource_type",
                    F.coalesce(path_part("path", dom), path_part("path", seg)).alias("resource_guid"),
                    F.map_entries(body["metadata"]["annotations"]).alias("entries")))


def current_annotations(domains: DataFrame, organizations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(annotations, resources): current domain annotations (a repeated key keeps its later entry)
    and every known (resource_type, resource_guid)."""
    listed = (domains.select(F.col("guid").alias("resource_guid"), F.posexplode("annotations").alias("pos", "a"))
              .select("resource_guid", F.col("a.key_name").alias("key_name"), F.col("a.value").alias("value"), "pos")
              .where(F.col("key_name").isNotNull()))
    ann = (listed.groupBy("resource_guid", "key_name").agg(F.max_by("value", "pos").alias("value"))
           .select(F.lit("domain").alias("resource_type"), "resource_guid", "key_name", "value"))
    resources = (domains.select(F.lit("domain").alias("resource_type"), F.col("guid").alias("resource_guid"))
                 .unionByName(organizations.where(F.col("isolation_segment_guid").isNotNull())
                              .select(F.lit("isolation_segment").alias("resource_type"),
                                      F.col("isolation_segment_guid").alias("resource_guid")))
                 .distinct())
    return ann, resources


def upsert_annotations(domains: DataFrame, organizations: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge patches into current annotations; return (annotations, rejected patches).

    Each key ends with the value of the last patch naming it (a repeated key
    inside one patch keeps its later entry), else its current value.
    """
    ann, resources = current_annotations(domains, organizations)
    patches = annotation_patches(calls).join(resources.withColumn("_known", F.lit(True)),
                                             ["resource_type", "resource_guid"], "left")
    rejects = (patches.where(F.col("_known").isNull())
               .select("call_id", "resource_type", "resource_guid", F.lit("unknown_resource").alias("reason")))
    entries = (patches.where(F.col("_known"))
               .select("resource_type", "resource_guid", "started_at", "call_id",
                       F.posexplode("entries").alias("pos", "e"))
               .select("resource_type", "resource_guid", F.col("e.key").alias("key_name"),
                       F.col("e.value").alias("value"), F.struct("started_at", "call_id", "pos").alias("ord")))
    latest = (entries.groupBy("resource_type", "resource_guid", "key_name")
              .agg(F.max_by("value", "ord").alias("value")))
    kept = ann.join(latest.select("resource_type", "resource_guid", "key_name"),
                    ["resource_type", "resource_guid", "key_name"], "left_anti")
    return kept.unionByName(latest), rejects


# ---------------------------------------------------------------- apps and routes


def create_requests(calls: DataFrame) -> DataFrame:
    """(call_id, started_at, kind, name, space_guid, domain_guid) of captured app and route creations."""
    post = calls.where(F.col("method") == "POST")
    kind = (F.when(F.col("path") == "/v3/apps", F.lit("app")).when(F.col("path") == "/v3/routes", F.lit("route")))
    return (post.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("call_id", "started_at", "kind",
                    F.when(F.col("kind") == "app", body_field("$.name")).otherwise(body_field("$.host")).alias("name"),
                    body_field("$.relationships.space.data.guid").alias("space_guid"),
                    F.when(F.col("kind") == "route", body_field("$.relationships.domain.data.guid")).alias("domain_guid")))


def create_apps_and_routes(t: Tables, calls: DataFrame | None = None) -> DataFrame:
    """(call_id, kind, name, space_id, domain_id, accepted, reason, started_at) per creation request."""
    req = create_requests(t["api_calls"] if calls is None else calls)
    spaces = t["spaces"].select(F.col("guid").alias("space_guid"), F.col("id").alias("space_id")).dropDuplicates(
        ["space_guid"])
    domains = t["domains"].select(F.col("guid").alias("domain_guid"), F.col("id").alias("domain_id")).dropDuplicates(
        ["domain_guid"])
    # Apps name no domain.
    out = look_up(look_up(req, spaces, "space_guid", "call_id"), domains, "domain_guid", "call_id")
    reason = (F.when(F.col("space_id").isNull(), F.lit("unknown_space"))
              .when((F.col("kind") == "route") & F.col("domain_id").isNull(), F.lit("unknown_domain"))
              .otherwise(F.lit("accepted")))
    return out.select("call_id", "kind", "name", "space_id", F.when(F.col("kind") == "route", F.col("domain_id")).alias(
        "domain_id"), (reason == "accepted").alias("accepted"), reason.alias("reason"), "started_at")


def routes_per_org(t: Tables) -> DataFrame:
    """(organization_id, routes_used): distinct routes in each organization's spaces.

    Mappings repeat their route once per destination, so they are reduced to
    distinct (route, space) pairs before the join to spaces.
    """
    routes = t["route_mappings"].select("route_guid", "space_id").distinct()
    spaces = t["spaces"].select(F.col("id").alias("space_id"), "organization_id")
    return (routes.join(spaces, "space_id").groupBy("organization_id")
            .agg(F.count_distinct("route_guid").alias("routes_used")))


def admit_routes(t: Tables, calls: DataFrame | None = None) -> DataFrame:
    """(call_id, host, space_id, organization_id, accepted, reason) for captured route creations.

    A creation whose space and domain resolve counts against the route quota
    of the space's organization: the routes it already has plus the request's
    rank among that organization's requests, in (started_at, call_id) order,
    must stay within ``total_routes``; -1 means unlimited.
    """
    created = create_apps_and_routes(t, calls).where(F.col("kind") == "route")
    spaces = t["spaces"].select(F.col("id").alias("space_id"), F.col("organization_id").alias("space_org"))
    orgs = t["organizations"].select(F.col("id").alias("space_org"), F.lit(True).alias("_org_ok"),
                                     F.col("quota_definition_id").alias("quota_id"))
    quotas = t["quota_definitions"].select(F.col("id").alias("quota_id"), F.col("total_routes").alias("route_limit"))
    resolved = created
    for parents, column in ((spaces, "space_id"), (orgs, "space_org"), (quotas, "quota_id")):
        resolved = look_up(resolved, parents, column, "call_id")
    resolved = resolved.withColumn("organization_id", F.when(F.col("_org_ok") & F.col("accepted"), F.col("space_org")))
    ensure_checkpoint_dir(resolved.sparkSession)
    resolved = resolved.checkpoint(eager=True)
    ranked = rank_within_groups(resolved.where(F.col("organization_id").isNotNull())
                                .select("call_id", "started_at", "organization_id"),
                                ["organization_id"], ["started_at", "call_id"], "rank")
    out = (look_up(resolved.join(ranked.select("call_id", "rank"), "call_id", "left"), routes_per_org(t), "organization_id", "call_id")
           .withColumn("routes_used", F.coalesce("routes_used", F.lit(0))))
    fits = (F.col("route_limit") == -1) | (F.col("routes_used") + F.col("rank") <= F.col("route_limit"))
    reason = (F.when(~F.col("accepted"), F.col("reason"))
              .when(F.col("organization_id").isNull(), F.lit("unknown_organization"))
              .when(F.col("route_limit").isNull(), F.lit("no_quota"))
              .when(fits, F.lit("accepted")).otherwise(F.lit("quota_exceeded")))
    return out.select("call_id", F.col("name").alias("host"), "space_id", "organization_id",
                      (reason == "accepted").alias("accepted"), reason.alias("reason"))


def number_created(outcomes: DataFrame, kind: str, existing_max: int = 0) -> DataFrame:
    """Accepted rows of one kind with consecutive new ids in (started_at, call_id) order."""
    rows = outcomes.where((F.col("kind") == kind) & F.col("accepted"))
    numbered = with_ordinal(rows, ["started_at", "call_id"], "_ord")
    return numbered.withColumn("id", F.col("_ord") + F.lit(existing_max + 1)).drop("_ord")


# ---------------------------------------------------------------- security groups


def group_entries(spaces: DataFrame) -> DataFrame:
    """(space_id, pos, guid, name) for every security group list entry."""
    return (spaces.select(F.col("id").alias("space_id"), F.posexplode("security_groups").alias("pos", "g"))
            .select("space_id", "pos", F.col("g.guid").alias("guid"), F.col("g.name").alias("name")))


def rebuild_group_lists(spaces: DataFrame, entries: DataFrame) -> DataFrame:
    """Spaces with their group lists rebuilt from (space_id, pos, guid, name) entries, in list order.

    A space whose entries are all gone keeps an empty list; a NULL list stays NULL.
    """
    lists = (entries.groupBy("space_id")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "guid", "name"))).alias("_l"))
             .select("space_id", F.transform("_l", lambda e: F.struct(e["guid"].alias("guid"),
                                                                      e["name"].alias("name"))).alias("_new")))
    empty = F.array().cast(spaces.schema["security_groups"].dataType)
    return (spaces.join(lists, spaces["id"] == lists["space_id"], "left")
            .withColumn("security_groups", F.when(F.col("security_groups").isNull(), F.col("security_groups"))
                        .otherwise(F.coalesce(F.col("_new").cast(spaces.schema["security_groups"].dataType), empty)))
            .select(*spaces.columns))


def rename_requests(calls: DataFrame) -> DataFrame:
    """(guid, new_name, call_id, started_at) of captured security group renames."""
    path = f"^/v3/security_groups/({GUID})$"
    return (calls.where((F.col("exit_code") == 0) & (F.col("method") == "PATCH") & F.col("path").rlike(path))
            .select(path_part("path", path).alias("guid"), body_field("$.name").alias("new_name"), "call_id",
                    "started_at"))


def rename_security_groups(spaces: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply renames; return (groups after renames, spaces that change, rejected requests).

    The last rename per guid wins.  A space changes when it lists a group whose
    name becomes another one.
    """
    entries = group_entries(spaces)
    groups = entries.where(F.col("guid").isNotNull()).groupBy("guid").agg(F.min("name").alias("name"))
    req = rename_requests(calls).join(groups.select("guid").withColumn("_known", F.lit(True)), "guid", "left")
    rejects = req.where(F.col("_known").isNull() | F.col("new_name").isNull()).select(
        "call_id", "guid", F.when(F.col("_known").isNull(), F.lit("unknown_group"))
        .otherwise(F.lit("malformed_request")).alias("reason"))
    last = (req.where(F.col("_known") & F.col("new_name").isNotNull()).groupBy("guid")
            .agg(F.max_by("new_name", request_order()).alias("new_name")))
    result = (groups.join(last, "guid", "left")
              .select("guid", F.coalesce("new_name", "name").alias("name"), F.col("new_name").isNotNull().alias("renamed")))
    changing = (entries.join(last, "guid").where(~F.col("name").eqNullSafe(F.col("new_name")))
                .select(F.col("space_id").alias("id")).distinct())
    touched = spaces.join(changing, "id", "left_semi").select(*spaces.columns)
    renamed = look_up(group_entries(touched), last, "guid", "space_id").select(
        "space_id", "pos", "guid", F.coalesce("new_name", "name").alias("name"))
    return result, rebuild_group_lists(touched, renamed), rejects


# ---------------------------------------------------------------- deletes


def delete_requests(calls: DataFrame) -> DataFrame:
    """(call_id, started_at, kind, guid) of captured domain and security group deletions."""
    dom = f"^/v3/domains/({GUID})$"
    grp = f"^/v3/security_groups/({GUID})$"
    kind = F.when(F.col("path").rlike(dom), F.lit("domain")).when(F.col("path").rlike(grp), F.lit("security_group"))
    return (calls.where(F.col("method") == "DELETE").withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("call_id", "started_at", "kind", F.coalesce(path_part("path", dom), path_part("path", grp)).alias("guid")))


def delete_resources(t: Tables, calls: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete domains (with their route mappings) and security groups (from every space's list).

    Returns (outcomes, ids of the domains that go, spaces whose lists get shorter).
    Only the first request per guid finds it.
    """
    req = delete_requests(t["api_calls"] if calls is None else calls)
    first = req.groupBy("kind", "guid").agg(F.min(request_order()).alias("_first"))
    domains = t["domains"]
    mappings = t["route_mappings"]
    spaces = t["spaces"]
    mappings_per_domain = mappings.groupBy(F.col("domain_id")).agg(F.count(F.lit(1)).alias("_maps"))
    domain_sizes = (domains.select(F.col("guid"), F.col("id").alias("domain_id")).join(mappings_per_domain, "domain_id", "left")
                    .groupBy("guid").agg((F.count(F.lit(1)) + F.sum(F.coalesce("_maps", F.lit(0)))).alias("_rows"))
                    .withColumn("kind", F.lit("domain")))
    entries = group_entries(spaces)
    group_sizes = (entries.where(F.col("guid").isNotNull()).groupBy("guid").agg(F.count(F.lit(1)).alias("_rows"))
                   .withColumn("kind", F.lit("security_group")))
    sizes = domain_sizes.unionByName(group_sizes)
    out = (req.join(first, ["kind", "guid"]).join(sizes, ["kind", "guid"], "left")
           .withColumn("found", (request_order() == F.col("_first")) & F.col("_rows").isNotNull()))
    outcomes = out.select("call_id", "kind", "guid", "found",
                          F.when(F.col("found"), F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_removed"))
    gone_domains = req.where(F.col("kind") == "domain").select("guid").distinct()
    gone_ids = domains.join(gone_domains, "guid", "left_semi").select("id")
    gone_groups = req.where(F.col("kind") == "security_group").select("guid").distinct()
    holders = entries.join(gone_groups, "guid", "left_semi").select(F.col("space_id").alias("id")).distinct()
    touched = spaces.join(holders, "id", "left_semi").select(*spaces.columns)
    return outcomes, gone_ids, rebuild_group_lists(touched, group_entries(touched).join(gone_groups, "guid", "left_anti"))
