"""One benchmark suite end to end: seed, time, report, purge.

A suite run builds its scenario (see :mod:`tenantlake.plans.scenarios`),
then times each of its experiments for the administrator, who reads every
row, and those with a narrower result for the scenario's regular user, who
reads what the visibility rules allow.  Each timing runs the experiment's whole plan to the ``noop``
sink, so it measures the cluster work without moving rows to the driver.
The samples become latency statistics and one JSON report document per run,
and finally the scenario's test data is purged into the next snapshot.

Filter parameters are drawn from the seeded snapshot with the repeatable
sampler, so the same seed times the same requests.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.text import ceil_div, has_prefix
from tenantlake.operators import access, changes, filters, latency, purge, summaries
from tenantlake.operators.paging import first_page_with_totals
from tenantlake.operators.roles import all_roles
from tenantlake.plans.params import draw_values
from tenantlake.plans.scenarios import build_scenario
from tenantlake.plans.seeding import START
from tenantlake.sources.schemas import PLATFORM_TABLES
from tenantlake.sources.snapshot import read_snapshot_table, store_root, write_snapshot
from tenantlake.sources.tables import Tables

SMALL_PAGE = 50
LARGE_PAGE = 500
SAMPLES = 5

Experiment = Callable[[Tables, "int | None"], DataFrame]


def also_as_user(experiment: Experiment) -> Experiment:
    """Mark an experiment that gives a regular user only what that user may read, so it is timed for both."""
    experiment.also_as_user = True
    return experiment


def _first_page(rows: DataFrame, size: int) -> DataFrame:
    """Page 1 by id with totals, per viewer, or over everything when there is no viewer column."""
    if "viewer_id" not in rows.columns:
        rows = rows.withColumn("viewer_id", F.lit(0).cast("bigint"))
    return first_page_with_totals(rows, "viewer_id", "id", ["id"], size)


def _visible(kind: str) -> Callable[[Tables], DataFrame]:
    return {
        "organizations": access.visible_orgs, "organization_quotas": access.visible_quotas,
        "domains": access.visible_domains, "isolation_segments": access.visible_isolation_segments,
        "security_groups": access.visible_security_groups,
        "service_instances": access.visible_service_instances, "service_plans": access.visible_service_plans,
        "audit_events": access.visible_events,
    }[kind]


def _admin_rows(t: Tables, kind: str) -> DataFrame:
    if kind == "organization_quotas":
        return t["quota_definitions"].select("id", "guid", "name")
    if kind == "security_groups":
        guids = access.space_security_groups(t["spaces"]).select("guid")
    elif kind == "isolation_segments":
        guids = t["organizations"].select(F.col("isolation_segment_guid").alias("guid")).where(F.col("guid").isNotNull())
    else:
        return t[kind].select("id", "guid")
    # Groups and segments are known only by guid; a hash of it gives the listing a stable order.
    return guids.distinct().withColumn("id", F.xxhash64("guid"))


def listing(kind: str, size: int) -> Experiment:
    """List ``kind`` as the viewer sees it: the whole table for the administrator."""
    @also_as_user
    def run(t: Tables, who: int | None) -> DataFrame:
        if who is None:
            return _first_page(_admin_rows(t, kind), size)
        # Shared domains and public plans have no viewer, as everyone sees them.
        rows = _visible(kind)(t).where((F.col("viewer_id") == who) | F.col("viewer_id").isNull()).withColumn(
            "viewer_id", F.lit(who).cast("bigint"))
        if "id" not in rows.columns:
            key = next(c for c in ("guid", "segment_guid", "group_guid") if c in rows.columns)
            rows = rows.withColumn("id", F.xxhash64(key))
        return _first_page(rows, size)
    return run


@also_as_user
def _roles_listing(t: Tables, who: int | None) -> DataFrame:
    rows = (all_roles(t["role_grants"], t["spaces"]) if who is None
            else access.visible_roles(t).where(F.col("viewer_id") == who))
    return rows.groupBy().agg(F.count(F.lit(1)).alias("total_results")).withColumn(
        "total_pages", ceil_div(F.col("total_results"), SMALL_PAGE))


def _users_in_orgs(t: Tables, who: int | None) -> DataFrame:
    return summaries.org_users(t).select("organization_id", "total_users").distinct()


def _users_in_spaces(t: Tables, who: int | None) -> DataFrame:
    return summaries.space_users(t).select("space_id", "total_users").distinct()


def _events_by_type(t: Tables, who: int | None) -> DataFrame:
    types = [r.type for r in draw_values(t["audit_events"], "type", 14).collect()]
    return filters.events_by_type(t["audit_events"], types, SMALL_PAGE)


@also_as_user
def _org_domains(t: Tables, who: int | None) -> DataFrame:
    return filters.org_domains(t, draw_values(t["organizations"], "guid"), who)


@also_as_user
def _segment_orgs(t: Tables, who: int | None) -> DataFrame:
    segments = draw_values(t["organizations"], "isolation_segment_guid")
    return filters.segment_orgs(t, segments, who)


def _groups_by_space(t: Tables, who: int | None) -> DataFrame:
    return filters.security_groups_by_space(t["spaces"], draw_values(t["spaces"], "guid"))


def _instances_by_space(t: Tables, who: int | None) -> DataFrame:
    return filters.instances_by_space(t, draw_values(t["spaces"], "guid"))


@also_as_user
def _plans_by_offering(t: Tables, who: int | None) -> DataFrame:
    return filters.plans_by_offering(t, draw_values(t["service_plans"], "service_guid"), who)


def _roles_by_type(t: Tables, who: int | None) -> DataFrame:
    return filters.roles_by_type(t["role_grants"], t["spaces"], ["org_manager", "space_developer"])


@also_as_user
def _key_listing(t: Tables, who: int | None) -> DataFrame:
    """A user reads the keys of the instances that user can read."""
    keys = t["service_keys"]
    if who is not None:
        instances = access.visible_service_instances(t).where(F.col("viewer_id") == who)
        keys = keys.join(instances.select(F.col("id").alias("service_instance_id")), "service_instance_id", "left_semi")
    return _first_page(keys.select("id", "guid"), SMALL_PAGE)


def _keys_of_instances(t: Tables, who: int | None) -> DataFrame:
    listed = draw_values(t["service_keys"], "service_instance_id")
    return t["service_keys"].select("id", "guid", "service_instance_id").join(listed, "service_instance_id", "left_semi")


def _key_quota_usage(t: Tables, who: int | None) -> DataFrame:
    return summaries.service_key_usage_by_org(t)


def _route_listing(t: Tables, who: int | None) -> DataFrame:
    rows = t["route_mappings"].select(F.xxhash64("guid").alias("id"), "guid")
    return _first_page(rows, SMALL_PAGE)


# ---------------------------------------------------------------- change and quota experiments
#
# A change experiment turns rows drawn from the seeded snapshot into request rows shaped like captured
# API calls and runs the same change operator that applies captured calls; the timed plan is the next
# table (or the decisions) it produces.

CHANGE_BATCH = 10


def _requests(rows: DataFrame, method: str, path: F.Column, body: F.Column | None = None) -> DataFrame:
    """Successful request rows in the captured-call layout, one per input row."""
    return rows.select(F.xxhash64(path).alias("call_id"), F.lit(START).cast("timestamp_ntz").alias("started_at"),
                       F.lit(method).alias("method"), path.alias("path"),
                       (body if body is not None else F.lit(None).cast("string")).alias("request_body"),
                       F.lit(0).alias("exit_code"))


def _drawn(t: Tables, table: str, column: str = "guid") -> DataFrame:
    return draw_values(t[table].where(has_prefix("name")) if "name" in t[table].columns else t[table], column,
                       CHANGE_BATCH, salt=f"change:{table}")


def _annotate(kind: str) -> Experiment:
    def run(t: Tables, who: int | None) -> DataFrame:
        if kind == "domains":
            targets = _drawn(t, "domains")
        else:
            targets = draw_values(t["organizations"], "isolation_segment_guid", CHANGE_BATCH, salt="change:segments") \
                .withColumnRenamed("isolation_segment_guid", "guid")
        body = F.to_json(F.struct(F.struct(F.create_map(F.lit("perf-note"), F.col("guid")).alias("annotations"))
                                  .alias("metadata")))
        calls = _requests(targets, "PATCH", F.concat(F.lit(f"/v3/{kind}/"), "guid"), body)
        annotations, _ = changes.upsert_annotations(t["domains"], t["organizations"], calls)
        return annotations
    return run


def _delete(kind: str) -> Experiment:
    def run(t: Tables, who: int | None) -> DataFrame:
        if kind == "domains":
            targets = _drawn(t, "domains")
        else:
            targets = draw_values(access.space_security_groups(t["spaces"]), "guid", CHANGE_BATCH,
                                  salt="change:groups")
        calls = _requests(targets, "DELETE", F.concat(F.lit(f"/v3/{kind}/"), "guid"))
        _, gone_domains, changed_spaces = changes.delete_resources(t, calls)
        if kind != "domains":
            return changed_spaces
        next_domains = t["domains"].join(gone_domains, "id", "left_anti").select("id")
        mappings = t["route_mappings"].select(F.col("domain_id").alias("id"))
        return next_domains.unionByName(mappings.join(gone_domains, "id", "left_anti"))
    return run


def _rename_groups(t: Tables, who: int | None) -> DataFrame:
    targets = draw_values(access.space_security_groups(t["spaces"]), "guid", CHANGE_BATCH, salt="change:rename")
    body = F.to_json(F.struct(F.concat(F.lit("perf-security-group-renamed-"), "guid").alias("name")))
    calls = _requests(targets, "PATCH", F.concat(F.lit("/v3/security_groups/"), "guid"), body)
    return changes.rename_security_groups(t["spaces"], calls)[1]


def _create_keys(t: Tables, who: int | None) -> DataFrame:
    """One key creation on the first instance of every test organization, decided against its quota."""
    spaces = t["spaces"].select(F.col("id").alias("space_id"), "organization_id")
    instances = (t["service_instances"].where(has_prefix("name")).join(spaces, "space_id")
                 .groupBy("organization_id").agg(F.min_by("guid", "id").alias("guid")))
    body = F.to_json(F.struct(F.lit("key").alias("type"), F.concat(F.lit("perf-service-key-"), "guid").alias("name"),
                              F.struct(F.struct(F.struct("guid").alias("data")).alias("service_instance"))
                              .alias("relationships")))
    calls = _requests(instances, "POST", F.lit(changes.KEY_REQUEST_PATH), body).withColumn(
        "call_id", F.xxhash64("request_body"))
    return changes.admit_service_keys(t, calls)


def _destination_change(op: str) -> Experiment:
    def run(t: Tables, who: int | None) -> DataFrame:
        mappings = t["route_mappings"]
        routes = draw_values(mappings, "route_guid", CHANGE_BATCH, salt="change:routes")
        if op == "remove":
            chosen = mappings.join(routes, "route_guid", "left_semi").select("route_guid", "guid")
            calls = _requests(chosen, "DELETE", F.concat(F.lit("/v3/routes/"), "route_guid",
                                                         F.lit("/destinations/"), "guid"))
        else:
            # Every drawn route gets the app with the smallest guid as its added or only destination.
            app = mappings.agg(F.min("app_guid")).first()[0]
            rows = routes.withColumn("app_guid", F.lit(app))
            body = F.to_json(F.struct(F.array(F.struct(F.struct(F.col("app_guid").alias("guid")).alias("app")))
                                      .alias("destinations")))
            calls = _requests(rows, "POST" if op == "add" else "PATCH",
                              F.concat(F.lit("/v3/routes/"), "route_guid", F.lit("/destinations")), body)
        return changes.apply_destination_changes(mappings, calls)[1]
    return run


def _standard(kind: str) -> dict[str, Experiment]:
    return {f"list {kind}": listing(kind, SMALL_PAGE), f"list {kind} large page": listing(kind, LARGE_PAGE)}


EXPERIMENTS: dict[str, dict[str, Experiment]] = {
    "organizations": _standard("organizations"),
    "organization_quotas": _standard("organization_quotas"),
    "domains": {**_standard("domains"), "domains of listed organizations": _org_domains,
                "annotate domains": _annotate("domains"), "delete domains": _delete("domains")},
    "isolation_segments": {**_standard("isolation_segments"), "organizations of listed segments": _segment_orgs,
                           "annotate isolation segments": _annotate("isolation_segments")},
    "roles": {"list roles": _roles_listing, "roles of listed types": _roles_by_type},
    "security_groups": {**_standard("security_groups"), "groups running in listed spaces": _groups_by_space,
                        "rename security groups": _rename_groups, "delete security groups": _delete("security_groups")},
    "service_instances": {**_standard("service_instances"), "instances in listed spaces": _instances_by_space},
    "service_keys": {"list service keys": _key_listing, "keys of listed instances": _keys_of_instances,
                     "service key quota usage": _key_quota_usage, "create service keys": _create_keys},
    "service_plans": {**_standard("service_plans"), "plans of listed offerings": _plans_by_offering},
    "users": {"users of organizations": _users_in_orgs, "users of spaces": _users_in_spaces},
    "audit_events": {**_standard("audit_events"), "events of listed types": _events_by_type},
    "destinations": {"list route mappings": _route_listing, "add destinations": _destination_change("add"),
                     "replace destinations": _destination_change("replace"),
                     "remove destinations": _destination_change("remove")},
}


def time_experiments(spark: SparkSession, t: Tables, suite: str, user_id: int, samples: int,
                     run_id: str) -> DataFrame:
    """Run every experiment of ``suite`` ``samples`` times for the administrator and, where it matters, the user.

    Returns one row per timed call, in the captured-call layout the latency
    reports read.
    """
    rows = []
    call = 0
    for name, experiment in EXPERIMENTS[suite].items():
        viewers = [(None, "as admin"), (user_id, "as user")]
        for who, label in viewers if hasattr(experiment, "also_as_user") else viewers[:1]:
            for idx in range(samples):
                started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                clock = time.perf_counter()
                experiment(t, who).write.format("noop").mode("overwrite").save()
                rows.append((call, run_id, suite, f"{name} {label}", idx, started, time.perf_counter() - clock))
                call += 1
    schema = ("call_id bigint, run_id string, suite string, experiment string, sample_idx bigint, "
              "started_at timestamp_ntz, seconds double")
    return spark.createDataFrame(rows, schema)


def run_suite(spark: SparkSession, root: str, suite: str, scale: float = 1.0,
              samples: int = SAMPLES) -> tuple[str, DataFrame]:
    """Seed, time, report and purge one suite; return (purged snapshot version, latency statistics)."""
    version, _ = build_scenario(spark, root, suite, scale)
    t = Tables(spark, version, {name: read_snapshot_table(spark, version, name) for name in PLATFORM_TABLES})
    user = t["users"].where(F.col("active")).agg(F.min("id")).first()[0]
    run_id = uuid.uuid4().hex
    calls = time_experiments(spark, t, suite, int(user or 0), samples, run_id)
    folder = f"{store_root(spark, root)}/suite_runs/{suite}/{run_id}"
    calls.write.parquet(f"{folder}/calls.parquet")
    stored = spark.read.parquet(f"{folder}/calls.parquet")
    stats = latency.latency_stats(stored)
    latency.write_reports(latency.report_documents(stats, latency.run_start_times(stored)), f"{folder}/reports")
    cleaned = purge.purge_perf_data(t) | {"audit_events": purge.purge_events(t["audit_events"])}
    _, cleaned["users"], cleaned["role_grants"] = purge.purge_identity_users(cleaned["users"], cleaned["role_grants"])
    cleaned["api_calls"] = t["api_calls"]
    purged = write_snapshot(spark, f"{store_root(spark, root)}/after_suite/{suite}", cleaned)
    return purged, stats


def run_benchmark_suite_run(spark: SparkSession, root: str, suite: str = "service_keys") -> DataFrame:
    """Run the service keys suite at its full size and return its latency statistics."""
    _, stats = run_suite(spark, root, suite)
    return stats
