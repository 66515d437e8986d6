"""Benchmark scenarios: the twelve linked datasets, built from a snapshot.

A scenario starts from the snapshot with its test data and test users
purged (the rows a platform has anyway: the default quota, the first
domain, the regular user and everything not named with the test prefix), adds the rows of one suite's
recipe with the generators, and writes every platform table as one complete
snapshot that is published only when all tables are written.

Counts scale with ``scale``: a recipe's organization, user, instance and
key counts are its full-size counts times ``scale`` (at least one), while
structural counts such as quotas, segments and groups stay fixed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.hashing import hash_guid
from tenantlake.functions.text import ALL_ROLES, DEFAULT_PREFIX, ORG_ROLES, has_prefix
from tenantlake.operators import generate as G
from tenantlake.operators import purge
from tenantlake.operators.changes import update_columns
from tenantlake.operators.sampling import sample_exact
from tenantlake.plans.seeding import START, conform
from tenantlake.session import ensure_checkpoint_dir
from tenantlake.sources.partitions import write_table
from tenantlake.sources.schemas import PLATFORM_TABLES, SCHEMAS
from tenantlake.sources.snapshot import new_version, publish_version, read_snapshot_table, store_root
from tenantlake.sources.tables import Tables

SEED = 42
FULL_SIZE_ORGS = 100_000


def _n(full: int, scale: float) -> int:
    return max(1, int(round(full * scale)))


class Scenario:
    """Tables being seeded; every added batch is checkpointed so later steps do not recompute it."""

    def __init__(self, spark: SparkSession, base: Tables, seed: int):
        self.spark = spark
        self.seed = seed
        ensure_checkpoint_dir(spark)
        self.tables = {name: base[name] for name in PLATFORM_TABLES}
        self.user_id = self._regular_user()

    def _regular_user(self) -> int:
        row = self.tables["users"].where(F.col("active")).agg(F.min("id")).first()[0]
        return int(row) if row is not None else 0

    def add(self, name: str, rows: DataFrame, **defaults) -> DataFrame:
        """Append ``rows`` to table ``name`` and return them as checkpointed full rows."""
        base = {"created_at": F.lit(START), "updated_at": F.lit(START)}
        base.update({k: (v if isinstance(v, F.Column) else F.lit(v)) for k, v in defaults.items()})
        full = conform(rows, name, base).checkpoint(eager=True)
        self.tables[name] = self.tables[name].unionByName(full)
        return full

    def replace(self, name: str, df: DataFrame) -> None:
        self.tables[name] = df.checkpoint(eager=True)

    # ------------------------------------------------------------ building blocks

    def orgs(self, n: int) -> DataFrame:
        new = G.generate_orgs(self.spark, self.tables["organizations"], n, self.seed)
        return self.add("organizations", new, status="active",
                        visible_plan_ids=F.array().cast("array<bigint>"))

    def spaces(self, orgs: DataFrame, per_org: int) -> DataFrame:
        # Spaces go only into the given organizations, so the pool is restricted to them.
        new = G.generate_spaces(orgs, self.tables["spaces"], per_org, self.seed)
        return self.add("spaces", new, security_groups=F.array().cast(SCHEMAS["spaces"]["security_groups"].dataType))

    def grant(self, role: str, scope: DataFrame, key: str) -> None:
        """Give the regular user ``role`` on every id in ``scope[key]``."""
        ids = scope.select(F.col(key).alias("_id"))
        org_role = role in ORG_ROLES
        grants = ids.select(F.lit(role).alias("role"), F.lit(self.user_id).cast("bigint").alias("user_id"),
                            (F.col("_id") if org_role else F.lit(None)).cast("bigint").alias("organization_id"),
                            (F.lit(None) if org_role else F.col("_id")).cast("bigint").alias("space_id"))
        self.add("role_grants", grants)

    def select(self, orgs: DataFrame, n: int, salt: str = "selected") -> DataFrame:
        return sample_exact(orgs.select(F.col("id").alias("organization_id")), n, self.seed, "organization_id", salt)


# ---------------------------------------------------------------- the twelve recipes


def _organizations(s: Scenario, scale: float) -> None:
    orgs = s.orgs(_n(FULL_SIZE_ORGS, scale))
    selected = s.select(orgs, _n(10_000, scale))
    s.add("role_grants", G.assign_disjoint_org_roles(selected, s.user_id))


def _organization_quotas(s: Scenario, scale: float) -> None:
    _organizations(s, scale)
    quotas, assigned = G.distribute_quotas(s.spark, s.tables["organizations"], s.tables["quota_definitions"], 50,
                                           s.seed)
    s.add("quota_definitions", quotas)
    s.replace("organizations", update_columns(
        s.tables["organizations"], assigned.select(F.col("organization_id").alias("id"), "quota_definition_id"),
        "id", ["quota_definition_id"]))


def _domains(s: Scenario, scale: float) -> None:
    orgs = s.orgs(_n(20_000, scale))
    s.grant("org_manager", orgs, "id")
    s.add("domains", G.generate_domains(s.spark, s.tables["organizations"], s.tables["domains"], 100, 400, s.seed),
          internal=False, annotations=F.array().cast(SCHEMAS["domains"]["annotations"].dataType))


def _isolation_segments(s: Scenario, scale: float) -> None:
    orgs = s.orgs(_n(20_000, scale))
    s.grant("org_manager", orgs, "id")
    links = G.assign_isolation_segments(s.spark, s.tables["organizations"], 500, _n(10_000, scale), s.seed)
    s.replace("organizations", update_columns(
        s.tables["organizations"],
        links.select(F.col("organization_id").alias("id"), F.col("segment_guid").alias("isolation_segment_guid")),
        "id", ["isolation_segment_guid"]))


def _roles(s: Scenario, scale: float) -> None:
    orgs = s.orgs(_n(FULL_SIZE_ORGS, scale))
    s.spaces(orgs, 1)
    selected = s.select(orgs, _n(10_000, scale))
    user = s.spark.range(1).select(F.lit(s.user_id).cast("bigint").alias("user_id"))
    s.add("role_grants", G.assign_all_roles(user, ALL_ROLES, _n(10_000, scale), selected, s.tables["spaces"], s.seed))


def _security_groups(s: Scenario, scale: float) -> None:
    org = s.orgs(1)
    spaces = s.spaces(org, 500)
    s.grant("org_manager", org, "id")
    s.grant("space_developer", spaces, "id")
    groups = G.generate_security_groups(s.spark, 500, s.seed)
    links = G.link_security_groups(spaces, groups, 125, s.seed)
    # Each space's list holds at most the per-space count, so collecting it per space is bounded.
    lists = links.groupBy("space_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("group_guid").alias("guid"), F.col("group_name").alias("name")))).alias("_groups"))
    merged = s.tables["spaces"].join(lists.withColumnRenamed("space_id", "id"), "id", "left")
    s.replace("spaces", merged.withColumn("security_groups", F.coalesce("_groups", "security_groups"))
              .select(*SCHEMAS["spaces"].fieldNames()))


def _catalog(s: Scenario, n_services: int, n_plans: int, public: bool, n_orgs: int, selected: DataFrame,
             broker: str) -> DataFrame:
    first = G.max_id(s.tables["service_plans"]) + 1
    plans, visibility = G.generate_service_catalog(s.spark, selected, n_services, broker, n_plans, public, n_orgs,
                                                   False, first_service_id=first, first_plan_id=first, seed=s.seed)
    s.add("service_plans", plans)
    granted = visibility.where(F.col("organization_id").isNotNull()).join(
        plans.select(F.col("guid").alias("plan_guid"), F.col("id").alias("plan_id")), "plan_guid")
    # Each organization's list holds at most the plans of the catalogs, so collecting it is bounded.
    lists = granted.groupBy("organization_id").agg(F.sort_array(F.collect_list("plan_id")).alias("_plans"))
    orgs = s.tables["organizations"].join(lists.withColumnRenamed("organization_id", "id"), "id", "left")
    s.replace("organizations", orgs.withColumn(
        "visible_plan_ids", F.when(F.col("_plans").isNull(), F.col("visible_plan_ids"))
        .otherwise(F.concat(F.coalesce("visible_plan_ids", F.array().cast("array<bigint>")), "_plans")))
        .select(*SCHEMAS["organizations"].fieldNames()))
    return plans


def _service_instances(s: Scenario, scale: float) -> None:
    orgs = s.orgs(10)
    spaces = s.spaces(orgs, 20)
    plans = _catalog(s, 2, 5, True, 0, s.select(orgs, 1), "perf-broker")
    instances = G.generate_service_instances(spaces, plans, s.tables["service_instances"], None, 10,
                                             _n(20, scale), 20, s.seed)
    shared = F.when(F.col("shared_space_guid").isNotNull(), F.array("shared_space_guid"))
    s.add("service_instances", instances.withColumn("shared_space_guids", F.coalesce(
        shared, F.array().cast("array<string>"))))
    held = s.select(orgs, 5, "user-orgs")
    s.grant("org_user", held, "organization_id")
    s.grant("space_developer", spaces.join(held, "organization_id", "left_semi"), "id")


def _service_keys(s: Scenario, scale: float) -> None:
    first = G.max_id(s.tables["quota_definitions"]) + 1
    quotas = (s.spark.createDataFrame([(first, -1), (first + 1, 0)], "id bigint, total_service_keys bigint")
              .withColumn("guid", hash_guid(s.seed, "quota", "id"))
              .withColumn("name", F.concat(F.lit(f"{DEFAULT_PREFIX}-quota-"), "guid")))
    s.add("quota_definitions", quotas, non_basic_services_allowed=True, total_services=-1, total_routes=-1,
          memory_limit_mb=-1)
    orgs = s.orgs(2)
    # The two new organizations take the unlimited and the zero-key quota, in id order.
    ranked = orgs.select("id", (F.col("id") - F.lit(G.max_id(orgs) - 1) + F.lit(first)).alias("quota_definition_id"))
    s.replace("organizations", update_columns(s.tables["organizations"], ranked, "id", ["quota_definition_id"]))
    spaces = s.spaces(orgs, 1)
    plans = _catalog(s, 1, 1, True, 0, s.select(orgs, 1), "perf-broker")
    instances = G.generate_service_instances(spaces, plans, s.tables["service_instances"], None, 1,
                                             _n(5_000, scale), 0, s.seed)
    new = s.add("service_instances", instances, shared_space_guids=F.array().cast("array<string>"))
    keys = G.generate_service_keys(new, s.tables["service_keys"], spaces.select(F.col("id").alias("space_id")), 20,
                                   s.seed)
    s.add("service_keys", keys)


def _service_plans(s: Scenario, scale: float) -> None:
    orgs = s.orgs(_n(10_000, scale))
    spaces = s.spaces(orgs, 1)
    s.grant("org_user", s.select(orgs, _n(5_000, scale), "user-orgs"), "organization_id")
    selected = s.select(orgs, 200)
    n_services = _n(300, scale)
    public = _catalog(s, n_services, 10, True, 0, selected, "perf-broker-public")
    _catalog(s, n_services, 10, False, 0, selected, "perf-broker-private")
    _catalog(s, n_services, 10, False, 200, selected, "perf-broker-granted")
    first_plan = public.orderBy("id").limit(1)
    instances = G.generate_service_instances(spaces.orderBy("id").limit(1), first_plan,
                                             s.tables["service_instances"], 1, 1, 500, 0, s.seed)
    s.add("service_instances", instances, shared_space_guids=F.array().cast("array<string>"))


def _users(s: Scenario, scale: float) -> None:
    org = s.orgs(1)
    space = s.spaces(org, 1).first()
    users, grants = G.generate_users_with_roles(s.spark, G.max_id(s.tables["users"]) + 1, space.organization_id,
                                                space.id, _n(10_000, scale), s.seed)
    s.add("users", users)
    s.add("role_grants", grants)


def _audit_events(s: Scenario, scale: float, source_events: DataFrame) -> None:
    orgs = s.orgs(4)
    spaces = s.spaces(orgs, 1)
    s.grant("org_manager", orgs, "id")
    weights = G.event_type_weights(source_events)
    events = G.generate_audit_events(weights, orgs.select("guid"), spaces.select("guid"), START, 1_000_000,
                                     G.max_id(s.tables["audit_events"]) + 1, s.seed)
    s.add("audit_events", events.withColumn("actor_name", F.lit(None).cast("string"))
          .withColumn("metadata", F.lit("{}")))


def _destinations(s: Scenario, scale: float) -> None:
    org = s.orgs(1)
    space = s.spaces(org, 1).first()
    org_name = org.first().name
    domain_id = s.tables["domains"].agg(F.min("id")).first()[0]
    for app in range(2):
        app_guid = s.spark.range(1).select(hash_guid(s.seed, "app", F.lit(app))).first()[0]
        routes = G.generate_routes(s.spark, app_guid, space.id, domain_id, 680, s.seed)
        s.add("route_mappings", routes.withColumn("guid", hash_guid(s.seed, "route-mapping", "route_guid")))
    s.replace("quota_definitions", G.unlimited_routes_for_org(s.tables["quota_definitions"],
                                                              s.tables["organizations"], org_name))


RECIPES: dict[str, Callable[[Scenario, float], None]] = {
    "organizations": _organizations,
    "organization_quotas": _organization_quotas,
    "domains": _domains,
    "isolation_segments": _isolation_segments,
    "roles": _roles,
    "security_groups": _security_groups,
    "service_instances": _service_instances,
    "service_keys": _service_keys,
    "service_plans": _service_plans,
    "users": _users,
    "destinations": _destinations,
}
SCENARIOS = tuple(RECIPES) + ("audit_events",)


def build_scenario(spark: SparkSession, root: str, name: str, scale: float = 1.0,
                   seed: int = SEED) -> tuple[str, DataFrame]:
    """Build scenario ``name`` on the snapshot under ``root`` and publish it as a complete snapshot.

    Returns (version folder, per-table row counts with the test rows among them).
    """
    if name not in SCENARIOS:
        raise ValueError(f"unknown scenario {name!r}; choose one of {', '.join(SCENARIOS)}")
    t = Tables(spark, root)
    folder = f"{store_root(spark, root)}/scenarios/{name}"
    version = new_version(folder)
    # The purged base is written once, so every recipe step reads it instead of the purge plan.
    cleaned = purge.purge_perf_data(t)
    _, cleaned["users"], cleaned["role_grants"] = purge.purge_identity_users(cleaned["users"], cleaned["role_grants"])
    for table, df in cleaned.items():
        write_table(df, f"{version}/_base/{table}.parquet", table)
    base = Tables(spark, root, {table: read_snapshot_table(spark, f"{version}/_base", table) for table in cleaned})
    scenario = Scenario(spark, base, seed)
    if name == "audit_events":
        _audit_events(scenario, scale, t["audit_events"])
    else:
        RECIPES[name](scenario, scale)
    counts = []
    for table in PLATFORM_TABLES:
        write_table(scenario.tables[table], f"{version}/{table}.parquet", table)
        stored = read_snapshot_table(spark, version, table)
        marker = has_prefix("host") if table == "route_mappings" else (
            has_prefix("actor") if table == "audit_events" else (
                has_prefix("username") if table == "users" else (
                    F.lit(False) if table in ("role_grants", "api_calls") else has_prefix("name"))))
        counts.append(stored.agg(F.lit(name).alias("scenario"), F.lit(table).alias("table_name"),
                                 F.count(F.lit(1)).alias("rows"),
                                 F.count(F.when(marker, F.lit(1))).alias("test_rows")))
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    report.write.parquet(f"{version}/_scenario_counts.parquet")
    publish_version(spark, folder, version, list(PLATFORM_TABLES))
    return version, spark.read.parquet(f"{version}/_scenario_counts.parquet")


def run_build_scenario(spark: SparkSession, root: str, name: str = "roles") -> DataFrame:
    """Build the roles scenario at its full size and return its per-table counts."""
    _, counts = build_scenario(spark, root, name)
    return counts
