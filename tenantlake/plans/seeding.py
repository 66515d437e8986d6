"""Seeding jobs: generate linked test data on top of a snapshot and publish it.

Each job reads a snapshot, derives its sizes from it (so the work grows with
the data), generates rows with :mod:`tenantlake.operators.generate`, writes
the changed tables as the next version under the shared store, and returns
the new rows read back from what was written.  The ``*_SQL`` constants state
the same results for checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.hashing import hash_guid_sql, hash_rank, hash_rank_sql, shuffled_sql
from tenantlake.functions.text import ALL_ROLES, DEFAULT_PREFIX, has_prefix
from tenantlake.operators import generate as G
from tenantlake.operators.changes import group_entries, update_columns
from tenantlake.operators.purge import purge_events
from tenantlake.operators.sampling import sample_exact
from tenantlake.session import ensure_checkpoint_dir
from tenantlake.sources.partitions import read_dated_events
from tenantlake.sources.schemas import SCHEMAS
from tenantlake.sources.snapshot import Added, store_root, table_paths, write_snapshot
from tenantlake.sources.tables import Tables

SEED = 42
# New rows are stamped with the start of the platform's data window.
START = dt.datetime(2026, 2, 1)
# The working selection holds this share of the test organizations.
SELECTION_SHARE = 10


def conform(df: DataFrame, name: str, defaults: dict | None = None) -> DataFrame:
    """``df`` with exactly the declared columns of table ``name``: missing ones from ``defaults`` or null."""
    defaults = defaults or {}
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _publish(spark: SparkSession, root: str, job: str, tables: dict[str, DataFrame | Added]) -> str:
    return write_snapshot(spark, f"{store_root(spark, root)}/{job}", tables, parent=root)


def table_state(df: DataFrame, column: str) -> str:
    """A number that changes when a guid of ``column`` comes or goes; it keeps the guids of later batches apart."""
    return str(df.agg(F.coalesce(F.sum(hash_rank(SEED, "state", column).cast("decimal(38,0)")), F.lit(0))).first()[0])


def table_state_sql(table: str, column: str) -> str:
    return f"(SELECT coalesce(sum({hash_rank_sql(SEED, 'state', column)}), 0) FROM {table})"


def _stamp() -> F.Column:
    return F.lit(START).cast("timestamp_ntz")


def working_selection(orgs: DataFrame, seed: int = SEED, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """A repeatable uniform draw of one in ``SELECTION_SHARE`` test organizations (at least one)."""
    pool = orgs.where(has_prefix("name", prefix))
    n = max(1, G.count_rows(pool) // SELECTION_SHARE)
    return sample_exact(orgs.select("id", "name"), n, seed, "id", "selected", has_prefix("name", prefix)).select(
        F.col("id").alias("organization_id"))


WORKING_SELECTION_SQL = f"""
SELECT id AS organization_id FROM (
  SELECT id, row_number() OVER (ORDER BY {hash_rank_sql(SEED, 'selected', 'id')}, id) AS rn,
         greatest(1, count(*) OVER () // {SELECTION_SHARE}) AS k
  FROM organizations WHERE starts_with(name, 'perf-')) WHERE rn <= k"""


def per_group_sql(groups_sql: str, pool_sql: str, k: int, seed: int, salt: str) -> str:
    """SQL for ``sample_per_group``: ``groups_sql`` yields column g, ``pool_sql`` column m; output (g, m)."""
    return f"""(WITH pool AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS slot FROM ({pool_sql})),
     n AS (SELECT count(*) AS n FROM pool),
     gs AS (SELECT DISTINCT g FROM ({groups_sql})),
     picks AS (SELECT g, {shuffled_sql('j', 'n.n', seed, salt, 'g')} AS slot
               FROM gs, n, unnest(range(CAST(least({k}, n.n) AS BIGINT))) t(j) WHERE n.n > 0)
     SELECT picks.g, pool.m FROM picks JOIN pool ON pool.slot = picks.slot)"""


# ---------------------------------------------------------------- organizations


def run_generate_orgs(spark: SparkSession, root: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Create as many new test organizations as the snapshot holds (or ``n``), on the default quota,
    and publish the appended organizations table."""
    t = Tables(spark, root)
    orgs = t["organizations"]
    count = G.count_rows(orgs) if n is None else n
    new = G.generate_orgs(spark, orgs, count, seed)
    full = conform(new, "organizations", {"status": F.lit("active"), "visible_plan_ids": F.array().cast("array<bigint>"),
                                          "created_at": _stamp(), "updated_at": _stamp()})
    version = _publish(spark, root, "generate_orgs", {"organizations": Added(full),
                                                     "new_organizations": new})
    return spark.read.parquet(f"{version}/new_organizations.parquet")


GENERATE_ORGS_SQL = f"""
WITH b AS (SELECT greatest(coalesce(max(id), 0), 0) AS m, count(*) AS n FROM organizations),
r AS (SELECT m + i + 1 AS id FROM (SELECT m, unnest(range(n)) AS i FROM b)),
g AS (SELECT id, {hash_guid_sql(SEED, 'organization', 'id')} AS guid FROM r)
SELECT id, guid, 'perf-org-' || guid AS name, CAST(1 AS BIGINT) AS quota_definition_id FROM g"""


def run_generate_spaces(spark: SparkSession, root: str, per_org: int = 2, seed: int = SEED) -> DataFrame:
    """Create ``per_org`` labelled spaces in every test organization and publish spaces and labels."""
    t = Tables(spark, root)
    new = G.generate_spaces(t["organizations"], t["spaces"], per_org, seed)
    version = _publish(spark, root, "generate_spaces", {"new_spaces": new})
    stored = spark.read.parquet(f"{version}/new_spaces.parquet")
    full = conform(stored, "spaces", {"security_groups": F.array().cast(SCHEMAS["spaces"]["security_groups"].dataType),
                                      "created_at": _stamp()})
    labels = stored.select(F.col("guid").alias("resource_guid"), F.col("label_key").alias("key_name"),
                           F.col("label_value").alias("value"))
    _publish(spark, root, "generate_spaces_tables", {"spaces": Added(full), "space_labels": labels})
    return stored


GENERATE_SPACES_SQL = f"""
WITH p AS (SELECT id AS organization_id FROM organizations WHERE starts_with(name, 'perf-')),
r AS (SELECT organization_id, unnest(range(2)) AS j FROM p),
n AS (SELECT (SELECT greatest(coalesce(max(id), 0), 0) FROM spaces) + row_number() OVER (ORDER BY organization_id, j)
             AS id, organization_id FROM r),
g AS (SELECT id, {hash_guid_sql(SEED, 'space', 'id')} AS guid, organization_id FROM n)
SELECT id, guid, 'perf-space-' || guid AS name, organization_id, 'perf' AS label_key, guid AS label_value FROM g"""


def run_generate_security_group_links(spark: SparkSession, root: str, n_groups: int = 500, per_space: int = 10,
                                      seed: int = SEED) -> DataFrame:
    """Create security groups with the fixed rules and link every test space to distinct random groups."""
    t = Tables(spark, root)
    known = table_state(group_entries(t["spaces"]).select("guid").distinct(), "guid")
    groups = G.generate_security_groups(spark, n_groups, seed, batch=known)
    links = G.link_security_groups(t["spaces"], groups, per_space, seed)
    per_space_links = links.groupBy(F.col("space_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("group_guid").alias("guid"), F.col("group_name").alias("name"))).alias("_new"))
    spaces = t["spaces"]
    linked = spaces.join(per_space_links, "id", "left").withColumn("security_groups", F.when(
        F.col("_new").isNull(), F.col("security_groups")).otherwise(F.concat(F.coalesce("security_groups", F.array()), "_new")))
    version = _publish(spark, root, "security_group_links", {
        "security_groups": groups.drop("ordinal"), "space_security_groups": links,
        "spaces": linked.select(*spaces.columns)})
    return spark.read.parquet(f"{version}/space_security_groups.parquet")


GENERATE_SECURITY_GROUP_LINKS_SQL = f"""
WITH known AS (SELECT DISTINCT g.guid FROM (SELECT unnest(security_groups) AS g FROM spaces)),
grp AS (SELECT i AS ordinal, {hash_guid_sql(SEED, 'security_group', table_state_sql('known', 'guid'), 'i')} AS guid
        FROM range(500) t(i)),
links AS {per_group_sql("SELECT id AS g FROM spaces WHERE starts_with(name, 'perf-')",
                         "SELECT ordinal AS m FROM grp", 10, SEED, 'security-group')}
SELECT links.g AS space_id, grp.guid AS group_guid, 'perf-security-group-' || grp.guid AS group_name
FROM links JOIN grp ON grp.ordinal = links.m"""


# ---------------------------------------------------------------- roles


def _test_users(users: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return users.where(has_prefix("username", f"{prefix}-user")).select(F.col("id").alias("user_id"))


def run_assign_roles(spark: SparkSession, root: str, n: int = 10, seed: int = SEED) -> DataFrame:
    """Give every test user each of the eight roles in ``n`` random selected organizations or test spaces."""
    t = Tables(spark, root)
    selected = working_selection(t["organizations"], seed)
    ensure_checkpoint_dir(spark)
    users = _test_users(t["users"]).checkpoint(eager=True)
    grants = G.assign_all_roles(users, ALL_ROLES, n, selected, t["spaces"], seed)
    version = _publish(spark, root, "assign_roles", {"new_role_grants": grants})
    return spark.read.parquet(f"{version}/new_role_grants.parquet")


def _assign_roles_sql() -> str:
    users = "SELECT id AS g FROM users WHERE starts_with(username, 'perf-user-')"
    parts = []
    for role in ALL_ROLES:
        if role.startswith("org_"):
            pool = "SELECT organization_id AS m FROM sel"
            cols = "p.g AS user_id, p.m AS organization_id, CAST(NULL AS BIGINT) AS space_id"
        else:
            pool = ("SELECT id AS m FROM spaces WHERE starts_with(name, 'perf-') "
                    "AND organization_id IN (SELECT organization_id FROM sel)")
            cols = "p.g AS user_id, CAST(NULL AS BIGINT) AS organization_id, p.m AS space_id"
        parts.append(f"SELECT '{role}' AS role, {cols} FROM {per_group_sql(users, pool, 10, SEED, 'role:' + role)} p")
    return f"WITH sel AS ({WORKING_SELECTION_SQL})\n" + "\nUNION ALL\n".join(parts)


ASSIGN_ROLES_SQL = _assign_roles_sql()


def _regular_user(users: DataFrame) -> int:
    """The id of the regular user a scenario is seeded for: the active user with the smallest id."""
    row = users.where(F.col("active")).agg(F.min("id")).first()[0]
    return int(row) if row is not None else 0


def run_assign_disjoint_org_roles(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Give the regular user one role in every selected organization, cycling the four roles by id rank."""
    t = Tables(spark, root)
    selected = working_selection(t["organizations"], seed)
    grants = G.assign_disjoint_org_roles(selected, _regular_user(t["users"]))
    version = _publish(spark, root, "disjoint_org_roles", {"new_role_grants": grants})
    return spark.read.parquet(f"{version}/new_role_grants.parquet")


ASSIGN_DISJOINT_ORG_ROLES_SQL = f"""
WITH sel AS ({WORKING_SELECTION_SQL}),
r AS (SELECT organization_id, row_number() OVER (ORDER BY organization_id) - 1 AS rk FROM sel)
SELECT ['org_manager', 'org_billing_manager', 'org_auditor', 'org_user'][rk % 4 + 1] AS role,
       (SELECT min(id) FROM users WHERE active) AS user_id, organization_id FROM r"""


def _scenario_org_and_space(t: Tables, prefix: str = DEFAULT_PREFIX) -> tuple[int, str, int, str]:
    """The test organization with the smallest id that has a space, and its first space."""
    spaces = t["spaces"].select(F.col("id").alias("space_id"), F.col("guid").alias("space_guid"), "organization_id")
    orgs = t["organizations"].where(has_prefix("name", prefix)).select(
        F.col("id").alias("organization_id"), F.col("guid").alias("org_guid"))
    row = (spaces.join(orgs, "organization_id")
           .orderBy("organization_id", "space_id").select("organization_id", "org_guid", "space_id", "space_guid")
           .first())
    if row is None:
        raise ValueError("the snapshot has no test organization with a space")
    return int(row.organization_id), row.org_guid, int(row.space_id), row.space_guid


def run_generate_users_with_roles(spark: SparkSession, root: str, n: int | None = None,
                                  seed: int = SEED) -> DataFrame:
    """Create as many users as the snapshot holds (or ``n``), all holding the eight roles in one
    organization and its space, and publish users and grants."""
    t = Tables(spark, root)
    org_id, _, space_id, _ = _scenario_org_and_space(t)
    users = t["users"]
    count = G.count_rows(users) if n is None else n
    new_users, grants = G.generate_users_with_roles(spark, G.max_id(users) + 1, org_id, space_id, count, seed)
    full_users = conform(new_users, "users", {"created_at": _stamp()})
    full_grants = conform(grants, "role_grants", {"created_at": _stamp()})
    version = _publish(spark, root, "users_with_roles", {
        "users": Added(full_users), "role_grants": Added(full_grants),
        "new_grants": grants.select("user_guid", "role", "organization_id", "space_id")})
    return spark.read.parquet(f"{version}/new_grants.parquet")


GENERATE_USERS_WITH_ROLES_SQL = f"""
WITH o AS (SELECT s.organization_id, s.id AS space_id FROM spaces s
           JOIN organizations g ON g.id = s.organization_id AND starts_with(g.name, 'perf-')
           ORDER BY s.organization_id, s.id LIMIT 1),
b AS (SELECT greatest(coalesce(max(id), 0), 0) AS m, count(*) AS n FROM users),
u AS (SELECT m + i + 1 AS id FROM (SELECT m, unnest(range(n)) AS i FROM b)),
r AS (SELECT unnest(['org_manager', 'org_billing_manager', 'org_auditor', 'org_user', 'space_manager',
                     'space_developer', 'space_supporter', 'space_auditor']) AS role)
SELECT {hash_guid_sql(SEED, 'user', 'u.id')} AS user_guid, r.role,
       CASE WHEN starts_with(r.role, 'org_') THEN o.organization_id END AS organization_id,
       CASE WHEN starts_with(r.role, 'space_') THEN o.space_id END AS space_id
FROM u, r, o"""


# ---------------------------------------------------------------- domains and isolation segments


def run_generate_domains(spark: SparkSession, root: str, n_shared: int = 100, n_private: int | None = None,
                         seed: int = SEED) -> DataFrame:
    """Create shared domains and deal private ones over test organizations (by default two and a half
    per organization, so the deal takes three passes), and publish the domains table."""
    t = Tables(spark, root)
    if n_private is None:
        n_private = G.count_rows(t["organizations"].where(has_prefix("name"))) * 5 // 2
    new = G.generate_domains(spark, t["organizations"], t["domains"], n_shared, n_private, seed)
    version = _publish(spark, root, "generate_domains", {"new_domains": new})
    stored = spark.read.parquet(f"{version}/new_domains.parquet")
    full = conform(stored, "domains", {"internal": F.lit(False), "created_at": _stamp(),
                                       "annotations": F.array().cast(SCHEMAS["domains"]["annotations"].dataType)})
    _publish(spark, root, "generate_domains_tables", {"domains": Added(full)})
    return stored


GENERATE_DOMAINS_SQL = f"""
WITH b AS (SELECT greatest(coalesce(max(id), 0), 0) AS m FROM domains),
pool AS (SELECT id AS org FROM organizations WHERE starts_with(name, 'perf-')),
np AS (SELECT count(*) * 5 // 2 AS k, count(*) AS n FROM pool),
sh AS (SELECT b.m + i + 1 AS id, CAST(NULL AS BIGINT) AS owner, 'perf-shared-domain-' AS kind
       FROM b, range(100) t(i)),
dealt AS (SELECT org, p, row_number() OVER (ORDER BY p, {hash_rank_sql(SEED, 'private-domain', 'p', 'org')}, org) - 1
                 AS o
          FROM pool, np, unnest(range((np.k + np.n - 1) // np.n)) t(p)),
pr AS (SELECT b.m + 100 + 1 + o AS id, org AS owner, 'perf-private-domain-' AS kind FROM dealt, b, np WHERE o < np.k),
a AS (SELECT * FROM sh UNION ALL SELECT * FROM pr)
SELECT id, {hash_guid_sql(SEED, 'domain', 'id')} AS guid, kind || {hash_guid_sql(SEED, 'domain', 'id')} AS name,
       owner AS owning_organization_id FROM a"""


def run_assign_isolation_segments(spark: SparkSession, root: str, n_segments: int = 500, n_orgs: int | None = None,
                                  seed: int = SEED) -> DataFrame:
    """Create isolation segments and link half of the test organizations to one random segment each."""
    t = Tables(spark, root)
    if n_orgs is None:
        n_orgs = G.count_rows(t["organizations"].where(has_prefix("name"))) // 2
    orgs = t["organizations"]
    batch = table_state(orgs, "isolation_segment_guid")
    links = G.assign_isolation_segments(spark, orgs, n_segments, n_orgs, seed, batch=batch)
    linked = update_columns(orgs, links.select(F.col("organization_id").alias("id"),
                                               F.col("segment_guid").alias("isolation_segment_guid")), "id",
                            ["isolation_segment_guid"])
    segments = G.isolation_segments(spark, n_segments, seed, batch=batch).select(
        F.col("segment_guid").alias("guid"), F.col("segment_name").alias("name"))
    version = _publish(spark, root, "isolation_segments", {
        "isolation_segments": segments, "segment_links": links, "organizations": linked.select(*orgs.columns)})
    return spark.read.parquet(f"{version}/segment_links.parquet")


ASSIGN_ISOLATION_SEGMENTS_SQL = f"""
WITH pool AS (SELECT id FROM organizations WHERE starts_with(name, 'perf-')),
k AS (SELECT count(*) // 2 AS k FROM pool),
chosen AS (SELECT id FROM (SELECT id, row_number() OVER (ORDER BY {hash_rank_sql(SEED, 'segment-orgs', 'id')}, id) AS rn
                           FROM pool) WHERE rn <= (SELECT k FROM k)),
seg AS (SELECT i AS slot, {hash_guid_sql(SEED, 'isolation_segment', table_state_sql('organizations', 'isolation_segment_guid'),
                                         'i')} AS guid FROM range(500) t(i))
SELECT chosen.id AS organization_id, seg.guid AS segment_guid, 'perf-isolation-segment-' || seg.guid AS segment_name
FROM chosen JOIN seg ON seg.slot = {hash_rank_sql(SEED, 'segment-pick', 'chosen.id')} % 500"""


# ---------------------------------------------------------------- service catalog, instances and keys


def run_generate_service_catalog(spark: SparkSession, root: str, n_services: int = 10, n_plans: int = 10,
                                 public: bool = False, n_orgs: int = 20, padded: bool = True,
                                 seed: int = SEED) -> DataFrame:
    """Create a padded private catalog whose plans are each visible to random selected organizations."""
    t = Tables(spark, root)
    selected = working_selection(t["organizations"], seed)
    plans_t = t["service_plans"]
    first_plan = G.max_id(plans_t) + 1
    plans, visibility = G.generate_service_catalog(spark, selected, n_services, "perf-broker", n_plans, public,
                                                   n_orgs, padded, first_service_id=first_plan,
                                                   first_plan_id=first_plan, seed=seed)
    version = _publish(spark, root, "service_catalog", {"service_plans": Added(plans),
                                                       "plan_visibility": visibility})
    return spark.read.parquet(f"{version}/plan_visibility.parquet")


def _catalog_sql() -> str:
    pool = "SELECT organization_id AS m FROM sel"
    plans = f"""pl AS (SELECT sv.sid, sv.sguid, b.f + (sv.sid - b.f) * 10 + p AS pid FROM sv, b, range(10) t(p)),
  plg AS (SELECT sguid, {hash_guid_sql(SEED, 'service_plan', 'pid')} AS pguid FROM pl)"""
    return f"""
WITH sel AS ({WORKING_SELECTION_SQL}),
b AS (SELECT greatest(coalesce(max(id), 0), 0) + 1 AS f FROM service_plans),
sv0 AS (SELECT b.f + i AS sid FROM b, range(10) t(i)),
sv AS (SELECT sid, {hash_guid_sql(SEED, 'service', 'sid')} AS sguid FROM sv0),
{plans},
v AS {per_group_sql("SELECT pguid AS g FROM plg", pool, 20, SEED, 'plan-visibility')}
SELECT plg.sguid AS service_guid, plg.pguid AS plan_guid, FALSE AS public, v.m AS organization_id
FROM v JOIN plg ON plg.pguid = v.g"""


GENERATE_SERVICE_CATALOG_SQL = _catalog_sql()


def run_generate_service_instances(spark: SparkSession, root: str, n_plans: int = 10, per_pair: int = 2,
                                   shares_per_space: int = 1, seed: int = SEED) -> DataFrame:
    """Create instances for every pair of test space and the first test plans, sharing the first
    instance of each space into another random test space; publish the instances table."""
    t = Tables(spark, root)
    new = G.generate_service_instances(t["spaces"], t["service_plans"], t["service_instances"], None, n_plans,
                                       per_pair, shares_per_space, seed)
    version = _publish(spark, root, "generate_service_instances", {"new_instances": new})
    stored = spark.read.parquet(f"{version}/new_instances.parquet")
    shared = F.when(F.col("shared_space_guid").isNotNull(), F.array("shared_space_guid")).otherwise(
        F.array().cast("array<string>"))
    full = conform(stored, "service_instances", {"shared_space_guids": shared, "created_at": _stamp(),
                                                 "updated_at": _stamp()})
    _publish(spark, root, "generate_service_instances_tables",
             {"service_instances": Added(full)})
    return stored.select("id", "guid", "space_id", "service_plan_id", "shared_space_id")


GENERATE_SERVICE_INSTANCES_SQL = f"""
WITH b AS (SELECT greatest(coalesce(max(id), 0), 0) AS m FROM service_instances),
sp AS (SELECT id AS space_id, row_number() OVER (ORDER BY id) - 1 AS s FROM spaces WHERE starts_with(name, 'perf-')),
ns AS (SELECT count(*) AS n FROM sp),
pl AS (SELECT id AS plan_id, row_number() OVER (ORDER BY id) - 1 AS p
       FROM (SELECT id FROM service_plans WHERE starts_with(name, 'perf-') ORDER BY id LIMIT 10)),
w AS (SELECT count(*) * 2 AS w FROM pl),
r AS (SELECT sp.space_id, sp.s, j, b.m + 1 + sp.s * w.w + j AS id FROM sp, w, b, unnest(range(w.w)) t(j)),
r2 AS (SELECT r.*, pl.plan_id FROM r JOIN pl ON pl.p = r.j // 2),
sh AS (SELECT r2.id, sp.space_id AS shared_space_id FROM r2 CROSS JOIN ns
       JOIN sp ON sp.s = (r2.s + 1 + {hash_rank_sql(SEED, 'share', 'r2.id')} % (ns.n - 1)) % ns.n
       WHERE ns.n >= 2 AND r2.j < 1)
SELECT r2.id, {hash_guid_sql(SEED, 'service_instance', 'r2.id')} AS guid, r2.space_id, r2.plan_id AS service_plan_id,
       sh.shared_space_id
FROM r2 LEFT JOIN sh ON sh.id = r2.id"""


def run_generate_service_keys(spark: SparkSession, root: str, per_instance: int = 2, seed: int = SEED) -> DataFrame:
    """Create ``per_instance`` keys with empty credentials for every instance in a test space."""
    t = Tables(spark, root)
    test_spaces = t["spaces"].where(has_prefix("name")).select(F.col("id").alias("space_id"))
    new = G.generate_service_keys(t["service_instances"], t["service_keys"], test_spaces, per_instance, seed)
    version = _publish(spark, root, "generate_service_keys", {"new_keys": new})
    stored = spark.read.parquet(f"{version}/new_keys.parquet")
    _publish(spark, root, "generate_service_keys_tables",
             {"service_keys": Added(conform(stored, "service_keys", {"created_at": _stamp()}))})
    return stored


GENERATE_SERVICE_KEYS_SQL = f"""
WITH i AS (SELECT si.id FROM service_instances si
           WHERE si.space_id IN (SELECT id FROM spaces WHERE starts_with(name, 'perf-'))),
r AS (SELECT (SELECT greatest(coalesce(max(id), 0), 0) FROM service_keys)
             + row_number() OVER (ORDER BY i.id, j) AS id, i.id AS service_instance_id
      FROM i, range(2) t(j)),
g AS (SELECT id, {hash_guid_sql(SEED, 'service_key', 'id')} AS guid, service_instance_id FROM r)
SELECT id, guid, 'perf-service-key-' || guid AS name, service_instance_id, '' AS credentials FROM g"""


# ---------------------------------------------------------------- audit events


def generated_events(spark: SparkSession, root: str, step_us: int, seed: int) -> DataFrame:
    """As many new events per type as the audit log holds, over the test organizations and test
    spaces, one step apart from the start of the data window; not written yet."""
    t = Tables(spark, root)
    events = t["audit_events"]
    weights = G.event_type_weights(events)
    orgs = t["organizations"].where(has_prefix("name")).select("guid")
    spaces = t["spaces"].where(has_prefix("name")).select("guid")
    return G.generate_audit_events(weights, orgs, spaces, START, step_us, G.max_id(events) + 1, seed)


def run_generate_audit_events(spark: SparkSession, root: str, step_us: int = 1_000_000,
                              seed: int = SEED) -> DataFrame:
    """Generate exactly as many events per type as the audit log holds."""
    new = generated_events(spark, root, step_us, seed)
    version = _publish(spark, root, "generate_audit_events", {"generated_events": new})
    return spark.read.parquet(f"{version}/generated_events.parquet").select(
        "id", "guid", "type", "organization_guid", "space_guid", "timestamp", "created_at")


def run_purge_generated_events(spark: SparkSession, root: str, step_us: int = 1_000_000, seed: int = SEED) -> DataFrame:
    """Double the audit log with generated events, then remove every event on a test resource again.

    Both logs are published; the new events are written only once, as a part of the filled one.
    Returns for each type how many events were generated, removed and kept.
    """
    new = conform(generated_events(spark, root, step_us, seed), "audit_events")
    filled = Tables(spark, _publish(spark, root, "filled_audit_log", {"audit_events": Added(new)}))
    added = read_dated_events(spark, table_paths(spark, filled.root, "audit_events")[-1:])
    purged = _publish(spark, filled.root, "purged_audit_log", {"audit_events": purge_events(filled["audit_events"])})

    def per_type(events: DataFrame, name: str) -> DataFrame:
        return events.groupBy("type").agg(F.count_distinct("id").alias(name))

    counts = per_type(added, "generated").join(per_type(filled["audit_events"], "_all"), "type").join(
        per_type(Tables(spark, purged)["audit_events"], "_kept"), "type", "left")
    kept = F.coalesce("_kept", F.lit(0)).cast("bigint")
    return counts.select("type", "generated", (F.col("_all") - kept).alias("removed"), kept.alias("kept"))


PURGE_GENERATED_EVENTS_SQL = """
WITH c AS (SELECT type, count(DISTINCT id) AS n,
                  count(DISTINCT CASE WHEN starts_with(actee, 'perf-') OR coalesce(starts_with(actee_name, 'perf-'), FALSE)
                                      THEN id END) AS test
           FROM audit_events GROUP BY type)
SELECT type, n AS generated, n + test AS removed, n - test AS kept FROM c"""


GENERATE_AUDIT_EVENTS_SQL = f"""
WITH w AS (SELECT type, count(DISTINCT id) AS c FROM audit_events GROUP BY type),
e AS (SELECT type, row_number() OVER (ORDER BY type, k) - 1 AS o FROM w, unnest(range(c)) t(k)),
b AS (SELECT greatest(coalesce(max(id), 0), 0) + 1 AS f FROM audit_events),
ids AS (SELECT type, o, b.f + o AS id FROM e, b),
op AS (SELECT guid, row_number() OVER (ORDER BY guid) - 1 AS slot
       FROM (SELECT DISTINCT guid FROM organizations WHERE starts_with(name, 'perf-'))),
sp AS (SELECT guid, row_number() OVER (ORDER BY guid) - 1 AS slot
       FROM (SELECT DISTINCT guid FROM spaces WHERE starts_with(name, 'perf-'))),
no AS (SELECT count(*) AS n FROM op), ns AS (SELECT count(*) AS n FROM sp)
SELECT ids.id, {hash_guid_sql(SEED, 'event', 'ids.id')} AS guid, ids.type, op.guid AS organization_guid,
       sp.guid AS space_guid,
       TIMESTAMP '2026-02-01 00:00:00' + to_microseconds(ids.o * 1000000) AS timestamp,
       TIMESTAMP '2026-02-01 00:00:00' + to_microseconds(ids.o * 1000000) AS created_at
FROM ids CROSS JOIN no CROSS JOIN ns
JOIN op ON op.slot = {hash_rank_sql(SEED, 'event-org', 'ids.id')} % no.n
JOIN sp ON sp.slot = {hash_rank_sql(SEED, 'event-space', 'ids.id')} % ns.n"""


# ---------------------------------------------------------------- routes and quotas


def run_generate_routes(spark: SparkSession, root: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """For the app with the smallest guid: lift its organization's route quota and give it as many new
    routes as the snapshot has routes (or ``n``) on the first domain; publish quotas and mappings."""
    t = Tables(spark, root)
    mappings = t["route_mappings"]
    first = mappings.select("app_guid", "space_id").orderBy("app_guid", "space_id").first()
    if first is None:
        raise ValueError("the snapshot has no app to give routes to")
    org = (t["spaces"].where(F.col("id") == first.space_id)
           .join(t["organizations"].select(F.col("id").alias("organization_id"), F.col("name").alias("org_name")),
                 "organization_id").select("org_name").first())
    count = mappings.select(F.countDistinct("route_guid")).first()[0] if n is None else n
    domain_id = t["domains"].agg(F.min("id")).first()[0]
    routes = G.generate_routes(spark, first.app_guid, first.space_id, domain_id, count, seed,
                               batch=table_state(mappings, "route_guid"))
    tables = {"new_route_mappings": routes}
    if org is not None:
        tables["quota_definitions"] = G.unlimited_routes_for_org(t["quota_definitions"], t["organizations"],
                                                                 org.org_name)
    full = conform(routes.withColumn("guid", F.col("route_guid")), "route_mappings", {"created_at": _stamp()})
    tables["route_mappings"] = Added(full)
    version = _publish(spark, root, "generate_routes", tables)
    return spark.read.parquet(f"{version}/new_route_mappings.parquet")


GENERATE_ROUTES_SQL = f"""
WITH a AS (SELECT app_guid, space_id FROM route_mappings ORDER BY app_guid, space_id LIMIT 1),
n AS (SELECT count(DISTINCT route_guid) AS n FROM route_mappings),
r AS (SELECT i, {hash_guid_sql(SEED, '', table_state_sql('route_mappings', 'route_guid'), 'i',
                               salt_sql="'route:' || (SELECT app_guid FROM a)")} AS route_guid
      FROM n, unnest(range(n.n)) t(i))
SELECT route_guid, 'perf-' || substr(route_guid, 1, 13) AS host, (SELECT min(id) FROM domains) AS domain_id,
       a.space_id, a.app_guid, 'web' AS process_type FROM r, a"""


def run_distribute_quotas(spark: SparkSession, root: str, n: int = 50, seed: int = SEED) -> DataFrame:
    """Create ``n`` unlimited quotas, move test organizations onto them round-robin by id rank, and
    publish quotas and organizations."""
    t = Tables(spark, root)
    orgs = t["organizations"]
    new_quotas, assigned = G.distribute_quotas(spark, orgs, t["quota_definitions"], n, seed)
    version = _publish(spark, root, "distribute_quotas", {"quota_assignment": assigned})
    stored = spark.read.parquet(f"{version}/quota_assignment.parquet")
    moved = update_columns(orgs, stored.select(F.col("organization_id").alias("id"), "quota_definition_id"), "id",
                           ["quota_definition_id"])
    _publish(spark, root, "distribute_quotas_tables", {
        "quota_definitions": Added(conform(new_quotas, "quota_definitions",
                                                                        {"created_at": _stamp()})),
        "organizations": moved.select(*orgs.columns)})
    return stored.select("organization_id", "quota_rank")


DISTRIBUTE_QUOTAS_SQL = """
SELECT id AS organization_id, (row_number() OVER (ORDER BY id) - 1) % 50 AS quota_rank
FROM organizations WHERE starts_with(name, 'perf-')"""
