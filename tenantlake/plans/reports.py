"""Report jobs: membership, tenant and plan summaries, data quality, audit-log
statistics, event paging and repeatable draws.

The ``*_SQL`` constants state the same results for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.hashing import hash_rank_sql, shuffled_sql
from tenantlake.operators import events as ev
from tenantlake.operators import sampling, sharing, summaries
from tenantlake.operators.roles import all_roles
from tenantlake.plans.listings import ALL_ROLES_SQL, READABLE_ORGS_SQL, READABLE_SPACES_SQL
from tenantlake.plans.seeding import per_group_sql
from tenantlake.sources.snapshot import publish_table, store_root
from tenantlake.sources.tables import Tables

SEED = 42


def run_all_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct grant, with a space role's organization taken from its space."""
    t = Tables(spark, root)
    return all_roles(t["role_grants"], t["spaces"])


def run_org_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with an org role in each organization, and how many there are."""
    return summaries.org_users(Tables(spark, root))


ORG_USERS_SQL = f"""
WITH p AS ({READABLE_ORGS_SQL})
SELECT p.organization_id, p.viewer_id AS user_id, u.username,
       count(*) OVER (PARTITION BY p.organization_id) AS total_users
FROM p JOIN users u ON u.id = p.viewer_id"""


def run_space_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with a space role in each space, and how many there are."""
    return summaries.space_users(Tables(spark, root))


SPACE_USERS_SQL = f"""
WITH p AS ({READABLE_SPACES_SQL})
SELECT p.space_id, p.viewer_id AS user_id, u.username,
       count(*) OVER (PARTITION BY p.space_id) AS total_users
FROM p JOIN users u ON u.id = p.viewer_id"""


def run_tenant_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per organization: spaces, members, instances, private domains and audit events."""
    return summaries.tenant_summary(Tables(spark, root))


TENANT_SUMMARY_SQL = """
WITH m AS (
  SELECT organization_id, user_id FROM role_grants
  WHERE role LIKE 'org\\_%' ESCAPE '\\' AND organization_id IS NOT NULL
  UNION
  SELECT s.organization_id, g.user_id FROM role_grants g JOIN spaces s ON s.id = g.space_id
  WHERE g.role LIKE 'space\\_%' ESCAPE '\\')
SELECT o.id AS organization_id,
  (SELECT count(*) FROM spaces s WHERE s.organization_id = o.id) AS spaces,
  (SELECT count(DISTINCT user_id) FROM m WHERE m.organization_id = o.id) AS members,
  (SELECT count(*) FROM service_instances i JOIN spaces s ON s.id = i.space_id WHERE s.organization_id = o.id) AS instances,
  (SELECT count(*) FROM domains d WHERE d.owning_organization_id = o.id) AS private_domains,
  (SELECT count(DISTINCT e.id) FROM audit_events e WHERE e.organization_guid = o.guid) AS events
FROM organizations o"""


def run_plan_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: visibility kind, granting organizations, instances and using organizations."""
    return summaries.plan_adoption(Tables(spark, root))


PLAN_ADOPTION_SQL = """
WITH g AS (SELECT DISTINCT id AS organization_id, unnest(visible_plan_ids) AS plan_id FROM organizations)
SELECT p.id,
  CASE WHEN p.public THEN 'public'
       WHEN EXISTS (SELECT 1 FROM g WHERE g.plan_id = p.id) THEN 'organization' ELSE 'admin' END AS kind,
  (SELECT count(*) FROM g WHERE g.plan_id = p.id) AS granted_orgs,
  (SELECT count(*) FROM service_instances i WHERE i.service_plan_id = p.id) AS instances,
  (SELECT count(DISTINCT s.organization_id) FROM service_instances i JOIN spaces s ON s.id = i.space_id
   WHERE i.service_plan_id = p.id) AS using_orgs
FROM service_plans p"""


def run_service_key_usage_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Per organization: service keys used against its quota limit."""
    return summaries.service_key_usage_by_org(Tables(spark, root))


SERVICE_KEY_USAGE_BY_ORG_SQL = """
WITH u AS (SELECT s.organization_id, count(*) AS keys_used
           FROM service_keys k JOIN service_instances i ON i.id = k.service_instance_id
           JOIN spaces s ON s.id = i.space_id GROUP BY ALL)
SELECT o.id AS organization_id, coalesce(u.keys_used, 0) AS keys_used, q.total_service_keys AS key_limit,
       CASE WHEN q.total_service_keys IS NULL THEN NULL
            ELSE q.total_service_keys <> -1 AND coalesce(u.keys_used, 0) > q.total_service_keys END AS over_limit
FROM organizations o LEFT JOIN quota_definitions q ON q.id = o.quota_definition_id
LEFT JOIN u ON u.organization_id = o.id"""


def run_dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Every reference in the snapshot that names a missing row, with how often it occurs."""
    return summaries.dangling_reference_report(Tables(spark, root))


def _dangling_sql(child: str, column: str, parent: str, key: str, is_list: bool) -> str:
    value = f"unnest({column})" if is_list else column
    return (f"SELECT '{child}' AS table_name, '{column}' AS column_name, CAST(v AS VARCHAR) AS missing_value, "
            f"count(*) AS rows FROM (SELECT {value} AS v FROM {child}) x "
            f"WHERE v IS NOT NULL AND v NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY v")


DANGLING_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(_dangling_sql(*r) for r in summaries.REFERENCES)


def run_event_type_weights(spark: SparkSession, root: str) -> DataFrame:
    """Distinct audit events per type and their share: the preset distribution for generation."""
    return summaries.event_type_weights(Tables(spark, root)["audit_events"])


EVENT_TYPE_WEIGHTS_SQL = """
WITH c AS (SELECT type, count(DISTINCT id) AS events FROM audit_events WHERE type IS NOT NULL GROUP BY type)
SELECT type, events, events / sum(events) OVER () AS share FROM c"""


def run_approx_distinct_actors_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct actors and exact distinct events per organization."""
    return summaries.approx_distinct_actors_by_org(Tables(spark, root)["audit_events"])


def run_heavy_hitter_orgs(spark: SparkSession, root: str) -> DataFrame:
    """Organizations holding more than 1% of all distinct audit events."""
    return summaries.heavy_hitter_orgs(Tables(spark, root)["audit_events"])


HEAVY_HITTER_ORGS_SQL = """
WITH c AS (SELECT organization_guid, count(DISTINCT id) AS events FROM audit_events
           WHERE organization_guid IS NOT NULL GROUP BY ALL)
SELECT organization_guid, CAST(events AS DOUBLE) AS events FROM c
WHERE events > 0.01 * (SELECT count(DISTINCT id) FROM audit_events)"""


def run_latest_events(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The newest 50 distinct audit events of every organization."""
    return ev.latest_events(Tables(spark, root)["audit_events"], k)


LATEST_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT organization_guid, id, type, "timestamp" FROM audit_events WHERE organization_guid IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY organization_guid ORDER BY "timestamp" DESC, id DESC) AS rank FROM d)
SELECT organization_guid, id, type, "timestamp", rank FROM r WHERE rank <= 50"""


def run_last_page(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The last page of 50 audit events by id."""
    return ev.last_page(Tables(spark, root)["audit_events"], k)


LAST_PAGE_SQL = """
WITH d AS (SELECT DISTINCT id, type, "timestamp" FROM audit_events),
r AS (SELECT *, row_number() OVER (ORDER BY id) AS position, count(*) OVER () AS total_results FROM d)
SELECT id, type, "timestamp", position, total_results, CAST(ceil(total_results / 50.0) AS BIGINT) AS total_pages
FROM r WHERE position > (ceil(total_results / 50.0) - 1) * 50"""


def run_with_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Dense position of every distinct audit event in (timestamp, id) order."""
    return ev.event_ordinals(Tables(spark, root)["audit_events"])


WITH_ORDINAL_SQL = """
SELECT id, row_number() OVER (ORDER BY "timestamp", id) - 1 AS ordinal
FROM (SELECT DISTINCT id, "timestamp" FROM audit_events)"""


def run_sample_exact(spark: SparkSession, root: str, table: str = "service_instances", k: int = 100,
                     seed: int = SEED) -> DataFrame:
    """A hundred prefixed service instances drawn uniformly without replacement."""
    return sampling.sample_prefixed(Tables(spark, root)[table], k, seed)


SAMPLE_EXACT_SQL = f"""
SELECT id, guid, name FROM service_instances WHERE starts_with(name, 'perf-')
ORDER BY {hash_rank_sql(SEED, 'sample', 'id')}, id LIMIT 100"""


def run_sample_by_fanout(spark: SparkSession, root: str, k: int = 100, seed: int = SEED) -> DataFrame:
    """A hundred (space, security group) links, so groups are drawn by their link count."""
    drawn = sampling.sample_by_fanout(Tables(spark, root)["spaces"], "id", "security_groups", k, seed)
    return drawn.select(F.col("id").alias("space_id"), "position", F.col("entry.guid").alias("group_guid"))


SAMPLE_BY_FANOUT_SQL = f"""
WITH l AS (SELECT id AS space_id, CAST(generate_subscripts(security_groups, 1) - 1 AS INTEGER) AS position,
                  unnest(security_groups).guid AS group_guid FROM spaces),
p AS (SELECT *, row_number() OVER (ORDER BY space_id, position) - 1 AS slot FROM l),
drawn AS (SELECT {shuffled_sql('j', 'n', SEED, 'fanout')} AS slot
          FROM (SELECT count(*) AS n FROM l), unnest(range(CAST(least(100, n) AS BIGINT))) t(j))
SELECT space_id, position, group_guid FROM p WHERE slot IN (SELECT slot FROM drawn)"""


def run_sample_per_group(spark: SparkSession, root: str, k: int = 20, seed: int = SEED) -> DataFrame:
    """For every private plan, twenty distinct prefixed organizations to receive it."""
    t = Tables(spark, root)
    plans = t["service_plans"].where(~F.col("public")).select(F.col("id").alias("service_plan_id"))
    pool = t["organizations"].where(F.col("name").startswith("perf-")).select(F.col("id").alias("organization_id"))
    return sampling.sample_per_group(plans, "service_plan_id", pool, "organization_id", k, seed)


SAMPLE_PER_GROUP_SQL = f"""
SELECT g AS service_plan_id, m AS organization_id FROM {per_group_sql(
    "SELECT id AS g FROM service_plans WHERE NOT public", "SELECT id AS m FROM organizations WHERE starts_with(name, 'perf-')",
    20, SEED, 'per-group')}"""


def run_select_orgs(spark: SparkSession, root: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Draw the working subset of test organizations and store it, replacing the previous one."""
    t = Tables(spark, root)
    chosen = sampling.sample_prefixed(t["organizations"], n, seed, salt="selected").select(
        F.col("id").alias("organization_id"))
    return publish_table(spark, store_root(spark, root), "selected_orgs", chosen)


SELECT_ORGS_SQL = f"""
SELECT id AS organization_id FROM organizations WHERE starts_with(name, 'perf-')
ORDER BY {hash_rank_sql(SEED, 'selected', 'id')}, id LIMIT 100"""


def run_fanout_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many parents have how many children, for every relation of the platform."""
    return summaries.fanout_profile(Tables(spark, root))


FANOUT_PROFILE_SQL = """
WITH c AS (
  SELECT 'quota_organizations' AS relation, q.id, count(o.id) AS children
  FROM quota_definitions q LEFT JOIN organizations o ON o.quota_definition_id = q.id GROUP BY q.id
  UNION ALL SELECT 'organization_spaces', o.id, count(s.id)
  FROM organizations o LEFT JOIN spaces s ON s.organization_id = o.id GROUP BY o.id
  UNION ALL SELECT 'organization_domains', o.id, count(d.id)
  FROM organizations o LEFT JOIN domains d ON d.owning_organization_id = o.id GROUP BY o.id
  UNION ALL SELECT 'organization_members', o.id, count(DISTINCT g.user_id)
  FROM organizations o LEFT JOIN role_grants g ON g.organization_id = o.id AND starts_with(g.role, 'org_') GROUP BY o.id
  UNION ALL SELECT 'space_instances', s.id, count(i.id)
  FROM spaces s LEFT JOIN service_instances i ON i.space_id = s.id GROUP BY s.id
  UNION ALL SELECT 'space_security_groups', id, len(list_distinct([g.guid FOR g IN coalesce(security_groups, [])])) FROM spaces
  UNION ALL SELECT 'plan_organizations', p.id, count(v.org)
  FROM service_plans p LEFT JOIN (SELECT DISTINCT id AS org, unnest(visible_plan_ids) AS plan FROM organizations) v
       ON v.plan = p.id GROUP BY p.id
  UNION ALL SELECT 'plan_instances', p.id, count(i.id)
  FROM service_plans p LEFT JOIN service_instances i ON i.service_plan_id = p.id GROUP BY p.id
  UNION ALL SELECT 'instance_keys', i.id, count(k.id)
  FROM service_instances i LEFT JOIN service_keys k ON k.service_instance_id = i.id GROUP BY i.id)
SELECT relation, children, count(*) AS parents FROM c GROUP BY 1, 2"""


def run_organization_sharing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which organizations must stay on one database, as shared service instances tie them together."""
    return sharing.organization_sharing_groups(Tables(spark, root))


ORGANIZATION_SHARING_GROUPS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT x.id AS instance, s.organization_id AS org
  FROM (SELECT i.id, s.id AS space FROM service_instances i JOIN spaces s ON s.id = i.space_id
        UNION SELECT i.id, s.id FROM (SELECT id, unnest(shared_space_guids) AS g FROM service_instances) i JOIN spaces s ON s.guid = i.g) x
  JOIN spaces s ON s.id = x.space WHERE s.organization_id IN (SELECT id FROM organizations)),
e AS (SELECT DISTINCT a.org AS a, b.org AS b FROM l a JOIN l b ON b.instance = a.instance),
r(org, reached) AS (SELECT id, id FROM organizations UNION SELECT r.org, e.b FROM r JOIN e ON e.a = r.reached),
g AS (SELECT org, min(reached) AS grp, count(*) AS n FROM r GROUP BY org),
t AS (SELECT g.grp, count(DISTINCT instance) AS n
      FROM (SELECT instance, min(org) AS org FROM l GROUP BY instance HAVING count(*) > 1) x JOIN g ON g.org = x.org GROUP BY g.grp)
SELECT g.org, g.grp, g.n, coalesce(t.n, 0) FROM g LEFT JOIN t ON t.grp = g.grp"""
