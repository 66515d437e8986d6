"""Filter jobs: listings cut by key lists, names, types, times and scopes.

Each job draws its key lists from the snapshot (see :mod:`tenantlake.plans.params`),
scans the whole tables, and runs in the administrator view unless a viewer is
given.  The ``*_SQL`` constants state the same results for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.operators import filters
from tenantlake.plans.params import draw_values, draw_values_sql
from tenantlake.sources.tables import Tables, read_events_by_date

# Role types and the time bound used by the registered role-type and time filters.
ROLE_TYPES = ("org_manager", "space_developer")
EVENTS_AFTER = "2026-04-15 00:00:00"
TYPE_FILTER_SIZE = 14
PAGE = 50


def run_filter_by_prefix(spark: SparkSession, root: str, table: str = "users", prefix: str = "perf") -> DataFrame:
    """Test resources of one table: display name starting with ``prefix-``."""
    return filters.filter_by_prefix(Tables(spark, root)[table], prefix)


FILTER_BY_PREFIX_SQL = """
SELECT id, guid, username AS display_name FROM users WHERE starts_with(username, 'perf-')"""


def run_lookup_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Service plans fetched by exact name; plain tier names match several plans."""
    t = Tables(spark, root)
    plans = t["service_plans"]
    names = draw_values(plans, "name", 20, salt="lookup")
    return filters.lookup_by_name(plans, "service_plan", names)


LOOKUP_BY_NAME_SQL = f"""
WITH names AS {draw_values_sql('service_plans', 'name', 20, salt='lookup')}
SELECT 'service_plan' AS kind, p.name AS requested_name, p.id, p.guid,
       count(*) OVER (PARTITION BY p.name) AS matches
FROM service_plans p WHERE p.name IN (SELECT name FROM names)"""


def _drawn_types(t: Tables) -> DataFrame:
    return draw_values(t["audit_events"], "type", TYPE_FILTER_SIZE, salt="types")


DRAWN_TYPES_SQL = draw_values_sql("audit_events", "type", TYPE_FILTER_SIZE, salt="types")


def run_events_by_type(spark: SparkSession, root: str, page_size: int = PAGE) -> DataFrame:
    """The newest page of audit events among fourteen drawn types, with the match total."""
    t = Tables(spark, root)
    return filters.events_by_type(t["audit_events"], _drawn_types(t), page_size)


EVENTS_BY_TYPE_SQL = f"""
WITH m AS (SELECT DISTINCT id, type, actor, actee, "timestamp" FROM audit_events
           WHERE type IN (SELECT type FROM {DRAWN_TYPES_SQL})),
r AS (SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS rank,
             count(*) OVER () AS total_results FROM m)
SELECT id, type, actor, actee, "timestamp", rank, total_results FROM r WHERE rank <= {PAGE}"""


def run_events_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Audit events acting on a hundred drawn target guids."""
    t = Tables(spark, root)
    targets = draw_values(t["audit_events"], "actee", salt="targets")
    return filters.events_by_target(t["audit_events"], targets)


EVENTS_BY_TARGET_SQL = f"""
SELECT DISTINCT id, actee, actee_type, type, "timestamp" FROM audit_events
WHERE actee IN (SELECT actee FROM {draw_values_sql('audit_events', 'actee', salt='targets')})"""


def run_events_after(spark: SparkSession, root: str, instant: str = EVENTS_AFTER) -> DataFrame:
    """Audit events of the drawn types strictly after an instant."""
    t = Tables(spark, root)
    return filters.events_after(read_events_by_date(spark, root), instant, _drawn_types(t))


EVENTS_AFTER_SQL = f"""
SELECT DISTINCT id, type, "timestamp", created_at FROM audit_events
WHERE "timestamp" > TIMESTAMP '{EVENTS_AFTER}' AND type IN (SELECT type FROM {DRAWN_TYPES_SQL})"""


def run_roles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct org-manager and space-developer grants."""
    t = Tables(spark, root)
    return filters.roles_by_type(t["role_grants"], t["spaces"], list(ROLE_TYPES))


ROLES_BY_TYPE_SQL = f"""
SELECT DISTINCT g.role, g.user_id,
       CASE WHEN g.role LIKE 'org\\_%' ESCAPE '\\' THEN g.organization_id ELSE s.organization_id END AS organization_id,
       CASE WHEN g.role LIKE 'org\\_%' ESCAPE '\\' THEN NULL ELSE g.space_id END AS space_id
FROM role_grants g LEFT JOIN spaces s ON s.id = g.space_id AND NOT (g.role LIKE 'org\\_%' ESCAPE '\\')
WHERE g.role IN {ROLE_TYPES}"""


def run_roles_by_scope(spark: SparkSession, root: str) -> DataFrame:
    """Distinct grants in a hundred drawn organizations, space roles counted in their space's org."""
    t = Tables(spark, root)
    orgs = draw_values(t["organizations"], "guid", salt="scope-orgs")
    return filters.roles_by_scope(t, orgs, None)


ROLES_BY_SCOPE_SQL = f"""
WITH g AS ({ROLES_BY_TYPE_SQL.replace(f"WHERE g.role IN {ROLE_TYPES}", "")})
SELECT g.* FROM g JOIN organizations o ON o.id = g.organization_id
WHERE o.guid IN (SELECT guid FROM {draw_values_sql('organizations', 'guid', salt='scope-orgs')})"""


def run_org_domains(spark: SparkSession, root: str) -> DataFrame:
    """For a hundred drawn organizations, their private domains plus all shared domains."""
    t = Tables(spark, root)
    return filters.org_domains(t, draw_values(t["organizations"], "guid", salt="domain-orgs"))


ORG_DOMAINS_SQL = f"""
WITH o AS (SELECT DISTINCT id, guid FROM organizations
           WHERE guid IN (SELECT guid FROM {draw_values_sql('organizations', 'guid', salt='domain-orgs')}))
SELECT o.guid AS organization_guid, d.id AS domain_id, d.name AS domain_name, FALSE AS shared
FROM o JOIN domains d ON d.owning_organization_id = o.id
UNION ALL
SELECT o.guid, d.id, d.name, TRUE FROM o, domains d WHERE d.owning_organization_id IS NULL"""


def run_org_domains_as_user(spark: SparkSession, root: str, viewer_id: int | None = None) -> DataFrame:
    """The domains of every organization as one user sees them: by default the user with most organization grants."""
    t = Tables(spark, root)
    if viewer_id is None:
        grants = t["role_grants"].where("role like 'org%' and organization_id is not null")
        busiest = (grants.join(t["users"].select(F.col("id").alias("user_id")), "user_id").groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "user_id").first())
        viewer_id = busiest.user_id if busiest else -1
    return filters.org_domains(t, t["organizations"].select("guid"), viewer_id)


ORG_DOMAINS_AS_USER_SQL = """
WITH v AS (SELECT g.user_id FROM role_grants g JOIN users u ON u.id = g.user_id
           WHERE role LIKE 'org%' AND organization_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
o AS (SELECT DISTINCT o.id, o.guid FROM organizations o JOIN role_grants g ON g.organization_id = o.id
      JOIN v USING (user_id) WHERE role LIKE 'org%')
SELECT o.guid AS organization_guid, d.id AS domain_id, d.name AS domain_name, d.owning_organization_id IS NULL AS shared
FROM o JOIN domains d ON d.owning_organization_id = o.id OR d.owning_organization_id IS NULL"""


def run_segment_orgs(spark: SparkSession, root: str, viewer_id: int | None = None) -> DataFrame:
    """Organizations linked to twenty drawn isolation segments."""
    t = Tables(spark, root)
    segments = draw_values(t["organizations"], "isolation_segment_guid", 20, salt="segments")
    return filters.segment_orgs(t, segments, viewer_id)


SEGMENT_ORGS_SQL = f"""
SELECT isolation_segment_guid AS segment_guid, id AS organization_id, name AS organization_name
FROM organizations WHERE isolation_segment_guid IN
  (SELECT isolation_segment_guid FROM {draw_values_sql('organizations', 'isolation_segment_guid', 20, salt='segments')})"""


def run_security_groups_by_space(spark: SparkSession, root: str) -> DataFrame:
    """Security groups running in a hundred drawn spaces."""
    t = Tables(spark, root)
    return filters.security_groups_by_space(t["spaces"], draw_values(t["spaces"], "guid", salt="group-spaces"))


SECURITY_GROUPS_BY_SPACE_SQL = f"""
WITH s AS (SELECT id, unnest(security_groups, recursive := true) FROM spaces
           WHERE guid IN (SELECT guid FROM {draw_values_sql('spaces', 'guid', salt='group-spaces')}))
SELECT guid, min(name) AS name, count(DISTINCT id) AS spaces FROM s WHERE guid IS NOT NULL GROUP BY guid"""


def run_instances_by_org(spark: SparkSession, root: str, include_shared: bool = False) -> DataFrame:
    """Service instances owned by spaces of a hundred drawn organizations."""
    t = Tables(spark, root)
    return filters.instances_by_org(t, draw_values(t["organizations"], "guid", salt="instance-orgs"), include_shared)


INSTANCES_BY_ORG_SQL = f"""
SELECT i.id, i.guid, i.name, i.space_id, s.organization_id
FROM service_instances i JOIN spaces s ON s.id = i.space_id JOIN organizations o ON o.id = s.organization_id
WHERE o.guid IN (SELECT guid FROM {draw_values_sql('organizations', 'guid', salt='instance-orgs')})"""


def run_instances_by_space(spark: SparkSession, root: str, include_shared: bool = False) -> DataFrame:
    """Service instances owned by a hundred drawn spaces."""
    t = Tables(spark, root)
    return filters.instances_by_space(t, draw_values(t["spaces"], "guid", salt="instance-spaces"), include_shared)


INSTANCES_BY_SPACE_SQL = f"""
SELECT i.id, i.guid, i.name, i.space_id, i.service_plan_id
FROM service_instances i JOIN spaces s ON s.id = i.space_id
WHERE s.guid IN (SELECT guid FROM {draw_values_sql('spaces', 'guid', salt='instance-spaces')})"""


def run_instances_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Service instances on plans with one of five drawn plan names."""
    t = Tables(spark, root)
    names = draw_values(t["service_plans"], "name", 5, salt="plan-names")
    return filters.instances_by_plan(t, None, names)


INSTANCES_BY_PLAN_SQL = f"""
SELECT i.id, i.guid, i.name, i.service_plan_id, p.name AS plan_name
FROM service_instances i JOIN service_plans p ON p.id = i.service_plan_id
WHERE p.name IN (SELECT name FROM {draw_values_sql('service_plans', 'name', 5, salt='plan-names')})"""


def run_plans_by_offering(spark: SparkSession, root: str, viewer_id: int | None = None) -> DataFrame:
    """Plans of ten drawn service offerings."""
    t = Tables(spark, root)
    services = draw_values(t["service_plans"], "service_guid", 10, salt="offerings")
    return filters.plans_by_offering(t, services, viewer_id)


PLANS_BY_OFFERING_SQL = f"""
SELECT id, guid, name, service_guid, public FROM service_plans
WHERE service_guid IN (SELECT service_guid FROM {draw_values_sql('service_plans', 'service_guid', 10, salt='offerings')})"""


def run_plans_by_instance(spark: SparkSession, root: str, viewer_id: int | None = None) -> DataFrame:
    """Distinct plans behind a hundred drawn service instances."""
    t = Tables(spark, root)
    instances = draw_values(t["service_instances"], "guid", salt="plan-instances")
    return filters.plans_by_instance(t, instances, viewer_id)


PLANS_BY_INSTANCE_SQL = f"""
SELECT p.id, p.guid, p.name, count(DISTINCT i.id) AS instances
FROM service_instances i JOIN service_plans p ON p.id = i.service_plan_id
WHERE i.guid IN (SELECT guid FROM {draw_values_sql('service_instances', 'guid', salt='plan-instances')})
GROUP BY ALL"""


def run_plans_by_scope(spark: SparkSession, root: str) -> DataFrame:
    """Plans available to a hundred drawn organizations and a hundred drawn spaces."""
    t = Tables(spark, root)
    orgs = draw_values(t["organizations"], "guid", salt="scope-plan-orgs")
    spaces = draw_values(t["spaces"], "guid", salt="scope-plan-spaces")
    return filters.plans_by_scope(t, orgs, spaces)


PLANS_BY_SCOPE_SQL = f"""
WITH g AS (SELECT DISTINCT id AS organization_id, unnest(visible_plan_ids) AS plan_id FROM organizations),
lo AS (SELECT id FROM organizations
       WHERE guid IN (SELECT guid FROM {draw_values_sql('organizations', 'guid', salt='scope-plan-orgs')})),
ls AS (SELECT DISTINCT organization_id AS id FROM spaces
       WHERE guid IN (SELECT guid FROM {draw_values_sql('spaces', 'guid', salt='scope-plan-spaces')}))
SELECT p.id, p.guid, p.name, p.public FROM service_plans p
WHERE p.public
   OR (p.id IN (SELECT plan_id FROM g WHERE organization_id IN (SELECT id FROM lo))
       AND p.id IN (SELECT plan_id FROM g WHERE organization_id IN (SELECT id FROM ls)))"""


def run_plan_visibility(spark: SparkSession, root: str, viewer_id: int | None = None) -> DataFrame:
    """Visibility kind and granted organizations of a hundred drawn plans."""
    t = Tables(spark, root)
    plans = draw_values(t["service_plans"], "guid", salt="visibility-plans")
    return filters.plan_visibility(t, plans, viewer_id)


PLAN_VISIBILITY_SQL = f"""
WITH g AS (SELECT DISTINCT id AS organization_id, guid AS org_guid, unnest(visible_plan_ids) AS plan_id
           FROM organizations),
p AS (SELECT id, guid, public FROM service_plans
      WHERE guid IN (SELECT guid FROM {draw_values_sql('service_plans', 'guid', salt='visibility-plans')})),
a AS (SELECT plan_id, list_sort(list(DISTINCT org_guid)) AS orgs FROM g GROUP BY plan_id)
SELECT p.guid AS plan_guid,
       CASE WHEN p.public THEN 'public' WHEN a.plan_id IS NOT NULL THEN 'organization' ELSE 'admin' END AS kind,
       CASE WHEN NOT p.public AND a.plan_id IS NOT NULL THEN a.orgs ELSE CAST([] AS VARCHAR[]) END AS orgs
FROM p LEFT JOIN a ON a.plan_id = p.id"""
