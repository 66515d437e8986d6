"""Listing jobs: what every user can read, with pages and totals.

Each ``run_*`` function takes a session and a snapshot folder and returns
the job's DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the snapshot's tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.text import ceil_div
from tenantlake.operators import access
from tenantlake.operators.paging import first_page_with_totals, page_by_position, range_width
from tenantlake.sources.tables import Tables

ORG_ROLE_LIST_SQL = "('org_manager', 'org_billing_manager', 'org_auditor', 'org_user')"
SPACE_ROLE_LIST_SQL = "('space_manager', 'space_developer', 'space_supporter', 'space_auditor')"

READABLE_ORGS_SQL = f"""
SELECT DISTINCT g.user_id AS viewer_id, g.organization_id
FROM role_grants g
JOIN users u ON u.id = g.user_id
JOIN organizations o ON o.id = g.organization_id
WHERE g.role IN {ORG_ROLE_LIST_SQL}"""

READABLE_SPACES_SQL = f"""
SELECT DISTINCT g.user_id AS viewer_id, g.space_id
FROM role_grants g
JOIN users u ON u.id = g.user_id
JOIN spaces s ON s.id = g.space_id
WHERE g.role IN {SPACE_ROLE_LIST_SQL}"""


def run_visible_orgs(spark: SparkSession, root: str) -> DataFrame:
    """For every user, each organization readable through an organization role."""
    return access.visible_orgs(Tables(spark, root))


VISIBLE_ORGS_SQL = f"""
WITH ro AS ({READABLE_ORGS_SQL})
SELECT ro.viewer_id, o.id, o.guid, o.name, o.quota_definition_id
FROM ro JOIN organizations o ON o.id = ro.organization_id"""


def run_visible_spaces(spark: SparkSession, root: str) -> DataFrame:
    """For every user, each space readable through a space role."""
    return access.visible_spaces(Tables(spark, root))


VISIBLE_SPACES_SQL = f"""
WITH rs AS ({READABLE_SPACES_SQL})
SELECT rs.viewer_id, s.id, s.guid, s.name, s.organization_id
FROM rs JOIN spaces s ON s.id = rs.space_id"""


def run_visible_quotas(spark: SparkSession, root: str) -> DataFrame:
    """For every user, the quotas used by organizations the user can read."""
    return access.visible_quotas(Tables(spark, root))


VISIBLE_QUOTAS_SQL = f"""
WITH ro AS ({READABLE_ORGS_SQL})
SELECT DISTINCT ro.viewer_id, q.id, q.guid, q.name, q.total_service_keys, q.total_routes
FROM ro JOIN organizations o ON o.id = ro.organization_id
JOIN quota_definitions q ON q.id = o.quota_definition_id"""


def run_visible_domains(spark: SparkSession, root: str) -> DataFrame:
    """Shared domains once, plus private domains per user reading the owner."""
    return access.visible_domains(Tables(spark, root))


VISIBLE_DOMAINS_SQL = f"""
WITH ro AS ({READABLE_ORGS_SQL})
SELECT CAST(NULL AS BIGINT) AS viewer_id, d.id, d.guid, d.name, TRUE AS shared
FROM domains d WHERE d.owning_organization_id IS NULL
UNION ALL
SELECT DISTINCT ro.viewer_id, d.id, d.guid, d.name, FALSE AS shared
FROM ro JOIN domains d ON d.owning_organization_id = ro.organization_id"""


def run_visible_isolation_segments(spark: SparkSession, root: str) -> DataFrame:
    """For every user, segments linked to readable organizations, with the org count."""
    return access.visible_isolation_segments(Tables(spark, root))


VISIBLE_ISOLATION_SEGMENTS_SQL = f"""
WITH ro AS ({READABLE_ORGS_SQL})
SELECT ro.viewer_id, o.isolation_segment_guid AS segment_guid, count(DISTINCT o.id) AS orgs
FROM ro JOIN organizations o ON o.id = ro.organization_id
WHERE o.isolation_segment_guid IS NOT NULL
GROUP BY ALL"""


def run_visible_security_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every user, the security groups running in readable spaces."""
    return access.visible_security_groups(Tables(spark, root))


VISIBLE_SECURITY_GROUPS_SQL = f"""
WITH rs AS ({READABLE_SPACES_SQL}),
g AS (SELECT s.id AS space_id, unnest(s.security_groups, recursive := true) FROM spaces s)
SELECT rs.viewer_id, g.guid, min(g.name) AS name
FROM rs JOIN g ON g.space_id = rs.space_id
WHERE g.guid IS NOT NULL
GROUP BY ALL"""


def run_visible_service_instances(spark: SparkSession, root: str) -> DataFrame:
    """For every user, instances owned by or shared into readable spaces."""
    return access.visible_service_instances(Tables(spark, root))


VISIBLE_SERVICE_INSTANCES_SQL = f"""
WITH rs AS ({READABLE_SPACES_SQL}),
links AS (
  SELECT id AS instance_id, space_id, TRUE AS owned FROM service_instances
  UNION ALL
  SELECT x.instance_id, s.id AS space_id, s.id = x.owner_space_id AS owned
  FROM (SELECT id AS instance_id, space_id AS owner_space_id, unnest(shared_space_guids) AS g
        FROM service_instances) x
  JOIN spaces s ON s.guid = x.g),
reach AS (
  SELECT rs.viewer_id, l.instance_id, bool_or(l.owned) AS owned
  FROM rs JOIN links l ON l.space_id = rs.space_id GROUP BY ALL)
SELECT r.viewer_id, i.id, i.guid, i.name, i.space_id, i.service_plan_id, NOT r.owned AS shared
FROM reach r JOIN service_instances i ON i.id = r.instance_id"""


def run_visible_service_plans(spark: SparkSession, root: str) -> DataFrame:
    """Public plans once, plus private plans per user reading a granted organization."""
    return access.visible_service_plans(Tables(spark, root))


VISIBLE_SERVICE_PLANS_SQL = f"""
WITH ro AS ({READABLE_ORGS_SQL}),
grants AS (SELECT DISTINCT id AS organization_id, unnest(visible_plan_ids) AS plan_id FROM organizations)
SELECT CAST(NULL AS BIGINT) AS viewer_id, p.id, p.guid, p.name, p.service_label, p.public
FROM service_plans p WHERE p.public
UNION ALL
SELECT DISTINCT ro.viewer_id, p.id, p.guid, p.name, p.service_label, p.public
FROM ro JOIN grants g ON g.organization_id = ro.organization_id
JOIN service_plans p ON p.id = g.plan_id
WHERE NOT p.public"""


def run_visible_events(spark: SparkSession, root: str) -> DataFrame:
    """For every user, events whose organization or space the user can read."""
    return access.visible_events(Tables(spark, root))


VISIBLE_EVENTS_BASE_SQL = f"""
WITH ro AS ({READABLE_ORGS_SQL}), rs AS ({READABLE_SPACES_SQL}),
ev AS (SELECT DISTINCT id, type, "timestamp", organization_guid, space_guid FROM audit_events)
SELECT ro.viewer_id, ev.id, ev.type, ev."timestamp"
FROM ro JOIN organizations o ON o.id = ro.organization_id JOIN ev ON ev.organization_guid = o.guid
UNION
SELECT rs.viewer_id, ev.id, ev.type, ev."timestamp"
FROM rs JOIN spaces s ON s.id = rs.space_id JOIN ev ON ev.space_guid = s.guid"""

VISIBLE_EVENTS_SQL = VISIBLE_EVENTS_BASE_SQL


def run_visible_roles(spark: SparkSession, root: str) -> DataFrame:
    """For every user, all grants in organizations and spaces that user can read."""
    return access.visible_roles(Tables(spark, root))


ALL_ROLES_SQL = """
SELECT g.role, g.user_id,
       CASE WHEN g.role LIKE 'org\\_%' ESCAPE '\\' THEN g.organization_id ELSE s.organization_id END AS organization_id,
       CASE WHEN g.role LIKE 'org\\_%' ESCAPE '\\' THEN NULL ELSE g.space_id END AS space_id,
       min(g.created_at) AS first_granted_at
FROM role_grants g LEFT JOIN spaces s ON s.id = g.space_id AND NOT (g.role LIKE 'org\\_%' ESCAPE '\\')
GROUP BY ALL"""

VISIBLE_ROLES_SQL = f"""
WITH ro AS ({READABLE_ORGS_SQL}), rs AS ({READABLE_SPACES_SQL}),
gr AS (SELECT DISTINCT role, user_id, organization_id, space_id FROM ({ALL_ROLES_SQL}))
SELECT ro.viewer_id, gr.role, gr.user_id, gr.organization_id, gr.space_id
FROM ro JOIN gr ON gr.organization_id = ro.organization_id WHERE gr.role LIKE 'org\\_%' ESCAPE '\\'
UNION ALL
SELECT rs.viewer_id, gr.role, gr.user_id, gr.organization_id, gr.space_id
FROM rs JOIN gr ON gr.space_id = rs.space_id WHERE NOT (gr.role LIKE 'org\\_%' ESCAPE '\\')"""


def run_org_listing_job(spark: SparkSession, root: str, page_size: int = 50) -> DataFrame:
    """For every user, page 1 of the organizations that user can read, by id, with totals."""
    orgs = access.visible_orgs(Tables(spark, root))
    page = first_page_with_totals(orgs, "viewer_id", "id", ["id"], page_size)
    return page.select("viewer_id", "id", "guid", "name", "total_results", "total_pages")


ORG_LISTING_JOB_SQL = f"""
WITH v AS ({VISIBLE_ORGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY id) AS rn,
             count(*) OVER (PARTITION BY viewer_id) AS total_results FROM v)
SELECT viewer_id, id, guid, name, total_results, CAST(ceil(total_results / 50.0) AS BIGINT) AS total_pages
FROM r WHERE rn <= 50"""


def run_page_totals(spark: SparkSession, root: str, page_size: int = 50) -> DataFrame:
    """Result and page totals per user for the organization, space and instance listings."""
    t = Tables(spark, root)
    listings = [("organizations", access.visible_orgs(t)), ("spaces", access.visible_spaces(t)),
                ("service_instances", access.visible_service_instances(t))]
    parts = [df.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("total_results"))
             .select("viewer_id", F.lit(name).alias("listing"), "total_results") for name, df in listings]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("total_pages", ceil_div(F.col("total_results"), page_size))


PAGE_TOTALS_SQL = f"""
WITH x AS (
  SELECT viewer_id, 'organizations' AS listing, count(*) AS total_results FROM ({VISIBLE_ORGS_SQL}) GROUP BY ALL
  UNION ALL
  SELECT viewer_id, 'spaces', count(*) FROM ({VISIBLE_SPACES_SQL}) GROUP BY ALL
  UNION ALL
  SELECT viewer_id, 'service_instances', count(*) FROM ({VISIBLE_SERVICE_INSTANCES_SQL}) GROUP BY ALL)
SELECT viewer_id, listing, total_results, CAST(ceil(total_results / 50.0) AS BIGINT) AS total_pages FROM x"""


def run_page_of_results(spark: SparkSession, root: str, page: int = 2, page_size: int = 5) -> DataFrame:
    """Page ``page`` of every user's service instance listing, by instance id."""
    t = Tables(spark, root)
    instances = t["service_instances"].select("id", "guid", "name")
    keys = access.reachable_instances(t).select("viewer_id", F.col("instance_id").alias("id"))
    paged = page_by_position(keys, "viewer_id", "id", page, page_size, range_width(instances, "id"))
    return paged.join(instances, "id").select("viewer_id", "id", "guid", "name", "position")


PAGE_OF_RESULTS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY id) AS position
           FROM ({VISIBLE_SERVICE_INSTANCES_SQL}))
SELECT viewer_id, id, guid, name, position FROM r WHERE position > 5 AND position <= 10"""


def run_events_feed_per_viewer(spark: SparkSession, root: str, page_size: int = 50) -> DataFrame:
    """For every user, the newest page of readable audit events, with totals."""
    page = access.newest_visible_events(Tables(spark, root), page_size)
    return page.select("viewer_id", "id", "type", "timestamp", "rank", "total_results")


EVENTS_FEED_PER_VIEWER_SQL = f"""
WITH v AS ({VISIBLE_EVENTS_BASE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY "timestamp" DESC, id DESC) AS rank,
             count(*) OVER (PARTITION BY viewer_id) AS total_results FROM v)
SELECT viewer_id, id, type, "timestamp", rank, total_results FROM r WHERE rank <= 50"""
