"""Visibility and listing jobs against their SQL statements, on two snapshots."""

from __future__ import annotations

import re

import pytest

from sqlcheck import assert_same_rows, duck_for
from tenantlake.plans import listings as L

CASES = [
    (L.run_visible_orgs, L.VISIBLE_ORGS_SQL),
    (L.run_visible_spaces, L.VISIBLE_SPACES_SQL),
    (L.run_visible_quotas, L.VISIBLE_QUOTAS_SQL),
    (L.run_visible_domains, L.VISIBLE_DOMAINS_SQL),
    (L.run_visible_isolation_segments, L.VISIBLE_ISOLATION_SEGMENTS_SQL),
    (L.run_visible_security_groups, L.VISIBLE_SECURITY_GROUPS_SQL),
    (L.run_visible_service_instances, L.VISIBLE_SERVICE_INSTANCES_SQL),
    (L.run_visible_service_plans, L.VISIBLE_SERVICE_PLANS_SQL),
    (L.run_visible_events, L.VISIBLE_EVENTS_SQL),
    (L.run_visible_roles, L.VISIBLE_ROLES_SQL),
    (L.run_org_listing_job, L.ORG_LISTING_JOB_SQL),
    (L.run_page_totals, L.PAGE_TOTALS_SQL),
    (L.run_page_of_results, L.PAGE_OF_RESULTS_SQL),
    (L.run_events_feed_per_viewer, L.EVENTS_FEED_PER_VIEWER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_listing_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_pages_concatenate_to_whole_listing(spark, sf_tiny):
    from tenantlake.operators.access import visible_service_instances
    from tenantlake.operators.paging import page_per_group
    from tenantlake.sources.tables import Tables

    rows = visible_service_instances(Tables(spark, sf_tiny)).cache()
    pages = [page_per_group(rows, ["viewer_id"], ["id"], p, 7) for p in range(1, 40)]
    union = pages[0]
    for p in pages[1:]:
        union = union.unionByName(p)
    got = sorted((r.viewer_id, r.id) for r in union.select("viewer_id", "id").collect())
    whole = rows.select("viewer_id", "id").collect()
    longest = rows.groupBy("viewer_id").count().agg({"count": "max"}).first()[0]
    assert longest <= 39 * 7, "test pages must cover the longest listing"
    assert got == sorted((r.viewer_id, r.id) for r in whole)


@pytest.mark.parametrize("width", [1, 13, 10_000])
def test_pages_at_any_depth_hold_their_positions(spark, width):
    import random

    from tenantlake.operators.paging import page_by_position
    rng = random.Random(3)
    listing = {g: sorted(rng.sample(range(-50, 400), n)) for g, n in ((1, 230), (2, 7), (None, 40))}
    rows = spark.createDataFrame([(g, i) for g, ids in listing.items() for i in ids], "viewer_id bigint, id bigint").where(
        "viewer_id is not null").repartition(3)
    for page in (1, 2, 23, 33, 34):
        found = sorted((r.viewer_id, r.id, r.position) for r in page_by_position(rows, "viewer_id", "id", page, 7, width).collect())
        assert found == [(g, i, k + 1) for g in (1, 2) for k, i in enumerate(listing[g]) if k // 7 == page - 1]


def test_no_shuffle_carries_pairs_of_viewer_and_event(spark, sf_tiny):
    from tenantlake.operators.access import visible_events
    from tenantlake.sources.tables import Tables
    plan = visible_events(Tables(spark, sf_tiny))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [block for block in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", block.strip())]
    assert len(shuffles) > 5 and not [s for s in shuffles if "viewer_id#" in s and re.search(r"[\[ ]id#", s)]


def test_visibility_edge_cases(spark, sf_tiny):
    from pyspark.sql import functions as F

    from tenantlake.operators import access
    from tenantlake.plans.seeding import conform
    from tenantlake.sources.tables import Tables

    def table(name, rows, schema):
        return conform(spark.createDataFrame(rows, schema), name, {"created_at": F.lit(None)})

    orgs = table("organizations", [(10, "org-a", "perf-org-a"), (20, "org-b", "perf-org-b")],
                 "id bigint, guid string, name string")
    spaces = table("spaces", [(11, "space-a1", "perf-space-a1", 10), (21, "space-b1", "perf-space-b1", 20)],
                   "id bigint, guid string, name string, organization_id bigint")
    users = table("users", [(1, "u-1"), (2, "u-2"), (3, "u-3")], "id bigint, guid string")
    roles = ["org_manager", "org_billing_manager", "org_auditor", "org_user"]
    space_roles = ["space_manager", "space_developer", "space_supporter", "space_auditor"]
    grants = table("role_grants",
                   [(r, 2, 10, None) for r in roles] + [(r, 2, None, 11) for r in space_roles]
                   + [("space_auditor", 3, None, 21)],
                   "role string, user_id bigint, organization_id bigint, space_id bigint")
    # One instance is owned by space a1 and also shared into b1 (and, oddly, into its own space).
    instances = table("service_instances", [(100, "si-1", "perf-si-1", 11, 1, ["space-b1", "space-a1", "space-b1"])],
                      "id bigint, guid string, name string, space_id bigint, service_plan_id bigint, "
                      "shared_space_guids array<string>")
    # One event names org a but space b1, and appears twice.
    events = table("audit_events", [(500, "e-1", "app.create", "org-a", "space-b1")] * 2,
                   "id bigint, guid string, type string, organization_guid string, space_guid string")
    t = Tables(spark, sf_tiny, {"organizations": orgs, "spaces": spaces, "users": users, "role_grants": grants,
                                "service_instances": instances, "audit_events": events})

    def pairs(df):
        return sorted((r.viewer_id, r.id) for r in df.select("viewer_id", "id").collect())

    assert pairs(access.visible_orgs(t)) == [(2, 10)]
    assert pairs(access.visible_spaces(t)) == [(2, 11), (3, 21)]
    assert pairs(access.visible_service_instances(t)) == [(2, 100), (3, 100)]
    assert pairs(access.visible_events(t)) == [(2, 500), (3, 500)]


def test_a_crowded_organization_meets_its_viewers_in_shares(spark, sf_tiny):
    from pyspark.sql import functions as F

    from tenantlake.operators import access
    from tenantlake.plans.seeding import conform
    from tenantlake.sources.tables import Tables

    def table(name, rows):
        return conform(rows, name, {"created_at": F.lit(None)})

    t = Tables(spark, sf_tiny, {
        "organizations": table("organizations", spark.createDataFrame([(1, "org")], "id bigint, guid string")),
        "spaces": table("spaces", spark.createDataFrame([(1, "space")], "id bigint, guid string")),
        "users": table("users", spark.range(3)),
        # User 0 reads the organization, user 1 the space and user 2 both.
        "role_grants": table("role_grants", spark.createDataFrame(
            [("org_user", 0, 1, None), ("space_auditor", 1, None, 1), ("org_user", 2, 1, None), ("space_auditor", 2, None, 1)],
            "role string, user_id bigint, organization_id bigint, space_id bigint")),
        "audit_events": table("audit_events", spark.range(20_000).selectExpr(
            "id", "if(id < 0, null, 'org') AS organization_guid", "if(id < 10, 'space', null) AS space_guid"))})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = access.visible_events(t)
        per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == pairs.distinct().count() == 40_010 and max(per_task) < 30_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_paging_edges(spark):
    from tenantlake.operators.paging import page_per_group, totals_per_group
    rows = spark.createDataFrame([(1, i, 100 - i // 3) for i in range(10)], "viewer_id bigint, id bigint, ts bigint")
    order = [rows["ts"].desc(), rows["id"].asc()]
    pages = [sorted(r.id for r in page_per_group(rows, ["viewer_id"], order, p, 5).collect()) for p in (1, 2, 3)]
    # Ten rows are exactly two full pages; equal timestamps are ordered by id; page three is empty.
    assert pages == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], []]
    totals = totals_per_group(rows, ["viewer_id"], "id", 5).collect()
    assert [(r.total_results, r.total_pages) for r in totals] == [(10, 2)]
    assert totals_per_group(rows.limit(0), ["viewer_id"], "id", 5).count() == 0


def test_a_new_grant_never_hides_a_row(spark, sf_tiny):
    from pyspark.sql import functions as F

    from tenantlake.operators import access
    from tenantlake.sources.tables import Tables
    t = Tables(spark, sf_tiny)
    grants = t["role_grants"]
    user = grants.agg(F.min("user_id")).first()[0]
    org = t["organizations"].agg(F.max("id")).first()[0]
    space = t["spaces"].agg(F.max("id")).first()[0]
    extra = spark.createDataFrame([("org_auditor", user, org, None), ("space_developer", user, None, space)],
                                  "role string, user_id bigint, organization_id bigint, space_id bigint")
    more = t.replace(role_grants=grants.unionByName(extra.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))))
    for view in (access.visible_orgs, access.visible_spaces, access.visible_events, access.visible_service_instances):
        before = view(t).select("viewer_id", "id")
        after = view(more).select("viewer_id", "id")
        assert before.exceptAll(after).count() == 0, view.__name__


def test_copies_of_events_are_found_where_events_meet_viewers(spark, sf_tiny):
    from pyspark.sql import functions as F

    from tenantlake.operators.access import visible_events
    from tenantlake.plans.seeding import conform
    from tenantlake.sources.tables import Tables

    def table(name, rows, schema):
        return conform(spark.createDataFrame(rows, schema), name, {"created_at": F.lit(None)})

    assert "hashpartitioning(id#" not in visible_events(Tables(spark, sf_tiny))._jdf.queryExecution().toString()
    # Users 1 and 2 read the space, user 2 also an organization whose guid is an empty text.
    t = Tables(spark, sf_tiny, {
        "organizations": table("organizations", [(1, "")], "id bigint, guid string"),
        "spaces": table("spaces", [(1, "space")], "id bigint, guid string"),
        "users": table("users", [(1,), (2,)], "id bigint"),
        "role_grants": table("role_grants", [("space_auditor", 1, None, 1), ("space_auditor", 2, None, 1), ("org_user", 2, 1, None)],
                             "role string, user_id bigint, organization_id bigint, space_id bigint"),
        "audit_events": table("audit_events", [(i, None, "space") for i in range(2500)] * 2 + [(5000, "", "space"), (6000, None, None)],
                              "id bigint, organization_guid string, space_guid string")})
    pairs = visible_events(t).select("viewer_id", "id")
    assert pairs.count() == pairs.distinct().count() == 2 * 2501
