"""Generators against SQL, plus the laws each one promises: exact counts,
distinct picks, even dealing, cycling roles and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, duck_for
from tenantlake.operators import generate as G
from tenantlake.operators import summaries
from tenantlake.plans import seeding as S
from tenantlake.sources.snapshot import current_version, store_root, write_snapshot
from tenantlake.sources.tables import Tables

CASES = [
    (S.run_generate_orgs, S.GENERATE_ORGS_SQL),
    (S.run_generate_spaces, S.GENERATE_SPACES_SQL),
    (S.run_generate_security_group_links, S.GENERATE_SECURITY_GROUP_LINKS_SQL),
    (S.run_purge_generated_events, S.PURGE_GENERATED_EVENTS_SQL),
    (S.run_assign_roles, S.ASSIGN_ROLES_SQL),
    (S.run_generate_domains, S.GENERATE_DOMAINS_SQL),
    (S.run_assign_isolation_segments, S.ASSIGN_ISOLATION_SEGMENTS_SQL),
    (S.run_generate_service_catalog, S.GENERATE_SERVICE_CATALOG_SQL),
    (S.run_generate_service_instances, S.GENERATE_SERVICE_INSTANCES_SQL),
    (S.run_generate_service_keys, S.GENERATE_SERVICE_KEYS_SQL),
    (S.run_generate_audit_events, S.GENERATE_AUDIT_EVENTS_SQL),
    (S.run_generate_routes, S.GENERATE_ROUTES_SQL),
    (S.run_distribute_quotas, S.DISTRIBUTE_QUOTAS_SQL),
    (S.run_assign_disjoint_org_roles, S.ASSIGN_DISJOINT_ORG_ROLES_SQL),
    (S.run_generate_users_with_roles, S.GENERATE_USERS_WITH_ROLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_generator_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_generated_events_follow_the_weights(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    weights = G.event_type_weights(t["audit_events"])
    events = G.generate_audit_events(weights, t["organizations"].select("guid"), t["spaces"].select("guid"),
                                     dt.datetime(2026, 2, 1), 1_000_000, 1, chunk=7)
    got = {r["type"]: r["count"] for r in events.groupBy("type").count().collect()}
    want = {r["type"]: r["count"] for r in weights.collect()}
    assert got == want
    ids = events.agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.count(F.lit(1))).first()
    assert ids[0] == 1 and ids[1] == ids[3] and ids[2] == ids[3]


def test_rows_that_expand_are_not_broadcast(spark):
    rows = spark.range(3).select(F.explode(F.sequence(F.lit(1), F.lit(100_000))).alias("row"))
    n = 2_000_000
    pool = spark.range(n).select(F.col("id").alias("_slot"), F.col("id").cast("string").alias("_member"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "3m")
    try:
        picked = G.pick_from_pool(rows, pool, "_member", n, 42, "pick", "row", "member")
        assert picked.agg(F.count("member"), F.count_distinct("row")).first() == (300_000, 100_000)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_purged_events_are_written_once(spark, tmp_path):
    def table(name, rows, schema):
        return S.conform(spark.createDataFrame(rows, schema), name)

    events = [(1, "app.create", "app-1"), (1, "app.create", "app-1"), (2, "app.create", "perf-app"), (3, "app.delete", "app-1")]
    root = write_snapshot(spark, str(tmp_path), {
        "organizations": table("organizations", [(1, "org-1", "perf-org-1")], "id bigint, guid string, name string"),
        "spaces": table("spaces", [(1, "space-1", "perf-space-1")], "id bigint, guid string, name string"),
        "audit_events": table("audit_events", events, "id bigint, type string, actee string")})
    counts = S.run_purge_generated_events(spark, root)
    assert sorted(map(tuple, counts.collect())) == [("app.create", 2, 3, 1), ("app.delete", 1, 1, 1)]
    store = store_root(spark, root)
    assert current_version(spark, f"{store}/generate_audit_events") is None
    filled = Tables(spark, current_version(spark, f"{store}/filled_audit_log"))["audit_events"]
    assert filled.count() == 7 and filled.where(F.col("actee").startswith("perf-events-actee-")).count() == 3


def test_private_domains_are_dealt_evenly(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    pool = G.count_rows(t["organizations"].where(F.col("name").startswith("perf-")))
    n_private = pool * 2 + pool // 3
    domains = G.generate_domains(spark, t["organizations"], t["domains"], 3, n_private)
    per_org = domains.where(F.col("owning_organization_id").isNotNull()).groupBy("owning_organization_id").count()
    spread = per_org.agg(F.min("count"), F.max("count"), F.sum("count"), F.count(F.lit(1))).first()
    assert spread[1] - spread[0] <= 1 and spread[2] == n_private and spread[3] == pool
    assert domains.where(F.col("owning_organization_id").isNull()).count() == 3


def test_private_domains_need_an_owner(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    with pytest.raises(ValueError):
        G.generate_domains(spark, t["organizations"].limit(0), t["domains"], 0, 5)


@pytest.mark.parametrize("n_groups,per_space", [(50, 10), (3, 10), (0, 4)])
def test_each_space_gets_distinct_groups(spark, sf_tiny, n_groups, per_space):
    t = Tables(spark, sf_tiny)
    groups = G.generate_security_groups(spark, n_groups)
    links = G.link_security_groups(t["spaces"], groups, per_space)
    per = links.groupBy("space_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("group_guid").alias("d"))
    rows = per.collect()
    targets = t["spaces"].where(F.col("name").startswith("perf-")).count()
    if n_groups == 0:
        assert rows == []
    else:
        assert len(rows) == targets
        assert all(r.n == r.d == min(n_groups, per_space) for r in rows)


def test_users_with_roles_count_once_per_org(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    users, grants = G.generate_users_with_roles(spark, 10_000_000, 77, 88, 25)
    assert grants.count() == 200
    grant_rows = S.conform(grants, "role_grants", {"created_at": F.current_timestamp()})
    user_rows = S.conform(users, "users", {"created_at": F.current_timestamp()})
    orgs = spark.createDataFrame([(77, "g", "perf-org-g")], "id bigint, guid string, name string")
    merged = Tables(spark, sf_tiny, {"role_grants": grant_rows, "users": user_rows,
                                     "organizations": S.conform(orgs, "organizations")})
    counted = summaries.org_users(merged).select("organization_id", "total_users").distinct().collect()
    assert [(r.organization_id, r.total_users) for r in counted] == [(77, 25)]


def test_disjoint_roles_cycle_by_rank(spark):
    selected = spark.createDataFrame([(i,) for i in (40, 10, 30, 20, 50, 10)], "organization_id bigint")
    rows = sorted(G.assign_disjoint_org_roles(selected, 7).collect(), key=lambda r: r.organization_id)
    assert [r.role for r in rows] == ["org_manager", "org_billing_manager", "org_auditor", "org_user", "org_manager"]
    assert {r.user_id for r in rows} == {7}


def test_shares_go_to_another_space(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    rows = G.generate_service_instances(t["spaces"], t["service_plans"], t["service_instances"], 7, 3, 2, 1)
    shared = rows.where(F.col("shared_space_id").isNotNull())
    assert rows.count() == 7 * 3 * 2
    assert shared.count() == 7
    assert shared.where(F.col("shared_space_id") == F.col("space_id")).count() == 0


def test_generation_does_not_depend_on_partitioning(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(G.generate_spaces(t["organizations"], t["spaces"], 2).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(G.generate_spaces(t["organizations"].repartition(5), t["spaces"], 2).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_zero_counts_and_empty_pools_give_no_rows(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    none = t["organizations"].limit(0)
    assert G.generate_orgs(spark, t["organizations"], 0).count() == 0
    assert G.generate_spaces(t["organizations"], t["spaces"], 0).count() == 0
    assert G.generate_spaces(none, t["spaces"], 3).count() == 0
    assert G.assign_isolation_segments(spark, t["organizations"], 0, 5).count() == 0
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    assert G.assign_roles(users, "org_user", 4, none.select(F.col("id").alias("organization_id"))).count() == 0
    weights = spark.createDataFrame([], "type string, count bigint")
    assert G.generate_audit_events(weights, none.select("guid"), none.select("guid"), dt.datetime(2026, 2, 1),
                                   1, 1).count() == 0
    with pytest.raises(ValueError):
        G.distribute_quotas(spark, t["organizations"], t["quota_definitions"], 0)


def test_pick_larger_than_pool_takes_the_whole_pool(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    selected = spark.createDataFrame([(10,), (20,)], "organization_id bigint")
    grants = G.assign_roles(users, "org_manager", 5, selected)
    per_user = {r.user_id: sorted(r.orgs) for r in
                grants.groupBy("user_id").agg(F.collect_list("organization_id").alias("orgs")).collect()}
    assert per_user == {1: [10, 20], 2: [10, 20], 3: [10, 20]}


def test_events_without_an_org_pool_have_no_org(spark):
    weights = spark.createDataFrame([("app.create", 3)], "type string, count bigint")
    pool = spark.createDataFrame([("s1",), ("s2",)], "guid string")
    rows = G.generate_audit_events(weights, pool.limit(0), pool, dt.datetime(2026, 2, 1), 1_000_000, 5).collect()
    assert len(rows) == 3 and {r.organization_guid for r in rows} == {None}
    assert {r.space_guid for r in rows} <= {"s1", "s2"}
    assert sorted(r.id for r in rows) == [5, 6, 7]


def test_a_single_space_shares_nothing(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    rows = G.generate_service_instances(t["spaces"], t["service_plans"], t["service_instances"], 1, 2, 3, 5)
    assert rows.count() == 6
    assert rows.where(F.col("shared_space_id").isNotNull()).count() == 0


def test_two_catalogs_in_a_row_do_not_collide(spark):
    selected = spark.createDataFrame([(i,) for i in range(1, 8)], "organization_id bigint")
    first, vis1 = G.generate_service_catalog(spark, selected, 3, "b", 4, True, 0, False, 1, 1)
    second, vis2 = G.generate_service_catalog(spark, selected, 2, "b", 4, False, 3, True, 100, 13)
    both = first.unionByName(second)
    assert both.count() == 20 == both.select("id").distinct().count() == both.select("guid").distinct().count()
    assert vis1.count() == 12 and vis1.where(F.col("organization_id").isNotNull()).count() == 0
    assert vis2.groupBy("plan_guid").count().where(F.col("count") != 3).count() == 0
    padded = second.select(F.length("create_instance_schema").alias("n")).distinct().collect()
    assert [r.n for r in padded] == [G.PLAN_PADDING_CHARS]


def test_a_second_batch_has_guids_of_its_own(spark, sf_tiny):
    for job, guid in ((S.run_generate_routes, "route_guid"), (S.run_assign_isolation_segments, "segment_guid"),
                      (S.run_generate_security_group_links, "group_guid")):
        first = job(spark, sf_tiny)
        version = first.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
        second = job(spark, version)
        assert first.select(guid).join(second.select(guid), guid).count() == 0
        assert second.count() > 0


def test_groups_are_drawn_once_for_links_and_spaces(spark, sf_tiny, monkeypatch):
    written, publish = {}, S._publish

    def noted(spark, root, job, tables):
        written.update(tables)
        return publish(spark, root, job, tables)

    monkeypatch.setattr(S, "_publish", noted)
    S.run_generate_security_group_links(spark, sf_tiny)
    for name in ("space_security_groups", "spaces"):
        assert "aggregate(" not in written[name]._jdf.queryExecution().optimizedPlan().toString()


def test_links_of_repeated_and_unnumbered_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(1, "perf-a"), (1, "perf-a"), (None, "perf-b"), (2, "other")], "id bigint, name string")
    S.conform(rows, "spaces").write.parquet(f"{tmp_path}/spaces.parquet")
    links = S.run_generate_security_group_links(spark, str(tmp_path), 5, 3)
    assert sorted((r.space_id or 0, r["count"]) for r in links.groupBy("space_id").count().collect()) == [(0, 3), (1, 3)]
    version = links.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    guids = {r.group_guid for r in links.where("space_id = 1").collect()}
    for space in Tables(spark, version)["spaces"].collect():
        assert {g.guid for g in space.security_groups or ()} == (guids if space.id == 1 else set())
