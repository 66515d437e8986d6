"""Filter jobs against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same_rows, duck_for
from tenantlake.operators import filters
from tenantlake.plans import filtering as P

CASES = [
    (P.run_filter_by_prefix, P.FILTER_BY_PREFIX_SQL),
    (P.run_lookup_by_name, P.LOOKUP_BY_NAME_SQL),
    (P.run_events_by_type, P.EVENTS_BY_TYPE_SQL),
    (P.run_events_by_target, P.EVENTS_BY_TARGET_SQL),
    (P.run_events_after, P.EVENTS_AFTER_SQL),
    (P.run_roles_by_type, P.ROLES_BY_TYPE_SQL),
    (P.run_roles_by_scope, P.ROLES_BY_SCOPE_SQL),
    (P.run_org_domains, P.ORG_DOMAINS_SQL),
    (P.run_segment_orgs, P.SEGMENT_ORGS_SQL),
    (P.run_security_groups_by_space, P.SECURITY_GROUPS_BY_SPACE_SQL),
    (P.run_instances_by_org, P.INSTANCES_BY_ORG_SQL),
    (P.run_instances_by_space, P.INSTANCES_BY_SPACE_SQL),
    (P.run_instances_by_plan, P.INSTANCES_BY_PLAN_SQL),
    (P.run_plans_by_offering, P.PLANS_BY_OFFERING_SQL),
    (P.run_plans_by_instance, P.PLANS_BY_INSTANCE_SQL),
    (P.run_plans_by_scope, P.PLANS_BY_SCOPE_SQL),
    (P.run_plan_visibility, P.PLAN_VISIBILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_filter_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_prefix_is_exact(spark):
    df = spark.createDataFrame(
        [(1, "a", "perf-x"), (2, "b", "PERF-x"), (3, "c", " perf-x"), (4, "d", "perf_x"), (5, "e", None),
         (6, "f", "perf-")], "id long, guid string, name string")
    assert sorted(r.id for r in filters.filter_by_prefix(df).collect()) == [1, 6]


def test_empty_list_matches_nothing_and_none_matches_all(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id long, k string")
    assert filters.match_keys(df, "k", []).count() == 0
    assert filters.match_keys(df, "k", None).count() == 2
    assert filters.match_keys(df, "k", ["x", "x", "z"]).count() == 1
    keys = spark.createDataFrame([("y",), ("y",), (None,)], "k string")
    assert [r.id for r in filters.match_keys(df, "k", keys).collect()] == [2]


def test_events_after_bound_is_strict(spark):
    ev = spark.createDataFrame(
        [(1, "a.b", "2026-04-15 00:00:00", "2026-04-15 00:00:00"),
         (2, "a.b", "2026-04-15 00:00:01", "2026-04-15 00:00:01"),
         (2, "a.b", "2026-04-15 00:00:01", "2026-04-15 00:00:01"),
         (3, "c.d", "2026-05-01 00:00:00", "2026-05-09 00:00:00")],
        "id long, type string, ts string, ca string").selectExpr(
        "id", "type", "CAST(ts AS TIMESTAMP_NTZ) AS timestamp", "CAST(ca AS TIMESTAMP_NTZ) AS created_at")
    got = filters.events_after(ev, "2026-04-15 00:00:00", ["a.b", "c.d"]).collect()
    assert sorted(r.id for r in got) == [2, 3]
    assert filters.events_after(ev, "2026-04-15 00:00:00", []).count() == 0
