"""Suite runs time every experiment for both viewers, report, and leave no test data behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlcheck import duck_for
from tenantlake.plans import listings as L
from tenantlake.plans import suites
from tenantlake.sources.snapshot import read_snapshot_table
from tenantlake.sources.tables import Tables


@pytest.mark.parametrize("suite", sorted(suites.EXPERIMENTS))
def test_suite_run(spark, sf_tiny, suite):
    purged, stats = suites.run_suite(spark, sf_tiny, suite, scale=0.001, samples=2)
    rows = stats.collect()
    experiments = suites.EXPERIMENTS[suite].values()
    assert len(rows) == len(experiments) + sum(hasattr(e, "also_as_user") for e in experiments)
    assert all(r.n == 2 and len(r.samples) == 2 and r.min_seconds <= r.mean_seconds <= r.max_seconds for r in rows)
    orgs = read_snapshot_table(spark, purged, "organizations")
    assert orgs.where(F.col("name").startswith("perf-")).count() == 0


def test_key_creation_follows_the_org_quota(spark, sf_tiny):
    from tenantlake.plans import scenarios
    from tenantlake.sources.schemas import PLATFORM_TABLES
    version, _ = scenarios.build_scenario(spark, sf_tiny, "service_keys", 0.001)
    t = Tables(spark, version, {n: read_snapshot_table(spark, version, n) for n in PLATFORM_TABLES})
    limits = (t["organizations"].where(F.col("name").startswith("perf-"))
              .join(t["quota_definitions"].select(F.col("id").alias("quota_definition_id"), "total_service_keys"),
                    "quota_definition_id")
              .select(F.col("id").alias("organization_id"), "total_service_keys"))
    decided = {r.total_service_keys: r.accepted
               for r in suites._create_keys(t, None).join(limits, "organization_id").collect()}
    assert decided == {-1: True, 0: False}


@pytest.mark.parametrize("kind,sql", [("domains", L.VISIBLE_DOMAINS_SQL), ("service_plans", L.VISIBLE_SERVICE_PLANS_SQL)])
def test_a_user_lists_own_and_public_rows(spark, sf_tiny, kind, sql):
    con = duck_for(sf_tiny)
    who = con.execute(f"SELECT max(viewer_id) FROM ({sql})").fetchone()[0]
    want = con.execute(f"SELECT count(*) FROM ({sql}) WHERE viewer_id IS NULL OR viewer_id = {who}").fetchone()[0]
    page = suites.listing(kind, 50)(Tables(spark, sf_tiny), who).collect()
    assert {r.total_results for r in page} == {want} and len(page) == min(want, 50)
