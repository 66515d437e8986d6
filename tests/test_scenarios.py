"""Every benchmark scenario builds a complete snapshot with its recipe's exact test-row counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tenantlake.plans import scenarios
from tenantlake.sources.snapshot import current_version, read_snapshot_table

SCALE = 0.001

# Test rows each recipe adds at scale 0.001, per table.
EXPECTED = {
    "organizations": {"organizations": 100},
    "organization_quotas": {"organizations": 100, "quota_definitions": 50},
    "domains": {"organizations": 20, "domains": 500},
    "isolation_segments": {"organizations": 20},
    "roles": {"organizations": 100, "spaces": 100},
    "security_groups": {"organizations": 1, "spaces": 500},
    "service_instances": {"organizations": 10, "spaces": 200, "service_plans": 10, "service_instances": 2000},
    "service_keys": {"organizations": 2, "spaces": 2, "quota_definitions": 2, "service_instances": 10,
                     "service_keys": 200},
    "service_plans": {"organizations": 10, "spaces": 10, "service_plans": 30, "service_instances": 500},
    "users": {"organizations": 1, "spaces": 1, "users": 10},
    "destinations": {"organizations": 1, "spaces": 1, "route_mappings": 1360},
    "audit_events": {"organizations": 4, "spaces": 4},
}


@pytest.mark.parametrize("name", scenarios.SCENARIOS)
def test_scenario_counts(spark, sf_tiny, name):
    version, counts = scenarios.build_scenario(spark, sf_tiny, name, SCALE)
    got = {r.table_name: r.test_rows for r in counts.collect()}
    for table, want in EXPECTED[name].items():
        assert got[table] == want, table
    assert current_version(spark, version.rsplit("/", 1)[0]) == version
    grants = read_snapshot_table(spark, version, "role_grants")
    orgs = read_snapshot_table(spark, version, "organizations")
    if name == "users":
        assert grants.join(read_snapshot_table(spark, version, "users").where(F.col("username").startswith("perf-")),
                           F.col("user_id") == F.col("id"), "left_semi").count() == 80
    if name == "roles":
        assert grants.join(orgs.where(F.col("name").startswith("perf-")), F.col("organization_id") == F.col("id"),
                           "left_semi").count() == 40
    if name == "isolation_segments":
        assert orgs.where(F.col("name").startswith("perf-") & F.col("isolation_segment_guid").isNotNull()).count() == 10
    if name == "security_groups":
        links = read_snapshot_table(spark, version, "spaces").where(F.col("name").startswith("perf-")).select(
            F.size("security_groups").alias("n"))
        assert links.agg(F.sum("n")).first()[0] == 500 * 125
    if name == "audit_events":
        source = spark.read.parquet(f"{sf_tiny}/audit_events.parquet").select("id").distinct().count()
        events = read_snapshot_table(spark, version, "audit_events").where(F.col("actor").startswith("perf-"))
        assert events.count() == source
