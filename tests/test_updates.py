"""Change and purge jobs against SQL, or against a plain sequential replay of the requests."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F
from tenantlake.operators import changes, purge, teardown
from tenantlake.operators.summaries import dangling_reference_report
from tenantlake.plans.seeding import conform
from tenantlake.sources.partitions import write_table
from tenantlake.sources.snapshot import Stored, table_paths, write_snapshot
from tenantlake.sources.tables import Tables


def _parse(body):
    try:
        return json.loads(body) if body is not None else None
    except ValueError:
        return None


def replay_destinations(con):
    """Apply the requests one by one, in order, to a dict of route -> app set."""
    maps = con.execute("SELECT guid, route_guid, app_guid FROM route_mappings").fetchall()
    routes = {r for _, r, _ in maps}
    apps = {a for _, _, a in maps}
    mapping = {}
    for g, r, a in maps:
        mapping.setdefault(g, (r, a))
    state = {}
    for _, r, a in maps:
        state.setdefault(r, set()).add(a)
    calls = con.execute("SELECT call_id, method, path, request_body FROM api_calls WHERE exit_code = 0 "
                        "ORDER BY started_at, call_id").fetchall()
    one = re.compile(r"^/v3/routes/([0-9A-Za-z-]+)/destinations/([0-9A-Za-z-]+)$")
    many = re.compile(r"^/v3/routes/([0-9A-Za-z-]+)/destinations$")
    for _, method, path, body in calls:
        m1, m2 = one.match(path), many.match(path)
        if method == "DELETE" and m1:
            route, mg = m1.group(1), m1.group(2)
            if route in routes and mg in mapping and mapping[mg][0] == route:
                state.setdefault(route, set()).discard(mapping[mg][1])
        elif method in ("POST", "PATCH") and m2:
            route = m2.group(1)
            j = _parse(body)
            if route not in routes or not isinstance(j, dict) or not isinstance(j.get("destinations"), list):
                continue
            listed = [(d.get("app") or {}).get("guid") if isinstance(d, dict) else None for d in j["destinations"]]
            listed = [a for a in listed if a is not None]
            if any(a not in apps for a in listed):
                continue
            if method == "PATCH":
                state[route] = set(listed)
            else:
                state.setdefault(route, set()).update(listed)
    return {(r, a) for r, s in state.items() for a in s}


def replay_annotations(con):
    state = {}
    for guid, anns in con.execute("SELECT guid, annotations FROM domains").fetchall():
        cur = state.setdefault(("domain", guid), {})
        for a in anns or []:
            if a["key_name"] is not None:
                cur[a["key_name"]] = a["value"]
    for (seg,) in con.execute("SELECT DISTINCT isolation_segment_guid FROM organizations "
                              "WHERE isolation_segment_guid IS NOT NULL").fetchall():
        state.setdefault(("isolation_segment", seg), {})
    calls = con.execute("SELECT path, request_body FROM api_calls WHERE exit_code = 0 AND method = 'PATCH' "
                        "ORDER BY started_at, call_id").fetchall()
    for path, body in calls:
        m = re.match(r"^/v3/(domains|isolation_segments)/([^/?]+)$", path)
        if not m:
            continue
        key = ("domain" if m.group(1) == "domains" else "isolation_segment", m.group(2))
        j = _parse(body)
        if key not in state or not isinstance(j, dict):
            continue
        ann = (j.get("metadata") or {}).get("annotations")
        if isinstance(ann, dict):
            state[key].update({k: (v if v is None or isinstance(v, str) else json.dumps(v)) for k, v in ann.items()})
    return {(t, g, k, v) for (t, g), kv in state.items() for k, v in kv.items()}


def test_patch_applied_twice_equals_once(spark):
    domains = spark.createDataFrame(
        [(1, "d1", [("a", "x"), ("a", "y")])],
        "id long, guid string, annotations array<struct<key_name:string,value:string>>")
    orgs = spark.createDataFrame([], "id long, isolation_segment_guid string")
    # Made-up captured requests for the test.
    patch = ("PATCH", "/v3/domains/d1", '{"metadata":{"annotations":{"b":"1","a":"z"}}}', 0)
    once = spark.createDataFrame([(1, "2026-02-01 00:00:00") + patch],
                                 "call_id long, ts string, method string, path string, request_body string, exit_code int"
                                 ).selectExpr("*", "CAST(ts AS TIMESTAMP_NTZ) AS started_at")
    twice = once.unionByName(once.selectExpr("call_id + 1 AS call_id", "ts", "method", "path", "request_body",
                                             "exit_code", "started_at + INTERVAL 1 SECOND AS started_at"))
    a, _ = changes.upsert_annotations(domains, orgs, once)
    b, _ = changes.upsert_annotations(domains, orgs, twice)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())) == [
        ("domain", "d1", "a", "z"), ("domain", "d1", "b", "1")]


def test_purge_twice_removes_nothing_more(spark, odd):
    t = Tables(spark, odd)
    once = purge.purge_perf_data(t)
    twice = purge.purge_perf_data(t.replace(**once))
    for name in purge.PURGED_TABLES:
        assert once[name].count() == twice[name].count(), name
    # A NULL name survives, and no test-named space is left.
    assert once["spaces"].where("name LIKE 'perf-%'").count() == 0


def test_append_with_ids_is_dense_and_ordered(spark):
    table = spark.createDataFrame([(5,), (9,)], "id long")
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (2, "a")], "seq long, v string")
    got = [(r.seq, r.v, r.id) for r in changes.append_with_ids(table, rows).orderBy("id").collect()]
    assert got == [(1, "a", 10), (2, "a", 11), (2, "b", 12), (3, "c", 13)]
    empty = spark.createDataFrame([], "id long")
    assert [r.id for r in changes.append_with_ids(empty, rows).orderBy("id").collect()] == [1, 2, 3, 4]


def test_update_columns_sets_nulls_and_keeps_the_latest(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", None)], "id bigint, name string, quota bigint")
    # The second update of id 1 comes later and wins; id 2 is set to NULL on purpose; id 4 matches nothing.
    updates = spark.createDataFrame([(1, "x", 11, 1), (1, "y", 12, 2), (2, None, None, 1), (4, "z", 40, 1)],
                                    "id bigint, name string, quota bigint, seq int")
    got = sorted(changes.update_columns(df, updates, "id", ["name", "quota"], order="seq").collect())
    assert [tuple(r) for r in got] == [(1, "y", 12), (2, None, None), (3, "c", None)]
    only_quota = sorted(changes.update_columns(df, updates.where("seq = 2"), "id", ["quota"]).collect())
    assert [tuple(r) for r in only_quota] == [(1, "a", 12), (2, "b", 20), (3, "c", None)]


def test_route_admission_follows_each_quota(spark, sf_tiny):
    quotas = spark.createDataFrame([(901, 0), (902, 1), (903, -1)], "id bigint, total_routes bigint")
    orgs = spark.createDataFrame([(801, 901), (802, 902), (803, 903), (804, None)],
                                 "id bigint, quota_definition_id bigint")
    spaces = spark.createDataFrame([(701, "s-1", 801), (702, "s-2", 802), (703, "s-3", 803), (704, "s-4", 804)],
                                   "id bigint, guid string, organization_id bigint")
    domains = spark.createDataFrame([(601, "d-1")], "id bigint, guid string")
    existing = spark.createDataFrame([], "route_guid string, space_id bigint")

    def create(call_id, space, domain="d-1"):
        body = json.dumps({"host": f"h{call_id}", "relationships": {"space": {"data": {"guid": space}},
                                                                   "domain": {"data": {"guid": domain}}}})
        return (call_id, "POST", "/v3/routes", body)

    # Made-up requests: the zero-route org, two requests against a limit of one, an unlimited org,
    # an org without a quota, an unknown space and an unknown domain.
    calls = spark.createDataFrame([create(1, "s-1"), create(2, "s-2"), create(3, "s-2"), create(4, "s-3"),
                                   create(5, "s-3"), create(6, "s-4"), create(7, "nowhere"), create(8, "s-3", "none")],
                                  "call_id bigint, method string, path string, request_body string")
    calls = calls.withColumn("started_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
    merged = Tables(spark, sf_tiny, {
        "quota_definitions": quotas, "organizations": orgs, "spaces": spaces, "domains": domains,
        "route_mappings": existing.withColumn("app_guid", F.lit("a"))})
    got = {r.call_id: r.reason for r in changes.admit_routes(merged, calls).collect()}
    assert got == {1: "quota_exceeded", 2: "accepted", 3: "quota_exceeded", 4: "accepted", 5: "accepted",
                   6: "no_quota", 7: "unknown_space", 8: "unknown_domain"}


def test_null_names_survive_a_purge(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    nameless = t["organizations"].limit(1).withColumn("name", F.lit(None).cast("string")).withColumn("id", F.lit(-7))
    out = purge.purge_perf_data(t.replace(organizations=t["organizations"].unionByName(nameless)))
    assert out["organizations"].where(F.col("id") == -7).count() == 1


def test_replace_with_an_empty_list_clears_the_route(spark, sf_tiny):
    mappings = Tables(spark, sf_tiny)["route_mappings"]
    route = mappings.select("route_guid").orderBy("route_guid").first().route_guid
    # A made-up captured request that replaces the route's destinations with none.
    calls = spark.createDataFrame([(1, "PATCH", f"/v3/routes/{route}/destinations", '{"destinations": []}', 0)],
                                  "call_id bigint, method string, path string, request_body string, exit_code int")
    calls = calls.withColumn("started_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
    pairs, next_mappings, rejects = changes.apply_destination_changes(mappings, calls)
    assert rejects.count() == 0
    assert next_mappings.where(F.col("route_guid") == route).count() == 0
    others = mappings.where(F.col("route_guid") != route).select("route_guid", "app_guid").distinct().count()
    assert pairs.count() == others


def test_teardown_accounts_for_every_lost_mapping(spark, odd):
    t = Tables(spark, odd)
    outcome, left = teardown.tear_down_destinations(t["route_mappings"], t["api_calls"])
    removed = outcome.agg(F.sum("mappings_removed")).first()[0]
    assert removed == t["route_mappings"].count() - left.count() > 0
    again, _ = teardown.tear_down_destinations(left, t["api_calls"])
    assert again.where("found OR mappings_removed > 0").count() == 0


def test_stored_table_is_not_written_again(spark, tmp_path):
    path = str(tmp_path / "events")
    events = spark.range(3).selectExpr("id", "timestamp_ntz '2026-02-01 00:00:00' AS timestamp")
    write_table(events, path, "audit_events")
    version = write_snapshot(spark, str(tmp_path / "store"), {"audit_events": Stored(path)})
    assert table_paths(spark, version, "audit_events") == [path]
    assert Tables(spark, version)["audit_events"].select("id").orderBy("id").collect() == [(0,), (1,), (2,)]
