"""Report, event-paging and sampling jobs against SQL, plus sketch-accuracy and
partition-independence checks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, duck_for
from tenantlake.functions.hashing import hash_rank, shuffle_rounds, shuffled
from tenantlake.operators import events as ev
from tenantlake.operators import sampling
from tenantlake.operators.ordinal import with_ordinal
from tenantlake.plans import listings as L
from tenantlake.plans import reports as R
from tenantlake.sources.tables import Tables

CASES = [
    (R.run_all_roles, L.ALL_ROLES_SQL),
    (R.run_org_users, R.ORG_USERS_SQL),
    (R.run_space_users, R.SPACE_USERS_SQL),
    (R.run_tenant_summary, R.TENANT_SUMMARY_SQL),
    (R.run_plan_adoption, R.PLAN_ADOPTION_SQL),
    (R.run_organization_sharing_groups, R.ORGANIZATION_SHARING_GROUPS_SQL),
    (R.run_service_key_usage_by_org, R.SERVICE_KEY_USAGE_BY_ORG_SQL),
    (R.run_dangling_reference_report, R.DANGLING_REFERENCE_REPORT_SQL),
    (R.run_event_type_weights, R.EVENT_TYPE_WEIGHTS_SQL),
    (R.run_heavy_hitter_orgs, R.HEAVY_HITTER_ORGS_SQL),
    (R.run_latest_events, R.LATEST_EVENTS_SQL),
    (R.run_last_page, R.LAST_PAGE_SQL),
    (R.run_with_ordinal, R.WITH_ORDINAL_SQL),
    (R.run_sample_exact, R.SAMPLE_EXACT_SQL),
    (R.run_sample_by_fanout, R.SAMPLE_BY_FANOUT_SQL),
    (R.run_sample_per_group, R.SAMPLE_PER_GROUP_SQL),
    (R.run_select_orgs, R.SELECT_ORGS_SQL),
    (R.run_fanout_profile, R.FANOUT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_actor_estimate_within_five_percent(spark, sf_small):
    got = {r.organization_guid: (r.actors, r.events) for r in R.run_approx_distinct_actors_by_org(spark, sf_small).collect()}
    exact = duck_for(sf_small).execute(
        "SELECT organization_guid, count(DISTINCT actor), count(DISTINCT id) FROM audit_events "
        "WHERE organization_guid IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for guid, actors, events in exact:
        est, n = got[guid]
        assert n == events
        assert abs(est - actors) <= 0.05 * actors + 1e-9


def test_last_page_edges(spark):
    rows = [(i, "t", None) for i in range(1, 101)] + [(100, "t", None)]
    df = spark.createDataFrame(rows, "id long, type string, timestamp timestamp_ntz")
    full = ev.last_page(df, 50).collect()
    assert sorted(r.position for r in full) == list(range(51, 101))
    assert {r.total_pages for r in full} == {2}
    short = ev.last_page(df, 30).collect()
    assert sorted(r.id for r in short) == list(range(91, 101))
    empty = spark.createDataFrame([], "id long, type string, timestamp timestamp_ntz")
    assert ev.last_page(empty, 50).count() == 0


def test_ordinal_does_not_depend_on_split(spark, sf_tiny):
    events = Tables(spark, sf_tiny)["audit_events"].select("id", "timestamp").dropDuplicates(["id"])
    a = {r.id: r.ordinal for r in with_ordinal(events.repartition(3), ["timestamp", "id"], partitions=2).collect()}
    b = {r.id: r.ordinal for r in with_ordinal(events.repartition(7), ["timestamp", "id"], partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))


def test_samples_do_not_depend_on_split_and_are_exact(spark):
    df = spark.range(0, 1000).select(F.col("id"), F.concat(F.lit("g-"), F.col("id")).alias("guid"),
                                     F.concat(F.lit("perf-"), F.col("id")).alias("name"))
    one = sorted(r.id for r in sampling.sample_prefixed(df.repartition(1), 37, 7).collect())
    many = sorted(r.id for r in sampling.sample_prefixed(df.repartition(9), 37, 7).collect())
    assert one == many and len(set(one)) == 37
    assert sampling.sample_prefixed(df, 5000, 7).count() == 1000
    assert sampling.sample_prefixed(df, 0, 7).count() == 0


def test_sample_per_group_distinct_and_bounded(spark):
    groups = spark.range(0, 30).withColumnRenamed("id", "g")
    pool = spark.range(0, 8).withColumnRenamed("id", "m")
    out = sampling.sample_per_group(groups, "g", pool, "m", 5, 3).collect()
    per = {}
    for r in out:
        per.setdefault(r.g, []).append(r.m)
    assert len(per) == 30 and all(len(v) == 5 and len(set(v)) == 5 for v in per.values())
    big = sampling.sample_per_group(groups, "g", pool, "m", 50, 3).count()
    assert big == 30 * 8
    empty_pool = pool.where("m < 0")
    assert sampling.sample_per_group(groups, "g", empty_pool, "m", 5, 3).count() == 0


def test_samples_are_the_smallest_draws(spark):
    rows = spark.range(0, 3000, numPartitions=5).withColumn("copy", F.lit(1)).unionByName(
        spark.createDataFrame([(7, 2), (7, 3), (8, 2)], "id bigint, copy int"))
    ranked = [r.id for r in rows.orderBy(hash_rank(3, "sample", "id"), "id").collect()]
    for k in (1, 2, 40, 2999, 3002, 3003, 9000, *range(ranked.index(7), ranked.index(7) + 4)):
        found = sampling.sample_exact(rows, k, 3)
        assert sorted(r.id for r in found.collect()) == sorted(ranked[:k])
    plan = sampling.sample_exact(spark.range(5000), 900, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_a_shuffle_moves_every_position_once(spark):
    for n in (1, 2, 3, 20, 1000):
        rounds = shuffle_rounds(4, "x", n, F.lit("g"))
        at = [r[0] for r in spark.range(n).select(shuffled(F.col("id"), n, rounds)).collect()]
        assert sorted(at) == list(range(n)) and (n < 20 or at != sorted(at))


def test_links_are_drawn_evenly_from_lists(spark):
    lists = {i: [f"g{i % 3}"] * (i % 5) for i in range(40)} | {50: None, 51: ["big"] * 3000}
    parents = spark.createDataFrame(list(lists.items()), "id bigint, links array<string>")
    times = Counter()
    for seed in range(12):
        found = sampling.sample_by_fanout(parents, "id", "links", 300, seed).collect()
        assert len({(r.id, r.position) for r in found}) == 300
        assert all(lists[r.id][r.position] == r.entry for r in found)
        times.update(r.id == 51 for r in found)
    assert abs(times[True] / times.total() - 3000 / 3080) < 0.01
    assert sampling.sample_by_fanout(parents, "id", "links", 9999, 1).count() == 3080
    assert sampling.sample_by_fanout(parents.limit(0), "id", "links", 5, 1).count() == 0


def test_groups_draw_many_different_sets_evenly(spark):
    groups = spark.range(0, 2000).withColumnRenamed("id", "g")
    pool = spark.range(0, 20).withColumnRenamed("id", "m")
    draws, times = {}, Counter()
    for r in sampling.sample_per_group(groups, "g", pool, "m", 5, 3).collect():
        draws.setdefault(r.g, set()).add(r.m)
        times[r.m] += 1
    assert len(draws) == 2000 and all(len(v) == 5 for v in draws.values())
    # 2,000 fair draws from 15,504 possible sets give about 1,877 different ones.
    assert len({frozenset(v) for v in draws.values()}) > 1800
    assert all(400 < times[m] < 600 for m in range(20))
    pairs = Counter(p for v in draws.values() for p in combinations(sorted(v), 2))
    assert len(pairs) == 190 and all(50 < n < 165 for n in pairs.values())
    again = sampling.sample_per_group(groups.repartition(7), "g", pool.repartition(3), "m", 5, 3).collect()
    assert all(r.m in draws[r.g] for r in again) and len(again) == 10_000


def test_long_chains_of_ties_form_one_group(spark):
    from tenantlake.operators.sharing import joined_groups
    order = list(range(1, 200))
    random.Random(1).shuffle(order)
    ties = [(i, m) for i, pair in enumerate(zip(order, order[1:])) for m in pair] + [(900, 500), (900, 501), (901, 600)]
    found = dict(joined_groups(spark.createDataFrame(ties, "tie bigint, member bigint")).collect())
    assert found == {m: 1 for m in order} | {500: 500, 501: 500, 600: 600}
