"""Captured-call jobs against SQL or against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, duck_for
from tenantlake.operators import responses
from tenantlake.plans import calls as C


def brute_body(trace):
    """The body rule written as a plain character loop."""
    if trace is None:
        return None
    depth, start, found = 0, None, []
    for i, ch in enumerate(trace):
        if ch == "{":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "}":
            depth -= 1
            if depth == 0 and start is not None:
                found.append(trace[start:i + 1])
                start = None
    if len(found) >= 2:
        return found[1]
    return found[0] if found else None


def load_object(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_extract_matches_character_loop(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck_for(root).execute("SELECT call_id, response_trace FROM api_calls").fetchall()
    want = {cid: brute_body(tr) for cid, tr in rows}
    got = {r.call_id: r.body for r in C.run_extract_response_json(spark, root).collect()}
    assert got == want


def test_extract_edge_cases(spark):
    # Made-up traces for the test: no object, one, two, three, a brace in a string, an unclosed object.
    traces = ["plain text", '{"a":1}', 'REQ {"x":1}\nRESP {"y":2}', '{"a":1}{"b":2}{"c":3}',
              '{"n":"}"} {"m":"{"}', '{"open":', ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(traces)], "call_id long, response_trace string")
    got = {r.call_id: r.body for r in responses.extract_response_json(df).collect()}
    assert got == {i: brute_body(t) for i, t in enumerate(traces)}


@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_flatten_list_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck_for(root).execute("SELECT call_id, response_trace FROM api_calls WHERE method = 'GET'").fetchall()
    want = []
    for cid, tr in rows:
        j = load_object(brute_body(tr))
        page = j.get("pagination") if j else None
        page = page if isinstance(page, dict) else {}
        res = j.get("resources") if j else None
        totals = (page.get("total_results"), page.get("total_pages"))
        if isinstance(res, list) and res:
            for pos, r in enumerate(res):
                want.append((cid, pos, *totals, r.get("guid"), r.get("name"), r.get("username")))
        else:
            want.append((cid, None, *totals, None, None, None))
    got = [tuple(r) for r in C.run_flatten_list_responses(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_flatten_created_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck_for(root).execute(
        "SELECT call_id, response_trace FROM api_calls WHERE method IN ('POST', 'PATCH')").fetchall()
    want = []
    for cid, tr in rows:
        j = load_object(brute_body(tr))
        if j is not None and isinstance(j.get("destinations"), list):
            for pos, d in enumerate(j["destinations"]):
                want.append((cid, pos, d.get("guid"), (d.get("app") or {}).get("guid")))
        else:
            want.append((cid, None, j.get("guid") if j else None, None))
    got = [tuple(r) for r in C.run_flatten_created_guids(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("job,sql", [(C.run_response_check, C.RESPONSE_CHECK_SQL),
                                     (C.run_latency_report, C.LATENCY_REPORT_SQL),
                                     (C.run_latency_regression, C.LATENCY_REGRESSION_SQL),
                                     (C.run_experiment_verdicts, C.EXPERIMENT_VERDICTS_SQL),
                                     (C.run_latency_by_size, C.LATENCY_BY_SIZE_SQL),
                                     (C.run_parse_event_metadata, C.PARSE_EVENT_METADATA_SQL)],
                         ids=["response_check", "latency_report", "latency_regression", "experiment_verdicts", "latency_by_size",
                              "parse_event_metadata"])
@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_calls_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_report_documents_read_back(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "latency")
    stats = {(r.run_id, r.suite, r.experiment): list(r.samples)
             for r in C.run_latency_report(spark, sf_tiny, output=out).collect()}
    docs = spark.read.json(f"{out}/reports").collect()
    seen = {}
    for d in docs:
        for key, value in d.measurements.asDict().items():
            if value is None:
                continue
            suite, experiment = key.split("::", 1)
            m = value["request time"]
            assert m["Units"] == "Seconds" and m["Info"] is None
            seen[(d.run_id, d.suite, experiment)] = list(m["Results"])
    assert seen == stats
    assert any(os.path.isdir(os.path.join(out, "reports", p)) for p in os.listdir(os.path.join(out, "reports")))


def test_statistics_of_small_samples(spark):
    rows = [(i, "r", "s", "e", i, float(i + 1)) for i in range(5)] + [(9, "r", "s", "one", 0, 2.5),
                                                                       (10, "r", "s", "e", 9, None)]
    df = spark.createDataFrame(rows, "call_id long, run_id string, suite string, experiment string, "
                                     "sample_idx long, seconds double")
    from tenantlake.operators.latency import latency_stats
    got = {r.experiment: r for r in latency_stats(df).collect()}
    assert got["e"].n == 5 and got["e"].mean_seconds == 3.0
    assert abs(got["e"].stddev_seconds - 1.414214) < 1e-6
    assert got["e"].samples == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert got["one"].stddev_seconds == 0.0


def test_percentile_ranks_within_one_percent(spark, sf_small):
    got = C.run_latency_percentiles_approx(spark, sf_small).collect()
    con = duck_for(sf_small)
    for r in got:
        values = sorted(v for (v,) in con.execute(
            "SELECT seconds FROM api_calls WHERE seconds IS NOT NULL AND suite = ? AND experiment = ?",
            [r.suite, r.experiment]).fetchall())
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * r.n
            assert lo - 0.01 * r.n - 1 <= target <= hi + 0.01 * r.n + 1


def test_latency_changes_compare_consecutive_runs(spark):
    from tenantlake.operators import latency
    rows = [  # (call_id, run_id, suite, experiment, started_at, seconds): made-up timings
        (1, "r1", "orgs", "list", "2026-03-01 10:00:00", 1.0), (2, "r1", "orgs", "list", "2026-03-01 10:00:01", 3.0),
        (3, "r2", "orgs", "list", "2026-03-02 10:00:00", 2.1), (4, "r3", "orgs", "list", "2026-03-03 10:00:00", 2.0),
        (5, "r4", "orgs", "list", "2026-03-04 10:00:00", None), (6, "r5", "orgs", "list", "2026-03-05 10:00:00", 9.0)]
    calls = spark.createDataFrame(rows, "call_id bigint, run_id string, suite string, experiment string, "
                                        "started_at string, seconds double")
    calls = calls.withColumn("started_at", calls["started_at"].cast("timestamp_ntz"))
    got = {r.run_id: (r.previous_run_id, r.slower) for r in latency.latency_changes(calls).collect()}
    # r4 timed out on every call, so it has no mean and r5 compares with r3.
    assert got == {"r1": (None, None), "r2": ("r1", False), "r3": ("r2", False), "r5": ("r3", True)}


def test_verdicts_name_the_first_failed_call(spark):
    # Made-up calls for the test: a missing text, a wrong exit code, a timeout, and an experiment that only has to succeed.
    rows = [("r", "keys", "create app", 2, 1, 0, "HTTP/1.1 200 OK"), ("r", "keys", "create app", 1, 5, 0, None),
            ("r", "keys", "create app", 0, 9, 0, "201 Created"), ("r", "keys", "create route", 0, 2, 22, "201 Created"),
            ("r", "keys", "add destination", 0, 3, 28, ""), ("r", "keys", "list keys", 0, 4, 0, None)]
    calls = spark.createDataFrame(rows, "run_id string, suite string, experiment string, sample_idx long, call_id long, "
                                        "exit_code int, response_trace string")
    got = {r.experiment: tuple(r)[3:] for r in responses.experiment_verdicts(calls).collect()}
    assert got == {"create app": (3, 2, False, 5, "missing_text"), "create route": (1, 1, False, 2, "exit_code"),
                   "add destination": (1, 1, False, 3, "timeout"), "list keys": (1, 0, True, None, None)}


def test_flattening_parses_each_body_once(spark):
    from tenantlake.operators.responses import flatten_created_guids, flatten_list_responses
    trace = "RESPONSE: [x]\nHTTP/1.1 200 OK\n\n"
    bodies = ['{"pagination":{"total_results":2},"resources":[{"guid":"a"},{"guid":"b","Name":"x"}],"x":1,"x":2}', '{"resources":[]}',
              '{"guid":"g"}', '{"destinations":[]}', '{"destinations":[{"guid":"d","app":{"guid":"p"}}]}', '{"a":"{"} }', '{"a":', ""]
    calls = spark.createDataFrame([(i, m, trace + b) for i, b in enumerate(bodies) for m in ("GET", "POST")],
                                  "call_id bigint, method string, response_trace string")
    listed, created = flatten_list_responses(calls), flatten_created_guids(calls)
    assert sorted((r.call_id, r.total_results, r.guid) for r in listed.collect() if r.position is not None) == [(0, 2, "a"), (0, 2, "b")]
    assert listed.count() == len(bodies) + 1
    assert {tuple(r) for r in created.collect()} == {(2, None, "g", None), (4, 0, "d", "p"), *((i, None, None, None) for i in (0, 1, 5, 6, 7))}
    for found in (listed, created):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") + plan.count("JsonToStructsEvaluator") == 1


@pytest.mark.parametrize("which", ["sf_tiny", "sf_small", "odd"])
def test_level_shifts_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(C.run_latency_level_shifts(spark, root), duck_for(root), C.LATENCY_LEVEL_SHIFTS_SQL)


def test_a_lasting_shift_is_found_and_the_earliest_of_equal_ones(spark):
    from tenantlake.operators.latency import level_shifts
    series = {"up": [1, 1.2, 1, 3, 3.1, 3], "equal": [1, 2, 1], "flat": [2, 2, 2], "single": [5]}
    rows = [("s", e, f"r{i}", f"2026-02-0{i + 1} 00:00:00", float(v)) for e, vs in series.items() for i, v in enumerate(vs)]
    rows += [("s", "up", "r9", "2026-01-01 00:00:00", None)]
    calls = spark.createDataFrame(rows, "suite string, experiment string, run_id string, started_at string, seconds double")
    found = {r.experiment: r for r in level_shifts(calls.withColumn("started_at", F.col("started_at").cast("timestamp_ntz"))).collect()}
    assert set(found) == {"up", "equal"}
    assert (found["up"].shift_run_id, found["up"].runs_before, found["up"].runs_after) == ("r3", 3, 3)
    assert abs(found["up"].level_after - 9.1 / 3) < 1e-12 and found["equal"].shift_run_id == "r1"
