"""Jobs over captured API calls and audit metadata: bodies, flattened responses,
response checks, latency reports and percentiles.

The ``*_SQL`` constants state results for checking where plain SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.operators import latency, metadata, responses
from tenantlake.session import new_output_dir
from tenantlake.sources.tables import Tables


def run_extract_response_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON body of every captured call, found by brace balancing."""
    return responses.extract_response_json(Tables(spark, root)["api_calls"])


def run_flatten_list_responses(spark: SparkSession, root: str) -> DataFrame:
    """Page totals and one row per listed resource of every captured GET call."""
    return responses.flatten_list_responses(Tables(spark, root)["api_calls"])


def run_flatten_created_guids(spark: SparkSession, root: str) -> DataFrame:
    """The created guid, or each created destination, of every captured POST or PATCH call."""
    return responses.flatten_created_guids(Tables(spark, root)["api_calls"])


def run_response_check(spark: SparkSession, root: str) -> DataFrame:
    """Calls, failures, timeouts and truncated bodies per experiment run."""
    return responses.response_check(Tables(spark, root)["api_calls"])


RESPONSE_CHECK_SQL = r"""
WITH c AS (SELECT *, trim(regexp_extract(response_trace, '(?s)(?:^|\n)RESPONSE: [^\n]*\n.*?\r?\n\r?\n(.*)$', 1)) AS txt
           FROM api_calls)
SELECT run_id, suite, experiment, count(*) AS calls,
       count(*) FILTER (WHERE exit_code <> 0) AS failures,
       count(*) FILTER (WHERE exit_code = 28) AS timeouts,
       count(*) FILTER (WHERE exit_code = 0 AND length(txt) > 0
                        AND NOT coalesce(json_valid(txt) AND starts_with(txt, '{'), FALSE)) AS truncated
FROM c GROUP BY ALL"""


def run_latency_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Request-time statistics per experiment run; also writes one report document per run and suite.

    The statistics are written first and the documents are built from the
    written copy, so the returned rows and the reports come from one
    computation.
    """
    calls = Tables(spark, root)["api_calls"]
    folder = output or new_output_dir(spark, "latency_report")
    latency_stats = latency.latency_stats(calls)
    latency_stats.write.mode("errorifexists").parquet(f"{folder}/stats")
    stats = spark.read.parquet(f"{folder}/stats")
    latency.write_reports(latency.report_documents(stats, latency.run_start_times(calls)), f"{folder}/reports")
    return stats


LATENCY_REPORT_SQL = """
SELECT run_id, suite, experiment, count(*) AS n, min(seconds) AS min_seconds, max(seconds) AS max_seconds,
       avg(seconds) AS mean_seconds, coalesce(stddev_pop(seconds), 0) AS stddev_seconds,
       list(seconds ORDER BY sample_idx, call_id) AS samples
FROM api_calls WHERE seconds IS NOT NULL GROUP BY ALL"""


def run_latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile request time per suite and experiment."""
    return latency.latency_percentiles(Tables(spark, root)["api_calls"])


def run_parse_event_metadata(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed request fields of every event's metadata; malformed metadata goes to a quarantine table."""
    parsed = metadata.parse_event_metadata(Tables(spark, root)["audit_events"])
    folder = output or new_output_dir(spark, "parse_event_metadata")
    parsed.write.mode("errorifexists").parquet(f"{folder}/parsed")
    stored = spark.read.parquet(f"{folder}/parsed")
    stored.where(~F.col("valid")).select("id", "metadata").write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return stored.select("id", "valid", "request_name", "request_instances")


PARSE_EVENT_METADATA_SQL = """
WITH d AS (SELECT DISTINCT id, metadata FROM audit_events),
p AS (SELECT id, metadata IS NULL OR coalesce(json_valid(metadata) AND starts_with(ltrim(metadata), '{'), FALSE) AS valid,
             metadata FROM d),
q AS (SELECT id, valid, CASE WHEN valid THEN metadata END AS m FROM p)
SELECT id, valid, json_extract_string(m, '$.request.name') AS request_name,
       CASE WHEN json_type(m, '$.request.instances') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(m, '$.request.instances') AS BIGINT) END AS request_instances
FROM q"""


def run_latency_regression(spark: SparkSession, root: str) -> DataFrame:
    """How each run's mean request time per experiment changed against the suite's previous run."""
    return latency.latency_changes(Tables(spark, root)["api_calls"])


LATENCY_REGRESSION_SQL = """
WITH m AS (SELECT run_id, suite, experiment, avg(seconds) AS mean_seconds, count(*) AS samples
           FROM api_calls WHERE seconds IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT run_id, suite, min(started_at) AS run_started_at FROM api_calls GROUP BY 1, 2),
r AS (SELECT m.*, s.run_started_at,
             lag(m.run_id) OVER (PARTITION BY m.suite, m.experiment ORDER BY s.run_started_at, m.run_id) AS prev_run,
             lag(m.mean_seconds) OVER (PARTITION BY m.suite, m.experiment ORDER BY s.run_started_at, m.run_id) AS prev_mean
      FROM m JOIN s USING (run_id, suite))
SELECT suite, experiment, run_id, run_started_at, samples, mean_seconds, prev_run AS previous_run_id,
       prev_mean AS previous_mean_seconds,
       CASE WHEN prev_mean > 0 THEN mean_seconds / prev_mean - 1.0 END AS change,
       CASE WHEN prev_run IS NOT NULL THEN coalesce(mean_seconds / prev_mean - 1.0 > 0.2, FALSE) END AS slower
FROM r"""


def run_latency_regression_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How each run's 95th and 99th percentile request time changed against the suite's previous run."""
    return latency.tail_latency_changes(Tables(spark, root)["api_calls"])


def run_slow_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls that timed out or took far longer than usual for their endpoint."""
    return latency.slow_calls(Tables(spark, root)["api_calls"])


SLOW_CALLS_SQL = r"""
WITH c AS (SELECT call_id, run_id, method, seconds, exit_code = 28 AS timed_out,
                  array_to_string(list_transform(string_split(split_part(path, '?', 1), '/'), lambda s: CASE WHEN
                      regexp_full_match(lower(s), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN ':guid' ELSE s END), '/')
                      AS endpoint FROM api_calls),
e AS (SELECT method, endpoint, count(seconds) AS endpoint_calls, avg(seconds) AS endpoint_mean_seconds,
             stddev_pop(seconds) AS spread FROM c GROUP BY 1, 2)
SELECT call_id, run_id, method, endpoint, seconds, timed_out, endpoint_calls, endpoint_mean_seconds
FROM c JOIN e USING (method, endpoint) WHERE timed_out OR seconds > endpoint_mean_seconds + 3 * spread"""


def run_experiment_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which experiments of each benchmark run passed, and the first call that failed the others."""
    return responses.experiment_verdicts(Tables(spark, root)["api_calls"])


EXPERIMENT_VERDICTS_SQL = """
WITH e AS (SELECT * FROM (VALUES
    ('create key zero quota', 22, 'You have exceeded your organization''s limit for service binding of type key.'),
    ('create key unlimited quota', 0, '202 Accepted'), ('create app', 0, '201 Created'),
    ('create route', 0, '201 Created'), ('add destination', 0, '200 OK'), ('replace destinations', 0, '200 OK'),
    ('remove destination', 0, '204 No Content')) v(experiment, code, required)),
c AS (SELECT a.*, CASE WHEN exit_code = 28 THEN 'timeout' WHEN exit_code <> coalesce(e.code, 0) THEN 'exit_code'
                       WHEN e.required IS NOT NULL AND NOT coalesce(contains(response_trace, e.required), FALSE)
                       THEN 'missing_text' END AS why
      FROM api_calls a LEFT JOIN e USING (experiment))
SELECT run_id, suite, experiment, count(*) AS calls, count(why) AS failed_calls, count(why) = 0 AS passed,
       first(call_id ORDER BY sample_idx, call_id) FILTER (WHERE why IS NOT NULL) AS first_failed_call_id,
       first(why ORDER BY sample_idx, call_id) FILTER (WHERE why IS NOT NULL) AS reason
FROM c GROUP BY 1, 2, 3"""


def run_latency_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Each experiment's request time against the rows its table had when the run began."""
    return latency.latency_by_size(Tables(spark, root))


LATENCY_BY_SIZE_SQL = """
WITH rows_at AS (
  SELECT 'organizations' AS suite, created_at FROM organizations UNION ALL SELECT 'spaces', created_at FROM spaces
  UNION ALL SELECT 'users', created_at FROM users UNION ALL SELECT 'domains', created_at FROM domains
  UNION ALL SELECT 'service_instances', created_at FROM service_instances
  UNION ALL SELECT 'service_keys', created_at FROM service_keys
  UNION ALL SELECT 'destinations', created_at FROM route_mappings
  UNION ALL SELECT 'audit_events', min(created_at) FROM audit_events GROUP BY id
  UNION ALL SELECT 'roles', min(created_at) FROM role_grants GROUP BY role, user_id, organization_id, space_id),
s AS (SELECT run_id, min(started_at) AS run_started_at FROM api_calls GROUP BY 1),
m AS (SELECT run_id, suite, experiment, count(*) AS n, avg(seconds) AS mean_seconds
      FROM api_calls WHERE seconds IS NOT NULL AND suite IN (SELECT suite FROM rows_at) GROUP BY 1, 2, 3),
z AS (SELECT k.suite, k.run_started_at, count(r.created_at) AS table_rows
      FROM (SELECT DISTINCT suite, run_started_at FROM m JOIN s USING (run_id)) k
      LEFT JOIN rows_at r ON r.suite = k.suite AND r.created_at <= k.run_started_at GROUP BY 1, 2)
SELECT run_id, suite, experiment, run_started_at, table_rows, n, mean_seconds,
       mean_seconds * lag(table_rows) OVER w > lag(mean_seconds) OVER w * table_rows AS outgrown
FROM m JOIN s USING (run_id) JOIN z USING (suite, run_started_at)
WINDOW w AS (PARTITION BY suite, experiment ORDER BY run_started_at, run_id)"""


def run_latency_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The run at which each experiment's request time shifted most clearly and lastingly."""
    return latency.level_shifts(Tables(spark, root)["api_calls"])


LATENCY_LEVEL_SHIFTS_SQL = """
WITH b AS (SELECT suite, run_id, min(started_at) AS begun FROM api_calls GROUP BY ALL),
v AS (SELECT suite, experiment, run_id, median(seconds) AS v FROM api_calls WHERE seconds IS NOT NULL GROUP BY ALL),
o AS (SELECT v.*, row_number() OVER (PARTITION BY suite, experiment ORDER BY begun, run_id) - 1 AS i FROM v JOIN b USING (suite, run_id)),
c AS (SELECT a.suite, a.experiment, a.run_id, a.i, count(*) - a.i AS after,
             avg(x.v) FILTER (x.i < a.i) AS low, avg(x.v) FILTER (x.i >= a.i) AS high,
             var_pop(x.v) * count(*) AS whole,
             var_pop(x.v) FILTER (x.i < a.i) * a.i + var_pop(x.v) FILTER (x.i >= a.i) * (count(*) - a.i) AS err
      FROM o a JOIN o x ON x.suite = a.suite AND x.experiment = a.experiment
      WHERE a.i > 0 GROUP BY a.suite, a.experiment, a.run_id, a.i HAVING min(x.v) < max(x.v)),
m AS (SELECT *, min(err) OVER (PARTITION BY suite, experiment) AS best FROM c)
SELECT suite, experiment, arg_min(run_id, i), min(i), arg_min(after, i), arg_min(low, i), arg_min(high, i), 1 - arg_min(err / whole, i)
FROM m WHERE err - best < 1e-9 * whole GROUP BY suite, experiment"""
