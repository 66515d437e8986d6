"""Captured API calls: response bodies, flattened listings, created guids and checks.

All parsing is JVM-side: brace balancing is one ``aggregate`` over the
pieces between braces.  Each body is then parsed once against a declared schema;
malformed text yields NULLs, not errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.json import is_json_object, response_body

LIST_RESPONSE = ("struct<pagination:struct<total_results:bigint,total_pages:bigint>,"
                 "resources:array<struct<guid:string,name:string,username:string>>>")
CREATE_RESPONSE = "struct<guid:string,destinations:array<struct<guid:string,app:struct<guid:string>>>>"

# What each request of an experiment must give: (exit code, text in its trace).  Others must just succeed.
EXPECTED_RESPONSES = {
    "create key zero quota": (22, "You have exceeded your organization's limit for service binding of type key."),
    "create key unlimited quota": (0, "202 Accepted"),
    "create app": (0, "201 Created"),
    "create route": (0, "201 Created"),
    "add destination": (0, "200 OK"),
    "replace destinations": (0, "200 OK"),
    "remove destination": (0, "204 No Content"),
}
TIMED_OUT = 28

# The text after the first blank line that follows the response marker line.
_RESPONSE_TEXT = r"(?s)(?:^|\n)RESPONSE: [^\n]*\n.*?\r?\n\r?\n(.*)$"


def with_body(calls: DataFrame) -> DataFrame:
    """Adds ``body``: the JSON body of each call's trace (see :func:`response_body`)."""
    return calls.withColumn("body", response_body(F.col("response_trace")))


def extract_response_json(calls: DataFrame) -> DataFrame:
    """(call_id, body) for every call."""
    return with_body(calls.select("call_id", "response_trace")).select("call_id", "body")


def _parsed(calls: DataFrame, schema: str, items: str) -> DataFrame:
    """(call_id, j, position, item): each call's parsed body and the entries of its list ``items``.

    A call without entries gives one row with a NULL position.  The body is read as the
    only element of an array, since a parser stops where an object ends and
    would not notice text behind it.
    """
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{schema}>")
    parsed = with_body(calls.select("call_id", "response_trace")).select("call_id", listed.alias("a"))
    one = parsed.select("call_id", F.explode_outer(F.filter("a", lambda _: F.size("a") == 1)).alias("j"))
    return one.select("call_id", "j", F.posexplode_outer(f"j.{items}").alias("position", "item"))


def flatten_list_responses(calls: DataFrame) -> DataFrame:
    """Page totals and one row per listed resource of every GET call.

    A call whose body is missing, malformed or lists no resources gives one
    row with a NULL position.
    """
    return _parsed(calls.where(F.col("method") == "GET"), LIST_RESPONSE, "resources").select(
        "call_id", F.col("position").cast("int").alias("position"), "j.pagination.total_results", "j.pagination.total_pages",
        "item.guid", "item.name", "item.username")


def flatten_created_guids(calls: DataFrame) -> DataFrame:
    """The created guid of every POST or PATCH call, or one row per created destination."""
    listed = _parsed(calls.where(F.col("method").isin("POST", "PATCH")), CREATE_RESPONSE, "destinations")
    has_entry = F.col("position").isNotNull()
    # An empty list of destinations has no row to show.
    return listed.where(has_entry | F.col("j.destinations").isNull()).select(
        "call_id", F.col("position").cast("int").alias("position"),
        F.when(has_entry, F.col("item.guid")).otherwise(F.col("j.guid")).alias("guid"), F.col("item.app.guid").alias("app_guid"))


def response_text(trace: Column) -> Column:
    """The response body as captured: text after the response headers, trimmed."""
    return F.trim(F.regexp_extract(trace, _RESPONSE_TEXT, 1))


def response_check(calls: DataFrame) -> DataFrame:
    """(run_id, suite, experiment, calls, failures, timeouts, truncated) per experiment run.

    ``truncated`` counts successful calls whose response text is not empty
    and does not parse as one complete JSON object.
    """
    text = response_text(F.col("response_trace"))
    bad_body = (F.col("exit_code") == 0) & (F.length(text) > 0) & ~is_json_object(text)
    return (calls.groupBy("run_id", "suite", "experiment")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("exit_code") != 0).alias("failures"),
                 F.count_if(F.col("exit_code") == 28).alias("timeouts"),
                 F.count_if(F.coalesce(bad_body, F.lit(False))).alias("truncated")))


def experiment_verdicts(calls: DataFrame, expected: dict[str, tuple[int, str]] = EXPECTED_RESPONSES) -> DataFrame:
    """Whether every call of an experiment run gave the exit code and text it must give.

    A failed run names its first failed call, by sample and then call id, and why that call failed.
    """
    code, text = F.lit(0), F.lit("")
    for experiment, (exit_code, required) in expected.items():
        named = F.col("experiment") == experiment
        code = F.when(named, F.lit(exit_code)).otherwise(code)
        text = F.when(named, F.lit(required)).otherwise(text)
    has_text = F.coalesce(F.contains("response_trace", text), text == "")
    reason = (F.when(F.col("exit_code") == TIMED_OUT, F.lit("timeout"))
              .when(~F.col("exit_code").eqNullSafe(code), F.lit("exit_code"))
              .when(~has_text, F.lit("missing_text")))
    failed = F.when(F.col("_reason").isNotNull(), F.struct("sample_idx", "call_id", "_reason"))
    first = F.col("_first")
    return (calls.withColumn("_reason", reason).groupBy("run_id", "suite", "experiment")
            .agg(F.count(F.lit(1)).alias("calls"), F.count("_reason").alias("failed_calls"), F.min(failed).alias("_first"))
            .select("run_id", "suite", "experiment", "calls", "failed_calls", first.isNull().alias("passed"),
                    first["call_id"].alias("first_failed_call_id"), first["_reason"].alias("reason")))
