"""Request-time statistics and the per-run report documents.

Report layout: one JSON document per (run, suite), filed in a folder per
suite.  ``measurements`` maps ``"suite::experiment"`` to a map holding one
``"request time"`` measurement with the samples, their smallest, largest,
mean and standard deviation, fixed labels and units; null fields are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.operators.ordinal import with_running_total
from tenantlake.sources.tables import Tables

# Labels and units of a request-time measurement in a report.
MEASUREMENT_NAME = "request time"
SMALLEST_LABEL = "Smallest"
LARGEST_LABEL = "Largest"
AVERAGE_LABEL = "Average"
UNITS = "Seconds"

# The table whose size a suite's request times are set against.
SUITE_TABLES = {
    "organizations": "organizations", "spaces": "spaces", "users": "users", "domains": "domains",
    "service_instances": "service_instances", "service_keys": "service_keys", "audit_events": "audit_events",
    "roles": "role_grants", "destinations": "route_mappings",
}
# Tables that may repeat a row: what makes two rows the same one.
REPEATED_BY = {"audit_events": ["id"], "role_grants": ["role", "user_id", "organization_id", "space_id"]}

# Rank accuracy of the percentile sketch: rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def latency_stats(calls: DataFrame, population: bool = True) -> DataFrame:
    """(run_id, suite, experiment, n, min, max, mean, stddev, samples) over timed calls.

    ``samples`` are ordered by sample index, then call id.  The deviation is
    the population one (divide by n) unless ``population`` is false.
    """
    timed = calls.where(F.col("seconds").isNotNull())
    dev = F.stddev_pop("seconds") if population else F.stddev_samp("seconds")
    ordered = F.sort_array(F.collect_list(F.struct("sample_idx", "call_id", "seconds")))
    return (timed.groupBy("run_id", "suite", "experiment")
            .agg(F.count(F.lit(1)).alias("n"), F.min("seconds").alias("min_seconds"),
                 F.max("seconds").alias("max_seconds"), F.avg("seconds").alias("mean_seconds"),
                 F.coalesce(dev, F.lit(0.0)).alias("stddev_seconds"),
                 F.transform(ordered, lambda s: s["seconds"]).alias("samples")))


def report_documents(stats: DataFrame, started: DataFrame | None = None) -> DataFrame:
    """One row per (run_id, suite): the report document's fields, ready to write as JSON."""
    measurement = F.struct(
        F.lit(MEASUREMENT_NAME).alias("Name"), F.lit(None).cast("string").alias("Info"), F.lit(0).alias("Order"),
        F.col("samples").alias("Results"), F.col("min_seconds").alias("Smallest"),
        F.col("max_seconds").alias("Largest"), F.col("mean_seconds").alias("Average"),
        F.col("stddev_seconds").alias("StdDeviation"), F.lit(SMALLEST_LABEL).alias("SmallestLabel"),
        F.lit(LARGEST_LABEL).alias("LargestLabel"), F.lit(AVERAGE_LABEL).alias("AverageLabel"),
        F.lit(UNITS).alias("Units"))
    entries = stats.select(
        "run_id", "suite",
        F.struct(F.concat_ws("::", "suite", "experiment").alias("key"),
                 F.create_map(F.lit(MEASUREMENT_NAME), measurement).alias("value")).alias("entry"))
    docs = entries.groupBy("run_id", "suite").agg(
        F.map_from_entries(F.collect_list("entry")).alias("measurements"))
    if started is not None:
        docs = docs.join(started, ["run_id", "suite"], "left")
    else:
        docs = docs.withColumn("timestamp", F.lit(None).cast("bigint"))
    return docs.select("run_id", "suite", "measurements", F.lit(None).cast("string").alias("deployment_version"),
                       "timestamp", F.lit(None).cast("string").alias("api_version"),
                       F.lit(None).cast("string").alias("database_version"))


def run_start_times(calls: DataFrame) -> DataFrame:
    """(run_id, suite, timestamp): Unix seconds of the first call of each run and suite."""
    return calls.groupBy("run_id", "suite").agg(F.unix_seconds(F.min("started_at").cast("timestamp")).alias("timestamp"))


def write_reports(docs: DataFrame, folder: str) -> None:
    """Write each run's document to a JSON file of its own, in a folder per suite and run, keeping null fields."""
    (docs.withColumn("run", F.col("run_id")).repartition("suite", "run").write.mode("errorifexists")
     .option("ignoreNullFields", "false").partitionBy("suite", "run").json(folder))


def latency_percentiles(calls: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """(suite, experiment, n, p50, p95, p99) over all runs, from a mergeable quantile sketch."""
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy)
    return (calls.where(F.col("seconds").isNotNull()).groupBy("suite", "experiment")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("suite", "experiment", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


# A run counts as slower when its mean request time exceeds the previous run's by more than this share.
SLOWDOWN_SHARE = 0.2


def latency_changes(calls: DataFrame, slowdown: float = SLOWDOWN_SHARE) -> DataFrame:
    """Per suite, experiment and run: the mean request time against the previous run of the suite.

    Calls are reduced to one row per (run, suite, experiment) first, so the
    window that finds the previous run sees one row per run, never the calls.
    Runs are ordered by their first call, then run id.  ``slower`` is true
    when the mean grew by more than ``slowdown``; the first run of an
    experiment has no previous run and a null ``slower``.
    """
    timed = calls.where(F.col("seconds").isNotNull())
    means = timed.groupBy("run_id", "suite", "experiment").agg(F.avg("seconds").alias("mean_seconds"),
                                                               F.count(F.lit(1)).alias("samples"))
    starts = calls.groupBy("run_id", "suite").agg(F.min("started_at").alias("run_started_at"))
    rows = means.join(starts, ["run_id", "suite"])
    w = Window.partitionBy("suite", "experiment").orderBy("run_started_at", "run_id")
    rows = (rows.withColumn("previous_run_id", F.lag("run_id").over(w))
            .withColumn("previous_mean_seconds", F.lag("mean_seconds").over(w)))
    change = F.when(F.col("previous_mean_seconds") > 0,
                    F.col("mean_seconds") / F.col("previous_mean_seconds") - F.lit(1.0))
    return rows.select("suite", "experiment", "run_id", "run_started_at", "samples", "mean_seconds",
                       "previous_run_id", "previous_mean_seconds", change.alias("change"),
                       F.when(F.col("previous_run_id").isNotNull(), F.coalesce(change > F.lit(slowdown), F.lit(False)))
                       .alias("slower"))


def tail_latency_changes(calls: DataFrame, slowdown: float = SLOWDOWN_SHARE, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per run, suite and experiment: the 95th and 99th percentile request time against the suite's previous run.

    The previous run is the one that started just before in the suite, whether or not it has the experiment.
    """
    q = F.percentile_approx("seconds", [0.95, 0.99], accuracy)
    tails = (calls.where(F.col("seconds").isNotNull()).groupBy("run_id", "suite", "experiment")
             .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("run_id", "suite", "experiment", "n", F.col("_q")[0].alias("p95"), F.col("_q")[1].alias("p99")))
    # One row per run and suite reaches the window, never the calls.
    started = Window.partitionBy("suite").orderBy("started", "run_id")
    runs = (calls.groupBy("run_id", "suite").agg(F.min("started_at").alias("started"))
            .select("run_id", "suite", F.lag("run_id").over(started).alias("previous_run_id")))
    before = tails.select(F.col("run_id").alias("previous_run_id"), "suite", "experiment",
                          F.col("p95").alias("previous_p95"), F.col("p99").alias("previous_p99"))
    rows = tails.join(runs, ["run_id", "suite"]).join(before, ["previous_run_id", "suite", "experiment"], "left")
    return rows.select("run_id", "suite", "experiment", "n", "p95", "p99", "previous_run_id", "previous_p95", "previous_p99",
                       *((F.col(p) > (1 + slowdown) * F.col(f"previous_{p}")).alias(f"{p}_slower") for p in ("p95", "p99")))


GUID_SEGMENT = "(?i)(?<![^/])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![^/])"


def slow_calls(calls: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Calls that timed out or took over ``deviations`` standard deviations longer than their endpoint's mean.

    An endpoint is a method and a path without its query, where every guid segment counts as the same.
    """
    endpoint = F.regexp_replace(F.substring_index("path", "?", 1), GUID_SEGMENT, ":guid")
    known = calls.select("call_id", "run_id", "method", endpoint.alias("endpoint"), "seconds",
                         (F.col("exit_code") == 28).alias("timed_out"))
    usual = known.groupBy("method", "endpoint").agg(
        F.count("seconds").alias("endpoint_calls"), F.avg("seconds").alias("endpoint_mean_seconds"),
        F.stddev_pop("seconds").alias("_spread"))
    slow = F.col("seconds") > F.col("endpoint_mean_seconds") + deviations * F.col("_spread")
    return known.join(usual, ["method", "endpoint"]).where(F.col("timed_out") | slow).select(
        "call_id", "run_id", "method", "endpoint", "seconds", "timed_out", "endpoint_calls", "endpoint_mean_seconds")


def _rows_by_time(t: Tables, suite: str) -> DataFrame:
    """(suite, at, n): rows that the suite's table gained at each moment."""
    name = SUITE_TABLES[suite]
    rows = t[name].select("created_at", *REPEATED_BY.get(name, []))
    if name in REPEATED_BY:
        rows = rows.groupBy(*REPEATED_BY[name]).agg(F.min("created_at").alias("created_at"))
    return (rows.where(F.col("created_at").isNotNull()).groupBy(F.col("created_at").alias("at"))
            .agg(F.count(F.lit(1)).alias("n")).select(F.lit(suite).alias("suite"), "at", "n"))


def latency_by_size(t: Tables) -> DataFrame:
    """Each experiment's mean request time and the rows its suite's table had when the run began.

    ``outgrown`` tells that the time grew by a larger factor than the table
    since the experiment's previous run.  Table sizes come from one running
    total over all tables' rows in time order, with the runs' starts among
    them, so no run is compared with every row.
    """
    calls = t["api_calls"]
    starts = calls.groupBy("run_id").agg(F.min("started_at").alias("run_started_at"))
    timed = (calls.where(F.col("seconds").isNotNull() & F.col("suite").isin(*SUITE_TABLES))
             .groupBy("run_id", "suite", "experiment")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("seconds").alias("mean_seconds")).join(starts, "run_id"))
    moments = timed.select("suite", F.col("run_started_at").alias("at"), F.lit(0).cast("bigint").alias("n"))
    gained = reduce(DataFrame.unionByName, [_rows_by_time(t, suite) for suite in SUITE_TABLES], moments)
    totals = with_running_total(gained.groupBy("suite", "at").agg(F.sum("n").alias("n")), ["suite", "at"], "n", "_before")
    # The total runs on from suite to suite; each suite's own begins at its first moment.
    firsts = totals.groupBy("suite").agg(F.min("_before").alias("_first"))
    sizes = totals.join(F.broadcast(firsts), "suite").select(
        "suite", F.col("at").alias("run_started_at"), (F.col("_before") + F.col("n") - F.col("_first")).alias("table_rows"))
    w = Window.partitionBy("suite", "experiment").orderBy("run_started_at", "run_id")
    outgrown = (F.col("mean_seconds") * F.lag("table_rows").over(w)
                > F.lag("mean_seconds").over(w) * F.col("table_rows"))
    return timed.join(sizes, ["suite", "run_started_at"]).select(
        "run_id", "suite", "experiment", "run_started_at", "table_rows", "n", "mean_seconds", outgrown.alias("outgrown"))


# Splits whose errors differ by less than this share of the whole series' error are equally good.
SAME_ERROR = 1e-9


def level_shifts(calls: DataFrame) -> DataFrame:
    """The run at which each experiment's request time shifted most clearly, with the levels before and after.

    A run counts with its median time.  Cutting the series of runs in two leaves an
    error, the squared distances from the mean of either side; the earliest cut
    with the least error is the shift.  Series that never change have none.
    """
    begun = calls.groupBy("suite", "run_id").agg(F.min("started_at").alias("_begun"))
    values = (calls.where(F.col("seconds").isNotNull()).groupBy("suite", "experiment", "run_id")
              .agg(F.median("seconds").alias("_value")).join(begun, ["suite", "run_id"]))
    # One row for each run of an experiment from here on.
    series = Window.partitionBy("suite", "experiment")
    earlier = series.orderBy("_begun", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = (values.withColumn("_mean", F.avg("_value").over(series)).withColumn("_runs", F.count(F.lit(1)).over(series))
            .withColumn("_away", F.col("_value") - F.col("_mean"))
            .withColumn("_unsplit", F.sum(F.col("_away") * F.col("_away")).over(series))
            .withColumn("_varied", F.max("_value").over(series) > F.min("_value").over(series))
            .withColumn("_before", F.count(F.lit(1)).over(earlier)).withColumn("_sum", F.sum("_away").over(earlier)))
    after = F.col("_runs") - F.col("_before")
    gained = F.col("_sum") * F.col("_sum") * F.col("_runs") / (F.col("_before") * after)
    cuts = (runs.where(F.col("_varied") & (F.col("_before") > 0)).withColumn("_gained", gained)
            .withColumn("_best", F.max("_gained").over(series))
            .where(F.col("_best") - F.col("_gained") < SAME_ERROR * F.col("_unsplit")))
    first = F.min_by(F.struct("run_id", "_before", "_runs", "_mean", "_sum", "_gained", "_unsplit"), "_before")
    cut = cuts.groupBy("suite", "experiment").agg(first.alias("c")).select("suite", "experiment", "c.*")
    return cut.select("suite", "experiment", F.col("run_id").alias("shift_run_id"), F.col("_before").alias("runs_before"),
                      after.alias("runs_after"), (F.col("_mean") + F.col("_sum") / F.col("_before")).alias("level_before"),
                      (F.col("_mean") - F.col("_sum") / after).alias("level_after"), (F.col("_gained") / F.col("_unsplit")).alias("explained"))
