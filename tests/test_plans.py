"""Plan checks: jobs stay in the JVM and never funnel an unbounded input into one task.

A single-partition exchange is allowed only directly above an operator that
has already bounded its input: an aggregate (one row per key or bucket), a
partial window group limit or a local top-k.
"""

from __future__ import annotations

import inspect

import pytest

from tenantlake.plans import calls, filtering, listings, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BOUNDED_CHILDREN = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "WindowGroupLimit",
                    "TakeOrderedAndProject", "LocalLimit")

JOBS = [fn for module in (listings, filtering, reports, calls)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if name.startswith("run_") and fn.__module__ == module.__name__]


def _unbounded_single_task_inputs(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1])
            if "Exchange SinglePartition" in line and not lines[i + 1].lstrip(" :+-").startswith(BOUNDED_CHILDREN)]


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_plan_is_jvm_only_and_bounded_before_one_task(spark, sf_tiny, job):
    plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert not _unbounded_single_task_inputs(plan)


def test_the_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    numbered = spark.range(100).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_single_task_inputs(numbered._jdf.queryExecution().executedPlan().toString())
