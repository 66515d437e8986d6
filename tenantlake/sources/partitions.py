"""How stored tables are cut up, so that a reader or a change touches only a part of them.

Audit events lie in one folder for each date on which they happened.  Tables that
change in place lie in ranges of a key, each a folder of its own, so a change
writes the ranges that it touches and the other files stay as they are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.session import ensure_checkpoint_dir
from tenantlake.sources.schemas import SCHEMAS

EVENTS, EVENT_DATE = "audit_events", "event_date"
# The key by which a table is cut into about RANGES folders.  Mappings go by domain, as they are deleted with it.
RANGE_KEYS = {"spaces": "id", "domains": "id", "route_mappings": "domain_id"}
RANGES = 64
# A range spans at least so many keys: small tables are not worth many files.
LEAST_WIDTH = 1000


@dataclass
class Changed:
    """Rows to take out of a table, those that match the columns of ``gone``, and rows to put in.

    ``gone`` must have the table's range key among its columns.
    """

    gone: DataFrame
    rows: DataFrame | None = None


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write a whole table; audit events go into date folders of evenly sized files."""
    if name == EVENTS:
        dated = df.withColumn(EVENT_DATE, F.to_date("timestamp"))
        dated.hint("rebalance", EVENT_DATE).write.partitionBy(EVENT_DATE).parquet(path)
    else:
        df.write.parquet(path)


def read_dated_events(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Audit events with their ``event_date``, from date folders where there are any, else from the timestamp."""
    found = None
    for path in paths:
        part = spark.read.schema(SCHEMAS[EVENTS]).parquet(path)
        if EVENT_DATE not in part.columns:
            part = part.withColumn(EVENT_DATE, F.to_date("timestamp"))
        found = part if found is None else found.unionByName(part)
    return found


def _range(key: str, width: int) -> Column:
    return F.coalesce(F.expr(f"{key} div {width}"), F.lit(-1).cast("bigint"))


def write_change(spark: SparkSession, name: str, paths: list[str], change: Changed, path: str) -> list[str]:
    """Apply ``change`` to the table in ``paths`` and return the folders that hold it afterwards.

    The first change of a table cuts it into ranges.  Later ones read and write
    only the ranges that ``change`` names, under ``path``.
    """
    ensure_checkpoint_dir(spark)
    key, schema = RANGE_KEYS[name], SCHEMAS[name]
    gone = change.gone.distinct().checkpoint()
    rows = None if change.rows is None else change.rows.select(*schema.fieldNames()).checkpoint()
    cut = {p: re.search(r"/width=(\d+)/range=(-?\d+)$", p) for p in paths}
    width = next((int(m[1]) for m in cut.values() if m), None)
    if width is None:
        top = spark.read.schema(schema).parquet(*paths).agg(F.max(key)).first()[0] or 0
        width = max(LEAST_WIDTH, top // RANGES + 1)
    keys = gone.select(key) if rows is None else gone.select(key).unionByName(rows.select(key))
    # At most one number for each range of the table.
    touched = {r[0] for r in keys.select(_range(key, width)).distinct().collect()}
    old = [p for p in paths if not cut[p] or int(cut[p][2]) in touched]
    if not old and rows is None:
        return paths
    after = spark.createDataFrame([], schema) if not old else spark.read.schema(schema).parquet(*old)
    after = after.join(gone, gone.columns, "left_anti").select(*schema.fieldNames())
    after = after if rows is None else after.unionByName(rows)
    target = f"{path}/width={width}"
    after.withColumn("range", _range(key, width)).hint("rebalance", "range").write.partitionBy("range").parquet(target)
    written = {f.rpartition("/")[0] for f in spark.read.schema(schema).parquet(target).inputFiles()}
    return [p for p in paths if p not in old] + sorted(written) or [target]
