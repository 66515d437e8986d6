"""All test data of a snapshot, with every row it needs to load on its own.

Owners come first: a row of a test organization is a test row, whatever its
name.  Then the references are followed from the children up, so each table is
settled once all tables that refer to it are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.text import DEFAULT_PREFIX, has_prefix
from tenantlake.operators.sharing import staged
from tenantlake.operators.summaries import REFERENCES
from tenantlake.session import new_output_dir
from tenantlake.sources.load import NULL_SPREAD
from tenantlake.sources.partitions import EVENT_DATE, EVENTS, read_dated_events, write_table
from tenantlake.sources.tables import Tables

# Every exported table after those it belongs or refers to, with the columns that can carry a test name.
NAMED_BY = {
    "quota_definitions": ("name",),
    "service_plans": ("name",),
    "organizations": ("name",),
    "spaces": ("name",),
    "domains": ("name",),
    "users": ("username",),
    "service_instances": ("name",),
    "service_keys": ("name",),
    "route_mappings": ("host",),
    "role_grants": (),
    "audit_events": ("actee", "actee_name"),
}
# What belongs to what: (table, column, owner, key of the owner).
OWNERS = (
    ("spaces", "organization_id", "organizations", "id"),
    ("domains", "owning_organization_id", "organizations", "id"),
    ("service_instances", "space_id", "spaces", "id"),
    ("service_keys", "service_instance_id", "service_instances", "id"),
    ("route_mappings", "space_id", "spaces", "id"),
    ("role_grants", "user_id", "users", "id"),
    ("role_grants", "organization_id", "organizations", "id"),
    ("role_grants", "space_id", "spaces", "id"),
    ("audit_events", "organization_guid", "organizations", "guid"),
    ("audit_events", "space_guid", "spaces", "guid"),
)
# References that must hold in the export: a space without its organization could not be loaded.
NEEDED = (
    *REFERENCES,
    ("spaces", "organization_id", "organizations", "id", False),
    ("route_mappings", "domain_id", "domains", "id", False),
    ("route_mappings", "space_id", "spaces", "id", False),
)


def _mark(rows: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Set ``flag`` where ``column`` has one of ``values``; rows without a value are spread over many keys."""
    spread = F.concat(F.lit("none "), F.pmod(F.xxhash64(*rows.columns), F.lit(NULL_SPREAD)))
    found = values.toDF("_value").where("_value is not null").select(F.col("_value").cast("string")).distinct()
    joined = rows.withColumn("_key", F.coalesce(F.col(column).cast("string"), spread)).join(
        found, F.col("_key") == F.col("_value"), "left")
    return joined.withColumn(flag, F.col(flag) | F.col("_value").isNotNull()).drop("_key", "_value")


def test_data(t: Tables, prefix: str = DEFAULT_PREFIX) -> tuple[dict[str, DataFrame], str]:
    """Each table's rows to export, unchanged, with ``_test``: false for those that are only referred to.

    Also returns the folder in which the exported events, by far the most data, already lie as a snapshot keeps them.
    """
    marked: dict[str, DataFrame] = {}
    for name, columns in NAMED_BY.items():
        rows = t[name].withColumn("_test", reduce(or_, (has_prefix(c, prefix) for c in columns), F.lit(False)))
        for child, column, owner, key in OWNERS:
            if child == name:
                rows = _mark(rows, column, marked[owner].where("_test").select(key), "_test")
        marked[name] = rows
    out: dict[str, DataFrame] = {}
    events_path = new_output_dir(t.spark, "test-data")
    for name in reversed(NAMED_BY):
        rows = marked[name].withColumn("_kept", F.col("_test"))
        for key in ("id", "guid"):
            values = [out[child].select(F.explode(column) if is_list else column)
                      for child, column, parent, parent_key, is_list in NEEDED if (parent, parent_key) == (name, key)]
            if values:
                rows = _mark(rows, key, reduce(DataFrame.union, values), "_kept")
        kept = rows.where("_kept").drop("_kept")
        out[name] = stored_events(kept, events_path) if name == EVENTS else staged(kept, "test-data")
    return out, events_path


def stored_events(events: DataFrame, path: str) -> DataFrame:
    """Test events written once, as a snapshot keeps them.  Nothing refers to an event, so all exported ones are test rows."""
    write_table(events.drop("_test"), path, EVENTS)
    return read_dated_events(events.sparkSession, [path]).drop(EVENT_DATE).withColumn("_test", F.lit(True))
