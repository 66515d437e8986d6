"""Versions build on each other, cost only what they change, and are published whole or not at all."""

from __future__ import annotations

from pyspark.sql import functions as F

from tenantlake.functions.json import is_json_object
from tenantlake.operators import changes
from tenantlake.plans import filtering
from tenantlake.sources import partitions
from tenantlake.sources.partitions import Changed
from tenantlake.sources.snapshot import Added, current_version, new_version, write_snapshot
from tenantlake.sources.tables import Tables


def test_an_unpublished_version_changes_nothing(spark, sf_tiny, tmp_path):
    folder = str(tmp_path / "store")
    assert current_version(spark, folder) is None
    rows = Tables(spark, sf_tiny)["domains"]
    first = write_snapshot(spark, folder, {"domains": Added(rows.limit(3))}, parent=sf_tiny)
    rows.write.parquet(f"{new_version(folder)}/domains.parquet")
    assert current_version(spark, folder) == first
    second = write_snapshot(spark, folder, {"domains": rows.limit(1)}, parent=first)
    assert current_version(spark, folder) == second and Tables(spark, first)["domains"].count() == rows.count() + 3


def test_new_ids_order_ties_by_value(spark):
    rows = spark.createDataFrame([(1, 10), (1, 9), (0, 50)], "seq int, amount int")
    ids = changes.append_with_ids(spark.createDataFrame([(4,)], "id bigint"), rows).collect()
    assert {r.amount: r.id for r in ids} == {50: 5, 9: 6, 10: 7}


def test_text_after_an_object_is_not_complete_json(spark):
    texts = ['{"a": 1}', "{}", '{"a": 1} trailing', '{"a":1}{"x":1}', '{"a":1},{"x":1}', "[1]", '{"a"', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.coalesce(is_json_object(F.col("t")), F.lit(False)))
    assert [r[0] for r in rows.collect()] == [True, True, False, False, False, False, False, False]


def security_groups(spark, root):
    return {(r.id, g.guid): g.name for r in Tables(spark, root)["spaces"].collect() for g in r.security_groups}


def test_changes_meet_rows_added_since(spark, sf_tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "LEAST_WIDTH", 1)
    folder, domains = str(tmp_path / "store"), Tables(spark, sf_tiny)["domains"]
    ids = sorted(r.id for r in domains.select("id").collect())
    first = write_snapshot(spark, folder, {"domains": Changed(domains.select("id").where(F.col("id") == ids[0]))}, parent=sf_tiny)
    new = domains.limit(2).withColumn("id", F.col("id") + 10_000)
    second = write_snapshot(spark, folder, {"domains": Added(new)}, parent=first)
    third = write_snapshot(spark, folder, {"domains": Changed(domains.select("id").where(F.col("id") == ids[5]))}, parent=second)
    expected = sorted(set(ids) - {ids[0], ids[5]} | {r.id for r in new.collect()})
    assert sorted(r.id for r in Tables(spark, third)["domains"].collect()) == expected
    emptied = write_snapshot(spark, folder, {"domains": Changed(Tables(spark, third)["domains"].select("id"))}, parent=third)
    assert Tables(spark, emptied)["domains"].count() == 0


def test_events_are_read_by_date(spark, sf_tiny, tmp_path):
    events = Tables(spark, sf_tiny)["audit_events"]
    version = write_snapshot(spark, str(tmp_path / "store"), {"audit_events": events}, parent=sf_tiny)
    version = write_snapshot(spark, str(tmp_path / "store"), {"audit_events": Added(events.limit(3))}, parent=version)
    assert Tables(spark, version)["audit_events"].columns == events.columns
    assert Tables(spark, version)["audit_events"].count() == events.count() + 3
    found = filtering.run_events_after(spark, version)
    assert "PartitionFilters: [isnotnull(event_date" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == sorted(filtering.run_events_after(spark, sf_tiny).collect())
