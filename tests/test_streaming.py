"""Streaming audit ingestion: deduplication, late rows, restarts and replays."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, duck_for
from tenantlake.plans import streams
from tenantlake.sources.schemas import SCHEMAS
from tenantlake.sources.tables import read_table
from tenantlake.streaming import audit


@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_stream_jobs_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck_for(root)
    assert_same_rows(streams.run_ingest_audit_events_stream(spark, root), con, streams.INGEST_AUDIT_EVENTS_STREAM_SQL)
    assert_same_rows(streams.run_audit_event_type_counts_stream(spark, root), con,
                     streams.AUDIT_EVENT_TYPE_COUNTS_STREAM_SQL)


def _write_part(df, folder: str) -> None:
    df.coalesce(1).write.mode("append").parquet(folder)


def test_restart_neither_loses_nor_repeats(spark, odd, tmp_path):
    events = read_table(spark, odd, "audit_events")
    arrival = F.unix_micros(F.col("created_at").cast("timestamp"))
    cut = events.agg(F.percentile_approx(arrival, 0.5)).first()[0]
    early = events.where(arrival <= cut)
    late = events.where(arrival > cut)
    source = str(tmp_path / f"source-{uuid.uuid4().hex}")
    table, counts, checkpoint = (str(tmp_path / n) for n in ("events", "counts", "checkpoint"))

    _write_part(early, source)
    audit.start_hourly_type_counts(spark, source, table, counts, checkpoint).awaitTermination()
    first = audit.read_stored_events(spark, table).count()
    assert first == early.select("id").distinct().count()

    # The second delivery repeats a slice of the first one next to the rows that arrived later.
    _write_part(late.unionByName(early.limit(25)), source)
    audit.start_hourly_type_counts(spark, source, table, counts, checkpoint).awaitTermination()

    stored = audit.read_stored_events(spark, table)
    assert stored.count() == stored.select("id").distinct().count() == events.select("id").distinct().count()
    con = duck_for(odd)
    assert_same_rows(stored, con, streams.INGEST_AUDIT_EVENTS_STREAM_SQL)
    assert_same_rows(audit.read_counts(spark, counts), con, streams.AUDIT_EVENT_TYPE_COUNTS_STREAM_SQL)


def test_replayed_batch_adds_nothing(spark, sf_tiny, tmp_path):
    batch = spark.read.schema(SCHEMAS["audit_events"]).parquet(f"{sf_tiny}/audit_events.parquet")
    table = str(tmp_path / "events")
    audit.store_new_events(batch, table)
    audit.store_new_events(batch, table)
    stored = audit.read_stored_events(spark, table)
    assert stored.count() == batch.select("id").distinct().count()


def test_time_filter_prunes_date_partitions_of_the_ingested_table(spark, sf_tiny, tmp_path):
    from tenantlake.operators import filters
    table = str(tmp_path / "events")
    batch = spark.read.schema(SCHEMAS["audit_events"]).parquet(f"{sf_tiny}/audit_events.parquet")
    audit.store_new_events(batch, table)
    stored = audit.read_stored_events(spark, table)
    instant = "2026-05-01 12:00:00"
    got = filters.events_after(stored, instant)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date" in plan.split("PartitionFilters")[1][:200]
    want = filters.events_after(batch, instant)
    assert sorted(got.collect()) == sorted(want.collect())
