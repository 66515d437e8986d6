"""Streaming jobs over the audit log, run to the end of the available files.

Each run keeps its table, counts and checkpoint in a fresh folder under the
shared checkpoint root; calling the library functions with the same folders
again resumes from the saved progress instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlake.session import new_output_dir
from tenantlake.sources.tables import table_path
from tenantlake.streaming.audit import read_counts, read_stored_events, start_audit_ingest, start_hourly_type_counts


# Files of the log that one micro-batch takes, so that a first run over a long log proceeds in steps.
FILES_PER_BATCH = 256


def run_ingest_audit_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the audit log into a deduplicated table partitioned by event date; return the table."""
    folder = new_output_dir(spark, "audit_ingest")
    query = start_audit_ingest(spark, table_path(root, "audit_events"), f"{folder}/events", f"{folder}/checkpoint",
                               max_files_per_trigger=FILES_PER_BATCH)
    query.awaitTermination()
    return read_stored_events(spark, f"{folder}/events")


INGEST_AUDIT_EVENTS_STREAM_SQL = """
SELECT DISTINCT *, CAST("timestamp" AS DATE) AS event_date FROM audit_events"""


def run_audit_event_type_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the audit log into hourly per-type event and actor counts; return the counts."""
    folder = new_output_dir(spark, "audit_counts")
    query = start_hourly_type_counts(spark, table_path(root, "audit_events"), f"{folder}/events",
                                     f"{folder}/counts", f"{folder}/checkpoint", max_files_per_trigger=FILES_PER_BATCH)
    query.awaitTermination()
    return read_counts(spark, f"{folder}/counts")


AUDIT_EVENT_TYPE_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', "timestamp") AS window_start, type, count(DISTINCT id) AS events,
       count(DISTINCT actor) AS actors
FROM audit_events GROUP BY 1, 2"""
