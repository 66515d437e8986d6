"""Audit log ingestion as a Structured Streaming job.

The audit log arrives as Parquet files.  Two jobs follow it:

* :func:`start_audit_ingest` keeps a table with one row per event id,
  partitioned by the UTC date of the event.  A repeated event (same id) is
  dropped however late it arrives, and late events are kept however late.
* :func:`start_hourly_type_counts` does the same and also keeps, per UTC hour
  and event type, the number of distinct events and distinct actors.

Both run each micro-batch through ``foreachBatch``.  A batch is first
deduplicated on ``id`` and then anti-joined with the stored events of the
dates it touches (a partition-pruned read), so the stored table is the
deduplication state: it has no watermark, never drops a late row, and is
already on shared storage.  Replaying a batch after a crash finds its rows
already stored and adds nothing, and the hourly counts of every date a
batch touches are recomputed from the stored events and written with dynamic
partition overwrite, so a replay rewrites the same numbers.  Restarting from
the same checkpoint folder therefore neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tenantlake.sources.schemas import SCHEMAS

EVENT_SCHEMA = SCHEMAS["audit_events"]
STORED_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField("event_date", T.DateType(), True)])
COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType(), True), T.StructField("type", T.StringType(), True),
    T.StructField("events", T.LongType(), True), T.StructField("actors", T.LongType(), True),
    T.StructField("event_date", T.DateType(), True)])


def audit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The audit log under ``source`` as a stream, read with its declared schema.

    ``source`` may be one Parquet file or a folder of part files; the glob on
    it lets the file source take either.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source.rstrip("/") + "*")


def read_stored_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(table)


# Files that one micro-batch adds to a date at most.
FILES_PER_DATE = 4


def _stored_or_none(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored events, or None before the first batch has created the table."""
    try:
        return read_stored_events(spark, table)
    except AnalysisException:
        return None


def store_new_events(batch: DataFrame, table: str) -> list:
    """Append the batch's events not yet in ``table``; return the dates the batch touches."""
    spark = batch.sparkSession
    # The batch is read for its dates and again for the write; keeping it for the batch's duration reads
    # the source once.  Lost blocks are recomputed from the batch's files.
    rows = batch.dropDuplicates(["id"]).withColumn("event_date", F.to_date("timestamp")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        # One value per calendar day in the batch, so the list stays small however large the batch.
        dates = [r.event_date for r in rows.select("event_date").distinct().collect()]
        if not dates:
            return []
        new = rows
        stored = _stored_or_none(spark, table)
        if stored is not None:
            stored = stored.where(F.col("event_date").isin(dates)).select("event_date", "id")
            new = rows.join(stored, ["event_date", "id"], "left_anti")
        # Each date goes to a few tasks, so a batch adds at most that many files to a date, and a busy date
        # is still written by more than one.
        spread = F.pmod(F.xxhash64("id"), F.lit(FILES_PER_DATE))
        (new.select(*STORED_SCHEMA.fieldNames()).repartition("event_date", spread).write.mode("append")
         .partitionBy("event_date").parquet(table))
        return dates
    finally:
        rows.unpersist()


def hourly_type_counts(events: DataFrame) -> DataFrame:
    """(window_start, type, events, actors, event_date) over stored events."""
    return (events.groupBy(F.date_trunc("hour", "timestamp").alias("window_start"), "type")
            .agg(F.count_distinct("id").alias("events"), F.count_distinct("actor").alias("actors"))
            .withColumn("event_date", F.to_date("window_start")))


def start_audit_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping ``table`` (partitioned by ``event_date``) current with the audit log at ``source``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        store_new_events(batch, table)

    writer = audit_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_hourly_type_counts(spark: SparkSession, source: str, table: str, counts: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping deduplicated events in ``table`` and hourly type counts in ``counts``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        dates = store_new_events(batch, table)
        if not dates:
            return
        touched = read_stored_events(spark, table).where(F.col("event_date").isin(dates))
        # Counts are keyed by the hour's date, which equals the event's date, so only touched dates change.
        (hourly_type_counts(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(counts))

    writer = audit_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts).select("window_start", "type", "events", "actors")
