"""Table access: one Parquet file or folder per table, read with its declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from tenantlake.sources.partitions import EVENTS, read_dated_events
from tenantlake.sources.snapshot import read_snapshot_table, table_paths


def table_path(root: str, name: str) -> str:
    """Where a plain snapshot folder keeps a table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Read ``name`` under ``root`` with its declared schema, optionally filtered and projected.

    The filter and the projection, here or in any later ``where`` and
    ``select``, reach the Parquet scan as pushed filters and read schema.
    """
    df = read_snapshot_table(spark, root, name)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_events_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Audit events with the column ``event_date``; a filter on it skips the date folders of a stored version."""
    return read_dated_events(spark, table_paths(spark, root, EVENTS))


class Tables:
    """Lazy, cached map from table name to DataFrame for one snapshot folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy whose named tables are swapped for the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)
