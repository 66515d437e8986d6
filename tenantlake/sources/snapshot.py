"""Versioned snapshots on shared storage.

Parquet tables cannot be updated in place, so every change job publishes a new
version: a folder with a manifest that lists, for each table, the folders that
hold its rows.  A job writes only what it changes.  New rows become one more
folder of their table, changed rows replace only the key ranges that hold them, and
untouched tables keep the folders of the snapshot the job read.  A version folder is itself a
snapshot, and the next job can read it like any other.

Publishing adds a small numbered file and never overwrites one.  A job that dies
half way leaves the previous version current and readable.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.session import checkpoint_root
from tenantlake.sources.partitions import EVENT_DATE, EVENTS, Changed, read_dated_events, write_change, write_table
from tenantlake.sources.schemas import PLATFORM_TABLES, SCHEMAS


@dataclass
class Added:
    """Rows to add to a table of the snapshot that a new version builds on."""

    rows: DataFrame


@dataclass
class Stored:
    """A table that already lies in a folder of the shared store, as :func:`write_table` writes it."""

    path: str


def store_root(spark: SparkSession, source_root: str) -> str:
    """The shared folder holding the versions derived from one source snapshot."""
    digest = hashlib.md5(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tenantlake/store/{digest}"


def _read_json(spark: SparkSession, path: str) -> list[dict]:
    """The objects in the text files under ``path``; none if there is no such path."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [json.loads(r.value) for r in rows]


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.text(path)


def new_version(folder: str) -> str:
    """A fresh, unpublished version folder under ``folder``."""
    return f"{folder}/v-{uuid.uuid4().hex}"


def manifest(spark: SparkSession, root: str) -> dict[str, list[str]] | None:
    """Each table's folders in a published version; None for a plain snapshot folder."""
    root = root.rstrip("/")
    found = _read_json(spark, f"{root}/_manifest") if root.rpartition("/")[2].startswith("v-") else []
    return found[0]["tables"] if found else None


def table_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that hold a table's rows, in a published version or a plain snapshot folder."""
    tables = manifest(spark, root)
    return [f"{root.rstrip('/')}/{name}.parquet"] if tables is None else tables.get(name, [])


def publish_version(spark: SparkSession, folder: str, version: str, names: list[str],
                    paths: dict[str, list[str]] | None = None) -> None:
    """Write the manifest of a fully written version, then make it the current one of ``folder``.

    Tables lie in the version's own folder unless ``paths`` says otherwise.
    """
    tables = {name: [f"{version}/{name}.parquet"] for name in names} | (paths or {})
    _write_json(spark, f"{version}/_manifest", {"tables": tables})
    number = max((p["number"] for p in _read_json(spark, f"{folder}/_published/*")), default=0) + 1
    _write_json(spark, f"{folder}/_published/{number:08d}-{uuid.uuid4().hex}", {"number": number, "version": version})


def write_snapshot(spark: SparkSession, folder: str, tables: dict[str, DataFrame | Added | Changed | Stored],
                   parent: str | None = None) -> str:
    """Write ``tables`` as a new version under ``folder`` and publish it; return the version folder.

    A DataFrame replaces its table, :class:`Added` rows join those in the snapshot
    ``parent`` and a :class:`Changed` replaces some of them.  A :class:`Stored` table
    is not written again.  The version keeps the other tables of ``parent``.
    """
    version = new_version(folder)
    paths = {}
    if parent:
        paths = manifest(spark, parent) or {name: table_paths(spark, parent, name) for name in PLATFORM_TABLES}
    for name, df in tables.items():
        path = f"{version}/{name}.parquet"
        if isinstance(df, Added):
            rows = df.rows.select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS[name])) if name in SCHEMAS else df.rows
            write_table(rows, path, name)
            paths[name] = [*paths.get(name, []), path]
        elif isinstance(df, Changed):
            paths[name] = write_change(spark, name, paths[name], df, path)
        elif isinstance(df, Stored):
            paths[name] = [df.path]
        else:
            write_table(df, path, name)
            paths[name] = [path]
    publish_version(spark, folder, version, [], paths)
    return version


def current_version(spark: SparkSession, folder: str) -> str | None:
    published = _read_json(spark, f"{folder}/_published/*")
    return max(published, key=lambda p: (p["number"], p["version"]))["version"] if published else None


def read_snapshot_table(spark: SparkSession, version: str, name: str) -> DataFrame:
    """One table of a version, with its declared schema when it is a platform table."""
    if name == EVENTS:
        return read_dated_events(spark, table_paths(spark, version, name)).drop(EVENT_DATE)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(*table_paths(spark, version, name))


def publish_table(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Replace the stored table ``name`` with ``df`` and return the stored rows."""
    version = write_snapshot(spark, f"{folder}/{name}", {name: df})
    return spark.read.parquet(f"{version}/{name}.parquet")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    version = current_version(spark, f"{folder}/{name}")
    return None if version is None else spark.read.parquet(f"{version}/{name}.parquet")


def row_count(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]
