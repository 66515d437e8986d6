"""Shared steps: written intermediate tables and joins that carry whole texts once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.session import new_output_dir

# A word is a run of anything but ASCII white space; Spark and Python (bytes.split) agree on it.
WORD = r"[^\x20\x09-\x0D]+"

HASH = "__text_hash"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage.

    A lost executor then costs one reread instead of the whole computation,
    and Spark plans later joins with the table's true size.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_hash(text: Column | str = "text") -> Column:
    """Tells apart rows that share an id; 0 for a null text."""
    return F.xxhash64(text)


def with_facts(docs: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """Join documents with ``facts`` (doc_id, ``HASH``, ...), which has one row per distinct id and text.

    Null ids match null ids.  The facts' own columns must start with two
    underscores, so that they cannot clash with columns of the documents.
    """
    named = facts.withColumnRenamed("doc_id", "__doc_id").withColumnRenamed(HASH, "__fact_hash")
    keyed = docs.withColumn(HASH, text_hash())
    return (keyed.join(named, keyed["doc_id"].eqNullSafe(named["__doc_id"]) & (keyed[HASH] == named["__fact_hash"]), how)
            .drop("__doc_id", "__fact_hash"))


def once_each(joined: DataFrame) -> DataFrame:
    """One row for each distinct id and text; after :func:`with_facts` the rows already lie together."""
    return joined.dropDuplicates(["doc_id", HASH])
