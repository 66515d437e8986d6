"""From raw documents to token ids: filter by quality, delete repeated lines and near-duplicates, mix, encode.

Each stage takes all documents its predecessor kept and is written as Parquet
before the next one reads it, so a failed stage restarts from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm import byte_pairs, line_runs, mixing, near_duplicates, quality
from tenantlake.llm.tables import read_corpus, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The character count follows the shortened text."""
    shorter = line_runs.drop_repeated_runs(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, checked by decoding them again."""
    coded = byte_pairs.encode_texts(docs, byte_pairs.rank_file())
    same = F.col("__bytes") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", F.col("__ids").alias("ids"), F.size("__ids").alias("n_tokens"),
                        same.alias("decodes"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
