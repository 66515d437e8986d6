"""Jobs over a folder of corpus tables: each applies one operator to a whole table and reports on every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm import (byte_pairs, line_runs, mixing, near_duplicates, personal_data, quality, secret_scan, spans,
                            toxicity, vectors, warc, whitening, word_vectors)
from tenantlake.llm.tables import read_corpus


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word statistics, whether it fails outright, and whether it is kept."""
    return quality.judge_quality(read_corpus(spark, root, "documents")).select(
        "doc_id", *(f"__quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                               "base_failed", "kept", "probability", "votes")))


def run_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    coded = byte_pairs.encode_texts(docs, byte_pairs.rank_file())
    return coded.select("doc_id", F.size("__ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("__ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("__bytes", 256).alias("decoded_sha256"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near-duplicates."""
    return near_duplicates.near_duplicates(read_corpus(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs, and how many lines went."""
    return line_runs.drop_repeated_runs(read_corpus(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("__lines_removed").alias("n_lines_removed"), "text")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, against its source's size and target."""
    return mixing.sample_copies(read_corpus(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _spans(found: DataFrame, kinds: list[str], *more: Column) -> DataFrame:
    return found.select("doc_id", *spans.counts("__spans", kinds),
                        F.sha2(spans.written(spans.of_kinds("__spans", kinds)), 256).alias("base_sha256"),
                        spans.written("__spans").alias("spans"), *more)


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans with the words that reveal it, and the text without."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return _spans(personal_data.find_personal_data(docs), list(personal_data.KINDS),
                  personal_data.sanitized().alias("sanitized"))


def run_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans, with strings found by their entropy."""
    return _spans(secret_scan.find_secrets(read_corpus(spark, root, "documents").select("doc_id", "text")), secret_scan.KINDS)


def run_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a web archive and read back: its payload's size and digest, and whom it repeats."""
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return warc.archive_pages(read_corpus(spark, root, "pages")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")


def run_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near-duplicates, its group, and whether it is the one to keep."""
    return vectors.similar_vectors(read_corpus(spark, root, "embeddings")).withColumn(
        "kept", F.expr("vec_id = component_id"))


# Labelled documents that a model is fitted on, about: more are thinned out by a hash of their id.
TRAINING = 60_000


def about(labels: DataFrame, n: int) -> DataFrame:
    """All of ``labels``, or a repeatable sample of about ``n`` of them; no task sees more than its own rows."""
    share = n / max(1, labels.count())
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic and its toxic passages, learned from two thirds of the labels."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1
    labels = (read_corpus(spark, root, "labels").where(~held_out & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # About TRAINING rows of two numbers, so the texts need no shuffle to meet them.
    model = toxicity.fit(docs.join(F.broadcast(about(labels, TRAINING)), "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("__toxicity").alias("score"),
        (F.col("__toxicity") >= 0.7).cast("int").alias("predicted"), spans.written("__passages").alias("passages"))


def run_whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's first 16 whitened components, one a row, with the exact distance from the mean."""
    rows = read_corpus(spark, root, "embeddings").select("vec_id", whitening.on_grid("embedding").alias("grid"))
    white = whitening.whiten(rows.where("grid is not null"), "grid")
    return white.select("vec_id", "__white", F.posexplode("__white.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "__white.n", F.expr("try_cast(__white.deviation as bigint)").alias("deviation"),
        "whitened", F.expr("__white.explained[at]").alias("explained"), "__white.identity_error")


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being of good quality, learned from three quarters of the labels."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2
    labels = (read_corpus(spark, root, "labels").where(~held_out & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    vectors = word_vectors.learn_word_vectors(docs)
    network = word_vectors.fit_quality(docs.join(F.broadcast(about(labels, TRAINING)), "doc_id"), vectors)
    return word_vectors.score_quality(docs, vectors, network).select(
        "doc_id", held_out.alias("held_out"), F.col("__probability").alias("score"),
        (F.col("__probability") >= 0.7).cast("int").alias("predicted"))
