"""Line deduplication: later copies of repeated runs of lines are deleted.

The corpus is one long sequence of line ids.  Prefix doubling ranks its
suffixes by their first 1, 2, 4, ... lines: two suffixes get the same rank when
they lie in the same interval of the suffix array, that is when they share
that many lines.  Two overlapping ranks name a run of any length between, so
every repeated run is found without comparing texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.llm.tables import HASH, WORD, stored, text_hash, with_facts
from tenantlake.operators.ordinal import with_ordinal


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word that occurs at least twice: ``doc`` (ordinal), ``at``, ``words``, ``rank``.

    ``at`` counts the document's lines with a word, ``line`` all its lines.
    Blank lines belong to no run and break none.
    """
    parts = F.split("text", "\n", -1)
    wordy = F.filter(F.transform(parts, lambda x, i: F.struct(i.alias("line"), x.alias("text"))),
                     lambda x: x["text"].rlike(WORD))
    lines = docs.select("doc_id", text_hash().alias(HASH), F.posexplode(wordy).alias("at", "x"))
    # Two independent 64-bit hashes stand for a line's text.
    lines = stored(lines.select("doc_id", HASH, "at", "x.line", F.xxhash64("x.text").alias("h1"),
                                F.xxhash64(F.lit(1), "x.text").alias("h2"),
                                F.regexp_count("x.text", F.lit(WORD)).alias("words")), "lines")
    ranked = with_ordinal(lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                          ["h1", "h2"], "rank")
    repeated = lines.join(ranked, ["h1", "h2"]).drop("h1", "h2").dropDuplicates(["doc_id", HASH, "at"])
    repeated = stored(repeated, "repeated-lines")
    numbered = with_ordinal(repeated.select("doc_id", HASH).distinct(), ["doc_id", HASH], "doc")
    same = repeated["doc_id"].eqNullSafe(numbered["doc_id"]) & (repeated[HASH] == numbered[HASH])
    return repeated.join(numbered, same).select(repeated["doc_id"], repeated[HASH], "doc", "at", "line", "words", "rank")


def repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``lines`` that lie in a later copy of a run of at least ``min_words`` words.

    A long run is repeated exactly when each of its shortest sub-runs of that
    many words is, so only the shortest ones that start or end at a line are
    looked up; together they cover it.  They hold at most ``min_words`` lines, which
    bounds the number of doublings whatever the data.
    """
    doc = Window.partitionBy("doc").orderBy("at")
    stretch = Window.partitionBy("doc", "stretch")
    capped = F.least("words", F.lit(min_words))
    # A stretch is a series of repeated lines without a unique one between; upto and before count its words.
    lines = (lines.withColumn("stretch", F.col("at") - F.row_number().over(doc)).withColumn("w", capped)
             .withColumn("upto", F.sum("w").over(stretch.orderBy("at")))
             .withColumn("before", F.col("upto") - F.col("w")).withColumn("total", F.sum("w").over(stretch))
             .withColumn("last", F.max("at").over(stretch)).withColumn("first", F.min("at").over(stretch)))
    ahead = F.min("at").over(stretch.orderBy("before").rangeBetween(min_words, 2 * min_words)) - F.col("at")
    behind = F.col("at") - F.max("at").over(stretch.orderBy("upto").rangeBetween(-2 * min_words, -min_words))
    lines = (lines.withColumn("ahead", F.coalesce(ahead, F.when(F.expr(f"total - before >= {min_words}"),
                                                                F.expr("last - at + 1"))))
             .withColumn("behind", F.coalesce(behind, F.when(F.expr(f"upto >= {min_words}"), F.expr("at - first + 1"))))
             .drop("w", "upto", "before", "total", "last", "first")
             .withColumn("run_ahead", F.lit(None).cast("struct<length:int,head:bigint,tail:bigint>"))
             .withColumn("run_behind", F.col("run_ahead")))
    lines = stored(lines, "line-ranks")
    longest = lines.agg(F.greatest(F.max("ahead"), F.max("behind"))).first()[0] or 0
    size = 1
    while size <= longest:
        # Ranks of the next lines, -1 for a run that occurs once; a run of up to 2 * size lines starts with
        # one rank and ends with another.
        near = F.collect_list(F.coalesce("rank", F.lit(-1)))
        after = near.over(stretch.orderBy("at").rowsBetween(0, size))
        until = near.over(stretch.orderBy("at").rowsBetween(-2 * size + 1, 0))
        for name, ranks, length in (("ahead", after, F.col("ahead")), ("behind", until, F.col("behind"))):
            head = F.try_element_at(ranks, (F.lit(1) if name == "ahead" else F.size(ranks) - length + 1).cast("int"))
            tail = F.try_element_at(ranks, (length - size + 1 if name == "ahead" else F.size(ranks) - size + 1).cast("int"))
            run = F.struct(length.cast("int").alias("length"), head.alias("head"), tail.alias("tail"))
            lines = lines.withColumn(f"run_{name}", F.when(length.between(size, 2 * size - 1), run)
                                     .otherwise(F.col(f"run_{name}")))
        size *= 2
        if size <= longest:
            pairs = lines.withColumn("next", F.lead("rank", size // 2).over(stretch.orderBy("at")))
            ranked = with_ordinal(pairs.where("next is not null").groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n"))
                                  .where("n > 1").drop("n"), ["rank", "next"], "longer")
            lines = stored(pairs.join(ranked, ["rank", "next"], "left").drop("rank", "next")
                           .withColumnRenamed("longer", "rank"), "line-ranks")
    runs = lines.select("doc", F.inline(F.array(
        F.struct(F.col("at").alias("start"), F.col("run_ahead").alias("run")),
        F.struct((F.col("at") - F.col("behind") + 1).alias("start"), F.col("run_behind").alias("run")))))
    runs = runs.where("run.head >= 0 and run.tail >= 0").distinct()
    earliest = runs.groupBy("run").agg(F.min(F.struct("doc", "start")).alias("earliest"))
    later = runs.join(earliest, "run").where("struct(doc, start) > earliest")
    gone = later.select("doc", F.explode(F.expr("sequence(start, start + run.length - 1)")).alias("at")).distinct()
    return lines.join(gone, ["doc", "at"]).select("doc_id", HASH, "line")


def drop_repeated_runs(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Delete from ``text`` every line in a later copy of a repeated run of at least ``min_words`` words.

    Copies are ordered by doc_id (nulls first), then position; the first one
    stays, so every distinct line survives somewhere.  Null texts stay null, a
    text that is all copies becomes empty, and rows equal in id and text count
    as one document.  ``__lines_removed`` tells how many lines went.
    """
    gone = (repeated_runs(repeated_lines(docs), min_words).groupBy("doc_id", HASH)
            .agg(F.collect_list("line").alias("__gone")))
    # The split happens below the join, once for each text.
    split = docs.withColumn("__lines", F.split("text", "\n", -1))
    rows = with_facts(split, gone)
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__gone")
    lines = F.when(F.col("__gone").isNull(), F.col("__lines")).otherwise(
        F.transform(kept, lambda i: F.get("__lines", i)))
    removed = F.coalesce(F.size("__gone"), F.lit(0))
    return (rows.withColumn("text", F.array_join(lines, "\n")).withColumn("__lines_removed", removed)
            .select(*docs.columns, "__lines_removed"))
