"""Personal data in text, and the words that give it away.

Addresses and numbers are found by form.  Each distinct one is an entity to
protect.  How much a word of the same text reveals of it is measured over the
whole corpus: their pointwise mutual information by document, divided by the
entity's own information content.  A share of 1 means that the word occurs only
with that entity, so that leaving it in the text would identify what was taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.spans import SPANS
from tenantlake.llm.tables import stored, text_hash

# The forms, with the test that a match must pass.  A match can only begin where the previous one ended or
# where its first run of characters begins; saying so keeps long runs from being tried at each position.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           "forall(split(m, '[.]'), p -> length(trim(leading '0' from p)) < 4 and"
           " coalesce(try_cast(right(p, 3) as int), 0) < 256)"),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++",
             "length(regexp_replace(m, '[^0-9]', '')) between 14 and 19 and"
             " aggregate(split(reverse(regexp_replace(m, '[^0-9]', '')), ''), struct(0 as sum, 1 as by),"
             " (a, d) -> struct(a.sum + a.by * int(d) - if(a.by * int(d) > 9, 9, 0) as sum, 3 - a.by as by)).sum % 10 = 0"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "length(regexp_replace(m, '[^0-9]', '')) between 10 and 15"),
}
TERM = r"\p{L}{4,}"
# Characters on either side of an entity, and long words on either side of a word, that are its surroundings.
NEAR, AROUND = 80, 10
# Spans handled together.  A list or text that grew by one span at a time would be copied for each of them.
BLOCK = 256
FOUND = "array<struct<start:int,rank:int,end:int,kind:string,good:boolean>>"


def matches(text: str, pattern: str, kind: str, rank: int, test: str = "true") -> Column:
    """Spans of all matches of ``pattern`` (SQL for a string) that pass ``test`` on the match ``m``.

    Splitting by the pattern gives the stretches between the matches; adding up
    both lengths, block by block, gives the positions.
    """
    return F.expr(f"""
        transform(array(zip_with(regexp_extract_all({text}, {pattern}, 0), split({text}, {pattern}, -1),
                                 (m, gap) -> struct(m, length(gap) as skip))), parts ->
        transform(array(transform(sequence(1, greatest(size(parts), 1), {BLOCK}), i -> slice(parts, i, {BLOCK}))), blocks ->
        transform(array(aggregate(blocks, array(0), (starts, b) -> array_append(
            starts, aggregate(b, element_at(starts, -1), (at, x) -> at + x.skip + coalesce(length(x.m), 0))))), starts ->
        filter(flatten(transform(blocks, (b, i) -> aggregate(b, struct(starts[i] as at, cast(array() as {FOUND}) as found),
            (a, x) -> if(x.m is null, a, struct(
                a.at + x.skip + length(x.m) as at,
                array_append(a.found, struct(a.at + x.skip as start, {rank} as rank, a.at + x.skip + length(x.m) as end,
                                             '{kind}' as kind, transform(array(x.m), m -> {test})[0] as good)) as found)),
            a -> a.found))), s -> s.good))[0])[0])[0]""").cast(FOUND)


def blocks(text: str, spans: str, margin: int) -> str:
    """SQL for neighbouring ``spans`` with their piece of ``text``: ``at`` (where it starts), ``piece``, ``spans``.

    Finding a position counts the characters before it, which is quick in a short piece.
    """
    return f"""transform(array({spans}), every -> transform(
        filter(sequence(1, greatest(size(every), 1), {BLOCK}), i -> i <= size(every)),
        i -> transform(array(slice(every, i, {BLOCK})), b -> struct(
            greatest(b[0].start - {margin}, 0) as at, b as spans,
            substring({text}, greatest(b[0].start - {margin}, 0) + 1,
                      array_max(b.end) + {margin} - greatest(b[0].start - {margin}, 0)) as piece))[0]))[0]"""


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])).cast(SPANS)


def personal_spans(text: str = "text") -> Column:
    """Spans of all addresses and numbers in ``text``, by start, then kind; none for a null text."""
    found = [F.when(F.col(text).rlike("@" if kind == "email" else "[0-9]"),
                    _plain(matches(text, "r'" + pattern + "'", kind, rank, test)))
             for rank, (kind, (pattern, test)) in enumerate(KINDS.items())]
    return F.array_sort(F.concat(*(F.coalesce(x, F.array().cast(SPANS)) for x in found)))


def revealing_terms(docs: DataFrame, threshold: float, min_contexts: int) -> DataFrame:
    """``doc_id, terms``: the words that reveal an entity of the document, wherever in the text they stand.

    One passage copied many times is evidence of nothing.  A word must
    therefore share ``min_contexts`` texts with the entity that differ both around the
    word and as a whole, or stand near the entity in as many different surroundings.
    """
    about = F.expr(f"""flatten(transform({blocks("text", "spans", NEAR)}, b -> transform(b.spans, s -> struct(
        lower(substring(b.piece, s.start - b.at + 1, s.end - s.start)) as entity,
        lower(concat(substring(b.piece, greatest(s.start - {NEAR}, 0) - b.at + 1, least(s.start, {NEAR})), ' ',
                     substring(b.piece, s.end - b.at + 1, {NEAR}))) as context))))""")
    texts = stored(docs.select("doc_id", "text", F.col("__spans").alias("spans")).where("size(spans) > 0")
                   .select("doc_id", "text", text_hash().alias("copy"), about.alias("about")), "entities")
    seen = texts.select("doc_id", "copy", F.explode("about").alias("x")).select(
        "doc_id", "copy", F.xxhash64("x.entity").alias("entity"), F.xxhash64("x.context").alias("context"),
        F.array_distinct(F.regexp_extract_all("x.context", F.lit(TERM), F.lit(0))).alias("terms"))
    near = (seen.select("entity", "context", F.explode("terms").alias("term")).groupBy("entity", "term")
            .agg(F.count_distinct("context").alias("near")).where(F.col("near") >= min_contexts))
    # Equal texts are worked on once and counted as often as they occur.  Entities in too few places drop out here.
    held = (seen.groupBy("entity", "copy").agg(F.count_distinct("context").alias("places"))
            .join(texts.groupBy("copy").agg(F.count(F.lit(1)).alias("n")), "copy"))
    entities = held.groupBy("entity").agg(F.sum("n").alias("mentions"), F.sum("places").alias("places")).where(
        F.col("places") >= min_contexts).drop("places")
    held = stored(held.drop("places").join(entities, "entity"), "recurring-entities")
    # Each word of their texts with its first surroundings, and the least pair of words, which near copies share.
    words = F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))
    told = (texts.join(held.select("copy").distinct(), "copy", "left_semi").select("copy", words.alias("words"))
            .select("copy", F.expr("array_min(transform(words, (w, i) -> xxhash64(w, get(words, i + 1))))").alias("sketch"),
                    F.explode(F.expr(f"""transform(words, (w, i) -> struct(w as term, i as at, xxhash64(
                        slice(words, greatest(i + 1 - {AROUND}, 1), least(i, {AROUND}) + 1 + {AROUND})) as context))""")).alias("x"))
            .groupBy("copy", F.col("x.term").alias("term"))
            .agg(F.min_by("x.context", "x.at").alias("context"), F.min("sketch").alias("sketch")))
    # In how many documents each word of the corpus occurs.  Words travel as hashes, summed before the shuffle.
    common = docs.select(F.explode(F.array_distinct(words)).alias("w")).groupBy(F.xxhash64("w").alias("word")).agg(
        F.count(F.lit(1)).alias("documents"))
    total = docs.count()
    # A word in more documents than this can't reach the threshold, even if it is in all that mention the entity.
    rare = F.expr(f"documents <= 1.001D * {total}D * pow(mentions / {total + 1}D, {threshold}D)")
    share = F.expr(f"ln(together * {total}D / (mentions * documents)) / ln({total + 1}D / mentions)")
    risky = (told.join(common, F.xxhash64("term") == common["word"]).join(held, "copy").where(rare)
             .groupBy("entity", "term", "mentions", "documents")
             .agg(F.sum("n").alias("together"), F.count_distinct("context").alias("contexts"),
                  F.count_distinct("sketch").alias("sketches"))
             .where(share >= threshold).join(near, ["entity", "term"], "left")
             .where(F.col("near").isNotNull() | (F.least("contexts", "sketches") >= min_contexts)).select("entity", "term"))
    return seen.select("doc_id", "entity").distinct().join(risky, "entity").groupBy("doc_id").agg(
        F.array_sort(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, threshold: float = 0.8, min_contexts: int = 3) -> DataFrame:
    """Add ``__spans``: personal data, and as ``term`` each word that reveals at least ``threshold`` of it.

    Null and empty texts have none.  Rows that share a doc_id share their
    revealing words.
    """
    found = docs.withColumn("__spans", personal_spans())
    terms = stored(revealing_terms(found, threshold, min_contexts), "revealing-terms").select(
        F.col("doc_id").alias("__id"), F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"),
                                                F.lit(r")(?!\p{L})")).alias("__pattern"))
    joined = found.join(terms, found["doc_id"].eqNullSafe(terms["__id"]), "left")
    extra = F.when(F.col("__pattern").isNotNull(), _plain(matches("text", "__pattern", "term", len(KINDS))))
    spans = F.when(extra.isNull(), F.col("__spans")).otherwise(F.array_sort(F.concat("__spans", extra)))
    return joined.withColumn("__spans", spans).select(*docs.columns, "__spans")


def sanitized(text: str = "text", spans: str = "__spans") -> Column:
    """The text with each address or number generalised to its kind, as in ``<email>``, and each term removed."""
    return F.expr(f"""aggregate({blocks(text, spans, 0)}, struct(0 as at, cast(array() as array<string>) as done),
        (all, b) -> transform(array(aggregate(b.spans, struct(
                greatest(all.at, b.at) as at, substring({text}, all.at + 1, b.at - all.at) as done),
            (a, s) -> if(s.start < a.at, a, struct(
                s.end as at, concat(a.done, substring(b.piece, a.at - b.at + 1, s.start - a.at),
                                    if(s.kind = 'term', '', concat('<', s.kind, '>'))) as done)))),
            x -> struct(x.at as at, array_append(all.done, x.done) as done))[0],
        all -> concat(array_join(all.done, ''), substring({text}, all.at + 1)))""")
