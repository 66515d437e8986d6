"""Toxic passages by maximum-scoring segments of word log-odds.

Each word scores the log-odds of standing in a toxic rather than a clean text,
shrunk by a Dirichlet prior towards the rate of all texts; words without
evidence cost a little.  One pass over the words finds every maximal passage: the
one with the highest score, then those on either side of it, and so on.  Long
clean texts reach high scores by chance, so each passage is judged by the
extreme-value law for the best segment of a clean text of that length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.spans import SPANS

WORDS = re.compile(r"[^\W\d_]+")
# Besides whole words, their first letters are scored, which carries over to inflected forms.
STEMS = (4, 5, 6, 7)
# Words whose gain one worker remembers; the memory starts anew when it is full.
REMEMBERED = 500_000
# A word that occurred within so many words before is no further evidence.
APART = 50


def terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class Gains(dict):
    """What each word adds to a passage: the highest score among its terms, 0 without any."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        gain = self[word] = max(self.scores.get(t, 0.0) for t in terms(word))
        return gain


def best_runs(steps: list[tuple[float, float]]) -> list[tuple[float, int, int]]:
    """All maximal runs of ``steps`` as (score, first, last), in order and disjoint.

    A step is what it takes off the score before it, and what it adds.  The
    search is that of Ruzzo and Tompa: each run knows the nearest earlier one that
    began at a lower total, so every run is passed over once.
    """
    runs: list[tuple[float, float, int, int, int]] = []  # totals before and after, first, last, lower earlier run
    total = 0.0
    for i, (off, gain) in enumerate(steps):
        before = total - off
        total = before + gain
        if gain <= 0:
            continue
        first, lower = i, len(runs) - 1
        while True:
            while lower >= 0 and runs[lower][0] >= before:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][1] >= total:
                break
            # Joined with the earlier run and all between, this one scores more than either.
            before, _, first, _, earlier = runs[lower]
            del runs[lower:]
            lower = earlier
        runs.append((before, total, first, i, lower))
    return [(after - before, first, last) for before, after, first, last, _ in runs]


def word_places(text: str) -> list[tuple[int, int]]:
    """Start and end in ``text`` of each word of its lower-case form, which can be longer."""
    lower = text.lower()
    places = [m.span() for m in WORDS.finditer(lower)]
    if len(lower) == len(text):
        return places
    origin = [i for i, c in enumerate(text) for _ in c.lower()]
    return [(origin[a], origin[b - 1] + 1) for a, b in places]


@dataclass
class ToxicModel:
    """Scores of the telling terms, the cost of any other word, and the law of clean texts' best passages."""

    scores: dict[str, float]
    cost: float
    decay: float  # the chance of a clean passage scoring s or more falls as exp(-decay * s)
    odds: float   # toxic to clean texts

    def __post_init__(self):
        self.gains = Gains(self.scores)

    def chance(self, score: float, n_words: int) -> float:
        """Chance that a passage is toxic: its score against the clean ones expected in a text of ``n_words``."""
        expected = math.exp(min(700.0, math.log(n_words + 1) - self.decay * score))
        by_chance = -math.expm1(-expected)
        return self.odds / (self.odds + by_chance)

    def passages(self, text: str | None, least: float = 0.7) -> tuple[float, list[tuple[int, int]]]:
        """The chance of the best passage, and start and end of every passage whose chance is ``least`` or more."""
        words = WORDS.findall((text or "").lower())
        hits, steps, last = [], [], {}
        for i, (word, gain) in enumerate(zip(words, map(self.gains.__getitem__, words))):
            if gain:
                if i - last.get(word, -APART - 1) > APART:
                    steps.append((self.cost * (i - hits[-1] - 1 if hits else i), gain))
                    hits.append(i)
                last[word] = i
        runs = [(self.chance(score, len(words)), hits[a], hits[b]) for score, a, b in best_runs(steps)]
        best = max((chance for chance, _, _ in runs), default=self.chance(0.0, len(words)))
        found = [(a, b) for chance, a, b in runs if chance >= least]
        places = word_places(text) if found else []
        return best, [(places[a][0], places[b][1]) for a, b in found]

    def probability(self, text: str | None) -> float:
        """Chance that the text is toxic, which is that of its best passage."""
        return self.passages(text)[0]


def solve_decay(scores: np.ndarray, rates: np.ndarray, cost: float) -> float:
    """The positive root of E[exp(x * score)] = 1 for the words of clean texts."""
    low, high = 1e-6, 1.0
    other = 1 - rates.sum()
    mean = lambda x: float(np.exp(np.minimum(x * scores, 700)) @ rates) + other * math.exp(-x * cost) - 1
    while mean(high) < 0:
        low, high = high, 2 * high
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if mean(mid) < 0 else (low, mid)
    return low


def fit(labelled: DataFrame, prior: float = 20.0, certainty: float = 1.6, telling: float = 1.0) -> ToxicModel:
    """Learn from ``text, toxic``.

    Terms count once a document.  A term is kept if its log-odds stay above
    ``telling`` after subtracting ``certainty`` standard errors, which leaves out the
    common words of whatever language or subject has more toxic texts.  The model
    has at most the terms of the labelled texts, so their number bounds it.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def flush() -> pd.DataFrame:
            rows = [(t, n if k else 0, 0 if k else n) for k in found for t, n in found[k].items()]
            for counter in found.values():
                counter.clear()
            return pd.DataFrame(rows, columns=["term", "toxic", "clean"])

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = WORDS.findall((text or "").lower())
                kind = found[int(toxic > 0)]
                kind.update({t for w in set(words) for t in terms(w)})
                kind[""] += 1              # documents
                kind[" "] += len(words)    # their words
                if len(kind) > 300_000:
                    yield flush()
        yield flush()

    counted = labelled.select("text", "toxic").mapInPandas(count, "term string, toxic bigint, clean bigint").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    totals = {r["term"]: r for r in counted.where("term in ('', ' ')").collect()}
    toxic, clean = (totals[""]["toxic"], totals[""]["clean"]) if "" in totals else (0, 0)
    if not toxic or not clean:
        counted.unpersist()
        return ToxicModel({}, 1.0, 1.0, (toxic + 0.5) / (clean + 5))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean) * prior
    a, b = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(a / (toxic + prior - a)) - F.log(b / (clean + prior - b))
    scored = (counted.where("term not in ('', ' ') and toxic > 0").withColumn("score", odds - certainty * F.sqrt(1 / a + 1 / b))
              .where(F.col("score") > telling).toPandas().sort_values("term"))
    counted.unpersist()
    # How often clean texts use each term, with a little added for those that never do.
    rates = (scored["clean"].to_numpy(float) + 0.1) / (totals[" "]["clean"] + 1)
    scores = scored["score"].to_numpy(float)
    cost = max(0.5, 2 * float(scores @ rates))
    decay = solve_decay(scores, rates, cost) if len(scores) else 1.0
    return ToxicModel(dict(zip(scored["term"], scores.tolist())), cost, decay, toxic / clean)


def score_toxicity(docs: DataFrame, model: ToxicModel, least: float = 0.7) -> DataFrame:
    """Add ``__toxicity``, the probability of each whole text being toxic, and ``__passages``.

    The passages are all those that are toxic with a probability of ``least`` or
    more.  Null and empty texts have none and get the lowest probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    kind = pa.struct([("probability", pa.float64()), ("passages", pa.list_(span))])

    @F.arrow_udf(f"struct<probability:double,passages:{SPANS}>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [shared.value.passages(t.as_py(), least) for t in texts]
            yield pa.array([{"probability": p, "passages": [{"start": a, "rank": 0, "end": b, "kind": "toxic"} for a, b in found]}
                            for p, found in rows], kind)

    return (docs.withColumn("__judged", judged("text")).withColumn("__toxicity", F.col("__judged.probability"))
            .withColumn("__passages", F.col("__judged.passages")).drop("__judged"))
