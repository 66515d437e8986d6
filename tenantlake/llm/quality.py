"""Text quality by weak supervision: rules vote or abstain, and their accuracies are learned from all votes.

No labels are needed.  Expectation-maximisation treats each document's true
quality as unknown, estimates how each rule votes on good and on bad texts,
and weighs the votes accordingly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.tables import stored

SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"

FEATURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, " \
           "n_lines bigint, n_distinct bigint, n_upper bigint, n_lower bigint"
NAMES = [x.split()[0] for x in FEATURES.split(", ")]

# Each rule: its name, the vote it may cast (b for bad, g for good), and when; otherwise it abstains.
# Only running prose speaks for a text, as the absence of a single fault is no sign of quality.
RULES = [
    ("repetition", "b", "n_repeat_words > 0.4 * n_words"),
    ("symbols", "b", "n_symbols > 0.05 * n_words"),
    ("duplicate lines", "b", "n_dup_lines > 0.3 * n_lines"),
    ("capitals", "b", "n_upper > n_lower"),
    ("word length", "b", "word_chars > 15 * n_words or word_chars < 2 * n_words"),
    ("vocabulary", "b", "n_distinct < 0.2 * least(n_words, 1000)"),
    ("prose", "g", "n_symbols < 0.02 * n_words and n_upper < 0.3 * n_lower + 10 and n_distinct > 0.3 * least(n_words, 1000)"
                   " and word_chars between 3 * n_words and 10 * n_words"),
]


def features(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FEATURES``; all zero for a null text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = bytearray(len(words))
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated[i:i + 3] = b"\1\1\1"
    letters = np.bincount(np.frombuffer(data, np.uint8) >> 5, minlength=8) if data else np.zeros(8, int)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), sum(repeated), len(lines), len(set(words)), int(letters[2]), int(letters[3]))


def batch_features(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([features(t) for t in batch], columns=NAMES, dtype="int64")


def votes() -> Column:
    """One character a rule: its vote, or - when it abstains."""
    return F.concat(*(F.expr(f"if({condition}, '{vote}', '-')") for _, vote, condition in RULES))


def posterior_quality(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of being good for every vote pattern, given how many documents show it."""
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)
    seen = np.array([[[v == k for k in "b-g"] for v in p] for p in names], float)
    # The first guess doubts every text that some rule speaks against: junk of one kind breaks few rules at once.
    good = np.where(seen[:, :, 0].any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        belief = np.stack([1 - good, good])
        total = belief @ weight + 1
        # How often each rule casts each vote on bad and on good texts, smoothed towards telling them apart.
        prior = np.array([[0.4, 0.4, 0.2], [0.02, 0.38, 0.6]])[:, None, :]
        rate = np.einsum("cp,p,prv->crv", belief, weight, seen) + 5 * prior
        rate /= rate.sum(axis=2, keepdims=True)
        score = np.einsum("prv,crv->cp", seen, np.log(rate)) + np.log(total / total.sum())[:, None]
        good = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return dict(zip(names, good.tolist()))


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a struct ``__quality``: the counts, base_failed, the probability of good quality, and kept.

    A text fails at once with fewer than 50 words or when over half of its
    words lie in repeated three-word windows; null and empty texts therefore
    fail.  The others stay if their probability reaches ``threshold``.
    """
    text_features = F.pandas_udf(batch_features, FEATURES)
    # The row's own columns stay inside a struct, so that none can clash with the counts.  The counts are
    # written with it, as both the votes' accuracies and the verdicts need them.
    counted = (stored(docs.select(F.struct(*docs.columns).alias("__row"), text_features("text").alias("__f")), "quality-counts")
               .select("__row", "__f.*").withColumn("votes", votes()))
    # One row per vote pattern: at most 2 ** len(RULES) of them, whatever the corpus size.
    patterns = {r["votes"]: r["n"] for r in counted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    learned = docs.sparkSession.createDataFrame(list(posterior_quality(patterns).items()),
                                                "votes string, probability double")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (counted.join(F.broadcast(learned), "votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))
            .select("__row.*", F.struct(*NAMES, "votes", "base_failed", "probability", "kept").alias("__quality")))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that pass :func:`judge_quality`, with their own columns."""
    return judge_quality(docs, threshold).where("__quality.kept").select(docs.columns)
