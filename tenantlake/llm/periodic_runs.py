"""Stretches of a text that repeat themselves, found on the diagonals of its word-match table.

Where the word at ``i`` equals the word at ``i - q``, the table of all word pairs
has a match on diagonal ``q``.  Going through the text, each word's earlier
occurrences lengthen the matches on their diagonals, and a diagonal that ends
after at least ``q`` matches is a stretch of period ``q``.

The table is kept sparse: for periods from ``2b`` to ``4b`` only every ``b``-th block of
``b`` words looks for its earlier occurrences, since a long enough diagonal holds
at least one whole block.  The few words at either end are added afterwards.  The
work is therefore n log n even for a text that says one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words in the shortest run.
LEAST = 12


def block_names(words: np.ndarray, half: np.ndarray, size: int) -> np.ndarray:
    """A number for each stretch of ``2 * size`` words, equal for equal ones, from the numbers of its halves."""
    return pd.factorize(half[:-size] * np.int64(len(words) + 1) + half[size:])[0]


def periodic_runs(words: list[bytes] | list[str], least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in that order.

    A run is a stretch with the smallest period ``p``, at least ``least`` words and
    two periods long, that can't be extended on either side.
    """
    n, size = len(words), 1
    names = [pd.factorize(np.array(words, object))[0].astype(np.int64)] if n else []
    found: dict[tuple[int, int], int] = {}
    while n >= (4 * size if size > 1 else 2):
        name = names[-1]
        if name.max() + 1 == len(name):  # no stretch of this many words occurs twice
            break
        block = np.arange(0, len(name), size)
        lags = np.arange(2 * size if size > 1 else 1, min(4 * size, n // 2 + 1))
        earlier = block - lags[:, None]
        match = np.zeros((len(lags), len(block) + 2), bool)
        match[:, 1:-1] = (earlier >= 0) & (name[earlier] == name[block])
        lag, first = np.nonzero(match[:, 1:] & ~match[:, :-1])
        last = np.nonzero(match[:, :-1] & ~match[:, 1:])[1]
        lag, first, last = lags[lag], first * size, last * size  # matching words: first to last, exclusive
        long = last - first + 2 * (size - 1) >= np.maximum(lag, least - lag)
        lag, first, last = lag[long], first[long], last[long]
        for level in range(len(names) - 2, -1, -1):
            step, part = 1 << level, names[level]
            after = np.minimum(last, len(part) - 1)
            last = last + step * ((last < len(part)) & (part[after] == part[after - lag]))
            before = first - step
            first = first - step * ((before >= lag) & (part[before] == part[before - lag]))
        runs = last - first >= np.maximum(lag, least - lag)
        for q, a, b in zip(lag[runs].tolist(), first[runs].tolist(), last[runs].tolist()):
            # Multiples of a period give the same stretch again, later on.
            found.setdefault((a - q, b - a + q), q)
        if len(name) <= size:
            break
        names.append(block_names(name, name, size))
        size *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each of ``n`` words stays when only the first period of every run is kept."""
    edge = np.zeros(n + 1, int)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return edge[:n].cumsum() == 0


def find_periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Add ``__runs``, all runs of each whole text by start, then period, and ``__collapsed``.

    ``__collapsed`` has the text's words, joined by single spaces, without the
    repeats: of every run only the first period stays.  Null and empty texts have
    no runs and an empty rest.  Each row is judged by itself, so repeated rows give
    equal results.
    """
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text.as_py() or "").encode().split()
                runs = periodic_runs(words, least)
                if runs:
                    words = [w for w, stays in zip(words, kept_words(len(words), runs).tolist()) if stays]
                rows.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                             "collapsed": b" ".join(words).decode()})
            yield pa.array(rows, kind)

    return (docs.withColumn("__judged", judged("text")).withColumn("__runs", F.col("__judged.runs"))
            .withColumn("__collapsed", F.col("__judged.collapsed")).drop("__judged"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one, and digests of all runs and of the text without repeats.

    Of equally long runs the one that starts first counts, then that of the
    smaller period.  ``exponent_milli`` says how often the period fits, in thousandths.
    """
    longest = F.expr("array_max(transform(__runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(__runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return (find_periodic_runs(docs.select("doc_id", "text")).withColumn("__longest", longest).select(
        "doc_id", F.size("__runs").cast("bigint").alias("n_runs"), (-F.col("__longest.start")).alias("start"),
        F.col("__longest.length").alias("length"), (-F.col("__longest.period")).alias("period"),
        F.expr("1000 * __longest.length div -__longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("__collapsed", 256).alias("collapsed_sha256")))
