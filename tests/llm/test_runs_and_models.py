"""Periodic runs, whitened vectors and the quality classifier, each against a plain version on small rows."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tenantlake.llm import periodic_runs, whitening, word_vectors

SCHEMA = "doc_id bigint, text string, runs string, word string"
ODD = [(None, None), (None, "only here"), (2, ""), (2, ""), (3, " \n\t"), (4, "same again"), (4, "same again"), (5, "long " * 60_000)]


def documents(spark, rows):
    """Rows with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def all_runs(words, least):
    """Every run, by comparing the words of each possible period one by one."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                start = i if start is None else start
            elif start is not None:
                if i - start >= q and i - start + q >= least:
                    found.setdefault((start - q, i - start + q), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_those_of_all_periods():
    rng = random.Random(2)
    for k in range(1500):
        words = rng.choices("abcdefg"[:rng.randint(1, 4)], k=rng.randint(0, 90))
        if k % 2 and len(words) > 4:
            period = rng.randint(1, len(words) // 2)
            words = [words[i % period] for i in range(len(words))]
            words[rng.randrange(len(words))] = "z"
        for least in (2, 12):
            assert periodic_runs.periodic_runs(words, least) == all_runs(words, least)


def test_only_the_first_period_of_a_run_stays(spark):
    rows = documents(spark, ODD + [(7, "start " + "a b c\n" * 5 + "end"), (8, "one two three")])
    found = {r.doc_id: r for r in periodic_runs.find_periodic_runs(rows).collect()}
    assert [tuple(r) for r in found[7]["__runs"]] == [(1, 15, 3)] and found[7]["__collapsed"] == "start a b c end"
    assert found[8]["__runs"] == [] and found[8]["__collapsed"] == "one two three"
    assert [tuple(r) for r in found[5]["__runs"]] == [(0, 60_000, 1)] and found[5]["__collapsed"] == "long"
    assert periodic_runs.find_periodic_runs(rows).count() == len(ODD) + 2
    assert periodic_runs.find_periodic_runs(rows).columns == rows.columns + ["__runs", "__collapsed"]
    assert periodic_runs.describe_runs(documents(spark, [])).count() == 0


def test_cross_products_are_exact():
    rng = random.Random(1)
    for top in (1, 200, 2 ** 40):
        x = np.array([[rng.randint(-top, top) for _ in range(5)] for _ in range(130)])
        plain = x.astype(object)
        assert (whitening.cross_products(x) == plain.T @ plain).all()


def test_whitened_vectors_equal_plain_ones(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-40, 40, (300, 6)) @ rng.integers(-3, 4, (6, 6)) + 10 ** 9
    x[:50] = x[0]  # copies of one vector count once
    odd = [(900, None, "a"), (None, [], "b"), (None, x[1].tolist(), "c")]
    rows = spark.createDataFrame([(i, v.tolist(), "n") for i, v in enumerate(x)] + odd, "vec_id bigint, grid array<bigint>, n string")
    found = whitening.whiten(rows, "grid", 4).collect()
    assert len(found) == 303 and [r["__white"] for r in found if r.vec_id == 900] == [None]
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), [int(s) for s in distinct.sum(axis=0)]
    exact = [[sum(Fraction(int(r[i]) * n - sums[i]) * (int(r[j]) * n - sums[j]) for r in distinct) / n ** 3
              for j in range(6)] for i in range(6)]
    variance, axes = np.linalg.eigh(np.array(exact, float))
    for r in found:
        if r.vec_id is None or r.vec_id == 900:
            continue
        white, row = r["__white"], [int(v) for v in x[r.vec_id]]
        assert white.n == n and white.deviation == sum((n * v - s) ** 2 for v, s in zip(row, sums))
        away = np.array([float(Fraction(n * v - s, n)) for v, s in zip(row, sums)])
        for k, value in enumerate(white.whitened):
            assert math.isclose(abs(value), abs(away @ axes[:, 5 - k]) / math.sqrt(variance[5 - k]), abs_tol=1e-6)
        assert np.allclose(white.explained, variance[::-1][:4] / variance.sum()) and white.identity_error < 1e-6
    first = {r.vec_id: r["__white"].whitened for r in found if r.vec_id not in (None, 900)}
    spread = np.cov(np.array([first[i] for i in np.unique(x, axis=0, return_index=True)[1]]).T, bias=True)
    assert np.allclose(spread, np.eye(4), atol=1e-6)


def test_grid_drops_unusable_vectors(spark):
    values = [[0.5, -0.01], [0.5, None], [float("nan"), 1.0], [float("-inf"), 1.0], None]
    grid = spark.createDataFrame([(v,) for v in values], "e array<float>").select(whitening.on_grid("e").alias("g"))
    assert [r.g for r in grid.collect()] == [[1_000_032, 999_999], None, None, None, None]
    same = spark.createDataFrame([([3, 3],)] * 4, "g array<bigint>")
    assert {tuple(r["__white"].whitened) for r in whitening.whiten(same, "g").collect()} == {()}
    assert whitening.whiten(same.limit(0), "g").count() == 0


@pytest.fixture(scope="module")
def texts():
    """Made-up prose, and junk of the same words in capitals, with signs after them, or one word over and over."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(400)]

    def text(i):
        chosen = rng.choices(words[:40], k=60) + rng.choices(words, k=60)
        rng.shuffle(chosen)
        junk = [" ".join(chosen).upper(), " ".join(w + "***" for w in chosen), (chosen[0] + " ") * 120]
        return (" ".join(chosen), 1) if i % 2 else (junk[i // 2 % 3], 0)

    return [(i, *text(i)) for i in range(1200)]


def test_classifier_tells_unseen_junk_from_prose(spark, texts):
    docs = documents(spark, [(i, t) for i, t, _ in texts] + ODD)
    vectors = word_vectors.learn_word_vectors(docs)
    labelled = spark.createDataFrame([(t, y) for i, t, y in texts if i < 600], "text string, quality int")
    network = word_vectors.fit_quality(labelled, vectors)
    rows = word_vectors.score_quality(docs, vectors, network).select("doc_id", "text", "__probability").collect()
    truth = {i: y for i, _, y in texts if i >= 600}
    scores = {r.doc_id: r["__probability"] for r in rows if r.doc_id in truth}
    assert len(rows) == len(texts) + len(ODD)
    assert sum((scores[i] >= 0.5) != y for i, y in truth.items()) <= 6
    assert all(r["__probability"] == 0 for r in rows if not (r.text or "").strip())
    again = word_vectors.fit_quality(labelled.repartition(3), word_vectors.learn_word_vectors(docs.repartition(5)))
    assert np.allclose(again.first, network.first)


def test_word_vectors_add_up_neighbours():
    places, signs = word_vectors.index_vectors()
    rows, total = np.array([5, 9, 7, 0, 0, 5]), np.zeros(word_vectors.WORDS * word_vectors.SIZE)
    word_vectors.add_surroundings(total, rows, (places, signs))
    expected = np.zeros((word_vectors.WORDS, word_vectors.SIZE))
    for word, others in ((5, (9, 7)), (9, (5, 7)), (7, (5, 9))):
        for other in others:
            for place, sign in zip(places[:, other], signs[:, other]):
                expected[word, place] += sign
    assert (total.reshape(expected.shape) == expected).all()


def test_a_single_label_or_none_gives_a_constant():
    assert word_vectors.fit_network(np.zeros((0, 3)), np.zeros(0)).probability(np.ones((2, 3))).tolist() == [0.5, 0.5]
    assert (word_vectors.fit_network(np.ones((9, 3)), np.ones(9)).probability(np.ones((2, 3))) > 0.9).all()
