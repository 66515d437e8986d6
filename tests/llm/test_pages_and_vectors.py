"""Web archives and vector search against plain versions on small rows, odd ones included."""

from __future__ import annotations

import gzip
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantlake.llm import vectors, warc


def test_archives_round_trip(spark):
    rows = [(1, "u1", "<p>é</p>"), (2, "u2\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u4", ""), (None, "u5", "<p>é</p>"),
            (6, "u6", "x" * 3_000_000), (7, "u7", "WARC/1.1\r\n\r\n")]
    found = {r.record_id.rpartition(":")[2]: r for r in warc.archive_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert len(found) == len(rows) and all(r.intact for r in found.values())
    assert {k for k, r in found.items() if r.record_type == "revisit"} == {"2", "4", ""}
    assert found["2"].refers_to == found[""].refers_to == "urn:x-page:1" and found["2"].payload_bytes == 9
    assert found["4"].refers_to == "urn:x-page:3" and found["4"].payload_digest == found["3"].payload_digest
    assert len(found["6"].payload) == 3_000_000 and found["7"].payload == b"WARC/1.1\r\n\r\n"
    assert warc.archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_damaged_archives_are_noticed():
    good = gzip.compress(warc.record("response", "urn:1", None, "u", "AAAA", b"payload"))
    assert [r[7] for r in warc.records(io.BytesIO(good))] == [False]
    with pytest.raises(EOFError):
        list(warc.records(io.BytesIO(gzip.compress(gzip.decompress(good)[:-8]))))


def test_vectors_link_as_in_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 60)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((150, 16))
    rows = [(i, (centres[i % 150] * (1 + i % 3) + 0.05 * rng.standard_normal(16) * (i % 2)).tolist(), i % 150 % 2) for i in range(600)]
    rows += [(600 + i, rows[0][1], 0) for i in range(30)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 1), (904, [], 1),
           (905, rows[0][1], None), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0), (908, [math.inf] * 16, 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([x for *_, x in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    ids, least = np.array([i for i, *_ in rows]), np.arange(len(rows))
    for _ in range(10):
        least = np.array([least[row].min() for row in near])
    want = {int(i): (int(n) - 1, int(ids[k])) for i, n, k in zip(ids, near.sum(axis=1), least)}
    exact = sum(found[i] == want[i] for i in want)
    assert exact >= 0.97 * len(want) and all(found[i][0] <= want[i][0] for i in want)
    assert all(found[i] == (0, i) for i in (900, 901, 902, 903, 904, 905, 908))
    assert found[906] == found[907] == (1, 906)
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vectors.similar_vectors(empty).count() == 0


def test_links_inside_a_dense_group_are_kept(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 60)
    rng = np.random.default_rng(4)
    group = rng.standard_normal(32) + 0.08 * rng.standard_normal((800, 32))
    unit = np.concatenate([group, rng.standard_normal((1600, 32))])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    found = vectors.similar_vectors(spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(unit)], "vec_id bigint, embedding array<double>, label int"))
    links = (unit @ unit.T >= 0.98).sum() - len(unit)
    assert links > 500_000
    assert 0.99 * links <= found.agg(F.sum("n_links")).first()[0] <= links


def test_vectors_that_share_an_id_or_have_none(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(5, a), (5, b), (6, a), (7, b), (7, [0.0, 1.0, 0.001]), (8, None), (8, c), (9, c), (None, c), (None, [0.1, 0.1, 0.0])]
    found = vectors.similar_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, label int"))
    units = [np.array(v) / np.linalg.norm(v) if v else None for _, v in rows]
    near = [[j for j, v in enumerate(units) if u is not None and v is not None and u @ v >= 0.98] for u in units]
    want = [(i, max(0, len(x) - 1), min((rows[j][0] for j in x if rows[j][0] is not None), default=i)) for (i, _), x in zip(rows, near)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in found.collect())
