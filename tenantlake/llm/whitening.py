"""Whitened vectors from exact cross-products, counted on bit planes.

Sums of products in floating point lose the small differences of vectors that lie
far from the origin.  Here entries are whole numbers.  Each dimension's values,
less its smallest, are cut into bit planes, and the bits of 64 rows share one
machine word.  The number of rows that have bit ``k`` of one dimension and bit ``l`` of
another, times ``2 ** (k + l)``, adds up to their exact cross-product.  The mean is
taken off in whole numbers too; only then are the components computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components with less than this share of the largest one's variance are noise and left out.
FLAT = 1e-12


def on_grid(column: str, steps: int = 64, origin: int = 1_000_000) -> Column:
    """The vector's entries as whole numbers of 1 / ``steps``, counted from ``-origin``.

    Null if the vector is null or holds a null, infinite or NaN entry.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(column, lambda c: F.floor(c.cast("double") * steps) + origin))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The bits of each column of whole numbers from 0: (columns, bits, words), 64 rows to a word."""
    width = max(1, int(values.max(initial=0)).bit_length())
    bits = (values.T[:, None, :] >> np.arange(width)[:, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """For each pair of columns the exact sum of products over all rows, in unbounded integers."""
    least = values.min(axis=0)
    planes = bit_planes(values - least)
    weight = np.array([1 << k for k in range(planes.shape[1])], object)
    found = np.zeros((len(planes), len(planes)), object)
    for i, column in enumerate(planes):
        for k, plane in enumerate(column):
            found[i] += weight[k] * (np.bitwise_count(planes & plane).sum(axis=2, dtype=np.int64).astype(object) @ weight)
    least, sums = least.astype(object), (values - least).sum(axis=0).astype(object)
    return found + np.outer(least, sums) + np.outer(sums, least) + len(values) * np.outer(least, least)


def matrices(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of each length, with the rows they stand in; null ones are left out."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in {int(s) for s in sizes if s > 0}:
        rows = np.flatnonzero(sizes == size)
        yield size, rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)


def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products of a task's vectors; a leading column of ones adds their number and sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, _, x in matrices(batch.column(0)):
            totals[size] = totals.get(size, 0) + cross_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
    for size, total in totals.items():
        i, j = np.tril_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array([str(v) for v in total[i, j]])], ["size", "i", "j", "product"])


class Whitening:
    """Means, components and their variances of the vectors of one length."""

    def __init__(self, products: np.ndarray, components: int):
        self.n, self.sums = products[0, 0], products[0, 1:]
        centred = self.n * products[1:, 1:] - np.outer(self.sums, self.sums)
        # A quotient of two Python integers is rounded once.
        covariance = (centred / (self.n * self.n)).astype(float)
        variance, axes = np.linalg.eigh(covariance)
        keep = [k for k in range(len(variance) - 1, -1, -1) if variance[k] > FLAT * max(variance[-1], 0)][:components]
        self.axes = axes[:, keep] / np.sqrt(variance[keep])
        self.explained = (variance[keep] / np.trace(covariance)).tolist()
        left = self.axes.T @ covariance @ self.axes - np.eye(len(keep))
        self.identity_error = float(np.abs(left).max(initial=0))

    def apply(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Each row's squared distance from the mean times ``n`` squared, exact, and its whitened components."""
        reach = int(np.abs(x).max()) * self.n + max(map(abs, self.sums))
        away = x.astype(object) * self.n - self.sums if reach >= 2 ** 62 else x * int(self.n) - self.sums.astype(np.int64)
        if int(np.abs(away).max()) ** 2 * x.shape[1] >= 2 ** 63:
            away = away.astype(object)
        return (away * away).sum(axis=1).tolist(), (away / self.n).astype(float) @ self.axes


def whiten(vectors: DataFrame, column: str, components: int = 16) -> DataFrame:
    """Add ``__white`` for the whole-number vectors in ``column``: a struct with up to ``components`` whitened values.

    Means and components are those of the distinct vectors, so copies don't count
    twice.  The struct also has their number ``n``, the row's ``deviation`` (its squared
    distance from the mean, times ``n`` squared), each component's ``explained`` share of
    the variance, and the ``identity_error`` that rounding leaves in the covariance
    of the whitened vectors.  Vectors of different lengths are whitened apart.  A
    null or empty vector gives null; directions in which nothing varies give no
    component, so equal vectors have none.
    """
    distinct = vectors.select(F.col(column).alias("x")).where("size(x) > 0").distinct()
    parts = distinct.mapInArrow(scatter, "size int, i int, j int, product string")
    # One row for each pair of dimensions, however many vectors there are.
    sums = parts.groupBy("size", "i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect()
    products = {r.size: np.zeros((r.size + 1, r.size + 1), object) for r in sums}
    for r in sums:
        products[r.size][r.i, r.j] = products[r.size][r.j, r.i] = int(r.product)
    shared = vectors.sparkSession.sparkContext.broadcast({s: Whitening(p, components) for s, p in products.items()})
    kind = pa.struct([("n", pa.int64()), ("deviation", pa.decimal128(38)), ("whitened", pa.list_(pa.float64())),
                      ("explained", pa.list_(pa.float64())), ("identity_error", pa.float64())])

    @F.arrow_udf("struct<n:bigint,deviation:decimal(38,0),whitened:array<double>,explained:array<double>,identity_error:double>")
    def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[dict | None] = [None] * len(batch)
            for size, rows, x in matrices(batch):
                fit = shared.value[size]
                for row, deviation, values in zip(rows.tolist(), *fit.apply(x)):
                    found[row] = {"n": fit.n, "deviation": deviation, "whitened": values, "explained": fit.explained,
                                  "identity_error": fit.identity_error}
            yield pa.array(found, kind)

    return vectors.withColumn("__white", whitened(column))
