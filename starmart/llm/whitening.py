"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that is never held in one place. From a start vector v the
method alternates between u = Xv and v = Xᵀu, each made orthogonal to all earlier ones, which turns X into a
small matrix with two diagonals. The singular values of that matrix are the deviations of the data along its
principal components, and its right singular vectors lead to the components.

A vector u has a number for every row, so it isn't stored: it is Xw for a short vector w, and is made again
where it is needed. One sweep over the rows gives Xv, its products with all earlier u, and XᵀXv at once, and
each task sends a few numbers to Spark's driver. There are as many sweeps as dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vector_codes import whole_numbers
from starmart.session import fresh_dir

COMPONENTS = 16
#: Vector components are multiplied by STEPS, rounded down and shifted, so that sums over all rows are exact.
STEPS = 64
SHIFT = 1_000_000
#: A deviation below this share of the largest one is rounding noise and has no component.
NOISE = 1e-7


@dataclass(frozen=True)
class Whitening:
    """What centres and scales vectors of one length."""

    count: int  # different vectors it was fitted on
    sums: np.ndarray  # per dimension, of all those
    components: np.ndarray  # a column for each
    deviations: np.ndarray  # along each component
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity

    def apply(self, points: np.ndarray) -> np.ndarray:
        return centred(points, self.count, self.sums) @ (self.components / self.deviations)


def centred(points: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Points less their mean; the difference is taken in whole numbers, so large means cost no digits."""
    return (count * points - sums) / count


def _sweep(blocks: DataFrame, length: int, products: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum over all rows of the numbers that ``products`` makes of a block of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (np.frombuffer(b.as_py(), np.int64).reshape(-1, length) for batch in batches for b in batch.column("points"))
        totals = [products(block) for block in blocks]
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(totals, axis=0).tobytes()], pa.binary())], ["total"])

    # Sorted, so that the sum doesn't depend on which task ends first.
    parts = sorted(bytes(row.total) for row in blocks.mapInArrow(run, "total binary").collect())
    return np.sum([np.frombuffer(part, kind) for part in parts], axis=0)


def _beside(earlier: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """``vector`` less its part along the orthonormal columns of ``earlier``."""
    for _ in range(2):  # once leaves rounding errors behind
        vector = vector - earlier @ (earlier.T @ vector)
    return vector


def fit(blocks: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Fit on ``blocks(points)`` of different vectors (int64, row by row) of one ``length``, at least one."""
    *sums, count = _sweep(blocks, length, lambda points: np.append(points.sum(axis=0), len(points)), np.int64).tolist()
    sums, chance = np.array(sums, np.int64), np.random.default_rng(0)
    right = np.zeros((length, 0))  # all v so far
    short, back = np.zeros((length, 0)), np.zeros((length, 0))  # the w with u = Xw, and Xᵀu
    small, largest, beta = np.zeros((length, length)), 0.0, 0.0
    v = chance.normal(size=length)
    for k in range(length):
        v = v / np.linalg.norm(v)
        right = np.column_stack([right, v])

        def products(points: np.ndarray, v: np.ndarray = v, short: np.ndarray = short) -> np.ndarray:
            rows = centred(points, count, sums) / np.sqrt(count)
            u = rows @ v
            return np.concatenate([(rows @ short).T @ u, rows.T @ u])

        found = _sweep(blocks, length, products)
        along, onward = found[:k], found[k:]
        w, onward = v - short @ along, onward - back @ along
        along = short.T @ onward
        w, onward = w - short @ along, onward - back @ along
        alpha = np.sqrt(max(0.0, float(w @ onward)))
        largest = max(largest, alpha)
        if k:
            small[k - 1, k] = beta
        if alpha > NOISE * largest:
            small[k, k], w, onward = alpha, w / alpha, onward / alpha
        else:  # Xv is made of earlier u
            w, onward = np.zeros(length), np.zeros(length)
        short, back = np.column_stack([short, w]), np.column_stack([back, onward])
        v = _beside(right, onward)
        beta = float(np.linalg.norm(v))
        if beta <= NOISE * largest:  # nothing new can be reached from here: go on from another start
            v, beta = _beside(right, chance.normal(size=length)), 0.0
    _, deviations, turned = np.linalg.svd(small)
    kept = min(components, int((deviations > NOISE * largest).sum()))
    axes, deviations = (right @ turned.T)[:, :kept], deviations[:kept]

    def spread(points: np.ndarray) -> np.ndarray:
        rows = centred(points, count, sums)
        white = rows @ (axes / deviations)  # its mean is 0, as that of the rows is
        return np.append(white.T @ white, (rows**2).sum()) / count

    *covariance, variance = _sweep(blocks, length, spread)
    error = np.abs(np.reshape(covariance, (kept, kept)) - np.eye(kept)).max(initial=0)
    return Whitening(count, sums, axes, deviations, deviations**2 / (variance or 1.0), float(error))


def whiten(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, steps: int = STEPS, shift: int = SHIFT) -> DataFrame:
    """One row per usable vector: id, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors are fitted as whole numbers (see ``steps`` and ``shift``), each different one once: ``n`` is how
    many there are. ``whitened`` has a number for each of up to ``components`` components, by falling variance,
    fewer where the data have fewer directions, and ``explained`` their shares of the variance. ``deviation`` is
    the squared distance to the mean times ``n`` squared, exact, or NULL where it exceeds a bigint.

    NULL and empty vectors and those with NULL or non-finite components are left out. Vectors of each length are whitened
    on their own, repeated rows are kept, other columns are not read, and an empty table gives an empty result.
    """
    spark, path = vectors.sparkSession, fresh_dir(vectors.sparkSession, "whitening")
    made = whole_numbers(vectors, {id_col: "id"}, vector_col, steps, shift)
    made.write.partitionBy("length").parquet(f"{path}/points")
    points = spark.read.schema(made.schema).parquet(f"{path}/points")
    schema = f"id {made.schema['id'].dataType.simpleString()}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    result = spark.createDataFrame([], schema)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([batch.column("point").flatten().to_numpy().tobytes()], pa.binary())], ["points"])

    for length in sorted(r.length for r in points.select("length").distinct().collect() if r.length):
        of_length = points.where(F.col("length") == length)
        of_length.select("point").distinct().mapInArrow(packed, "points binary").write.parquet(f"{path}/blocks{length}")
        model = spark.sparkContext.broadcast(fit(spark.read.schema("points binary").parquet(f"{path}/blocks{length}"), length, components))

        def apply(batches: Iterator[pa.RecordBatch], length: int = length, model=model) -> Iterator[pa.RecordBatch]:
            fitted = model.value
            for batch in batches:
                rows = batch.column("point").flatten().to_numpy().reshape(-1, length)
                away = fitted.count * rows - fitted.sums
                too_far = (away.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
                white, n = fitted.apply(rows), batch.num_rows
                lists = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(fitted.explained), pa.array(x.ravel())) for x in (white, np.tile(fitted.explained, (n, 1)))]
                columns = [batch.column("id"), pa.array(np.full(n, fitted.count)), pa.array((away**2).sum(axis=1), mask=too_far), *lists, pa.array(np.full(n, fitted.identity_error))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "deviation", "whitened", "explained", "identity_error"])

        result = result.unionAll(of_length.select("id", "point").mapInArrow(apply, schema))
    return result.withColumnRenamed("id", id_col)
