"""Compression of vectors to a few bytes with codebooks over their parts.

Vectors are cut into equal parts, each with a codebook of up to 64 entries, and a part becomes the index of
its nearest entry. Candidates come from slices: for each dimension the entries' coordinates are sorted, and
before every place in that order stands a bitmask of the entries so far. Two masks give the entries within a
radius in one dimension, and what is left after ANDing the dimensions is compared exactly. The radius is the
distance to an entry that is known already, so the nearest one is always among the candidates.

Everything is whole numbers, so codes and codebooks depend on neither order nor partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Vector components are multiplied by this and rounded down.
STEPS = 4096


class Slices:
    """Sorted coordinates of a codebook's entries with their prefix masks, one slice per dimension."""

    def __init__(self, book: np.ndarray) -> None:
        if len(book) > 64:
            raise ValueError(f"a codebook has at most 64 entries, not {len(book)}")
        self._book = book
        order = np.argsort(book, axis=0, kind="stable")
        self._sorted = np.take_along_axis(book, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self._masks = np.concatenate([np.zeros((1, book.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point the mask of entries that no coordinate puts beyond ``radius``."""
        found = np.full(len(points), 0xFFFFFFFFFFFFFFFF, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self._sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self._sorted[:, d], points[:, d] + radius, "right")
            found &= self._masks[high, d] & ~self._masks[low, d]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry of each point; the lower index wins a tie."""
        if not points.shape[1]:
            return np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        # The entry at the point's place in the first slice gives the initial radius.
        guess = np.minimum(np.searchsorted(self._sorted[:, 0], points[:, 0]), len(self._book) - 1)
        start = np.argsort(self._book[:, 0], kind="stable")[guess]
        best = ((points - self._book[start]) ** 2).sum(axis=1)
        masks = self.candidates(points, np.ceil(np.sqrt(best.astype(np.float64))).astype(np.int64) + 1)
        home = start.copy()
        for entry in range(len(self._book)):
            near = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            away = ((points[near] - self._book[entry]) ** 2).sum(axis=1)
            closer = (away < best[near]) | ((away == best[near]) & (entry < home[near]))
            home[near[closer]], best[near[closer]] = entry, away[closer]
        return home, best


def edges(length: int, parts: int) -> list[int]:
    """Where the parts of a vector start and end; they differ by one in length if they can't be equal."""
    return [length * i // parts for i in range(parts + 1)]


def whole_numbers(vectors: DataFrame, keep: dict[str, str], vector_col: str, steps: int, shift: int = 0) -> DataFrame:
    """``steps`` times each vector, rounded down and ``shift`` added, as ``point`` with its ``length``.

    ``keep`` maps further columns to new names. Vectors that are NULL or hold NULL or non-finite components are left out.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))  # NaN is more than infinity here
    usable = vectors.select(*[F.col(f"`{c}`").alias(name) for c, name in keep.items()], F.when(finite, vector).alias("vector")).where("vector is not null")
    point = F.transform("vector", lambda x: F.floor(x * steps).cast("bigint") + F.lit(shift).cast("bigint"))
    return usable.select(*keep.values(), F.size("vector").alias("length"), point.alias("point"))


def _points(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().reshape(batch.num_rows, length)


def fit(points: DataFrame, length: int, *, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks of ``points`` of one ``length``: that part of the smallest ids, then means rounded down.

    Sums are taken in each task and added up in a small shuffle: the driver gets one row per number of all codebooks.
    """
    first = points.orderBy(F.asc_nulls_last("id"), "point").limit(entries).select("point").collect()
    cuts = edges(length, parts)
    start = np.array([r.point for r in first], np.int64).reshape(len(first), length)
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    for _ in range(rounds):
        slices = points.sparkSession.sparkContext.broadcast([Slices(book) for book in books])

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros((len(start), length), np.int64), np.zeros((len(start), parts), np.int64)
            for batch in batches:
                rows = _points(batch, length)
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    home, _ = slices.value[part].nearest(rows[:, a:b])
                    np.add.at(totals[:, a:b], home, rows[:, a:b])
                    counts[:, part] += np.bincount(home, minlength=len(start))
            flat = np.concatenate([totals.ravel(), counts.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])

        found = np.zeros(len(start) * (length + parts), dtype=object)
        summed = points.select("point").mapInArrow(sums, "place bigint, total bigint").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for row in summed.collect():
            found[row.place] = int(row.total)
        totals, counts = found[: len(start) * length].reshape(len(start), length), found[len(start) * length :].reshape(len(start), parts)
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            used = counts[:, part] > 0
            books[part] = books[part].copy()
            books[part][used] = (totals[used, a:b] // counts[used, part][:, None]).astype(np.int64)
        slices.unpersist()
    return books


def listed(books: list[np.ndarray]) -> str:
    """All components of the codebooks in order, joined by commas."""
    return ",".join(str(x) for book in books for x in book.ravel().tolist())


def compress(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, steps: int = STEPS) -> DataFrame:
    """One row per usable vector: id, label, ``code`` (an index for each part), ``error`` and ``codebooks``.

    ``error`` is the squared distance, in steps, to what the code stands for, and ``codebooks`` lists the
    components of all codebooks. Vectors that are NULL or hold NULL or non-finite components are left out.
    Vectors of each length have codebooks of their own, fewer rows than ``entries`` give fewer entries, equal
    rows count separately, NULL ids come last, and an empty table gives an empty result. Components must stay
    below 2**24 in size.
    """
    spark, path = vectors.sparkSession, fresh_dir(vectors.sparkSession, "codes")
    made = whole_numbers(vectors, {id_col: "id", label_col: "label"}, vector_col, steps)
    made.write.partitionBy("length").parquet(f"{path}/points")
    points = spark.read.schema(made.schema).parquet(f"{path}/points")
    kinds = f"id {made.schema['id'].dataType.simpleString()}, label {made.schema['label'].dataType.simpleString()}, code array<int>, error bigint"
    coded = spark.createDataFrame([], f"{kinds}, codebooks string")
    for length in sorted(r.length for r in points.select("length").distinct().collect()):
        of_length = points.where(F.col("length") == length).drop("length")
        books, cuts = fit(of_length, length, parts=parts, entries=entries, rounds=rounds), edges(length, parts)
        slices = spark.sparkContext.broadcast([Slices(book) for book in books])

        def encode(batches: Iterator[pa.RecordBatch], slices=slices, cuts=cuts) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _points(batch, cuts[-1])
                found = [s.nearest(rows[:, a:b]) for s, a, b in zip(slices.value, cuts, cuts[1:])]
                code = np.stack([home for home, _ in found], axis=1).astype(np.int32)
                ends = pa.array(np.arange(len(code) + 1, dtype=np.int32) * code.shape[1])
                lists = pa.ListArray.from_arrays(ends, pa.array(code.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), lists, pa.array(sum(away for _, away in found))], ["id", "label", "code", "error"])

        coded = coded.unionAll(of_length.mapInArrow(encode, kinds).withColumn("codebooks", F.lit(listed(books))))
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error", "codebooks")
