"""Embedding near-duplicates through an inverted multi-index.

Each half of the vectors has its own codebook, and the pairs of their centroids are the cells of a
grid. A vector lies in the cell of its nearest centroids and looks for partners in the cells around
it, nearest first. It stops at the first cell whose least possible distance is more than that of the
similarity asked for, so that every partner is found; candidates are then compared exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import component_ids
from starmart.llm.hot_keys import join_each
from starmart.session import fresh_dir

#: Bound of the vectors the codebooks are fitted on, and rows of a cell that codebooks aim at.
SAMPLED = 20_000
CELL_ROWS = 500
#: Rows of a cell compared with each other at once; a fuller cell is split into blocks.
BLOCK_ROWS = 2_000


class Codebook:
    """Centroids of one half of the vectors, with bounds on the distance to each centroid's region."""

    def __init__(self, points: np.ndarray, size: int, seed: int) -> None:
        pick = np.random.default_rng(seed)
        self.centres = points[pick.permutation(len(points))[:size]].copy()
        for _ in range(8):
            nearest = self._squares(points).argmin(axis=1)
            for k in range(len(self.centres)):
                if (nearest == k).any():
                    self.centres[k] = points[nearest == k].mean(axis=0)
        self._gaps = np.sqrt(((self.centres[:, None] - self.centres[None]) ** 2).sum(axis=2))

    def _squares(self, points: np.ndarray) -> np.ndarray:
        return np.maximum(0, (points**2).sum(axis=1)[:, None] - 2 * points @ self.centres.T + (self.centres**2).sum(axis=1))

    def bounds(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each point, and the least squared distance to every region."""
        squares = self._squares(points)
        home = squares.argmin(axis=1)
        past = squares - squares[np.arange(len(points)), home][:, None]
        gaps = self._gaps[home]
        away = np.divide(past, 2 * gaps, out=np.zeros_like(past), where=gaps > 0)
        return home, np.maximum(0, away) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, most: float) -> Iterator[tuple[int, int]]:
    """Pairs of places in both arrays by rising sum of their values, while it is at most ``most``."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    waiting = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while waiting:
        total, i, j = heapq.heappop(waiting)
        if total > most:
            return
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heapq.heappush(waiting, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(waiting, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _unit_vectors(length: int):
    @F.pandas_udf("node string, unit binary")
    def unit(labels: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        rows = []
        for label, vector in zip(labels, vectors):
            row = (None, None)
            if vector is not None and not pd.isna(label) and len(vector) == length:
                values = np.asarray(vector, np.float64)
                largest = np.abs(values).max(initial=0)
                if np.isfinite(largest) and largest > 0:
                    scaled = values / largest
                    row = (f"{label}:{xxhash.xxh3_128_hexdigest(values.tobytes())}", (scaled / np.linalg.norm(scaled)).tobytes())
            rows.append(row)
        return pd.DataFrame(rows, columns=["node", "unit"])

    return unit


def near_duplicates(vectors: DataFrame, *, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Rows of one label are linked when the cosine of their vectors, in double precision, is at least
    ``least_cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the rows with that id. Rows without a label, and
    vectors that are NULL, zero or not finite, are linked with nothing. Vectors of each length have an
    index of their own, since only those of one length have a cosine. Equal vectors are compared once
    and counted as often as they occur. Other columns are not read, and an empty table gives an empty
    result.
    """
    size = F.coalesce(F.size(F.col(f"`{vector_col}`")), F.lit(-1))
    lengths = sorted(r.length for r in vectors.select(size.alias("length")).distinct().collect())
    columns = {"id_col": id_col, "vector_col": vector_col, "label_col": label_col}
    parts = [_of_length(vectors.where(size == length), length, least_cosine, **columns) for length in lengths]
    return reduce(DataFrame.unionAll, parts) if parts else _of_length(vectors, 0, least_cosine, **columns)


def _of_length(vectors: DataFrame, length: int, least_cosine: float, *, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """:func:`near_duplicates` of vectors of one ``length``."""
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    path = fresh_dir(spark, "embeddings")
    identity, vector, label = F.col(f"`{id_col}`"), F.col(f"`{vector_col}`"), F.col(f"`{label_col}`").cast("string")
    made = vectors.select(identity.alias("id"), label.alias("label"), _unit_vectors(length)(label, vector).alias("made"))
    made.select("id", "label", "made.*").write.parquet(f"{path}/rows")
    rows = spark.read.schema(f"id {kind}, label string, node string, unit binary").parquet(f"{path}/rows")
    groups = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.min("id").alias("least_id"), F.count("*").alias("copies")
    )
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.schema(f"node string, label string, unit binary, least_id {kind}, copies bigint").parquet(f"{path}/groups")

    total, labels = groups.agg(F.count("*"), F.countDistinct("label")).first()
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return alone
    share = int(min(1.0, SAMPLED / total) * (1 << 30))
    sample = _matrix(pd.Series([r.unit for r in groups.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share).select("unit").collect()] or [groups.first().unit]))
    size, half = max(1, round(math.sqrt(total / labels / CELL_ROWS))), length // 2
    books = spark.sparkContext.broadcast([Codebook(part, size, seed) for seed, part in enumerate((sample[:, :half], sample[:, half:]))])
    most = 2 - 2 * least_cosine + 1e-9  # squared distance of unit vectors at that cosine

    @F.pandas_udf("home int, visits array<int>")
    def cells(units: pd.Series) -> pd.DataFrame:
        points = _matrix(units)
        (home, near), (other_home, other_near) = (b.bounds(p) for b, p in zip(books.value, (points[:, :half], points[:, half:])))
        wide = len(books.value[1].centres)
        visits = [[i * wide + j for i, j in nearest_cells(a, b, most)] for a, b in zip(near, other_near)]
        return pd.DataFrame({"home": home * wide + other_home, "visits": visits})

    placed = groups.select("node", "label", "unit", "copies", cells("unit").alias("cells")).select("node", "label", "unit", "copies", "cells.*")
    placed.write.parquet(f"{path}/cells")
    placed = spark.read.schema("node string, label string, unit binary, copies bigint, home int, visits array<int>").parquet(f"{path}/cells")
    blocks = placed.groupBy("label", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    every, own = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)), F.pmod(F.xxhash64("node"), F.col("blocks"))
    lying = placed.select("node", "label", "unit", "copies", F.col("home").alias("cell")).join(blocks, ["label", "cell"])
    visiting = placed.select("node", "label", "unit", "copies", F.explode("visits").alias("cell")).join(blocks, ["label", "cell"])
    keys = ["label", "cell", "block", "against"]
    dealt = lying.select("node", "unit", "copies", F.lit(True).alias("lies"), "label", "cell", own.alias("block"), every.alias("against")).unionAll(
        visiting.select("node", "unit", "copies", F.lit(False), "label", "cell", every.alias("block"), own.alias("against"))
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        there, here = cell[cell["lies"]], cell[~cell["lies"]]
        if there.empty or here.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype=object).astype({"links": "int64"})
        residents, names, copies = _matrix(there["unit"]), there["node"].to_numpy(), there["copies"].to_numpy()
        guests = here["node"].to_numpy()
        linked = np.concatenate([_matrix(here["unit"][i : i + 1000]) @ residents.T >= least_cosine for i in range(0, len(here), 1000)])
        who, whom = np.nonzero(linked)
        other = guests[who] != names[whom]
        links = np.bincount(who[other], copies[whom[other]], len(guests)).astype(np.int64)
        # Everyone joined by links inside this block gets the same resident as root.
        roots = np.arange(len(names))
        while True:
            seen = np.full(len(guests), len(names))
            np.minimum.at(seen, who, roots[whom])
            lower = roots.copy()
            np.minimum.at(lower, whom, seen[who])
            if (lower == roots).all():
                break
            roots = lower
        joined, hung = seen < len(names), roots != np.arange(len(names))
        # Residents need not visit this block themselves, so their way to the root is kept as well.
        ends = np.concatenate([guests[joined], names[hung]]), np.concatenate([names[seen[joined]], names[roots[hung]]])
        return pd.DataFrame({"a": ends[0], "b": ends[1], "links": np.concatenate([links[joined], np.zeros(hung.sum(), np.int64)])})

    dealt.groupBy(*keys).applyInPandas(compare, "a string, b string, links bigint").write.parquet(f"{path}/links")
    links = spark.read.schema("a string, b string, links bigint").parquet(f"{path}/links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = component_ids(groups.select("node", "least_id"), links.select("a", "b"))
    known = groups.select("node", "copies").join(counts, "node", "left").join(named, "node")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return join_each(rows.select("id", "node"), known, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
