"""SimHash near-duplicates found exactly with vantage-point trees.

Each text becomes a 64-bit fingerprint. Two fingerprints that differ in at most d bits differ in at
most d // 2 bits in one of their halves, so each half gets a tree. A node of a tree splits its
fingerprints by their Hamming distance to a vantage point; by the triangle inequality two near ones
can only be parted when the inner one lies close to the boundary, and such fingerprints go to both
sides. The top of the tree is fitted on a sample and deals all fingerprints out to shards. A shard that
is still too full for one task is dealt out again by a tree of its own, over all 64 bits, until it fits; each
shard then goes on splitting by itself, and what meets in a small leaf is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import shorten_batches
from starmart.llm.components import component_ids, roots_of
from starmart.llm.hot_keys import join_each
from starmart.session import Workspace, fresh_dir

#: Fingerprints that fit the shared top of the tree, and the share of them that ends a shard.
SAMPLED = 100_000
SHARD_ROWS = 20_000
#: A shard with more fingerprints than this is dealt out again.
FULL_SHARD = 200_000
#: Fingerprints compared with each other at once in a leaf.
LEAF = 256
LOW_HALF = np.uint64(0xFFFFFFFF)
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: str | None, words: int = 3) -> int:
    """64 bits, each set if it is set in more than half of the hashes of the text's shingles.

    Words are parted by ASCII white space and A-Z count as a-z; a shingle is ``words`` words joined
    by spaces, repeats included, or all words of a shorter text; its hash is XXH64 with seed 42.
    """
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    shingles = [parts[i:] for i in range(min(words, len(parts)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*shingles))), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start : start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, words: int = 3) -> Column:
    """The fingerprint of ``text`` as the signed bigint of the same 64 bits."""

    @F.pandas_udf("bigint")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words) for t in texts], np.uint64).view(np.int64))

    return made(text)


def split(points: np.ndarray, vantage: np.uint64, mask: np.uint64, near: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The median distance to ``vantage`` under ``mask``, and who goes inside and outside."""
    away = np.bitwise_count((points ^ vantage) & mask)
    edge = int(np.partition(away, (len(away) - 1) // 2)[(len(away) - 1) // 2])
    return edge, away <= edge, away > edge - near


class Tree:
    """The shared top of a vantage-point tree over one half of the fingerprints."""

    def __init__(self, sample: np.ndarray, mask: np.uint64, near: int, leaf: int) -> None:
        self._mask, self._near = mask, near
        self._nodes: list[tuple | None] = []
        waiting = [(sample, None, 0)]
        while waiting:
            points, parent, side = waiting.pop()
            here = len(self._nodes)
            if parent is not None:
                self._nodes[parent][2 + side] = here
            self._nodes.append(None)
            if len(points) > leaf:
                vantage = points[len(points) // 2]
                edge, inside, outside = split(points, vantage, mask, near)
                if max(inside.sum(), outside.sum()) < 0.9 * len(points):
                    self._nodes[here] = [vantage, edge, 0, 0]
                    waiting += [(points[inside], here, 0), (points[outside], here, 1)]

    def shards(self, points: np.ndarray) -> list[list[int]]:
        """The shards of each point: two near points always have one in common."""
        found: list[list[int]] = [[] for _ in points]
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            here, rows = waiting.pop()
            if self._nodes[here] is None:
                for row in rows:
                    found[row].append(here)
            elif len(rows):
                vantage, edge, inner, outer = self._nodes[here]
                away = np.bitwise_count((points[rows] ^ vantage) & self._mask)
                waiting += [(inner, rows[away <= edge]), (outer, rows[away > edge - self._near])]
        return found


def near_links(points: np.ndarray, mask: np.uint64, near: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of ``points`` at most ``bits`` apart that are also near under ``mask``.

    Yields pairs of arrays; of each leaf's links only as many as hold its groups together.
    """
    waiting = [np.unique(points)]
    while waiting:
        rest = waiting.pop()
        if len(rest) > LEAF:
            # A group of near copies may agree on the whole half; then the full distance splits it.
            tries = [(m, n, rest[len(rest) * k // 4]) for m, n in ((mask, near), (ALL_BITS, bits)) for k in (1, 2, 3)]
            for this_mask, reach, vantage in tries:
                _, inside, outside = split(rest, vantage, this_mask, reach)
                if max(inside.sum(), outside.sum()) < 0.9 * len(rest):
                    waiting += [rest[inside], rest[outside]]
                    break
            else:
                for start in range(0, len(rest), LEAF):
                    one = rest[start : start + LEAF]
                    for at in range(start, len(rest), LEAF):
                        both = np.concatenate([one, rest[at : at + LEAF]]) if at > start else one
                        yield from _leaf_links(both, bits)
        else:
            yield from _leaf_links(rest, bits)


def _leaf_links(points: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    linked = np.bitwise_count(points[:, None] ^ points[None, :]) <= bits
    if linked.sum() > len(points):
        roots = roots_of(linked)
        joined = roots != np.arange(len(points))
        yield points[joined], points[roots[joined]]


def _dealt_again(dealt: DataFrame, bits: int, work: Workspace) -> DataFrame:
    """``dealt(bits, half, shard)`` with every shard above ``FULL_SHARD`` split up, as far as distances can part it."""
    spark, full_before = dealt.sparkSession, None
    for step in count():
        sizes = dealt.groupBy("half", "shard").agg(F.count("*").alias("n")).where(F.col("n") > FULL_SHARD)
        full = work.keep(sizes, f"full{step}")
        state = full.agg(F.count("*"), F.max("n")).first()
        if not state[0] or state == full_before:
            return dealt
        full_before = state
        # A bounded sample of all full shards together; each gets its part of it, and one without keeps its rows.
        within = dealt.join(full, ["half", "shard"])
        chance = F.pmod(F.xxhash64("bits", F.lit(step)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        trees: dict[tuple[int, str], Tree] = {}
        total = full.agg(F.sum("n")).first()[0]
        sample = within.where(chance < SAMPLED / total).select("half", "shard", "bits").toPandas()
        for key, rows in sample.groupby(["half", "shard"]):
            points = np.sort(rows["bits"].to_numpy(np.int64)).view(np.uint64)
            trees[key] = Tree(np.random.default_rng(step).permutation(points), ALL_BITS, bits, max(64, int(SHARD_ROWS * SAMPLED / total)))
        shared = spark.sparkContext.broadcast(trees)

        @F.pandas_udf("array<string>")
        def further(halves: pd.Series, shards: pd.Series, points: pd.Series) -> pd.Series:
            found = pd.Series([[shard] for shard in shards], dtype="object")
            for key, rows in points.groupby([halves, shards]):
                if key in shared.value:
                    parts = shared.value[key].shards(rows.to_numpy(np.int64).view(np.uint64))
                    found[rows.index] = pd.Series([[f"{key[1]}.{part}" for part in one] for one in parts], index=rows.index, dtype="object")
            return found

        split_up = within.select("bits", "half", F.explode(further("half", "shard", "bits")).alias("shard"))
        dealt = work.keep(dealt.join(full, ["half", "shard"], "left_anti").select("bits", "half", "shard").unionAll(split_up), f"dealt{step}")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3, bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits), ``component_id``, ``kept``.

    Rows whose fingerprints differ in at most ``bits`` bits are linked, and ``component_id`` is the
    smallest id that links reach, its own included. ``kept`` marks the rows with that id. NULL and
    texts without words have fingerprint 0 and are linked like any other; a NULL id never names a
    component unless it has no other. Repeated rows share their component, other columns are not
    read, and an empty table gives an empty result. No near pair is missed.
    """
    shorten_batches()
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    path = fresh_dir(spark, "simhash")
    made = docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`").cast("string"), words).alias("bits"))
    made.write.parquet(f"{path}/fingerprints")
    rows = spark.read.schema(f"id {kind}, bits bigint").parquet(f"{path}/fingerprints")
    rows.groupBy("bits").agg(F.min("id").alias("least_id")).write.parquet(f"{path}/distinct")
    distinct = spark.read.schema(f"bits bigint, least_id {kind}").parquet(f"{path}/distinct")

    total = distinct.count()
    share = min(1.0, SAMPLED / max(1, total))
    sampled = distinct.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 30)) < int(share * (1 << 30))).select("bits")
    sample = np.sort(np.array([r.bits for r in sampled.collect()], np.int64)).view(np.uint64)
    near, leaf = bits // 2, max(64, int(SHARD_ROWS * share))
    masks = (LOW_HALF, ~LOW_HALF)
    trees = spark.sparkContext.broadcast([Tree(np.random.default_rng(0).permutation(sample), mask, near, leaf) for mask in masks])

    @F.pandas_udf("array<struct<half: int, shard: string>>")
    def shards(points: pd.Series) -> pd.Series:
        values = points.to_numpy(np.int64).view(np.uint64)
        each = [tree.shards(values) for tree in trees.value]
        return pd.Series([[{"half": h, "shard": str(s)} for h, found in enumerate(halves) for s in found] for halves in zip(*each)], dtype="object")

    def links(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["bits"].to_numpy(np.int64).view(np.uint64)
        found = list(near_links(points, masks[key[0]], near, bits))
        ends = [np.concatenate([pair[i] for pair in found]).view(np.int64) if found else [] for i in (0, 1)]
        return pd.DataFrame({"a": ends[0], "b": ends[1]}, dtype="int64").drop_duplicates()

    dealt = distinct.select("bits", F.explode(shards("bits")).alias("to")).select("bits", "to.half", "to.shard")
    if total > FULL_SHARD:
        work = Workspace(spark, "simhash-shards")
        dealt = _dealt_again(work.keep(dealt, "dealt"), bits, work)
    edges = dealt.groupBy("half", "shard").applyInPandas(links, "a bigint, b bigint")
    groups = component_ids(distinct.withColumnRenamed("bits", "node"), edges).withColumnRenamed("node", "bits")
    return join_each(rows, groups, "bits").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
