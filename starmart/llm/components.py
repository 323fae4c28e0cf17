"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hot_keys import join_each
from starmart.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the smallest node it reaches.

    Every step hangs the neighbours of a node onto the smallest of them, first the larger ones and
    then the smaller ones, until each component is a star around its root. No step makes more edges
    than there are, neighbours are combined before they are shuffled, and each step is written to
    the shared folder, so a lost executor costs one step at most. A node with very many neighbours is
    split over several tasks. Loops and repeated edges do no harm; no edges give no rows.
    """
    spark = edges.sparkSession
    path = fresh_dir(spark, "components")
    a, b = F.col("a"), F.col("b")
    now = edges.where("a != b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    before, step = None, 0
    while True:
        both = now.unionAll(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = join_each(both, least, "a").where("b > a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = join_each(larger, least, "a")
        smaller = hung.where("b != least").select(b.alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        smaller.distinct().write.parquet(f"{path}/{step}")
        now = spark.read.schema(smaller.schema).parquet(f"{path}/{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, step = state, step + 1
    return now.select(a.alias("node"), b.alias("root")).unionAll(now.select(b.alias("node"), b.alias("root")).distinct())


def component_ids(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every row of ``groups(node, least_id)``.

    ``component_id`` is the smallest ``least_id`` of all nodes that ``edges(a, b)`` join to the node,
    its own included; NULL only where none of them has one.
    """
    linked = connected_components(edges).join(groups, "node")
    smallest = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = join_each(linked, smallest, "root").select("node", "component_id")
    return groups.join(named, "node", "left").select("node", F.coalesce("component_id", "least_id").alias("component_id"))


def roots_of(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index that each index reaches."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1, initial=len(roots)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least
