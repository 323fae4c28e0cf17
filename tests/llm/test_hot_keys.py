"""One key that holds most rows is split over tasks, and groups stay right around it."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.hot_keys import join_each


@pytest.fixture
def small_partitions(spark):
    """Settings by which already these small tables have partitions to split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def final_plan(table) -> str:
    table.collect()
    return table._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_split(spark, small_partitions, how):
    rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id")).alias("key"), F.col("id").alias("row"))
    single = rows.groupBy("key").agg(F.min("row").alias("least"))
    joined = join_each(rows, single, "key", how)
    assert "skew=true" in final_plan(joined)
    assert joined.columns == ["key", "row", "least"] and joined.count() == 60_000
    assert joined.where("key = -1").agg(F.count("*"), F.min("least"), F.max("least")).first()[:] == (40_000, 1, 1)


def test_rows_without_a_key_or_a_partner(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (1, "d")], "key int, row string")
    single = spark.createDataFrame([(1, 10), (3, 30)], "key int, value int")
    assert sorted(map(tuple, join_each(rows, single, "key").collect())) == [(1, "a", 10), (1, "d", 10)]
    assert sorted(map(tuple, join_each(rows, single, "key", "left").select("row", "value").collect())) == [("a", 10), ("b", None), ("c", None), ("d", 10)]


def test_components_around_a_hot_node(spark, small_partitions):
    pick = random.Random(1)
    star = [(5, i) for i in range(1_000, 9_000)]
    chain = [(20_000 + i, 20_001 + i) for i in range(40)]
    edges = star + chain + [(2, 8_500), (7, 7)] + [(30_000 + pick.randrange(50), 30_100 + pick.randrange(50)) for _ in range(40)]
    pick.shuffle(edges)
    roots: dict[int, int] = {}

    def root(node: int) -> int:
        while roots.setdefault(node, node) != node:
            node = roots[node]
        return node

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            roots[high] = low
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(6)).collect()
    assert len(found) == len(roots) and {r.node: r.root for r in found} == {node: root(node) for node in roots}
