"""Blocks go to the highest quotients, and all of them are given out."""

import heapq
import random

import pytest

from starmart.llm import source_mix


def highest_quotients(claims: list[float], most: list[int], total: int) -> list[int]:
    quotas, waiting = [0] * len(claims), [(-c, i) for i, c in enumerate(claims)]
    heapq.heapify(waiting)
    for _ in range(total):
        _, i = heapq.heappop(waiting)
        quotas[i] += 1
        if quotas[i] < most[i]:
            heapq.heappush(waiting, (-claims[i] / (2 * quotas[i] + 1), i))
    return quotas


def test_quotas_equal_one_by_one_allocation(spark):
    pick = random.Random(4)
    claims = [pick.choice((0.01, 0.3, 3.0, 400.0)) * pick.random() for _ in range(300)]
    most = [max(1, 2 * round(c)) for c in claims]
    shards = spark.createDataFrame([(i, c, m, pick.randrange(source_mix.NUMBERS)) for i, (c, m) in enumerate(zip(claims, most))], "i int, claim double, most bigint, number bigint")
    found = source_mix.apportion(shards)
    rows = shards.select("i", found.quota(shards["claim"], shards["most"], shards["number"]).alias("quota")).orderBy("i").collect()
    assert [r.quota for r in rows] == highest_quotients(claims, most, round(sum(claims)))


@pytest.mark.parametrize("words", [30, 7])
def test_many_small_sources_reach_the_whole_target(spark, words):
    rows = [(i, "w " * words, f"s{i:04}") for i in range(3_000)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).select("source", "mix.*").collect()
    assert abs(sum(r.taken for r in mixed) - 1.5 * 3_000 * words) <= words
    assert {r.taken // words for r in mixed} <= {0, 1, 2} and all(r.taken % words == 0 for r in mixed)
