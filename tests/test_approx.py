"""Approximate aggregates against exact answers computed in plain Python."""

import math
from collections import defaultdict

from starmart.jobs import analysis, energy


def test_quantiles_within_rank_error(spark, sf01):
    staged = energy.stg_conso_region_full(spark, sf01).select("annee", "code_region", "conso_per_pdl").collect()
    groups = defaultdict(list)
    for r in staged:
        if r.annee is not None and r.conso_per_pdl is not None:
            groups[(r.annee, r.code_region)].append(r.conso_per_pdl)
    got = {(r.annee, r.code_region): r for r in analysis.approx_conso_per_point_quantiles(spark, sf01).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n_rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "value must occur in the group"
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_operators_within_five_percent(spark, odd):
    got = {r.annee: r.n_operators for r in analysis.approx_distinct_operators(spark, odd).collect()}
    exact = defaultdict(set)
    tokens = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
    for table in ("conso_region", "conso_dept"):
        for r in spark.read.parquet(f"{odd}/{table}.parquet").select("annee", "operateur").collect():
            if r.annee is not None:
                exact[r.annee]
                if r.operateur is not None and r.operateur not in tokens:
                    exact[r.annee].add(r.operateur)
    assert set(got) == set(exact)
    for year, members in exact.items():
        assert abs(got[year] - len(members)) <= 0.05 * len(members)
