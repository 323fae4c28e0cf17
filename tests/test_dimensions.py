"""Dimensions gathered together equal those built one by one, and read each source once."""

import pytest

from starmart.operators.keys import members_by_set
from starmart.plans import energy as E
from tests.compare import assert_same_rows


@pytest.mark.parametrize("profile", ["full", "compact"])
def test_dimensions_come_from_one_pass_over_each_source(spark, odd, monkeypatch, profile):
    passes = []
    monkeypatch.setattr(E, "members_by_set", lambda df, sets, order: passes.append(len(sets)) or members_by_set(df, sets, order))
    together, alone = E.EnergyStar(spark, odd, profile), E.EnergyStar(spark, odd, profile, store=False)
    for name, dimension in zip(E.DIMENSION_NAMES, together.dimensions(*E.DIMENSION_NAMES)):
        assert_same_rows(dimension.collect(), getattr(alone, name).collect(), name)
    assert sorted(passes) == [1, 1, 5, 5]
    # A fact asks for no further pass: what is left to read is its own source.
    together.fact_conso_region()
    assert len(passes) == 4


def test_a_fact_gathers_only_what_it_looks_up(spark, odd, monkeypatch):
    wanted = []
    monkeypatch.setattr(E, "members_by_set", lambda df, sets, order: wanted.extend(sets) or members_by_set(df, sets, order))
    E.EnergyStar(spark, odd, "full").fact_conso_dept()
    assert sorted(wanted) == [("code_departement", "libelle_departement", "code_region"), ("id_filiere", "filiere"), ("operateur",), ("operateur",)]


def test_null_is_a_member_of_its_set_only(spark):
    rows = spark.createDataFrame([(3, "a", None), (2, "a", 1), (1, None, 1), (4, None, None)], "row_no int, x string, y int")
    found, numbers = members_by_set(rows, [("x",), ("y",), ("x", "y")], "row_no")
    got = {columns: sorted(((r.row_no, *[r[c] for c in columns]) for r in found.where(f"member_set = {n}").collect()), key=str) for columns, n in numbers.items()}
    assert got == {("x",): [(1, None), (2, "a")], ("y",): [(1, 1), (3, None)], ("x", "y"): [(1, None, 1), (2, "a", 1), (3, "a", None), (4, None, None)]}
