"""Yearly loads and strict facts: stable ids, reloads, and refusals."""

import duckdb
import pytest

from starmart.jobs import loads
from starmart.plans import energy as E
from starmart.plans import yearly_load
from tests.compare import assert_same_rows

REGION = "row_no bigint, annee int, operateur string, conso double"
DEPT = "row_no bigint, annee int, operateur string, consototale double"


def test_ids_stay_and_only_the_loaded_year_changes(spark, tmp_path):
    region = [(5, 2020, "b", 1.0), (5, 2020, "b", 1.0), (2, 2021, "a", None), (9, None, "z", 4.0), (7, 2020, None, 2.0)]
    dept = [(1, 2020, "d", 3.0), (2, 2020, "b", 5.0), (3, 2021, "c", 6.0)]
    figures = yearly_load.yearly_figures(spark.createDataFrame(region, REGION), spark.createDataFrame(dept, DEPT))
    figures.write.parquet(f"{tmp_path}/delivered")
    figures, warehouse = spark.read.parquet(f"{tmp_path}/delivered"), str(tmp_path)
    for year in ("annee = 2020", "annee = 2021", "annee IS NULL"):
        yearly_load.load_years(spark, figures.where(year), warehouse)
    first = [
        (2020, "b", 0, 1, 1.0, 1, 5.0), (2020, None, 1, 1, 2.0, 0, None), (2020, "d", 2, 0, None, 1, 3.0),
        (2021, "a", 3, 1, None, 0, None), (2021, "c", 4, 0, None, 1, 6.0), (None, "z", 5, 1, 4.0, 0, None),
    ]
    assert_same_rows(yearly_load.loaded_figures(spark, warehouse).collect(), first, "first loads")
    yearly_load.load_years(spark, figures, f"{tmp_path}/at-once")
    assert_same_rows(yearly_load.loaded_figures(spark, f"{tmp_path}/at-once").collect(), first, "all years at once")
    yearly_load.load_years(spark, figures.where("annee = 2020"), warehouse)
    assert_same_rows(yearly_load.loaded_figures(spark, warehouse).collect(), first, "the same year again")
    revised = yearly_load.yearly_figures(spark.createDataFrame([(1, 2020, "new", 8.0), (2, 2020, "b", 9.0)], REGION), spark.createDataFrame([], DEPT))
    yearly_load.load_years(spark, revised, warehouse)
    want = [(2020, "new", 6, 1, 8.0, 0, None), (2020, "b", 0, 1, 9.0, 0, None), *first[3:]]
    assert_same_rows(yearly_load.loaded_figures(spark, warehouse).collect(), want, "revised year")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_strict_facts(spark, name, sf01, odd, tmp_path):
    folder = sf01 if name == "sf0.01" else odd
    build = E.EnergyStar(spark, folder, "full")
    report = loads.load_strict_facts(spark, build, str(tmp_path)).collect()
    assert len(report) == 14
    sources = {"fact_conso_dept": "conso_dept", "fact_conso_region": "conso_region", "fact_prod_elec": "prod_elec_dept", "fact_prod_gaz": "biomethane_sites"}
    doubled = {r.fact for r in report if r.doubled_keys}
    assert "fact_conso_dept" in doubled  # two departments have a second spelling
    for row in report:
        assert row.published == (row.fact not in doubled) == (tmp_path / row.fact).exists()
        rows = duckdb.sql(f"SELECT count(*) FROM '{folder}/{sources[row.fact]}.parquet'").fetchall()[0][0]
        assert row.n_rows == (rows if row.published else None)
    refused = spark.read.parquet(f"{tmp_path}/refusals")
    assert refused.count() == sum(r.doubled_keys for r in report)


def test_a_warehouse_outlives_its_run(spark, sf001, tmp_path):
    warehouse = f"{tmp_path}/warehouse"
    first = loads.load_years_in_turn(spark, sf001, warehouse).collect()
    years = {r.annee for r in first}
    assert len(yearly_load.loads(spark, warehouse)) == len(years)
    assert_same_rows(loads.load_years_in_turn(spark, sf001, warehouse).collect(), first, "the same years again")
    assert len({r.figures for r in yearly_load.loads(spark, warehouse)}) == len(years)  # a load for every year
