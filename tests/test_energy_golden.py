"""A hand-worked regional case: fills, first-seen operator ids, fan-out and both profiles."""

import pandas as pd
import pytest

from starmart.jobs import analysis, energy
from starmart.plans import energy as E

# Made-up source rows; every value is invented for this test.
REGION_ROWS = [
    # row_no, annee, operateur, filiere, region code and label, broad sector, category, industry, conso, pdl
    (1, 2020, "Zeta", "Electricité", "11", "Nord", "I", "Industrie", "ENT", "Entreprises", 10, "Alimentaire", 100.0, 4),
    (2, 2020, "Alpha", "Gaz", "XX", "?", "T", "Tertiaire", None, None, None, "0", 50.0, 0),
    (3, 2021, "Zeta", None, "24", "Sud", "I", "Industrie", "ENT", "Entreprises", 10, "Agroalimentaire", 30.0, None),
]
DEPT_ROWS = [(10, 2020, "Alpha", 100, "Electricité", "01", "Ain", 11, "Nord"), (11, 2021, "Mu", 200, "Gaz", "02", "Aisne", 24, "Sud")]


def write_sources(folder):
    region = pd.DataFrame(REGION_ROWS, columns=[c for c in E.CONSO_REGION if c != "nombre_mailles_secretisees"])
    region["nombre_mailles_secretisees"] = 0
    region.to_parquet(folder / "conso_region.parquet")
    dept = pd.DataFrame(DEPT_ROWS, columns=list(E.CONSO_DEPT)[:9])
    for c, t in list(E.CONSO_DEPT.items())[9:]:
        dept[c] = 1.0 if t == "double" else ("g" if t == "string" else 1)
    dept.to_parquet(folder / "conso_dept.parquet")


@pytest.fixture()
def folder(tmp_path):
    write_sources(tmp_path)
    return str(tmp_path)


def test_full_regional_fact(spark, folder):
    ops = {r.operateur: r.operateur_id for r in energy.dim_operateur(spark, folder).collect()}
    assert ops == {"Zeta": 0, "Alpha": 1, "Mu": 2}
    rows = sorted(map(tuple, energy.fact_conso_region(spark, folder).collect()), key=str)
    expected = sorted(
        [
            (2020, 0, 100, 11, "I", 4, 100.0, 25.0, "ENT", 10),
            (2020, 0, 100, 11, "I", 4, 100.0, 25.0, "ENT", 10),
            (2020, 1, 200, 0, "T", 0, 50.0, 0.0, "-1", -1),
            (2021, 0, None, 24, "I", None, 30.0, None, "ENT", 10),
            (2021, 0, None, 24, "I", None, 30.0, None, "ENT", 10),
        ],
        key=str,
    )
    assert rows == expected


def test_compact_regional_keys_and_naf_label(spark, folder):
    rows = sorted(map(tuple, energy.fact_conso_region_keys(spark, folder).collect()), key=str)
    expected = sorted(
        [
            (2020, 0, 100, 11, "I", "ENT", 10),
            (2020, 0, 100, 11, "I", "ENT", 10),
            (2020, 1, 200, -1, "T", "-1", -1),
            (2021, 0, -1, 24, "I", "ENT", 10),
            (2021, 0, -1, 24, "I", "ENT", 10),
        ],
        key=str,
    )
    assert rows == expected
    assert (None, "UNKNOWN_SECTOR") in {tuple(r) for r in energy.dim_secteur_naf_compact(spark, folder).collect()}
    assert (None, "0") in {tuple(r) for r in energy.dim_secteur_naf_full(spark, folder).collect()}


def test_quality_reports(spark, folder):
    orphans = {(r.dimension, r.key_value): r.n_rows for r in analysis.orphan_dimension_keys(spark, folder).collect()}
    assert orphans[("dim_region", "0")] == 1
    assert orphans[("dim_filiere_full", "Unknown")] == 1
    assert orphans[("dim_category_consommation", "-1")] == 1
    assert orphans[("dim_secteur_naf_full", "-1")] == 1
    conflicts = {(r.dimension, r.key_value): r.n_members for r in analysis.dim_key_conflicts(spark, folder).collect()}
    assert conflicts == {("dim_secteur_naf_full", "10"): 2}


def test_missing_source_column_fails_up_front(spark, tmp_path):
    write_sources(tmp_path)
    pd.read_parquet(tmp_path / "conso_dept.parquet").drop(columns=["pdlr"]).to_parquet(tmp_path / "conso_dept.parquet")
    with pytest.raises(Exception, match="pdlr"):
        energy.stg_conso_dept_full(spark, str(tmp_path))
