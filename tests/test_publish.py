"""Publishing and auditing table sets; CSV round trips keep values."""

from pathlib import Path

from pyspark.sql import functions as F

from starmart.jobs import energy
from starmart.plans import energy as E
from starmart.session import work_dir
from starmart.sources.publish import current_manifest, publish_tables, table_audit
from tests.compare import assert_same_rows


def test_csv_round_trip_is_exact(spark, odd):
    back = energy.csv_sink(spark, odd)
    staged = energy.stg_conso_region_full(spark, odd)
    assert back.dtypes == staged.dtypes
    assert_same_rows(back.collect(), staged.collect(), "csv_sink")


def test_csv_round_trip_awkward_text(spark, tmp_path):
    from starmart.sources.delimited import read_csv, write_csv

    # Made-up cells with separators, quotes, line breaks, spaces and empty text.
    rows = [("a,b", 'q"x', " lead", "", None), ("line\nbreak", "tail ", "ünï", '""', "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), df.schema).collect()), key=str) == sorted(rows, key=str)


def test_publish_twice_same_manifest_and_stale_tables_dropped(spark, sf001, tmp_path):
    root = str(tmp_path)
    build = E.EnergyStar(spark, sf001, "full")
    tables = build.tables()
    first = {tuple(r) for r in publish_tables(spark, tables, root, "full").collect()}
    second = {tuple(r) for r in publish_tables(spark, tables, root, "full").collect()}
    assert first == second and len(first) == 13
    fewer = {k: v for k, v in tables.items() if k != "fact_prod_gaz"}
    publish_tables(spark, fewer, root, "full")
    audit = {r.table_name: (r.present, r.n_rows) for r in table_audit(spark, root, "full", list(tables)).collect()}
    assert audit["fact_prod_gaz"] == (False, None)
    assert audit["dim_annee"] == (True, tables["dim_annee"].count())
    assert current_manifest(spark, root, "full").count() == 12
    assert current_manifest(spark, root, "compact").count() == 0


def test_profile_jobs_audit_matches_queries(spark, sf001):
    full = {r.table_name: (r.present, r.n_rows) for r in energy.energy_star_full(spark, sf001).collect()}
    assert full["fact_conso_region"] == (True, energy.fact_conso_region(spark, sf001).count())
    assert full["fact_prod_gaz"] == (True, energy.fact_prod_gaz(spark, sf001).count())
    compact = {r.table_name: (r.present, r.n_rows) for r in energy.energy_star_compact(spark, sf001).collect()}
    assert len(compact) == 12
    assert compact["fact_table_prod_energy"] == (True, energy.fact_prod_energy(spark, sf001).count())
    audit = {r.table_name: (r.present, r.n_rows) for r in energy.table_audit(spark, sf001).collect()}
    assert audit["fact_prod_gaz"] == (False, None)
    back = {r.table_name: (r.n_rows, r.n_columns) for r in energy.csv_readback(spark, sf001).collect()}
    assert back["fact_table_conso_energy_dept"] == (energy.fact_conso_dept_quality(spark, sf001).count(), 20)
    assert back["fact_table_conso_energy_region"][1] == 7
    assert F is not None


def test_only_published_tables_and_manifests_stay(spark, sf001, tmp_path):
    work = Path(work_dir(spark))
    before = {p for p in work.rglob("part-*")}
    energy.run_profile(spark, sf001, str(tmp_path), "compact")
    assert {p.name for p in (tmp_path / "compact").iterdir()} == {*energy.COMPACT_TABLES, "_manifest"}
    assert {p for p in work.rglob("part-*")} == before
    audit = {r.table_name: r.present for r in energy.audit_compact(spark, str(tmp_path)).collect()}
    assert audit == {**dict.fromkeys(energy.COMPACT_TABLES, True), "fact_prod_gaz": False}


def test_no_part_of_a_csv_folder_gets_too_many_rows(spark, tmp_path, monkeypatch):
    from starmart.sources import delimited

    monkeypatch.setattr(delimited, "ROWS_PER_PART", 100, raising=False)
    df = spark.range(1_000).selectExpr("id", "concat('a\\n', id) AS text").coalesce(1)
    delimited.write_csv(df, str(tmp_path / "t"))
    back = delimited.read_csv(spark, str(tmp_path / "t"), df.schema)
    assert len(back.inputFiles()) == 10 and sorted(back.collect()) == sorted(df.collect())
