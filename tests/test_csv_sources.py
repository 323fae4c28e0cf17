"""The energy build over the delimited extracts themselves equals the build over Parquet."""

import os

import pandas as pd
import pytest

from starmart.plans import energy as E
from starmart.sources.delimited import read_delimited_table, read_lines
from tests.compare import assert_same_rows


def to_csv_folder(source, target, keep_row_no=True, files_per_table=2):
    for name in E.SOURCES:
        df = pd.read_parquet(f"{source}/{name}.parquet")
        if not keep_row_no:
            df = df.drop(columns=["row_no"])
        folder = target / f"{name}.csv"
        folder.mkdir()
        size = -(-len(df) // files_per_table)
        for i in range(files_per_table):
            part = df.iloc[i * size : (i + 1) * size]
            # Shuffle the column order per file: sources are matched by header name.
            cols = list(part.columns)[::-1] if i % 2 else list(part.columns)
            part[cols].to_csv(folder / f"part{i}.csv", sep=";", index=False)


@pytest.mark.parametrize("profile", ["full", "compact"])
def test_csv_build_equals_parquet_build(spark, odd, tmp_path, profile):
    to_csv_folder(odd, tmp_path)
    from_csv = E.EnergyStar(spark, str(tmp_path), profile, source_format="csv").tables()
    from_parquet = E.EnergyStar(spark, odd, profile).tables()
    for name, df in from_parquet.items():
        assert from_csv[name].columns == df.columns, name
        assert_same_rows(from_csv[name].collect(), df.collect(), name)


def test_position_serves_as_order_when_row_numbers_are_absent(spark, sf001, tmp_path):
    to_csv_folder(sf001, tmp_path, keep_row_no=False, files_per_table=1)
    staged = read_delimited_table(spark, str(tmp_path / "conso_region.csv"), E.CONSO_REGION)
    rows = staged.select("row_no").collect()
    n = len(pd.read_parquet(f"{sf001}/conso_region.parquet"))
    assert sorted(r.row_no for r in rows) == list(range(2, n + 2))


def test_missing_column_is_named(spark, sf001, tmp_path):
    folder = tmp_path / "t"
    folder.mkdir()
    pd.read_parquet(f"{sf001}/prod_elec_region.parquet").drop(columns=["nb_sites"]).to_csv(folder / "a.csv", sep=";", index=False)
    with pytest.raises(ValueError, match="nb_sites"):
        read_delimited_table(spark, str(folder), E.PROD_ELEC_REGION)


def test_read_lines_numbers_lines_exactly(spark, tmp_path):
    (tmp_path / "b.txt").write_text("h\n\nx;1\n", encoding="utf-8")
    (tmp_path / "a.txt").write_text("h\ny\n", encoding="utf-8")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.row_no, r.line) for r in read_lines(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 1, 1, "h"), ("a.txt", 2, 2, "y"), ("b.txt", 1, 3, "h"), ("b.txt", 2, 4, ""), ("b.txt", 3, 5, "x;1")]


def test_profile_job_over_delimited_sources(spark, sf001, tmp_path):
    from starmart.jobs.energy import run_profile

    src = tmp_path / "src"
    src.mkdir()
    to_csv_folder(sf001, src)
    audit = {r.table_name: (r.present, r.n_rows) for r in run_profile(spark, str(src), str(tmp_path / "out"), "full", "csv").collect()}
    expected = {name: df.count() for name, df in E.EnergyStar(spark, sf001, "full").tables().items()}
    assert audit == {name: (True, n) for name, n in expected.items()}
    # Staged tables are gone: what is left is published or the manifest.
    left = {path.name for path in (tmp_path / "out" / "full").iterdir() if not path.name.startswith(".")}
    assert left == {*expected, "_manifest"}
