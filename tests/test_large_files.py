"""Delimited files read in many small blocks against Python's ``csv`` module.

The texts are made up for the tests.
"""

import csv
import random

import pytest

from starmart.sources.delimited import read_delimited_table, read_lines, read_records

COLUMNS = {"row_no": "bigint", "name": "string", "note": "string"}


@pytest.fixture
def small_blocks(spark):
    """Let Spark cut files into blocks of a few hundred bytes, each read by a task of its own."""
    settings = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write_file(path, seed: int, end: str) -> None:
    pick = random.Random(seed)
    cell = lambda: "".join(pick.choice('ab;"\n é') for _ in range(pick.choice((0, 3, 30, 900 if pick.random() < 0.1 else 5))))
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(f'row_no; name ;"note"{end}')
        for i in range(300):
            file.write(f"{i};{quoted(cell())};{quoted(cell()) if i % 3 else 'plain'}{end if i < 299 else ''}")
            file.write(end if i % 50 == 7 else "")


def starts_and_records(path):
    """Every record of the file with the line on which it starts."""
    with open(path, encoding="utf-8", newline="") as file:
        reader, start = csv.reader(file, delimiter=";"), 1
        for record in reader:
            yield start, record
            start = reader.line_num + 1


def test_records_in_blocks_equal_the_csv_module(spark, small_blocks, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for seed, end in ((1, "\n"), (2, "\r\n")):
        write_file(folder / f"{seed}.csv", seed, end)
    assert spark.read.text(str(folder)).rdd.getNumPartitions() > 50
    got = read_delimited_table(spark, str(folder), COLUMNS, line_column="line_no").collect()
    want = []
    for seed in (1, 2):
        _, *records = starts_and_records(folder / f"{seed}.csv")
        want += [(start, int(r[0]), r[1] or None, r[2] or None) for start, r in records if r]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_files_without_open_cells_are_taken_line_by_line(spark, small_blocks, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f'{i};"x";{"y" * (i % 90)}\n' for i in range(500)), encoding="utf-8")
    lines, records = (sorted(map(tuple, read(spark, str(tmp_path)).collect())) for read in (read_lines, read_records))
    assert lines == records and [r[1] for r in records] == list(range(1, 501)) == [r[2] for r in records]


def test_a_cell_that_is_never_closed_is_named(spark, small_blocks, tmp_path):
    (tmp_path / "open.csv").write_text('a;b\n1;"x\n' + "2;y\n" * 300, encoding="utf-8")
    with pytest.raises(ValueError, match="open.csv"):
        read_records(spark, str(tmp_path))


def test_cells_over_line_ends_are_joined_without_sorting_the_lines(spark, tmp_path):
    """Lines stay in the tasks that read them: only pieces at the ends of stretches are shuffled."""
    rows = 6_000
    (tmp_path / "a.csv").write_text("a;b\n" + "".join(f'{i};"x\n{"y" * 50}\nz"\n' for i in range(rows)), encoding="utf-8")
    records = read_records(spark, str(tmp_path))
    assert {r.line_no: r.line for r in records.collect()} == {1: "a;b"} | {3 * i + 2: f'{i};"x\n{"y" * 50}\nz"' for i in range(rows)}
    plan = records._jdf.queryExecution().executedPlan()
    assert "Window" not in plan.toString()
    kept = records.inputFiles()
    pieces = spark.read.parquet(*kept)
    assert 0 < pieces.where("record is not null").count() < rows / 50
