"""Generic operators: checked drops, typed fills, keyed joins, fan-out and distributed numbering."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import keys
from starmart.operators import (
    MissingColumnsError,
    add_unknown_member,
    conform_keys,
    drop_columns,
    fan_out,
    fill_nulls,
    first_seen_members,
    lookup_join,
    serial_ids,
    trim_headers,
)


def test_drop_columns_names_absent_column(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(MissingColumnsError, match="zz"):
        drop_columns(df, ["a", "zz"])
    assert drop_columns(df, ["a"]).columns == ["b"]


def test_fill_nulls_casts_sentinel_to_column_type(spark):
    df = spark.createDataFrame([(None, None, None), ("x", 5, "y")], "code string, n bigint, name string")
    out = fill_nulls(df, {"code": -1, "n": -1, "name": "Unknown"})
    assert dict(out.dtypes) == {"code": "string", "n": "bigint", "name": "string"}
    assert [tuple(r) for r in out.collect()] == [("-1", -1, "Unknown"), ("x", 5, "y")]


def test_trim_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` a ` int, `b  ` int")
    assert trim_headers(df).columns == ["a", "b"]


def test_lookup_join_null_safe_and_fan_out(spark):
    fact = spark.createDataFrame([("A",), (None,), ("B",)], "k string")
    dim = spark.createDataFrame([("A", 0), (None, 1)], "k string, id bigint")
    got = sorted(lookup_join(fact, dim, ["k"], ["id"]).collect(), key=lambda r: str(r.k))
    assert [(r.k, r.id) for r in got] == [("A", 0), ("B", None), (None, 1)]


def test_lookup_join_gives_the_same_rows_whether_broadcast_or_shuffled(spark):
    fact = spark.range(200).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    dim = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    small = lookup_join(fact, dim.hint("broadcast"), ["k"], ["w"])
    large = lookup_join(fact, dim.hint("merge"), ["k"], ["w"])
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)


def test_repeated_lookup_keys_copy_rows_or_fail(spark):
    fact = spark.createDataFrame([("A",), ("B",)], "k string")
    dim = spark.createDataFrame([("A", 0), ("A", 1), ("B", 2)], "k string, id bigint")
    assert lookup_join(fact, dim, ["k"], ["id"]).count() == 3
    with pytest.raises(Exception, match='several lookup rows have the key .*"A"'):
        lookup_join(fact, dim, ["k"], ["id"], on_duplicate="error").collect()
    assert fan_out(fact, [(dim, "k", "k")]).count() == 3
    with pytest.raises(Exception, match="several lookup rows"):
        fan_out(fact, [(dim, "k", "k")], on_duplicate="error").collect()


def test_fan_out_multiplies_by_member_counts(spark):
    fact = spark.createDataFrame([(1, "x", 10), (2, "y", 20), (3, None, None)], "row int, a string, b int")
    dim_a = spark.createDataFrame([("x", "l1"), ("x", "l2"), (None, "n")], "a string, label string")
    dim_b = spark.createDataFrame([(10, "p"), (10, "q"), (10, "r")], "b int, label string")
    out = fan_out(fact, [(dim_a, "a", "a"), (dim_b, "b", "b")])
    counts = {r.row: r["count"] for r in out.groupBy("row").count().collect()}
    assert counts == {1: 6, 2: 1, 3: 1}
    assert out.columns == ["row", "a", "b"]


def test_conform_keys_keeps_one_null(spark):
    a = spark.createDataFrame([("1",), (None,)], "k string")
    b = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    assert sorted(conform_keys([a, b]).collect(), key=lambda r: str(r.k)) == [("1",), ("2",), (None,)]


@pytest.mark.parametrize("partitions", [1, 16])
@pytest.mark.parametrize("block_width", [3, 1 << 16])
def test_first_seen_ids_dense_and_independent_of_layout(spark, partitions, block_width):
    rows = [(i, f"m{(i * 7) % 23}" if i % 11 else None) for i in range(1, 200)]
    regional = spark.createDataFrame(rows, "row_no bigint, op string").repartition(partitions)
    extra = spark.createDataFrame([(5, "only_dept"), (1, "m7"), (2, "also_dept")], "row_no bigint, op string")
    ids = first_seen_members([regional, extra], ["op"], "row_no", "op_id", block_width=block_width)
    got = {r.op: r.op_id for r in ids.collect()}
    first = {}
    for row_no, op in sorted(rows):
        first.setdefault(op, row_no)
    expected_order = sorted(first, key=lambda m: (first[m], m is None, m or ""))
    expected = {m: i for i, m in enumerate(expected_order)}
    expected["also_dept"] = len(expected)
    expected["only_dept"] = len(expected)
    assert got == expected


@pytest.mark.parametrize("block_width", [2, 1 << 16])
def test_serial_ids_follow_group_and_position(spark, block_width):
    rows = [(g, p) for g in (3, 1, 7, 2, 9) for p in range(g)]
    df = spark.createDataFrame(rows, "g bigint, p int").repartition(5)
    got = sorted((r.g, r.p, r.id) for r in serial_ids(df, "g", "p", "id", start=1, block_width=block_width).collect())
    expected = [(g, p, i + 1) for i, (g, p) in enumerate(sorted(rows))]
    assert got == expected


def test_add_unknown_member_is_union_all(spark):
    dim = spark.createDataFrame([(-1, "unknown"), (100, "Electricité")], "id bigint, name string")
    out = add_unknown_member(dim, {"id": -1, "name": "unknown"})
    assert out.count() == 3


def test_select_and_rename_are_checked(spark):
    from starmart.operators import rename_columns, select_columns

    df = spark.createDataFrame([(1, "x", 2.0)], "a int, `conso / pdl` string, c double")
    assert select_columns(df, ["c", "conso / pdl"]).columns == ["c", "conso / pdl"]
    with pytest.raises(MissingColumnsError, match="nope"):
        select_columns(df, ["nope"])
    assert rename_columns(df, {"a": "b"}).columns == ["b", "conso / pdl", "c"]
    with pytest.raises(MissingColumnsError):
        rename_columns(df, {"zz": "b"})


def test_composite_key_lookup_is_not_null_safe(spark):
    fact = spark.createDataFrame([(2021, "01"), (2021, None), (2022, "01")], "annee int, code string")
    stats = spark.createDataFrame([(2021, "01", 3.0), (2021, None, 9.0)], "annee int, code string, avg double")
    got = sorted(map(tuple, lookup_join(fact, stats, ["annee", "code"], ["avg"], null_safe=False).collect()), key=str)
    assert got == sorted([(2021, "01", 3.0), (2021, None, None), (2022, "01", None)], key=str)


def test_cast_to_string_keeps_null(spark):
    from starmart.functions import cast_to_string

    df = spark.createDataFrame([(1,), (None,), (971,)], "c bigint")
    assert [r[0] for r in df.select(cast_to_string("c")).collect()] == ["1", None, "971"]


@pytest.mark.parametrize("block_width", [4, 1 << 16])
def test_latest_before_is_a_prefix_maximum(spark, block_width):
    from starmart.operators import latest_before

    values = [5, 3, None, 9, 1, 9, 2, 11, None, 4, 12, 0, 7]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "pos bigint, v int").repartition(3)
    got = {r.pos: r.m for r in latest_before(df, "pos", "v", "m", block_width=block_width).collect()}
    expected, best = {}, None
    for i, v in enumerate(values):
        expected[i + 1] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_serial_ids_follow_group_and_position(spark):
    rows = [(g, p) for g in (3, 1, 7) for p in range(g)]
    df = spark.createDataFrame(rows, "g bigint, p int")
    got = sorted((r.g, r.p, r.id) for r in serial_ids(df, "g", "p", "id", start=1, block_width=2).collect())
    assert got == [(g, p, i + 1) for i, (g, p) in enumerate(sorted(rows))]


@pytest.mark.parametrize("block_width", [1, 3, 1000])
def test_line_register_ids_continue_across_sources(spark, tmp_path, monkeypatch, block_width):
    import starmart.jobs.steps as steps
    import starmart.operators.keys as keys

    monkeypatch.setattr(keys.serial_ids, "__kwdefaults__", {**keys.serial_ids.__kwdefaults__, "block_width": block_width})
    # Line numbers with gaps, re-delivered copies and an unsorted file order.
    regional = [7, 2, 2, 40, 3, 9, 9, 9]
    department = [5, 1, 1, 60, 2]
    root = tmp_path / "tables"
    spark.createDataFrame([(r,) for r in regional], "row_no bigint").write.parquet(str(root / "conso_region.parquet"))
    spark.createDataFrame([(r,) for r in department], "row_no bigint").write.parquet(str(root / "conso_dept.parquet"))
    got = sorted((r.source, r.row_no, r.id) for r in steps.serial_id(spark, str(root)).collect())
    expected = [("region", r, i + 1) for i, r in enumerate(sorted(regional))]
    expected += [("department", r, len(regional) + i + 1) for i, r in enumerate(sorted(department))]
    assert got == sorted(expected)


def test_rows_are_numbered_with_one_offset_per_partition(spark):
    rows = spark.range(5000).selectExpr("id % 7 AS a", "(id * 37) % 1000 AS b")
    numbered = keys.number_rows(rows, ["a", "b"], "n", start=10)
    got = numbered.orderBy("n").collect()
    assert [r.n for r in got] == list(range(10, 5010)) and [(r.a, r.b) for r in got] == sorted((r.a, r.b) for r in got)
    placed = spark.range(0, 5000, 1, 6).selectExpr("monotonically_increasing_id() AS place")
    assert [tuple(r)[::2] for r in keys.partition_offsets(placed).orderBy("part").collect()] == [(0, 0), (1, 833), (2, 1666), (3, 2500), (4, 3333), (5, 4166)]
    assert keys.number_rows(rows.limit(0), ["a"], "n").count() == 0
