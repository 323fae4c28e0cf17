"""Column functions against hand-worked cases, including odd rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    MISSING_TOKENS,
    array_to_text,
    coerce_double,
    coerce_int_lenient,
    coerce_int_strict,
    join_array,
    map_codes,
    null_if_missing,
    parse_date,
    replace_whole,
    safe_ratio,
    trim_space,
    wrap_array,
    zero_pad,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_safe_ratio(spark):
    df = spark.createDataFrame([(3.0, 2), (1.0, 0), (None, 0), (1.0, None), (float("nan"), 0), (float("nan"), 4)], "n double, d bigint")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [1.5, 0.0, 0.0, None, 0.0, None]


CODES = ["11", "11.0", "11.7", "XX", "2D", None, " 12", "-3.9", "NA", "", "2F", "1e3"]


def test_coerce_int_lenient(spark):
    got = [r[0] for r in one_column(spark, CODES).select(coerce_int_lenient("v", 0)).collect()]
    assert got == [11, 11, 11, 0, 0, 0, 12, -3, 0, 0, 0, 0]


def test_coerce_int_strict(spark):
    got = [r[0] for r in one_column(spark, CODES).select(coerce_int_strict("v")).collect()]
    assert got == [11, 11, None, None, None, None, 12, None, None, None, None, None]


def test_coerce_double(spark):
    got = [r[0] for r in one_column(spark, ["1.5", "2,5", " 3 ", "1e3", "NaN", "x", None]).select(coerce_double("v")).collect()]
    assert got == [1.5, None, 3.0, 1000.0, None, None, None]


def test_zero_pad_never_truncates(spark):
    got = [r[0] for r in one_column(spark, ["1", "2A", "971", None, "", "13.0"]).select(zero_pad("v")).collect()]
    assert got == ["01", "2A", "971", None, "00", "13.0"]


def test_missing_tokens_are_exact(spark):
    values = list(MISSING_TOKENS) + ["na", " NA", "Na", "0", None]
    got = [r[0] for r in one_column(spark, values).select(null_if_missing("v")).collect()]
    assert got == [None] * len(MISSING_TOKENS) + ["na", " NA", "Na", "0", None]


def test_parse_date_forms(spark):
    got = [r[0] for r in one_column(spark, ["2021", "2021-03", "2021-03-04", None]).select(parse_date("v")).collect()]
    assert got == [datetime.date(2021, 1, 1), datetime.date(2021, 3, 1), datetime.date(2021, 3, 4), None]


def test_parse_date_rejects_other_text(spark):
    with pytest.raises(Exception, match="unrecognised date text"):
        one_column(spark, ["03/2021"]).select(parse_date("v")).collect()


def test_replace_whole_value_only(spark):
    got = [r[0] for r in one_column(spark, ["0", "0 ", "00", "10", None]).select(replace_whole("v", {"0": "UNKNOWN_SECTOR"})).collect()]
    assert got == ["UNKNOWN_SECTOR", "0 ", "00", "10", None]


def test_map_codes_exact_unicode_form(spark):
    decomposed = "Electricité"
    values = ["Electricité", "Gaz", "gaz", decomposed, "NA", None]
    got = [r[0] for r in one_column(spark, values).select(map_codes("v", {"Electricité": 100, "Gaz": 200})).collect()]
    assert got == [100, 200, -1, -1, -1, -1]


def test_trim_space_unicode(spark):
    got = [r[0] for r in one_column(spark, ["  a b ", "\tx ", "y"]).select(trim_space("v")).collect()]
    assert got == ["a b", "x", "y"]


def test_arrays_join_wrap_render(spark):
    df = spark.createDataFrame([(["a.example", "b.example"],), ([],), (None,), (['q"uote', "back\\slash"],)], "v array<string>")
    joined = [r[0] for r in df.select(join_array("v")).collect()]
    assert joined == ["a.example, b.example", "", "", 'q"uote, back\\slash']
    rendered = [r[0] for r in df.select(array_to_text(wrap_array(join_array("v")))).collect()]
    assert rendered == ['["a.example, b.example"]', '[""]', '[""]', '["q\\"uote, back\\\\slash"]']


def test_functions_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([("XX", 1.0, 0), ("12.5", None, 0)], "c string, n double, d bigint")
    exprs = [coerce_int_lenient("c", 0), coerce_int_strict("c"), safe_ratio("n", "d")]
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        results.append(df.select(*exprs).collect())
    spark.conf.set("spark.sql.ansi.enabled", "true")
    assert results[0] == results[1]
    assert F is not None
