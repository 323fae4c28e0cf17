"""Whole extract files and directory responses against plain-Python readings of the same texts."""

import csv
import io
import json

import pandas as pd
import pytest

from starmart.jobs import directory
from starmart.plans import directory as D
from starmart.sources.json_records import is_json_array
from tests.compare import assert_same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf01, odd):
    return sf01 if request.param == "sf0.01" else odd


def test_only_whole_arrays_count(spark):
    # Deliberately damaged bodies, made up for the test.
    bodies = {"[]": True, ' [{"name": "x"}]\n': True, '[{"name": "x"}, {"na': False, '[{"name": "x"}] x': False, '[{"name": "x"}': False,
              '{"error": "busy"}': False, "null": False, "<html>[]</html>": False, "": False, "[1] [2]": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_array("body").alias("valid")).collect()
    assert {r.body: r.valid for r in rows} == bodies


def test_register_equals_a_plain_reading(spark, folder, tmp_path):
    responses = pd.read_parquet(f"{folder}/directory_responses.parquet").sort_values(["fetched_at", "response_id"])
    found, failed = {}, []
    for response in responses.itertuples():
        try:
            records = json.loads(response.body)
        except ValueError:
            records = None
        if not isinstance(records, list):
            failed.append((response.response_id,))
            continue
        for record in records:
            key = record["alpha_two_code"], record["name"]
            first, count = found[key][4] if key in found else response.fetched_at, found[key][6] if key in found else 0
            lists = [", ".join(record.get(c) or []) for c in ("domains", "web_pages")]
            found[key] = (record.get("country") or "", record.get("state-province") or "", *lists, first, response.fetched_at, count + 1)
    register = directory.keep_register(spark.read.parquet(f"{folder}/directory_responses.parquet"), str(tmp_path))
    got = register.selectExpr("* except (first_seen, last_seen, n_records)", "unix_micros(first_seen)", "unix_micros(last_seen)", "n_records").collect()
    micros = lambda at: at.value // 1000 if at.tzinfo is None else at.tz_convert("UTC").value // 1000
    assert_same_rows(got, [(*k, *v[:4], micros(v[4]), micros(v[5]), v[6]) for k, v in found.items()], "register")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/failed").select("response_id").collect(), failed, "failed")


def test_history_equals_a_plain_reading(spark, folder):
    responses = pd.read_parquet(f"{folder}/directory_responses.parquet").sort_values(["fetched_at", "response_id"])
    moments = {}
    for response in responses.itertuples():
        try:
            records = json.loads(response.body)
        except ValueError:
            continue
        for record in records if isinstance(records, list) else []:
            lists = [", ".join(record.get(c) or []) for c in ("domains", "web_pages")]
            details = (record.get("country") or "", record.get("state-province") or "", *lists)
            moments.setdefault((record["alpha_two_code"], record["name"]), {})[response.fetched_at] = details
    want = []
    micros = lambda at: at.value // 1000
    for key, seen in moments.items():
        runs = [(at, details) for i, (at, details) in enumerate(seen.items()) if not i or list(seen.values())[i - 1] != details]
        want += [(*key, micros(at), micros(runs[i + 1][0]) if i + 1 < len(runs) else None, *details) for i, (at, details) in enumerate(runs)]
    got = directory.university_history(spark, folder)
    assert got.columns[:4] == ["alpha_two_code", "name", "valid_from", "valid_to"]
    got = got.selectExpr("alpha_two_code", "name", "unix_micros(valid_from)", "unix_micros(valid_to)", "country", "state_province", "domains", "web_pages")
    assert_same_rows(got.collect(), want, "history")


def test_details_that_return_start_a_new_period(spark):
    # Invented responses of one university, delivered out of order; two share a moment.
    body = lambda country: json.dumps([{"name": "U", "alpha_two_code": "XX", "country": country}])
    rows = [(3, 30, body("a")), (1, 10, body("a")), (2, 20, body("b")), (5, 20, body("c")), (4, 40, body("a")), (6, 50, None)]
    responses = spark.createDataFrame(rows, "response_id bigint, at bigint, body string").selectExpr("response_id", "timestamp_seconds(at) AS fetched_at", "body")
    got = D.history(responses).selectExpr("unix_seconds(valid_from)", "unix_seconds(valid_to)", "country").collect()
    assert sorted(map(tuple, got)) == [(10, 20, "a"), (20, 30, "c"), (30, None, "a")]
