"""Directory flow against a plain-Python reading of the response bodies."""

import json

import pandas as pd
import pytest

from starmart.jobs import directory as jobs
from tests.compare import assert_same_rows

TEXT = ("country", "alpha_two_code", "name", "state-province")


def records(folder):
    payloads = pd.read_parquet(f"{folder}/university_payloads.parquet").sort_values("payload_id")
    out = []
    for p in payloads.itertuples():
        for i, rec in enumerate(json.loads(p.body)):
            out.append((p.payload_id, i, rec))
    return out


def flat(rec):
    texts = [rec.get(k) if rec.get(k) is not None else "" for k in TEXT]
    lists = [", ".join(rec.get(k) or []) for k in ("domains", "web_pages")]
    return texts + lists


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf01, odd):
    return sf01 if request.param == "sf0.01" else odd


def test_json_scan(spark, folder):
    expected = [(pid, i, *[rec.get(k) for k in TEXT], rec.get("domains"), rec.get("web_pages")) for pid, i, rec in records(folder)]
    assert_same_rows(jobs.json_scan(spark, folder).collect(), expected, "json_scan")


def test_flatten_and_defaults(spark, folder):
    recs = records(folder)
    assert_same_rows(jobs.directory_flatten(spark, folder).collect(), [(pid, i, *flat(r)) for pid, i, r in recs], "flatten")
    fields = [(pid, i, *[r.get(k) or "" for k in TEXT], r.get("domains") or [], r.get("web_pages") or []) for pid, i, r in recs]
    assert_same_rows(jobs.json_fields(spark, folder).collect(), fields, "json_fields")
    joined = [(pid, i, *flat(r)[4:]) for pid, i, r in recs]
    assert_same_rows(jobs.join_array(spark, folder).collect(), joined, "join_array")
    wrapped = [(pid, i, [flat(r)[4]], [flat(r)[5]]) for pid, i, r in recs]
    assert_same_rows(jobs.wrap_array(spark, folder).collect(), wrapped, "wrap_array")


def test_table_ids_and_export(spark, folder):
    recs = records(folder)
    table = [(n + 1, *flat(r)[:4], [flat(r)[4]], [flat(r)[5]]) for n, (_, _, r) in enumerate(recs)]
    assert_same_rows(jobs.directory_table(spark, folder).collect(), table, "directory_table")
    as_text = [(t[0], json.dumps(t[5], ensure_ascii=False, separators=(",", ":")), json.dumps(t[6], ensure_ascii=False, separators=(",", ":"))) for t in table]
    assert_same_rows(jobs.array_to_text(spark, folder).collect(), as_text, "array_to_text")
    exported = [(*t[1:5], a, b) for t, (_, a, b) in zip(table, as_text)]
    assert_same_rows(jobs.directory_export(spark, folder).collect(), exported, "directory_export")
    assert_same_rows(jobs.university_directory(spark, folder).collect(), exported, "university_directory")
    assert_same_rows(jobs.csv_to_json(spark, folder).collect(), [tuple(flat(r)) for _, _, r in recs], "csv_to_json")
    assert any(t[2] == "NA" for t in table)
