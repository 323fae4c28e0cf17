"""Arrays of records with elements that are none; the bodies are made up for the test."""

from starmart.jobs import directory
from starmart.sources.json_records import explode_records
from starmart.plans.directory import RECORD_SCHEMA


def test_an_element_that_is_no_object_stops_nothing(spark):
    bodies = ["[1]", '["a"]', '[[{"name": "A"}]]', '[null, {"name": "B\\u00e9", "domains": ["x", null]}, 2, {"name": "C"}]', "[]", '[{}]', None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id bigint, body string")
    got = explode_records(rows, "body", RECORD_SCHEMA, ["payload_id"]).select("payload_id", "record_no", "name", "domains").collect()
    assert sorted(map(tuple, got)) == [(3, 1, "Bé", ["x", None]), (3, 3, "C", None), (5, 0, None, None)]


def test_the_register_takes_the_good_response_beside_them(spark, tmp_path):
    bodies = ["[1]", '["a"]', '[[{"name": "A", "alpha_two_code": "AA"}]]', '[{"name": "B", "alpha_two_code": "BB"}]', '{"error": "busy"}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string").selectExpr("*", "timestamp_seconds(response_id) AS fetched_at", "'x' AS query_country")
    assert [(r.name, r.n_records) for r in directory.keep_register(rows, str(tmp_path)).collect()] == [("B", 1)]
    assert [r.response_id for r in spark.read.parquet(f"{tmp_path}/failed").collect()] == [4]
