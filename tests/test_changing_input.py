"""Tables stored as folders, input that grows between two runs, and damaged input."""

import shutil

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.text import coerce_int_lenient
from starmart.jobs import directory, energy

SOURCES = ("conso_region", "conso_dept", "prod_elec_dept", "prod_elec_region", "gas_month_dept", "gas_month_region", "biomethane_sites")


@pytest.fixture
def folder_tables(spark, sf001, tmp_path):
    """The small tables, each as a folder of three part files."""
    for name in (*SOURCES, "landed_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_members_that_arrive_between_two_runs_are_seen(spark, folder_tables):
    members = energy.dim_operateur(spark, folder_tables).count()
    energy.fact_conso_region(spark, folder_tables).count()
    path = f"{folder_tables}/conso_region.parquet"
    rows = spark.read.parquet(path)
    added = rows.limit(5).withColumn("operateur", F.concat(F.lit("Opérateur inventé "), F.monotonically_increasing_id()))
    spark.createDataFrame(added.collect(), rows.schema).write.mode("append").parquet(path)
    assert energy.dim_operateur(spark, folder_tables).count() == members + 5
    facts = energy.fact_conso_region(spark, folder_tables)
    assert facts.where("operateur_id is null").count() == 0
    audit = {r.table_name: r for r in energy.energy_star_full(spark, folder_tables).collect()}
    assert audit["dim_operateur"].n_rows == members + 5
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_an_unreadable_source_fails_the_profile_job(spark, folder_tables):
    spark.range(3).write.mode("overwrite").parquet(f"{folder_tables}/gas_month_region.parquet")
    with pytest.raises(Exception, match="gas_month_region"):
        energy.energy_star_full(spark, folder_tables)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_values_fail_and_fractions_are_cut(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["12.99999999999", "-3.9", ".5", "-.5", "7.", "x", "99999999999999999999"]
        numbers = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_int_lenient("t", -1))
        assert [r[0] for r in numbers.collect()] == [12, -3, 0, 0, 7, -1, -1]
        with pytest.raises(Exception, match="unrecognised date text: 2020-13"):
            spark.createDataFrame([("2020-13",)], "t string").select(parse_date("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_cut_off_response_fails_by_name(spark, tmp_path):
    # An invented response that breaks off in its third record.
    body = '[{"name": "A", "country": "X"}, {"name": "B", "country": "X"}, {"name": "C'
    rows = spark.createDataFrame([(77, body)], "payload_id bigint, body string")
    rows.withColumn("fetched_at", F.current_timestamp()).withColumn("query_country", F.lit("X")).write.parquet(f"{tmp_path}/university_payloads.parquet")
    with pytest.raises(Exception, match='not a complete JSON array.*77'):
        directory.json_scan(spark, str(tmp_path)).collect()
