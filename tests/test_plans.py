"""Plan checks: no Python UDFs, dimensions broadcast, column pruning at the scan."""

from starmart.jobs import analysis, energy, steps


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_broadcast_dimensions_and_have_no_python(spark, sf001):
    for job in (energy.fact_conso_region, energy.fact_conso_region_keys, energy.fact_prod_energy, energy.fact_conso_dept):
        df = job(spark, sf001)
        df.collect()
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "BroadcastHashJoin" in text
        assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = energy.safe_ratio(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_no:bigint,conso:double,pdl:bigint>" in text


def test_rollup_plans_have_no_python(spark, sf001):
    for job in (analysis.elec_production_by_region, analysis.conso_by_region_year, analysis.approx_conso_per_point_quantiles):
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text


def test_step_joins_broadcast_their_lookup_and_have_no_python(spark, sf001):
    for job in (steps.lookup_join, steps.composite_join, steps.star_join):
        df = job(spark, sf001)
        df.collect()
        text = plan_text(df)
        assert "EvalPython" not in text
        assert "BroadcastHashJoin" in text
        assert "SortMergeJoin" not in text


def test_report_plans_have_no_python(spark, sf001):
    jobs = (
        steps.serial_id,
        analysis.late_gas_months,
        analysis.redelivery_inflation,
        analysis.operator_canonical_ids,
        analysis.region_energy_mix,
        analysis.biomethane_site_growth,
    )
    for job in jobs:
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text


def test_regional_rows_are_compared_by_more_tasks_the_more_there_are(spark, sf001, monkeypatch):
    from pyspark.sql import functions as F
    from starmart.jobs import analysis

    monkeypatch.setattr(analysis, "ROWS_PER_TASK", 100, raising=False)
    once = analysis.conso_region_dedup(spark, sf001)
    sizes = [r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 200 and sum(sizes) == spark.read.parquet(f"{sf001}/conso_region.parquet").distinct().count()
