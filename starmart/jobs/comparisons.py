"""Consumption, production and gas figures set side by side, and where consumption is heading.

Each source is summed on its own, to the grain of the result, before the sources meet. They then meet
in a union that is grouped once more, so no source can multiply another's figures. Re-delivered
consumption lines (equal ``row_no``) count once throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import map_codes
from starmart.plans import energy as E


def _merged(sources: list[DataFrame], key: list[str], measures: list[str]) -> DataFrame:
    """One row per ``key`` found in any source; each source has one row per key and its own measures."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    return stacked.groupBy(*key).agg(*[F.max(m).alias(m) for m in measures])


def _dept_lines(build: E.EnergyStar, *columns: str) -> DataFrame:
    return build.conso_dept.select("row_no", *columns).dropDuplicates(["row_no"])


def dept_energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Electricity and gas consumed, electricity produced, biomethane injected and the mean
    renewable-gas indicator per department and year.

    A department and year found in any source has a row; a measure without any value is NULL.
    """
    b = E.EnergyStar(spark, root, "full", store=False)
    key = ["code_departement", "annee"]
    total = lambda code: F.sum(F.when(F.col("id_filiere") == code, F.col("consototale")))
    consumed = _dept_lines(b, *key, "id_filiere", "consototale").groupBy(*key).agg(
        total(E.ENERGY_TYPE_CODES["Electricité"]).alias("elec_conso_mwh"), total(E.ENERGY_TYPE_CODES["Gaz"]).alias("gas_conso_mwh")
    )
    mwh = [F.col(f"energie_produite_annuelle_{t}_enedis_mwh") for t in E.TECHNOLOGIES]
    produced_mwh = F.when(F.coalesce(*mwh).isNotNull(), sum(F.coalesce(c, F.lit(0.0)) for c in mwh))
    produced = b.prod_elec_dept.groupBy(*key).agg(F.sum(produced_mwh).alias("elec_prod_mwh"))
    injected = b.biomethane.groupBy(*key).agg(F.sum("quantite_annuelle_injectee_en_mwh").alias("biomethane_mwh"))
    sources = [consumed, produced, injected, b.gas_yearly.select(*key, "avg_igrm")]
    known = [s.where(F.col("code_departement").isNotNull() & F.col("annee").isNotNull()) for s in sources]
    return _merged(known, key, ["elec_conso_mwh", "gas_conso_mwh", "elec_prod_mwh", "biomethane_mwh", "avg_igrm"])


def conso_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Consumption by year, region and energy type in the regional extract, in the department extract
    rolled up to regions, and the gap between them.

    Missing region and energy-type codes read -1 on both sides, so that they can be compared too.
    """
    b = E.EnergyStar(spark, root, "compact", store=False)
    key = ["annee", "code_region", "id_filiere"]
    regional = b.conso_region.select("row_no", "annee", "code_region", map_codes("filiere", E.ENERGY_TYPE_CODES, -1).alias("id_filiere"), "conso")

    def summed(lines: DataFrame, measure: str, side: str) -> DataFrame:
        coded = [F.coalesce(F.col(c), F.lit(-1)).cast("bigint").alias(c) for c in key[1:]]
        known = lines.where(F.col("annee").isNotNull()).select("annee", *coded, measure)
        return known.groupBy(*key).agg(F.count(F.lit(1)).alias(f"{side}_lines"), F.sum(measure).alias(f"{side}_conso"))

    both = [
        summed(regional.dropDuplicates(["row_no"]), "conso", "region"),
        summed(_dept_lines(b, *key, "consototale"), "consototale", "dept"),
    ]
    merged = _merged(both, key, ["region_lines", "region_conso", "dept_lines", "dept_conso"])
    return merged.fillna(0, ["region_lines", "dept_lines"]).withColumn("gap", F.col("region_conso") - F.col("dept_conso"))


def conso_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line through each department's yearly consumption per energy type, and its value
    in the year after the last one that any department reports.

    Absent years are left out of the fit. One year alone has no slope and no projection.
    """
    b = E.EnergyStar(spark, root, "full", store=False)
    area = ["code_departement", "id_filiere"]
    lines = _dept_lines(b, *area, "annee", "consototale").dropna()
    yearly = lines.groupBy(*area, "annee").agg(F.sum("consototale").alias("total"))
    fitted = yearly.groupBy(*area).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("total", "annee").alias("slope"),
        F.avg("total").alias("mean_total"),
        F.avg("annee").alias("mean_annee"),
    )
    # Rows that the fit leaves out must not move the projected year either.
    counted = b.conso_dept.select(*area, "annee", "consototale").dropna()
    fitted = fitted.withColumn("projected_annee", (counted.agg(F.max("annee")).scalar() + 1).cast("int"))
    projected = F.col("mean_total") + F.col("slope") * (F.col("projected_annee") - F.col("mean_annee"))
    return fitted.select(*area, "n_years", "slope", "projected_annee", projected.alias("projected_conso"))
