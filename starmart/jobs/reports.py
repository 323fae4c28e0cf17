"""Consumption at every level with its subtotals, industry figures per department, and the monthly gas series.

Re-delivered consumption lines (equal ``row_no``) count once throughout.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.numeric import safe_ratio
from starmart.functions.text import map_codes
from starmart.plans import energy as E

#: Sector of the department extract for each broad-sector code of the regional one; any other code is unassigned.
SECTOR_OF_CODE: dict[str, str] = {"A": "a", "I": "i", "T": "t", "R": "r"}


def _by_sector(lines: DataFrame, keep: list[str], measures: list[str]) -> DataFrame:
    """One row per line and sector, with that sector's ``measures``."""
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("sector"), *[F.col(f"{m}{s}").alias(m) for m in measures]) for s in E.SECTORS]))
    return lines.select(*keep, each.alias("of")).select(*keep, "of.*")


def conso_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly consumption of the country, each region and each department, by energy type and sector, with all subtotals.

    Lines are summed to departments first; one grouping then makes every level and subtotal from those sums.
    """
    b = E.EnergyStar(spark, root, "full", store=False)
    key = ["annee", "code_region", "code_departement", "id_filiere"]
    measures = [f"{m}{s}" for s in E.SECTORS for m in ("conso", "pdl")]
    lines = b.conso_dept.where("annee is not null").select("row_no", *key, *measures).dropDuplicates(["row_no"])
    summed = lines.groupBy(*key).agg(*[F.sum(m).alias(m) for m in measures])
    areas = {"country": [], "region": ["code_region"], "department": ["code_departement"]}
    sets = [["annee", *area, *energy, *sector] for area, energy, sector in product(areas.values(), ([], ["id_filiere"]), ([], ["sector"]))]
    columns = [*key, "sector"]
    grouped = _by_sector(summed, key, ["conso", "pdl"]).groupingSets([[F.col(c) for c in s] for s in sets], *map(F.col, columns))
    given = lambda c: F.grouping(c) == 0  # else the row is a subtotal over c, and its NULL no value
    report = grouped.agg(F.sum("conso").alias("conso"), F.sum("pdl").alias("pdl"), *[given(c).alias(f"by_{c}") for c in columns[1:]])
    return report.select(
        "annee",
        F.when(F.col("by_code_region"), "region").when(F.col("by_code_departement"), "department").otherwise("country").alias("level"),
        F.when(F.col("by_code_region"), F.col("code_region").cast("string")).when(F.col("by_code_departement"), F.col("code_departement")).alias("code"),
        F.when(F.col("by_id_filiere"), F.col("id_filiere").cast("string")).otherwise("all").alias("energy"),
        F.when(F.col("by_sector"), F.col("sector")).otherwise("all").alias("sector"),
        "conso",
        "pdl",
        safe_ratio("conso", "pdl").alias("conso_per_pdl"),
    )


def dept_industry_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Each department's yearly consumption per industry, estimated from the regional industry figures.

    A figure is divided among the region's departments in proportion to what they consume in the same
    year, energy type and broad sector, so the estimates add up to it. One that no department can take
    stays whole, without a department.
    """
    regional, b = E.EnergyStar(spark, root, "compact", store=False), E.EnergyStar(spark, root, "full", store=False)
    key = ["annee", "code_region", "id_filiere", "sector"]
    coded = [
        F.col("code_region").cast("bigint").alias("code_region"),
        F.col("code_naf").cast("bigint").alias("code_naf"),
        map_codes("filiere", E.ENERGY_TYPE_CODES, -1).cast("bigint").alias("id_filiere"),
        reduce(lambda w, item: w.when(F.col("code_grand_secteur") == item[0], item[1]), SECTOR_OF_CODE.items(), F).otherwise("na").alias("sector"),
    ]
    once = regional.conso_region.where("annee is not null").select("row_no", "annee", *coded, "conso").dropDuplicates(["row_no"])
    figures = once.groupBy(*key, "code_naf").agg(F.sum("conso").alias("figure")).where("figure is not null")

    columns = ["annee", "code_region", "code_departement", "id_filiere"]
    lines = b.conso_dept.where("annee is not null and code_departement is not null").select("row_no", *columns, *[f"conso{s}" for s in E.SECTORS])
    weights = _by_sector(lines.dropDuplicates(["row_no"]), columns, ["conso"]).groupBy(*columns, "sector").agg(F.sum("conso").alias("weight")).where("weight > 0")
    departments = weights.groupBy(*key).agg(F.collect_list(F.struct("code_departement", "weight")).alias("departments"), F.sum("weight").alias("whole"))

    joined = figures.join(departments.withColumn("id_filiere", F.col("id_filiere").cast("bigint")), key, "left")
    each = joined.select(*key, "code_naf", "figure", "whole", F.explode_outer("departments").alias("of"))
    estimate = F.coalesce(F.col("figure") * (F.col("of.weight") / F.col("whole")), F.col("figure"))
    return each.select("annee", "code_region", "of.code_departement", "id_filiere", "sector", "code_naf", estimate.alias("conso_estimate"))


def gas_month_series(spark: SparkSession, root: str) -> DataFrame:
    """Every month of every department from its first gas report to its last, with the renewable share of twelve months.

    The last of several reports of a month counts. Months without a report have a row too, so twelve rows
    are always twelve months; those that lack a value are left out of the share.
    """
    gas = E.EnergyStar(spark, root, "full", store=False).gas_month_dept
    code, month = F.col("code_officiel_departement").alias("code_departement"), F.trunc(parse_date("date"), "month").alias("month")
    values = {"biomethane_gwh": "production_biomethane_gwh", "gas_gwh": "consommation_gaz_gwh"}
    rows = gas.where("code_officiel_departement is not null and date is not null").select(code, month, "row_no", *[F.col(c).alias(n) for n, c in values.items()])
    latest = rows.groupBy("code_departement", "month").agg(F.max_by(F.struct(*values), "row_no").alias("last"))
    reports = latest.select("code_departement", "month", F.lit(True).alias("reported"), "last.*")
    spans = reports.groupBy("code_departement").agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    series = spans.select("code_departement", F.explode("months").alias("month")).join(reports, ["code_departement", "month"], "left")
    year = Window.partitionBy("code_departement").orderBy("month").rowsBetween(-11, 0)
    both = F.col("biomethane_gwh").isNotNull() & F.col("gas_gwh").isNotNull()
    total = lambda c: F.sum(F.when(both, F.col(c))).over(year)
    return series.select(
        "code_departement",
        "month",
        F.coalesce("reported", F.lit(False)).alias("reported"),
        *values,
        F.count(F.when(both, 1)).over(year).alias("months_12m"),
        F.try_divide(total("biomethane_gwh") * 100, total("gas_gwh")).alias("share_12m"),
    )
