"""Consumption loaded into a warehouse year by year, with operator ids that never change.

A load writes the operator dimension and the figures of its years into folders of its own, and then
markers that name both. Readers go by markers alone: the newest load of
a year replaces the earlier ones of that year, and a load that stopped half-way was never there, so
running it again gives the same ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import first_seen_ids
from starmart.session import run_id

OPERATORS = "operateur string, operateur_id bigint"
FIGURES = "annee int, operateur string, operateur_id bigint, region_lines bigint, region_conso double, dept_lines bigint, dept_conso double"
LOADS = "annee int, operators string, figures string, run string"


def yearly_figures(conso_region: DataFrame, conso_dept: DataFrame) -> DataFrame:
    """One row per year and operator: number of lines, consumption and first line in each extract.

    A line delivered again replaces itself. Lines are combined before the small shuffle by operator.
    """
    sides = []
    for side, lines, measure in (("region", conso_region, "conso"), ("dept", conso_dept, "consototale")):
        once = lines.select("row_no", "annee", "operateur", measure).dropDuplicates(["row_no"])
        figures = [F.count(F.lit(1)).alias(f"{side}_lines"), F.sum(measure).alias(f"{side}_conso"), F.min("row_no").alias(f"{side}_first")]
        sides.append(once.groupBy("annee", "operateur").agg(*figures))
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    measures = [c for c in both.columns if c not in ("annee", "operateur")]
    return both.groupBy("annee", "operateur").agg(*[F.max(c).alias(c) for c in measures]).fillna(0, ["region_lines", "dept_lines"])


def loads(spark: SparkSession, warehouse: str) -> list:
    """The newest complete load of every year, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse}/loads")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return []
    newest = spark.read.schema(LOADS).json(f"{warehouse}/loads").groupBy("annee").agg(F.max(F.struct("run", "operators", "figures")).alias("load"))
    return newest.select("annee", "load.*").orderBy("run").collect()


def load_years(spark: SparkSession, figures: DataFrame, warehouse: str) -> None:
    """Load ``figures`` (see :func:`yearly_figures`) of one or more years, in place of what those years had.

    Operators the warehouse lacks get the next free ids, year by year, rows without a year last: first
    those with regional lines in that year, by their first one, then the others by their first department
    line. Years loaded together therefore get the ids that loading them one after another would give.
    """
    run, done = run_id(), loads(spark, warehouse)
    known = spark.read.schema(OPERATORS).parquet(done[-1].operators) if done else spark.createDataFrame([], OPERATORS)
    start = known.agg(F.coalesce(F.max("operateur_id") + 1, F.lit(0))).first()[0] if done else 0
    # Regional operators of a year rank before its others, and both before the next year's.
    rank = F.coalesce(F.col("annee").cast("bigint") * 2, F.lit(1 << 40)) + F.col("region_first").isNull().cast("bigint")
    appeared = figures.groupBy("operateur").agg(F.min(F.struct(rank.alias("rank"), F.coalesce("region_first", "dept_first").alias("first"))).alias("at"))
    new = appeared.join(known, appeared["operateur"].eqNullSafe(known["operateur"]), "left_anti").select("operateur", "at.*")
    numbered = first_seen_ids(new, ["operateur"], "first", "operateur_id", rank="rank", start=start)
    operators, written = f"{warehouse}/operators/run={run}", f"{warehouse}/figures/run={run}"
    known.unionByName(numbered.select("operateur", "operateur_id")).write.parquet(operators)
    ids = spark.read.schema(OPERATORS).parquet(operators).withColumnRenamed("operateur", "known")
    named = figures.join(ids, F.col("operateur").eqNullSafe(F.col("known")))
    named.select(*[c.split()[0] for c in FIGURES.split(", ")]).write.parquet(written)
    marks = figures.select("annee").distinct().select("annee", F.lit(operators).alias("operators"), F.lit(written).alias("figures"), F.lit(run).alias("run"))
    marks.coalesce(1).write.mode("append").json(f"{warehouse}/loads")


def loaded_figures(spark: SparkSession, warehouse: str) -> DataFrame:
    """The figures of every year loaded so far, each from its newest load."""
    current: dict[str, list[int | None]] = {}
    for load in loads(spark, warehouse):
        current.setdefault(load.figures, []).append(load.annee)
    parts = [spark.createDataFrame([], FIGURES)] if not current else []
    for path, years in current.items():
        of_years = F.col("annee").isin([y for y in years if y is not None])
        wanted = F.when(F.col("annee").isNull(), F.lit(None in years)).otherwise(of_years)
        parts.append(spark.read.schema(FIGURES).parquet(path).where(wanted))
    return reduce(DataFrame.unionAll, parts)
