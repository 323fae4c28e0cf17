"""Jobs that load the warehouse with care: year by year, or only facts whose lookups are sound."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import energy as E
from starmart.plans import yearly_load
from starmart.session import Workspace, fresh_dir, work_dir

#: For each full-profile fact, the dimensions it looks up and the key of each.
STRICT_LOOKUPS: dict[str, dict[str, str]] = {
    "fact_conso_dept": {
        "dim_operateur": "operateur",
        "dim_departement": "code_departement",
        "dim_filiere_full": "id_filiere",
        "dim_annee": "annee",
    },
    "fact_conso_region": {
        "dim_operateur": "operateur",
        "dim_grand_secteur": "code_grand_secteur",
        "dim_filiere_full": "filiere",
        "dim_region": "code_region",
        "dim_category_consommation": "code_categorie_consommation",
        "dim_secteur_naf_full": "code_naf",
        "dim_annee": "annee",
    },
    "fact_prod_elec": {"dim_domaine_tension_full": "domaine_de_tension", "dim_annee": "annee"},
    "fact_prod_gaz": {"dim_annee": "annee"},
}


def load_years_in_turn(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Load every year of both consumption extracts into ``warehouse``, one after another, rows without a year last.

    The warehouse may hold earlier loads: operators keep the ids they have there, each year replaces only its
    own figures, and a run that stopped half-way is simply started again. Returns all figures loaded so far.
    """
    work = Workspace(spark, "yearly_load")
    build = E.EnergyStar(spark, root, "full", store=False)
    figures = work.keep(yearly_load.yearly_figures(build.conso_region, build.conso_dept), "delivered")
    for year in figures.select("annee").distinct().orderBy(F.asc_nulls_last("annee")).collect():
        yearly_load.load_years(spark, figures.where(F.col("annee").eqNullSafe(F.lit(year.annee))), warehouse)
    work.close()
    return yearly_load.loaded_figures(spark, warehouse)


def energy_star_yearly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load both consumption extracts year by year into the lasting warehouse of the folder ``root``.

    It lies under the shared work folder, and the next run over the same folder goes on from it.
    """
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return load_years_in_turn(spark, root, f"{work_dir(spark)}/warehouse/{name}")


def load_strict_facts(spark: SparkSession, build: E.EnergyStar, folder: str) -> DataFrame:
    """Write the facts whose dimension keys are all single to ``<folder>/<fact>``; report every lookup.

    A key that several members hold would multiply fact rows, so that fact is refused. The keys are
    named in ``<folder>/refusals``: ``fact``, ``dimension`` and ``key_value`` (NULL being a value).
    """
    build.prepare()
    checks = []
    for fact, lookups in STRICT_LOOKUPS.items():
        for dimension, key in lookups.items():
            members = getattr(build, dimension.removesuffix("_full")).groupBy(F.col(key).cast("string").alias("key_value")).count()
            checks.append(members.where("count > 1").select(F.lit(fact).alias("fact"), F.lit(dimension).alias("dimension"), "key_value"))
    reduce(DataFrame.unionAll, checks).write.parquet(f"{folder}/refusals")
    refusals = spark.read.schema("fact string, dimension string, key_value string").parquet(f"{folder}/refusals")
    doubled = {(r.fact, r.dimension): r["count"] for r in refusals.groupBy("fact", "dimension").count().collect()}
    rows = []
    for fact, lookups in STRICT_LOOKUPS.items():
        n_rows = None
        published = not any((fact, dimension) in doubled for dimension in lookups)
        if published:
            getattr(build, fact)().write.parquet(f"{folder}/{fact}")
            n_rows = spark.read.parquet(f"{folder}/{fact}").count()
        rows += [(fact, dimension, doubled.get((fact, dimension), 0), published, n_rows) for dimension in lookups]
    return spark.createDataFrame(rows, "fact string, dimension string, doubled_keys bigint, published boolean, n_rows bigint")


def energy_star_strict(spark: SparkSession, root: str) -> DataFrame:
    """The four full-profile facts, each refused when a dimension key would multiply its rows."""
    return load_strict_facts(spark, E.EnergyStar(spark, root, "full"), fresh_dir(spark, "strict"))
