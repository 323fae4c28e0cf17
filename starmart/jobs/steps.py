"""Single-step jobs: each applies one building block of the star build to whole source tables.

The star build chains checked projections, renames, keyed lookups, grouped statistics and id
sequences. These jobs run one block at a time over the full tables it reads, so that its rule
can be inspected and tested apart from the rest of the build, at the same scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import cast_to_string as cast_to_string_column
from starmart.operators.aggregates import group_stats as grouped
from starmart.operators.columns import rename_columns as rename
from starmart.operators.columns import select_columns as select_named
from starmart.operators.joins import lookup_join as lookup
from starmart.operators.keys import add_unknown_member as add_member
from starmart.operators.keys import distinct_rows as distinct_of
from starmart.operators.keys import number_rows
from starmart.plans import energy as E
from starmart.sources.tables import read_declared


def _build(spark: SparkSession, root: str, profile: str = "full") -> E.EnergyStar:
    return E.EnergyStar(spark, root, profile)


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """Staged department consumption lines cut to line, year, department, operator and the
    per-sector consumption and delivery points, in that order; an absent column fails the job."""
    b = _build(spark, root)
    names = ["row_no", "annee", "code_departement", "operateur", *E.FACT_CONSO_DEPT_MEASURES, "consototale"]
    return select_named(b.conso_dept, names)


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Biomethane site rows with the INSEE department code under the star's name ``code_departement``."""
    raw = read_declared(
        spark, root, "biomethane_sites", {"row_no": "bigint", "annee": "int", "code_insee_departement": "string"}
    )
    return rename(raw, {"code_insee_departement": "code_departement"})


def cast_to_string(spark: SparkSession, root: str) -> DataFrame:
    """Integer region codes of department consumption beside their text form (NULL stays NULL)."""
    raw = read_declared(spark, root, "conso_dept", {"code_region": "bigint"})
    return raw.select("code_region", cast_to_string_column("code_region").alias("code_region_text")).distinct()


def lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Every staged department consumption line with the id of its operator in the operator
    dimension; NULL operators match the NULL member, an unmatched operator keeps a NULL id."""
    b = _build(spark, root)
    operators = b.dim_operateur
    lines = b.conso_dept.select("row_no", "annee", "operateur")
    return lookup(lines, operators, ["operateur"], ["operateur_id"])


def composite_join(spark: SparkSession, root: str) -> DataFrame:
    """Department electricity production lines with the yearly renewable-gas statistics of their
    department, matched on (year, department); lines without gas figures keep NULLs."""
    b = _build(spark, root, "compact")
    stats = b.gas_yearly
    lines = b.prod_elec_dept.select("row_no", "annee", "code_departement", "domaine_de_tension")
    return lookup(
        lines,
        stats,
        ["annee", "code_departement"],
        ["min_igrm", "avg_igrm", "max_igrm"],
        null_safe=False,
    )


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Department consumption lines read through the star: a chain of left joins of each staged
    line to the operator, department and energy-type dimensions, keeping each member's id and
    labels beside the line's total consumption.

    Every join matches on the key alone, null-safe, so a key held by two dimension members
    copies the line once per member; the row count is that of the department fact.
    """
    b = _build(spark, root)
    lines = b.conso_dept.select("row_no", "annee", "operateur", "code_departement", "id_filiere", "consototale")
    operators, departments, energy_types = b.dimensions("dim_operateur", "dim_departement", "dim_filiere")
    f = lookup(lines, operators, ["operateur"], ["operateur_id"])
    f = lookup(
        f, departments, ["code_departement"], ["libelle_departement", "code_region"]
    )
    f = lookup(f, energy_types, ["id_filiere"], ["filiere"])
    return f.select(
        "row_no",
        "annee",
        "operateur_id",
        "operateur",
        "id_filiere",
        "filiere",
        "code_departement",
        "libelle_departement",
        "code_region",
        "consototale",
    )


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Which operator delivered which energy type in which year, from the regional lines; NULL
    counts as a value of its own."""
    b = _build(spark, root)
    return distinct_of(b.conso_region, ["annee", "operateur", "filiere"])


def group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum total consumption of department lines per department and year,
    with the number of lines; lines missing the department or year are left out, and missing
    totals are skipped."""
    b = _build(spark, root)
    return grouped(
        b.conso_dept,
        ["code_departement", "annee"],
        {
            "avg_consototale": ("consototale", "avg"),
            "min_consototale": ("consototale", "min"),
            "max_consototale": ("consototale", "max"),
        },
        row_count="lines",
    )


def serial_id(spark: SparkSession, root: str) -> DataFrame:
    """A register of every delivered consumption line with a gap-free 1-based id: regional lines
    first in line order, then the department lines appended with ids continuing past the
    register's largest id. Copies of a re-delivered line each get their own id.
    """
    sources = (("region", "conso_region"), ("department", "conso_dept"))
    lines = [read_declared(spark, root, table, {"row_no": "bigint"}).select(F.lit(i).alias("rank"), F.lit(name).alias("source"), "row_no") for i, (name, table) in enumerate(sources)]
    return number_rows(lines[0].unionByName(lines[1]), ["rank", "row_no"], "id").select("source", "row_no", "id")


def add_unknown_member(spark: SparkSession, root: str) -> DataFrame:
    """The region dimension with the member ``(-1, 'unknown')`` appended, the member that the
    compact regional fact's sentinel region code -1 points at."""
    b = _build(spark, root, "compact")
    return add_member(b.dim_region, {"code_region": -1, "libelle_region": "unknown"})
