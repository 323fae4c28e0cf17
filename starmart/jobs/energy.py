"""Energy jobs: each takes a session and the folder holding the source tables, returns a DataFrame.

Column-level jobs run one function over the distinct values (or the rows) of one source
column, so that its rule can be inspected against the raw text; staging, dimension and fact
jobs return one table of the star; the profile jobs build, write and audit a whole table set.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_date as parse_date_column
from starmart.functions.numeric import nan_to_null
from starmart.functions.numeric import safe_ratio as safe_ratio_column
from starmart.functions.text import coerce_int_lenient, coerce_int_strict, map_codes as map_codes_column
from starmart.functions.text import replace_whole
from starmart.functions.text import zero_pad as zero_pad_column
from starmart.operators.columns import drop_columns as drop_named_columns
from starmart.operators.keys import first_seen_members
from starmart.plans import energy as E
from starmart.session import fresh_dir
from starmart.sources.delimited import read_csv, write_csv
from starmart.sources.publish import current_manifest
from starmart.sources.publish import publish_tables as publish
from starmart.sources.publish import table_audit as audit
from starmart.sources.tables import read_declared, read_table


def _build(spark: SparkSession, root: str, profile: str = "full", *, store: bool = True) -> E.EnergyStar:
    return E.EnergyStar(spark, root, profile, store=store)


# -- column functions over raw source columns ---------------------------------------------


def safe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Consumption per delivery point of every regional row; 0 where there are no delivery points."""
    raw = read_declared(spark, root, "conso_region", {"row_no": "bigint", "conso": "double", "pdl": "bigint"})
    return raw.select("row_no", nan_to_null("conso").alias("conso"), "pdl", safe_ratio_column("conso", "pdl").alias("ratio"))


def _distinct_text(spark: SparkSession, root: str, table: str, column: str, alias: str) -> DataFrame:
    raw = read_declared(spark, root, table, {column: "string"})
    return raw.select(F.col(column).alias(alias)).distinct()


def coerce_int_default(spark: SparkSession, root: str) -> DataFrame:
    """Lenient region-code coercion: junk and missing become 0, fractions truncate."""
    codes = _distinct_text(spark, root, "conso_region", "code_region", "code_region_text")
    return codes.select("code_region_text", coerce_int_lenient("code_region_text", default=0).alias("code_region"))


def coerce_int_nullable(spark: SparkSession, root: str) -> DataFrame:
    """Strict region-code coercion: only whole numbers survive, anything else is NULL."""
    codes = _distinct_text(spark, root, "conso_region", "code_region", "code_region_text")
    return codes.select("code_region_text", coerce_int_strict("code_region_text").alias("code_region"))


def zero_pad(spark: SparkSession, root: str) -> DataFrame:
    """Department codes of the biomethane extract left-padded to two characters."""
    codes = _distinct_text(spark, root, "biomethane_sites", "code_insee_departement", "code_text")
    return codes.select("code_text", zero_pad_column("code_text").alias("code_departement"))


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Date texts of the monthly gas indicator parsed to calendar dates."""
    dates = _distinct_text(spark, root, "gas_month_dept", "date", "date_text")
    return dates.select("date_text", parse_date_column("date_text").alias("date"))


def year_from_date(spark: SparkSession, root: str) -> DataFrame:
    """Gas indicator rows with the date column replaced by its year, geometry dropped."""
    raw = read_table(spark, root, "gas_month_dept")
    raw = drop_named_columns(raw, ["geom", "centroid"])
    raw = raw.select(*[nan_to_null(c).alias(c) if t == "double" else F.col(c) for c, t in raw.dtypes])
    return E.year_from_date(raw)


def fill_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Regional codes with typed sentinels in place of NULL."""
    staged = _build(spark, root).conso_region
    filled = E.regional_fills(staged, E.FULL)
    return filled.select("row_no", "filiere", "code_categorie_consommation", "code_naf", "code_region")


def replace_values(spark: SparkSession, root: str) -> DataFrame:
    """Industry labels with the placeholder '0' recoded by whole-value match."""
    labels = _distinct_text(spark, root, "conso_region", "libelle_secteur_naf2", "label_text")
    return labels.select("label_text", replace_whole("label_text", E.UNKNOWN_SECTOR_LABEL).alias("label"))


def map_codes(spark: SparkSession, root: str) -> DataFrame:
    """Energy-type names coded 100 (electricity), 200 (gas) or -1."""
    names = _distinct_text(spark, root, "conso_region", "filiere", "filiere_text")
    return names.select("filiere_text", map_codes_column("filiere_text", E.ENERGY_TYPE_CODES, -1).alias("id_filiere"))


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The biomethane extract without its sixteen site columns; an absent column fails the job."""
    return drop_named_columns(read_table(spark, root, "biomethane_sites"), list(E.BIOMETHANE_SITE_COLUMNS))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Dense first-seen ids for industry codes."""
    raw = read_declared(spark, root, "conso_region", {"row_no": "bigint", "code_naf": "bigint"})
    return first_seen_members([raw], ["code_naf"], "row_no", "naf_id")


def conform_keys(spark: SparkSession, root: str) -> DataFrame:
    """Department codes used by production, gas and biomethane sources, with where each occurs."""
    b = _build(spark, root)
    tagged = (
        b.prod_elec_dept.select("code_departement", F.lit(0).alias("src"))
        .unionByName(b.gas_month_dept.select(F.col("code_officiel_departement").alias("code_departement"), F.lit(1).alias("src")))
        .unionByName(b.biomethane.select("code_departement", F.lit(2).alias("src")))
    )
    return tagged.groupBy("code_departement").agg(
        F.max(F.col("src") == 0).alias("in_prod_elec"),
        F.max(F.col("src") == 1).alias("in_gas"),
        F.max(F.col("src") == 2).alias("in_biomethane"),
    )


# -- staging -------------------------------------------------------------------------------


def stg_conso_region_full(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full").conso_region


def stg_conso_region_compact(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact").conso_region


def stg_conso_dept_full(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full").conso_dept


def stg_conso_dept_compact(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact").conso_dept


def stg_prod_elec_dept(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).prod_elec_dept


def stg_prod_elec_region(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).prod_elec_region


def stg_prod_gaz_dept(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).gas_month_dept


def stg_prod_gaz_region(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).gas_month_region


def stg_biomethane(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).biomethane


# -- dimensions ----------------------------------------------------------------------------


def dim_annee(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, store=False).dim_annee


def dim_operateur(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, store=False).dim_operateur


def dim_domaine_tension_full(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full", store=False).dim_domaine_tension


def dim_domaine_tension_compact(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact", store=False).dim_domaine_tension


def dim_category_consommation(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, store=False).dim_category_consommation


def dim_secteur_naf_full(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full", store=False).dim_secteur_naf


def dim_secteur_naf_compact(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact", store=False).dim_secteur_naf


def dim_grand_secteur(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, store=False).dim_grand_secteur


def dim_filiere_full(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full", store=False).dim_filiere


def dim_filiere_compact(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact", store=False).dim_filiere


def dim_departement(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, store=False).dim_departement


def dim_region(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, store=False).dim_region


# -- facts ---------------------------------------------------------------------------------


def fact_conso_dept(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full").fact_conso_dept()


def fact_conso_region(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full").fact_conso_region()


def fact_prod_elec(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full").fact_prod_elec()


def fact_prod_gaz(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "full").fact_prod_gaz()


def fact_conso_dept_quality(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact").fact_conso_dept()


def fact_conso_region_keys(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact").fact_conso_region()


def gas_yearly(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact", store=False).gas_yearly


def fact_prod_energy(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, "compact").fact_prod_energy()


# -- whole profiles: build, write, read back, audit ----------------------------------------

FULL_TABLES: tuple[str, ...] = E.DIMENSION_NAMES + tuple(E.FULL.fact_names)
COMPACT_TABLES: tuple[str, ...] = E.DIMENSION_NAMES + tuple(E.COMPACT.fact_names)


def build_and_publish(
    spark: SparkSession, root: str, out_root: str, profile: str, source_format: str = "parquet"
) -> tuple[DataFrame, dict[str, T.StructType]]:
    """Build every table of ``profile`` from the sources under ``root`` and publish them under
    ``out_root``; returns the manifest and each table's schema.

    Every source of the profile is read by its declared columns and written as a staged table first,
    so an unreadable row in any of them fails the job; all else is built from the staged tables. They and
    the other tables on the way are removed at the end: only published tables and manifests stay.
    """
    build = E.EnergyStar(spark, root, profile, source_format=source_format)
    try:
        build.check_sources()
        build.stage_all()
        tables = build.tables()
        schemas = {name: df.schema for name, df in tables.items()}
        manifest = publish(spark, tables, out_root, profile)
        return spark.createDataFrame(manifest.collect(), manifest.schema), schemas
    finally:
        build.close()


def run_profile(spark: SparkSession, root: str, out_root: str, profile: str, source_format: str = "parquet") -> DataFrame:
    """Build and publish a profile, read the compact facts back, and audit the published set."""
    manifest, schemas = build_and_publish(spark, root, out_root, profile, source_format)
    if profile == "compact":
        check_readback(readback(spark, out_root, schemas), manifest)
    return audit(spark, out_root, profile, FULL_TABLES if profile == "full" else COMPACT_TABLES)


def readback(spark: SparkSession, out_root: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """Read the three compact facts back with their declared schemas: name, rows, columns."""
    def read_one(name: str) -> tuple[str, int, int]:
        df = read_csv(spark, _published_location(spark, out_root, "compact", name), schemas[name])
        return name, df.count(), len(df.columns)

    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(read_one, E.COMPACT.fact_names))
    schema = "table_name string, n_rows bigint, n_columns int"
    return spark.createDataFrame(rows, schema)


def check_readback(read: DataFrame, manifest: DataFrame) -> None:
    written = {r["table_name"]: r["n_rows"] for r in manifest.collect()}
    for r in read.collect():
        if written.get(r["table_name"]) != r["n_rows"]:
            raise RuntimeError(f"{r['table_name']}: wrote {written.get(r['table_name'])} rows, read back {r['n_rows']}")


def _published_location(spark: SparkSession, out_root: str, profile: str, name: str) -> str:
    rows = current_manifest(spark, out_root, profile).where(F.col("table_name") == name).collect()
    if not rows:
        raise FileNotFoundError(f"{name} is not published under {out_root}/{profile}")
    return rows[0]["location"]


def energy_star_full(spark: SparkSession, root: str) -> DataFrame:
    """Daily full-profile job: seven sources to thirteen published tables; returns their audit."""
    return run_profile(spark, root, fresh_dir(spark, "energy_star"), "full")


def energy_star_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact-profile job: six sources to twelve published tables, facts read back; returns the audit."""
    return run_profile(spark, root, fresh_dir(spark, "energy_star"), "compact")


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the thirteen full-profile tables under a new root; returns the manifest."""
    manifest, _ = build_and_publish(spark, root, fresh_dir(spark, "publish"), "full")
    return manifest


def audit_compact(spark: SparkSession, out_root: str) -> DataFrame:
    """Audit the compact set that an earlier run published under ``out_root``, without building anything."""
    return audit(spark, out_root, "compact", COMPACT_TABLES + ("fact_prod_gaz",))


def table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit a published compact set against its twelve names plus the full-only biomethane fact."""
    out_root = fresh_dir(spark, "audit")
    build_and_publish(spark, root, out_root, "compact")
    return audit_compact(spark, out_root)


def csv_readback(spark: SparkSession, root: str) -> DataFrame:
    """Publish the compact set, then re-read its three facts with their declared schemas."""
    out_root = fresh_dir(spark, "readback")
    manifest, schemas = build_and_publish(spark, root, out_root, "compact")
    read = readback(spark, out_root, schemas)
    check_readback(read, manifest)
    return read


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged regional table as comma-separated text and read it back unchanged."""
    staged = _build(spark, root, "full").conso_region
    path = fresh_dir(spark, "csv_sink")
    write_csv(staged, path)
    return read_csv(spark, path, staged.schema)

