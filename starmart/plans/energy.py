"""The regional energy star schema: source declarations, two profiles, staging, dimensions, facts.

Seven yearly or monthly open-data extracts (regional and department consumption, electricity
production by department and region, renewable-gas indicators by department and region,
biomethane injection per site) are cleaned and turned into nine conformed dimensions and a
handful of facts at source grain. Two profiles build the schema with different rules; their
differences are data in :class:`Profile`, not separate code paths:

* **full** (daily job): unknown region codes become 0, regional rows get consumption per
  delivery point, the energy-type dimension gets an appended ``(-1, 'unknown')`` member, and a
  biomethane fact is added.
* **compact**: unknown region codes become NULL (then -1 in the fact), the industry label '0'
  reads 'UNKNOWN_SECTOR', department facts keep their quality indexes, and the production fact
  carries each year's renewable-gas statistics.

Facts are left joins of staged rows to dimensions, null-safe and case-sensitive. A dimension
is distinct on code and label but joined on the code alone, so a code with two labels copies
its fact rows; that multiplication is kept on purpose, because it is what the published
tables have always contained. Spark broadcasts a dimension by its size in bytes; fact rows are
never shuffled for a dimension lookup while it is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date, year_of
from starmart.functions.numeric import safe_ratio
from starmart.functions.text import coerce_int_lenient, coerce_int_strict, map_codes, null_if_missing, zero_pad
from starmart.operators.aggregates import group_stats
from starmart.operators.columns import clean_cells, drop_columns, fill_nulls, rename_columns, replace_values
from starmart.operators.joins import fan_out, lookup_join
from starmart.operators.keys import add_unknown_member, conform_keys, distinct_rows, first_seen_members, members_by_set
from starmart.session import Workspace
from starmart.sources.delimited import read_delimited_table
from starmart.sources.tables import read_declared

# Consumption sectors of the department extract, in output order: agriculture, unassigned,
# industry, tertiary, residential.
SECTORS: tuple[str, ...] = ("a", "na", "i", "t", "r")
# Electricity production technologies, in output order.
TECHNOLOGIES: tuple[str, ...] = (
    "photovoltaique",
    "eolien",
    "hydraulique",
    "bio_energie",
    "cogeneration",
    "autres_filieres",
)

# ---------------------------------------------------------------------------------------------
# Source declarations: column name -> Spark SQL type, in source order.

CONSO_REGION: dict[str, str] = {
    "row_no": "bigint",
    "annee": "int",
    "operateur": "string",
    "filiere": "string",
    "code_region": "string",
    "libelle_region": "string",
    "code_grand_secteur": "string",
    "libelle_grand_secteur": "string",
    "code_categorie_consommation": "string",
    "libelle_categorie_consommation": "string",
    "code_naf": "bigint",
    "libelle_secteur_naf2": "string",
    "conso": "double",
    "pdl": "bigint",
    "nombre_mailles_secretisees": "bigint",
}

CONSO_DEPT: dict[str, str] = {
    "row_no": "bigint",
    "annee": "int",
    "operateur": "string",
    "id_filiere": "bigint",
    "filiere": "string",
    "code_departement": "string",
    "libelle_departement": "string",
    "code_region": "bigint",
    "libelle_region": "string",
    **{
        name: t
        for s in SECTORS
        for name, t in (
            (f"conso{s}", "double"),
            (f"pdl{s}", "bigint"),
            (f"indqual{s}", "double"),
            (f"nombre_maille_secretisees_{s}", "bigint"),
        )
    },
    "consototale": "double",
    "geom": "string",
}

PROD_ELEC_DEPT: dict[str, str] = {
    "row_no": "bigint",
    "annee": "int",
    "code_departement": "string",
    "domaine_de_tension": "string",
    **{
        name: t
        for tech in TECHNOLOGIES
        for name, t in (
            (f"nb_sites_{tech}_enedis", "bigint"),
            (f"energie_produite_annuelle_{tech}_enedis_mwh", "double"),
        )
    },
    "geom": "string",
    "geo_point_2d": "string",
}

PROD_ELEC_REGION: dict[str, str] = {
    "row_no": "bigint",
    "annee": "int",
    "code_region": "string",
    "libelle_region": "string",
    "domaine_de_tension": "string",
    "nb_sites": "bigint",
    "energie_produite_annuelle_mwh": "double",
    "geom": "string",
    "geo_point_2d": "string",
}

GAS_MONTH_DEPT: dict[str, str] = {
    "row_no": "bigint",
    "date": "string",
    "code_officiel_departement": "string",
    "nom_officiel_departement": "string",
    "code_officiel_region": "string",
    "igrm": "double",
    "production_biomethane_gwh": "double",
    "consommation_gaz_gwh": "double",
    "geom": "string",
    "centroid": "string",
}

GAS_MONTH_REGION: dict[str, str] = {
    "row_no": "bigint",
    "date": "string",
    "code_officiel_region": "string",
    "nom_officiel_region": "string",
    "igrm": "double",
    "production_biomethane_gwh": "double",
    "consommation_gaz_gwh": "double",
    "geom": "string",
    "centroid": "string",
}

# Per-site descriptive columns of the biomethane extract, dropped before staging.
BIOMETHANE_SITE_COLUMNS: tuple[str, ...] = (
    "id_unique_projet",
    "region",
    "code_insee_region",
    "departement",
    "epci",
    "code_insee_epci",
    "commune",
    "code_insee_commune",
    "nom_iris_de_raccordement",
    "code_insee_iris_de_raccordement",
    "nom_de_l_installation",
    "typologie",
    "date_de_premiere_injection",
    "capacite_d_injection_au_31_12_en_nm3_h",
    "statut",
    "geolocalisation",
)

BIOMETHANE: dict[str, str] = {
    "row_no": "bigint",
    "id_unique_projet": "bigint",
    "nom_de_l_installation": "string",
    "region": "string",
    "code_insee_region": "string",
    "departement": "string",
    "code_insee_departement": "string",
    "epci": "string",
    "code_insee_epci": "string",
    "commune": "string",
    "code_insee_commune": "string",
    "nom_iris_de_raccordement": "string",
    "code_insee_iris_de_raccordement": "string",
    "typologie": "string",
    "date_de_premiere_injection": "string",
    "capacite_d_injection_au_31_12_en_nm3_h": "double",
    "statut": "string",
    "annee": "int",
    "quantite_annuelle_injectee_en_mwh": "double",
    "geolocalisation": "string",
}

# Source table name -> declaration.
SOURCES: dict[str, dict[str, str]] = {
    "conso_region": CONSO_REGION,
    "conso_dept": CONSO_DEPT,
    "prod_elec_dept": PROD_ELEC_DEPT,
    "prod_elec_region": PROD_ELEC_REGION,
    "gas_month_dept": GAS_MONTH_DEPT,
    "gas_month_region": GAS_MONTH_REGION,
    "biomethane_sites": BIOMETHANE,
}

# Energy-type names as coded in the compact regional fact: exact text, precomposed 'é'.
ENERGY_TYPE_CODES: dict[str, int] = {"Electricité": 100, "Gaz": 200}
# Placeholder industry label recoded by the compact profile.
UNKNOWN_SECTOR_LABEL: dict[str, str] = {"0": "UNKNOWN_SECTOR"}


# ---------------------------------------------------------------------------------------------
# Profiles


@dataclass(frozen=True)
class Profile:
    """Everything that differs between the two ways of building the schema."""

    name: str
    region_code_default: int | None  # value for an unparsable region code; None keeps NULL
    region_code_whole_only: bool  # accept only whole numbers ('12.7' is not a region code)
    ratio_column: bool  # add consumption per delivery point to regional rows
    strip_names: bool  # match regional column names after removing surrounding spaces
    naf_label_recode: dict[str, str]
    keep_quality: bool  # keep the department quality indexes
    unknown_filiere: tuple[int, str] | None  # member appended to the energy-type dimension
    voltage_id: str
    voltage_id_first: bool
    biomethane: bool
    fact_names: dict[str, str] = field(default_factory=dict)  # published name -> builder
    sources: tuple[str, ...] = ()


FULL = Profile(
    name="full",
    region_code_default=0,
    region_code_whole_only=False,
    ratio_column=True,
    strip_names=False,
    naf_label_recode={},
    keep_quality=False,
    unknown_filiere=(-1, "unknown"),
    voltage_id="id_domaine_tension",
    voltage_id_first=True,
    biomethane=True,
    fact_names={
        "fact_conso_dept": "fact_conso_dept",
        "fact_conso_region": "fact_conso_region",
        "fact_prod_elec": "fact_prod_elec",
        "fact_prod_gaz": "fact_prod_gaz",
    },
    sources=tuple(SOURCES),
)

COMPACT = Profile(
    name="compact",
    region_code_default=None,
    region_code_whole_only=True,
    ratio_column=False,
    strip_names=True,
    naf_label_recode=UNKNOWN_SECTOR_LABEL,
    keep_quality=True,
    unknown_filiere=None,
    voltage_id="domaine_tension_id",
    voltage_id_first=False,
    biomethane=False,
    fact_names={
        "fact_table_conso_energy_dept": "fact_conso_dept_quality",
        "fact_table_conso_energy_region": "fact_conso_region_keys",
        "fact_table_prod_energy": "fact_prod_energy",
    },
    sources=tuple(s for s in SOURCES if s != "biomethane_sites"),
)

PROFILES = {"full": FULL, "compact": COMPACT}

DIMENSION_NAMES: tuple[str, ...] = (
    "dim_annee",
    "dim_operateur",
    "dim_domaine_tension",
    "dim_category_consommation",
    "dim_secteur_naf",
    "dim_grand_secteur",
    "dim_filiere",
    "dim_departement",
    "dim_region",
)


# What each dimension takes from which staged source: the columns of its members.
DIMENSION_MEMBERS: dict[str, dict[str, tuple[str, ...]]] = {
    "dim_annee": {"conso_region": ("annee",), "conso_dept": ("annee",), "prod_elec_dept": ("annee",)},
    "dim_operateur": {"conso_region": ("operateur",), "conso_dept": ("operateur",)},
    "dim_domaine_tension": {"prod_elec_region": ("domaine_de_tension",)},
    "dim_category_consommation": {"conso_region": ("code_categorie_consommation", "libelle_categorie_consommation")},
    "dim_secteur_naf": {"conso_region": ("code_naf", "libelle_secteur_naf2")},
    "dim_grand_secteur": {"conso_region": ("code_grand_secteur", "libelle_grand_secteur")},
    "dim_filiere": {"conso_dept": ("id_filiere", "filiere")},
    "dim_departement": {"conso_dept": ("code_departement", "libelle_departement", "code_region")},
    "dim_region": {"conso_dept": ("code_region", "libelle_region")},
}


# ---------------------------------------------------------------------------------------------
# Staging: one function per source, raw (declared columns) -> staged


def stage_conso_region(raw: DataFrame, profile: Profile) -> DataFrame:
    """Regional consumption: missing tokens and NaN as NULL, numeric region codes, secrecy count dropped."""
    df = clean_cells(drop_columns(raw, ["nombre_mailles_secretisees"]))
    if profile.region_code_whole_only:
        code = coerce_int_strict("code_region")
    else:
        code = coerce_int_lenient("code_region", default=profile.region_code_default)
    df = df.withColumn("code_region", code)
    if profile.naf_label_recode:
        df = replace_values(df, "libelle_secteur_naf2", profile.naf_label_recode)
    columns = [c for c in CONSO_REGION if c != "nombre_mailles_secretisees"]
    if profile.ratio_column:
        df = df.withColumn("conso_per_pdl", safe_ratio("conso", "pdl"))
        columns.append("conso_per_pdl")
    return df.select(*columns)


def stage_conso_dept(raw: DataFrame, profile: Profile) -> DataFrame:
    """Department consumption: secrecy counts and geometry dropped; quality indexes per profile."""
    dropped = [f"nombre_maille_secretisees_{s}" for s in SECTORS] + ["geom"]
    if not profile.keep_quality:
        dropped += [f"indqual{s}" for s in SECTORS]
    return clean_cells(drop_columns(raw, dropped))


def stage_without(raw: DataFrame, dropped: list[str]) -> DataFrame:
    """Generic staging: drop the named (geometry) columns, missing tokens and NaN as NULL."""
    return clean_cells(drop_columns(raw, dropped))


def stage_biomethane(raw: DataFrame) -> DataFrame:
    """Biomethane per site and year: site columns dropped, department code renamed and padded."""
    df = drop_columns(raw, list(BIOMETHANE_SITE_COLUMNS))
    df = rename_columns(df, {"code_insee_departement": "code_departement"})
    df = clean_cells(df).withColumn("code_departement", zero_pad(null_if_missing("code_departement")))
    return df.select("row_no", "code_departement", "annee", "quantite_annuelle_injectee_en_mwh")


def gas_yearly(staged_gas: DataFrame, code: str = "code_officiel_departement", out_code: str = "code_departement") -> DataFrame:
    """Yearly mean, minimum and maximum of the monthly renewable-gas indicator per area.

    Rows with a NULL area code or date are left out; NaN counts as missing.
    """
    df = staged_gas.where(F.col(code).isNotNull() & F.col("date").isNotNull()).select(
        F.col(code).alias(out_code), year_of("date").alias("annee"), "igrm"
    )
    return group_stats(
        df,
        [out_code, "annee"],
        {"avg_igrm": ("igrm", "avg"), "min_igrm": ("igrm", "min"), "max_igrm": ("igrm", "max")},
    )


def year_from_date(df: DataFrame, column: str = "date", out: str = "date_annee") -> DataFrame:
    """When ``column`` exists, replace it by its calendar year under ``out`` (added last)."""
    if column not in df.columns:
        return df
    return df.withColumn(out, F.year(parse_date(column)).cast("int")).drop(column)


# ---------------------------------------------------------------------------------------------
# Dimensions


def dim_annee(conso_region: DataFrame, conso_dept: DataFrame, prod_elec_dept: DataFrame) -> DataFrame:
    return conform_keys([conso_region.select("annee"), conso_dept.select("annee"), prod_elec_dept.select("annee")])


def dim_operateur(conso_region: DataFrame, conso_dept: DataFrame) -> DataFrame:
    """Operators with first-seen ids: regional operators first, then department-only ones."""
    return first_seen_members([conso_region, conso_dept], ["operateur"], "row_no", "operateur_id")


def dim_domaine_tension(prod_elec_region: DataFrame, profile: Profile) -> DataFrame:
    ids = first_seen_members([prod_elec_region], ["domaine_de_tension"], "row_no", profile.voltage_id)
    if profile.voltage_id_first:
        return ids.select(profile.voltage_id, "domaine_de_tension")
    return ids.select("domaine_de_tension", profile.voltage_id)


def dim_category_consommation(conso_region: DataFrame) -> DataFrame:
    return distinct_rows(conso_region, ["code_categorie_consommation", "libelle_categorie_consommation"])


def dim_secteur_naf(conso_region: DataFrame) -> DataFrame:
    return distinct_rows(conso_region, ["code_naf", "libelle_secteur_naf2"])


def dim_grand_secteur(conso_region: DataFrame) -> DataFrame:
    return distinct_rows(conso_region, ["code_grand_secteur", "libelle_grand_secteur"])


def dim_filiere(conso_dept: DataFrame, profile: Profile) -> DataFrame:
    dim = distinct_rows(conso_dept, ["id_filiere", "filiere"])
    if profile.unknown_filiere is not None:
        member_id, member_name = profile.unknown_filiere
        dim = add_unknown_member(dim, {"id_filiere": member_id, "filiere": member_name})
    return dim


def dim_departement(conso_dept: DataFrame) -> DataFrame:
    return distinct_rows(conso_dept, ["code_departement", "libelle_departement", "code_region"])


def dim_region(conso_dept: DataFrame) -> DataFrame:
    return distinct_rows(conso_dept, ["code_region", "libelle_region"])


# ---------------------------------------------------------------------------------------------
# Facts

FACT_CONSO_DEPT_MEASURES = [c for s in SECTORS for c in (f"conso{s}", f"pdl{s}")]


def fact_conso_dept(
    conso_dept: DataFrame,
    operateurs: DataFrame,
    departements: DataFrame,
    filieres: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Department consumption at source grain with operator ids; quality indexes per profile."""
    f = lookup_join(conso_dept, operateurs, ["operateur"], ["operateur_id"])
    f = fan_out(
        f,
        [(departements, "code_departement", "code_departement"), (filieres, "id_filiere", "id_filiere")],
    )
    per_sector = []
    for s in SECTORS:
        per_sector += [f"conso{s}", f"pdl{s}"] + ([f"indqual{s}"] if profile.keep_quality else [])
    first, rest = per_sector[: 3 if profile.keep_quality else 2], per_sector[3 if profile.keep_quality else 2 :]
    return f.select("annee", "operateur_id", "id_filiere", *first, "code_departement", *rest, "consototale")


def regional_fills(staged: DataFrame, profile: Profile) -> DataFrame:
    """Sentinel fills of the regional fact: text codes get '-1', numeric codes -1."""
    fills: dict[str, object] = {"code_categorie_consommation": -1, "code_naf": -1}
    if profile.name == "full":
        fills["filiere"] = "Unknown"
    else:
        fills["code_region"] = -1
    return fill_nulls(staged, fills)


def fact_conso_region(
    conso_region: DataFrame,
    operateurs: DataFrame,
    grands_secteurs: DataFrame,
    filieres: DataFrame,
    regions: DataFrame,
    categories: DataFrame,
    secteurs_naf: DataFrame,
) -> DataFrame:
    """Full regional fact: fills, operator id, energy-type id looked up by name, dimension fan-out."""
    f = regional_fills(conso_region, FULL)
    f = lookup_join(f, operateurs, ["operateur"], ["operateur_id"])
    f = lookup_join(f, filieres, ["filiere"], ["id_filiere"])
    f = fan_out(
        f,
        [
            (grands_secteurs, "code_grand_secteur", "code_grand_secteur"),
            (regions, "code_region", "code_region"),
            (categories, "code_categorie_consommation", "code_categorie_consommation"),
            (secteurs_naf, "code_naf", "code_naf"),
        ],
    )
    return f.select(
        "annee",
        "operateur_id",
        "id_filiere",
        "code_region",
        "code_grand_secteur",
        "pdl",
        "conso",
        "conso_per_pdl",
        "code_categorie_consommation",
        "code_naf",
    )


def fact_conso_region_keys(
    conso_region: DataFrame,
    operateurs: DataFrame,
    grands_secteurs: DataFrame,
    filieres: DataFrame,
    regions: DataFrame,
    categories: DataFrame,
    secteurs_naf: DataFrame,
) -> DataFrame:
    """Compact regional fact: coded energy type, -1 fills, seven keys, no measures, fan-out kept."""
    f = conso_region.withColumn("id_filiere", map_codes("filiere", ENERGY_TYPE_CODES, -1))
    f = regional_fills(f, COMPACT)
    f = lookup_join(f, operateurs, ["operateur"], ["operateur_id"])
    f = fan_out(
        f,
        [
            (grands_secteurs, "code_grand_secteur", "code_grand_secteur"),
            (filieres, "id_filiere", "id_filiere"),
            (regions, "code_region", "code_region"),
            (categories, "code_categorie_consommation", "code_categorie_consommation"),
            (secteurs_naf, "code_naf", "code_naf"),
        ],
    )
    return f.select(
        "annee", "operateur_id", "id_filiere", "code_region", "code_grand_secteur", "code_categorie_consommation", "code_naf"
    )


PRODUCTION_MEASURES = [
    c for t in TECHNOLOGIES for c in (f"nb_sites_{t}_enedis", f"energie_produite_annuelle_{t}_enedis_mwh")
]


def fact_prod_elec(
    prod_elec_dept: DataFrame, tensions: DataFrame, profile: Profile
) -> DataFrame:
    f = lookup_join(prod_elec_dept, tensions, ["domaine_de_tension"], [profile.voltage_id])
    return f.select("annee", "code_departement", profile.voltage_id, *PRODUCTION_MEASURES)


def fact_prod_energy(
    prod_elec_dept: DataFrame, gas_stats: DataFrame, tensions: DataFrame
) -> DataFrame:
    """Compact production fact: the year's department gas statistics beside each voltage class."""
    f = lookup_join(
        prod_elec_dept,
        gas_stats,
        ["annee", "code_departement"],
        ["min_igrm", "avg_igrm", "max_igrm"],
        null_safe=False,
    )
    f = lookup_join(f, tensions, ["domaine_de_tension"], [COMPACT.voltage_id])
    return f.select("annee", "code_departement", COMPACT.voltage_id, *PRODUCTION_MEASURES, "min_igrm", "avg_igrm", "max_igrm")


def fact_prod_gaz(biomethane: DataFrame) -> DataFrame:
    return biomethane.select("annee", "code_departement", "quantite_annuelle_injectee_en_mwh")


# ---------------------------------------------------------------------------------------------
# One build of a profile over a folder of source tables


class EnergyStar:
    """Lazily read, stage and build the tables of one profile over the sources under ``root``.

    Sources are Parquet tables by default, or the delimited extracts themselves with
    ``source_format='csv'`` (header matched by name, long lines skipped, cells typed).

    Dimensions (and the yearly gas table) are used several times, so each is written once to a
    folder of this build alone and read back; nothing is cached in the session, and the next build
    sees whatever has arrived since. A source is read once for the members of all its dimensions
    (:meth:`prepare`). With ``store`` off they stay lazy, for a build that returns one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        profile: Profile | str = FULL,
        *,
        store: bool = True,
        source_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root
        self.source_format = source_format
        self.profile = PROFILES[profile] if isinstance(profile, str) else profile
        self.store = store
        self._work = Workspace(spark, "dimensions") if store else None
        self._members: dict[tuple[str, tuple[str, ...]], DataFrame] = {}
        self._delimited: dict[str, DataFrame] = {}

    # -- sources -------------------------------------------------------------------------
    def raw(self, name: str, strip_names: bool = False) -> DataFrame:
        """Source ``name`` by its declared columns: ``<root>/<name>.parquet`` or, with
        ``source_format='csv'``, the ``;``-separated file or folder ``<root>/<name>.csv``."""
        if self.source_format == "csv":
            if name not in self._delimited:
                work = self._work.part(f"lines_{name}") if self._work else None
                self._delimited[name] = read_delimited_table(self.spark, f"{self.root.rstrip('/')}/{name}.csv", SOURCES[name], work=work)
            return self._delimited[name]
        return read_declared(self.spark, self.root, name, SOURCES[name], strip_names=strip_names)

    def check_sources(self) -> None:
        """Fail up front, naming the column, when any source of the profile lacks one."""
        for name in self.profile.sources:
            self.raw(name, strip_names=self.profile.strip_names and name == "conso_region")

    @cached_property
    def conso_region(self) -> DataFrame:
        return stage_conso_region(self.raw("conso_region", self.profile.strip_names), self.profile)

    @cached_property
    def conso_dept(self) -> DataFrame:
        return stage_conso_dept(self.raw("conso_dept"), self.profile)

    @cached_property
    def prod_elec_dept(self) -> DataFrame:
        return stage_without(self.raw("prod_elec_dept"), ["geom", "geo_point_2d"])

    @cached_property
    def prod_elec_region(self) -> DataFrame:
        return stage_without(self.raw("prod_elec_region"), ["geom", "geo_point_2d"])

    @cached_property
    def gas_month_dept(self) -> DataFrame:
        return stage_without(self.raw("gas_month_dept"), ["geom", "centroid"])

    @cached_property
    def gas_month_region(self) -> DataFrame:
        return stage_without(self.raw("gas_month_region"), ["geom", "centroid"])

    @cached_property
    def biomethane(self) -> DataFrame:
        return stage_biomethane(self.raw("biomethane_sites"))

    STAGED = {
        "conso_region": "conso_region",
        "conso_dept": "conso_dept",
        "prod_elec_dept": "prod_elec_dept",
        "prod_elec_region": "prod_elec_region",
        "gas_month_dept": "gas_month_dept",
        "gas_month_region": "gas_month_region",
        "biomethane_sites": "biomethane",
    }

    def stage_all(self, parallelism: int = 4) -> None:
        """Write every staged source of the profile as Parquet and build the rest of the profile from
        those staged tables, which stay until :meth:`close`.

        Cleaning then runs once per source rather than once per dimension or fact, and the
        staged tables are a recovery point: losing executors later never re-reads the raw files.
        """
        staged = {name: getattr(self, self.STAGED[name]) for name in self.profile.sources}
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            kept = pool.map(lambda name: self._work.keep(staged[name], f"staged_{name}"), staged)
            self.__dict__.update({self.STAGED[name]: df for name, df in zip(staged, kept)})

    def close(self) -> None:
        """Remove what this build wrote for itself; none of its tables can be read afterwards."""
        if self._work:
            self._work.close()

    # -- dimensions ----------------------------------------------------------------------
    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once in this build's own folder and read back, or as it is without ``store``."""
        return self._work.keep(df, name) if self.store else df

    def _sources_of(self, dimension: str) -> list[DataFrame]:
        """What ``dimension`` is built from: the members gathered by :meth:`prepare`, or else the staged sources."""
        sources = DIMENSION_MEMBERS[dimension].items()
        return [self._members.get(source) if source in self._members else getattr(self, source[0]) for source in sources]

    @cached_property
    def dim_annee(self) -> DataFrame:
        return self._keep(dim_annee(*self._sources_of("dim_annee")), "dim_annee")

    @cached_property
    def dim_operateur(self) -> DataFrame:
        return self._keep(dim_operateur(*self._sources_of("dim_operateur")), "dim_operateur")

    @cached_property
    def dim_domaine_tension(self) -> DataFrame:
        return self._keep(dim_domaine_tension(*self._sources_of("dim_domaine_tension"), self.profile), "dim_domaine_tension")

    @cached_property
    def dim_category_consommation(self) -> DataFrame:
        return self._keep(dim_category_consommation(*self._sources_of("dim_category_consommation")), "dim_category_consommation")

    @cached_property
    def dim_secteur_naf(self) -> DataFrame:
        return self._keep(dim_secteur_naf(*self._sources_of("dim_secteur_naf")), "dim_secteur_naf")

    @cached_property
    def dim_grand_secteur(self) -> DataFrame:
        return self._keep(dim_grand_secteur(*self._sources_of("dim_grand_secteur")), "dim_grand_secteur")

    @cached_property
    def dim_filiere(self) -> DataFrame:
        return self._keep(dim_filiere(*self._sources_of("dim_filiere"), self.profile), "dim_filiere")

    @cached_property
    def dim_departement(self) -> DataFrame:
        return self._keep(dim_departement(*self._sources_of("dim_departement")), "dim_departement")

    @cached_property
    def dim_region(self) -> DataFrame:
        return self._keep(dim_region(*self._sources_of("dim_region")), "dim_region")

    @cached_property
    def gas_yearly(self) -> DataFrame:
        return self._keep(gas_yearly(self.gas_month_dept), "gas_yearly")

    # -- facts ---------------------------------------------------------------------------
    def fact_conso_dept(self) -> DataFrame:
        dims = self.dimensions("dim_operateur", "dim_departement", "dim_filiere")
        return fact_conso_dept(self.conso_dept, *dims, self.profile)

    def fact_conso_region(self) -> DataFrame:
        build = fact_conso_region if self.profile.name == "full" else fact_conso_region_keys
        dims = self.dimensions(
            "dim_operateur", "dim_grand_secteur", "dim_filiere", "dim_region", "dim_category_consommation", "dim_secteur_naf"
        )
        return build(self.conso_region, *dims)

    def fact_prod_elec(self) -> DataFrame:
        tensions = self.dim_domaine_tension
        return fact_prod_elec(self.prod_elec_dept, tensions, self.profile)

    def fact_prod_energy(self) -> DataFrame:
        gas, tensions = self.gas_yearly, self.dim_domaine_tension
        return fact_prod_energy(self.prod_elec_dept, gas, tensions)

    def fact_prod_gaz(self) -> DataFrame:
        return fact_prod_gaz(self.biomethane)

    def dimensions(self, *names: str) -> list[DataFrame]:
        """The named dimensions, in that order."""
        if self.store:
            self.prepare(names)
        return [getattr(self, name) for name in names]

    def prepare(self, names: Sequence[str] = DIMENSION_NAMES, parallelism: int = 4) -> None:
        """Build the named dimensions that are not built yet, several Spark jobs at a time.

        Each source is read once: a single grouping gives the members of all its dimensions.
        """
        names = [name for name in names if name not in self.__dict__]
        wanted: dict[str, list[tuple[str, ...]]] = {}
        for name in names:
            for source, columns in DIMENSION_MEMBERS[name].items():
                if (source, columns) not in self._members:
                    wanted.setdefault(source, []).append(columns)
        staged = {source: getattr(self, source) for source in wanted}

        def gather(source: str) -> None:
            found, numbers = members_by_set(staged[source], wanted[source], "row_no")
            kept = self._work.keep(found, f"members_{source}_{len(self._members)}")
            for columns, number in numbers.items():
                self._members[source, columns] = kept.where(F.col("member_set") == number).select(*columns, "row_no")

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(gather, wanted))
            list(pool.map(lambda name: getattr(self, name), names))

    def tables(self) -> dict[str, DataFrame]:
        """Published name -> table, dimensions first."""
        out = dict(zip(DIMENSION_NAMES, self.dimensions(*DIMENSION_NAMES)))
        if self.profile.name == "full":
            out.update(
                fact_conso_dept=self.fact_conso_dept(),
                fact_conso_region=self.fact_conso_region(),
                fact_prod_elec=self.fact_prod_elec(),
                fact_prod_gaz=self.fact_prod_gaz(),
            )
        else:
            out.update(
                fact_table_conso_energy_dept=self.fact_conso_dept(),
                fact_table_conso_energy_region=self.fact_conso_region(),
                fact_table_prod_energy=self.fact_prod_energy(),
            )
        return out
