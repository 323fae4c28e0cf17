"""Data-quality checks and roll-ups over the energy star.

Quality checks find what makes fact rows wrong without failing the build: keys with no
dimension member (orphans), keys held by several members (which multiply fact rows),
re-delivered lines and revised monthly figures. Roll-ups aggregate staged rows or facts to the
grain analysts ask for. Every aggregation is pre-combined map-side before its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_of
from starmart.functions.numeric import nan_to_null
from starmart.functions.text import null_if_missing, trim_space
from starmart.operators.aggregates import group_stats
from starmart.operators.joins import lookup_join
from starmart.operators.keys import latest_before
from starmart.plans import energy as E
from starmart.sources.tables import read_declared


def _build(spark: SparkSession, root: str, profile: str = "full") -> E.EnergyStar:
    return E.EnergyStar(spark, root, profile)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- quality -------------------------------------------------------------------------------


def orphan_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Regional fact key values with no member in their dimension, and how many rows carry them."""
    b = _build(spark, root)
    b.prepare(("dim_grand_secteur", "dim_filiere", "dim_region", "dim_category_consommation", "dim_secteur_naf"))
    filled = E.regional_fills(b.conso_region, E.FULL)
    checks = [
        ("dim_grand_secteur", "code_grand_secteur", b.dim_grand_secteur, "code_grand_secteur"),
        ("dim_filiere_full", "filiere", b.dim_filiere, "filiere"),
        ("dim_region", "code_region", b.dim_region, "code_region"),
        ("dim_category_consommation", "code_categorie_consommation", b.dim_category_consommation, "code_categorie_consommation"),
        ("dim_secteur_naf_full", "code_naf", b.dim_secteur_naf, "code_naf"),
    ]
    parts = []
    for dim_name, fact_key, dim, dim_key in checks:
        counts = filled.groupBy(F.col(fact_key).alias("__key")).agg(F.count(F.lit(1)).alias("n_rows"))
        members = dim.select(F.col(dim_key).alias("__member")).distinct()
        orphans = lookup_join(counts, members.withColumn("__hit", F.lit(True)), {"__key": "__member"}, ["__hit"])
        orphans = orphans.where(F.col("__hit").isNull())
        parts.append(
            orphans.select(F.lit(dim_name).alias("dimension"), F.col("__key").cast("string").alias("key_value"), "n_rows")
        )
    return _union(parts)


def dim_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension join keys held by two or more members, which multiply fact rows."""
    b = _build(spark, root)
    b.prepare(("dim_departement", "dim_filiere", "dim_region", "dim_category_consommation", "dim_secteur_naf", "dim_grand_secteur"))
    checks = [
        ("dim_departement", "code_departement", b.dim_departement),
        ("dim_filiere_full", "id_filiere", b.dim_filiere),
        ("dim_filiere_full", "filiere", b.dim_filiere),
        ("dim_region", "code_region", b.dim_region),
        ("dim_category_consommation", "code_categorie_consommation", b.dim_category_consommation),
        ("dim_secteur_naf_full", "code_naf", b.dim_secteur_naf),
        ("dim_grand_secteur", "code_grand_secteur", b.dim_grand_secteur),
    ]
    parts = []
    for dim_name, key, dim in checks:
        counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n_members")).where(F.col("n_members") >= 2)
        parts.append(
            counts.select(
                F.lit(dim_name).alias("dimension"),
                F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("key_value"),
                "n_members",
            )
        )
    return _union(parts)


def conso_region_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Regional lines delivered more than once, with their number of copies."""
    raw = read_declared(spark, root, "conso_region", {"row_no": "bigint"})
    return raw.groupBy("row_no").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def gas_month_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Department-months of the gas indicator reported more than once."""
    gas = _build(spark, root).gas_month_dept
    gas = gas.where(F.col("code_officiel_departement").isNotNull() & F.col("date").isNotNull())
    grouped = gas.groupBy(F.col("code_officiel_departement").alias("code_departement"), month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        F.count_distinct("igrm").alias("n_igrm"),
    )
    return grouped.where(F.col("n_rows") >= 2)


# -- roll-ups ------------------------------------------------------------------------------


def biomethane_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Yearly injected biomethane per department: site rows, mean, minimum and maximum."""
    bio = _build(spark, root).biomethane
    stats = {
        "avg_mwh": ("quantite_annuelle_injectee_en_mwh", "avg"),
        "min_mwh": ("quantite_annuelle_injectee_en_mwh", "min"),
        "max_mwh": ("quantite_annuelle_injectee_en_mwh", "max"),
    }
    out = group_stats(bio, ["code_departement", "annee"], stats, row_count="n_rows")
    return out.select("code_departement", "annee", "n_rows", "avg_mwh", "min_mwh", "max_mwh")


def gas_yearly_region(spark: SparkSession, root: str) -> DataFrame:
    """Yearly renewable-gas indicator statistics per region."""
    return E.gas_yearly(_build(spark, root).gas_month_region, code="code_officiel_region", out_code="code_region")


def conso_per_point_stats(spark: SparkSession, root: str) -> DataFrame:
    """Consumption per delivery point by year, region and energy type."""
    staged = _build(spark, root).conso_region
    stats = {
        "avg_ratio": ("conso_per_pdl", "avg"),
        "min_ratio": ("conso_per_pdl", "min"),
        "max_ratio": ("conso_per_pdl", "max"),
    }
    out = group_stats(staged, ["annee", "code_region", "filiere"], stats, row_count="n_rows")
    return out.select("annee", "code_region", "filiere", "n_rows", "avg_ratio", "min_ratio", "max_ratio")


def elec_production_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Department electricity production rolled up to regions, per year and technology.

    Facts are first summed per department and year, so the region lookup and the unpivot to one
    row per technology run on the small pre-aggregated table.
    """
    b = _build(spark, root)
    fact = b.fact_prod_elec().where(F.col("annee").isNotNull())
    sums = []
    for t in E.TECHNOLOGIES:
        sums += [
            F.sum(f"nb_sites_{t}_enedis").alias(f"s_{t}"),
            F.sum(f"energie_produite_annuelle_{t}_enedis_mwh").alias(f"e_{t}"),
        ]
    per_dept = fact.groupBy("code_departement", "annee").agg(*sums)
    regions = b.dim_departement.select("code_departement", "code_region").distinct()
    per_dept = lookup_join(per_dept, regions, ["code_departement"], ["code_region"], null_safe=False)
    per_region = per_dept.groupBy("code_region", "annee").agg(
        *[F.sum(f"s_{t}").alias(f"s_{t}") for t in E.TECHNOLOGIES],
        *[F.sum(f"e_{t}").alias(f"e_{t}") for t in E.TECHNOLOGIES],
    )
    stacked = per_region.select(
        "code_region",
        "annee",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t).alias("technology"), F.col(f"s_{t}").alias("n_sites"), F.col(f"e_{t}").alias("mwh"))
                    for t in E.TECHNOLOGIES
                ]
            )
        ).alias("t"),
    )
    return stacked.select("code_region", "annee", "t.technology", "t.n_sites", "t.mwh")


def conso_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly department consumption rolled up to region and energy type."""
    staged = _build(spark, root).conso_dept.where(F.col("annee").isNotNull())
    pdl_cols = [f"pdl{s}" for s in E.SECTORS]
    out = staged.groupBy("code_region", "annee", "id_filiere").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("consototale").alias("total_conso"),
        reduce(lambda a, b: a + b, [F.coalesce(F.sum(c), F.lit(0)) for c in pdl_cols]).alias("__pdl"),
        reduce(lambda a, b: a + b, [F.count(c) for c in pdl_cols]).alias("__n_pdl"),
    )
    return out.select(
        "code_region",
        "annee",
        "id_filiere",
        "n_rows",
        "total_conso",
        F.when(F.col("__n_pdl") > 0, F.col("__pdl")).cast("bigint").alias("total_pdl"),
    )


def approx_conso_per_point_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of consumption per delivery point by year and region.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a hot group is
    summarised in every task and only the sketches are shuffled; its rank error is at most
    ``n / accuracy``.
    """
    staged = _build(spark, root).conso_region
    rows = staged.where(F.col("annee").isNotNull() & F.col("conso_per_pdl").isNotNull())
    out = rows.groupBy("annee", "code_region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("conso_per_pdl", [0.5, 0.9], accuracy).alias("__q"),
    )
    return out.select("annee", "code_region", "n_rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def approx_distinct_operators(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct operators active each year (HyperLogLog++ sketches)."""
    cols = {"annee": "int", "operateur": "string"}
    both = read_declared(spark, root, "conso_region", cols).unionByName(read_declared(spark, root, "conso_dept", cols))
    both = both.where(F.col("annee").isNotNull()).select("annee", null_if_missing("operateur").alias("operateur"))
    return both.groupBy("annee").agg(F.approx_count_distinct("operateur", rsd).alias("n_operators"))



# -- further checks and ratios ---------------------------------------------------------------


def operator_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Operator names that differ only by case or surrounding spaces, with their spellings.

    Such variants become separate members of the operator dimension. Rows are first counted
    per exact spelling (map-side), so only the few spellings of a name ever meet in one task.
    """
    cols = {"operateur": "string"}
    both = read_declared(spark, root, "conso_region", cols).unionByName(read_declared(spark, root, "conso_dept", cols))
    spellings = (
        both.select(null_if_missing("operateur").alias("operateur"))
        .where(F.col("operateur").isNotNull())
        .groupBy("operateur")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = spellings.withColumn("normalized_name", F.lower(trim_space("operateur")))
    grouped = named.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("operateur")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def operator_canonical_ids(spark: SparkSession, root: str) -> DataFrame:
    """The operator dimension with spelling variants (names equal up to case and surrounding
    spaces) mapped to one canonical member: the variant seen first, and its id.

    Facts keep their first-seen operator ids; this table lets a reader fold the variants of
    one operator together. It is as large as the dimension.
    """
    b = _build(spark, root)
    operators = b.dim_operateur
    named = operators.withColumn("normalized_name", F.lower(trim_space("operateur")))
    canonical = named.groupBy("normalized_name").agg(F.min("operateur_id").alias("canonical_id"))
    canonical = lookup_join(
        canonical,
        operators,
        {"canonical_id": "operateur_id"},
        {"operateur": "canonical_operateur"},
        null_safe=False,
    )
    out = lookup_join(named, canonical, ["normalized_name"], ["canonical_operateur", "canonical_id"])
    return out.select("operateur", "operateur_id", "normalized_name", "canonical_operateur", "canonical_id")


def conso_dept_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Department consumption lines delivered more than once, with their number of copies."""
    raw = read_declared(spark, root, "conso_dept", {"row_no": "bigint"})
    return raw.groupBy("row_no").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


ELECTRICITY_ID = 100


def elec_self_sufficiency(spark: SparkSession, root: str) -> DataFrame:
    """Electricity produced against electricity consumed, per region and year.

    Production is the department production fact summed over the six technologies and rolled up
    to regions; consumption is the total of department rows with energy type 100. Both sides are
    aggregated before they meet, and the ratio is NULL where consumption is missing or zero.
    """
    b = _build(spark, root)
    fact = b.fact_prod_elec().where(F.col("annee").isNotNull())
    mwh = reduce(
        lambda a, c: a + c, [F.coalesce(F.col(f"energie_produite_annuelle_{t}_enedis_mwh"), F.lit(0.0)) for t in E.TECHNOLOGIES]
    )
    any_mwh = reduce(lambda a, c: a | c, [F.col(f"energie_produite_annuelle_{t}_enedis_mwh").isNotNull() for t in E.TECHNOLOGIES])
    per_dept = fact.groupBy("code_departement", "annee").agg(F.sum(F.when(any_mwh, mwh)).alias("production_mwh"))
    regions = b.dim_departement.select("code_departement", "code_region").distinct()
    produced = (
        lookup_join(per_dept, regions, ["code_departement"], ["code_region"], null_safe=False)
        .where(F.col("code_region").isNotNull())
        .groupBy("code_region", "annee")
        .agg(F.sum("production_mwh").alias("production_mwh"))
    )
    consumed = (
        b.conso_dept.where((F.col("id_filiere") == ELECTRICITY_ID) & F.col("annee").isNotNull() & F.col("code_region").isNotNull())
        .groupBy("code_region", "annee")
        .agg(F.sum("consototale").alias("consumption_mwh"))
    )
    both = produced.join(consumed, ["code_region", "annee"], "full_outer")
    ratio = F.when(F.col("consumption_mwh") != 0, F.try_divide(F.col("production_mwh"), F.col("consumption_mwh")))
    return both.select("code_region", "annee", "production_mwh", "consumption_mwh", ratio.alias("self_sufficiency"))


# Yearly sources whose lines are expected in time order.
YEARLY_SOURCES: tuple[str, ...] = ("conso_region", "conso_dept", "prod_elec_dept", "prod_elec_region", "biomethane_sites")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the yearly extracts whose year is older than a year already seen on an earlier line.

    Re-delivered copies of a line (equal ``row_no``) count once. The latest earlier year is a
    prefix maximum along the line numbers, computed block by block, so no window ever holds a
    whole extract.
    """
    parts = []
    for name in YEARLY_SOURCES:
        lines = read_declared(spark, root, name, {"row_no": "bigint", "annee": "int"})
        lines = lines.groupBy("row_no").agg(F.max("annee").alias("annee"))
        seen = latest_before(lines, "row_no", "annee", "latest_before")
        late = seen.where(F.col("annee") < F.col("latest_before"))
        parts.append(late.select(F.lit(name).alias("source"), "row_no", "annee", F.col("latest_before").cast("int")))
    return _union(parts)


def late_gas_months(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the monthly gas indicators whose month is older than a month already seen on an
    earlier line, as a delivery-order report.

    Re-delivered copies of a line (equal ``row_no``) count once, and a line without a date is
    never late but does not interrupt the comparison. As in :func:`late_rows`, the latest
    earlier month is a prefix maximum along the line numbers, computed block by block.
    """
    b = _build(spark, root, "compact")
    parts = []
    for name in ("gas_month_dept", "gas_month_region"):
        lines = getattr(b, name).groupBy("row_no").agg(F.max(month_of("date")).alias("month"))
        seen = latest_before(lines, "row_no", "month", "latest_before")
        late = seen.where(F.col("month") < F.col("latest_before"))
        parts.append(late.select(F.lit(name).alias("source"), "row_no", "month", "latest_before"))
    return _union(parts)


# Whole rows that one task compares with each other in memory, about.
ROWS_PER_TASK = 200_000


def conso_region_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Staged regional rows with each re-delivered line kept once.

    Copies of a line carry the same ``row_no`` and identical values, so one distinct pass over
    whole rows removes them. Rows are dealt out by ``row_no`` before they are compared, to more tasks
    the more rows there are: a task holds the rows it compares, and a small compressed file can have millions.
    """
    rows = _build(spark, root).conso_region
    tasks = rows.count() // ROWS_PER_TASK + 1
    return rows.repartition(max(tasks, spark.sparkContext.defaultParallelism), "row_no").distinct()


# Yearly consumption sources, with the column holding each line's consumption.
CONSUMPTION_MEASURES: dict[str, str] = {"conso_region": "conso", "conso_dept": "consototale"}


def redelivery_inflation(spark: SparkSession, root: str) -> DataFrame:
    """How much re-delivered lines inflate the yearly consumption extracts: per source and year,
    delivered rows against distinct lines, and consumption summed over all rows against
    consumption summed once per line.

    Rows are first reduced to one per line with its number of copies (a shuffle on the line
    number), then summed per year, combined map-side before the small per-year shuffle.
    """
    parts = []
    for name, measure in CONSUMPTION_MEASURES.items():
        raw = read_declared(spark, root, name, {"row_no": "bigint", "annee": "int", measure: "double"})
        per_line = raw.groupBy("row_no").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("annee").alias("annee"),
            F.max(nan_to_null(measure)).alias("value"),
        )
        yearly = per_line.groupBy("annee").agg(
            F.sum("copies").alias("delivered_rows"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum(F.col("value") * F.col("copies")).alias("delivered_conso"),
            F.sum("value").alias("distinct_conso"),
        )
        parts.append(
            yearly.select(
                F.lit(name).alias("source"),
                "annee",
                "delivered_rows",
                "distinct_lines",
                "delivered_conso",
                "distinct_conso",
            )
        )
    return _union(parts)


def region_energy_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each energy type in the consumption of each region and year, from the
    department lines with re-delivered copies counted once.

    Lines are reduced to one per line number on just the four columns needed, summed per
    region, year and energy type (combined map-side), and divided by the region-year total,
    a table of regions times years that is joined back after a size check. Lines without a
    region or year are left out; a share is NULL where the region-year total is NULL or 0.
    """
    staged = _build(spark, root).conso_dept
    lines = (
        staged.where(F.col("code_region").isNotNull() & F.col("annee").isNotNull())
        .groupBy("row_no", "code_region", "annee", "id_filiere")
        .agg(F.max("consototale").alias("consototale"))
    )
    by_type = lines.groupBy("code_region", "annee", "id_filiere").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("consototale").alias("conso")
    )
    totals = by_type.groupBy("code_region", "annee").agg(F.sum("conso").alias("region_conso"))
    out = lookup_join(by_type, totals, ["code_region", "annee"], ["region_conso"], null_safe=False)
    share = F.when(F.col("region_conso") != 0, F.col("conso") / F.col("region_conso"))
    return out.select("code_region", "annee", "id_filiere", "n_lines", "conso", "region_conso", share.alias("share"))


BIOMETHANE_GROWTH: dict[str, str] = {
    "row_no": "bigint",
    "id_unique_projet": "bigint",
    "annee": "int",
    "quantite_annuelle_injectee_en_mwh": "double",
}


def biomethane_site_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly biomethane injected per site, with the site's previous reported year and the
    change in injected MWh since then.

    Re-delivered copies (equal ``row_no``) count once; other rows of the same site and year
    are summed. The window runs over each site's yearly rows only, after they are aggregated
    to one per year, so a site holds at most one row per year in its window however many
    rows it has. Rows without a site or year are left out.
    """
    raw = read_declared(spark, root, "biomethane_sites", BIOMETHANE_GROWTH)
    rows = (
        raw.where(F.col("id_unique_projet").isNotNull() & F.col("annee").isNotNull())
        .groupBy("row_no", "id_unique_projet", "annee")
        .agg(F.max(nan_to_null("quantite_annuelle_injectee_en_mwh")).alias("mwh"))
    )
    yearly = rows.groupBy("id_unique_projet", "annee").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("mwh").alias("injected_mwh")
    )
    by_year = Window.partitionBy("id_unique_projet").orderBy("annee")
    return yearly.select(
        "id_unique_projet",
        "annee",
        "n_rows",
        "injected_mwh",
        F.lag("annee").over(by_year).alias("previous_annee"),
        (F.col("injected_mwh") - F.lag("injected_mwh").over(by_year)).alias("change_mwh"),
    )
