-- Yearly mean, minimum and maximum of the monthly gas indicator per region.
WITH stg_prod_gaz_region AS (
SELECT row_no AS row_no,
       CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS date,
       CASE WHEN code_officiel_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_officiel_region END AS code_officiel_region,
       CASE WHEN nom_officiel_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nom_officiel_region END AS nom_officiel_region,
       CASE WHEN isnan(igrm) THEN NULL ELSE igrm END AS igrm,
       CASE WHEN isnan(production_biomethane_gwh) THEN NULL ELSE production_biomethane_gwh END AS production_biomethane_gwh,
       CASE WHEN isnan(consommation_gaz_gwh) THEN NULL ELSE consommation_gaz_gwh END AS consommation_gaz_gwh
FROM gas_month_region
)
, g AS (SELECT code_officiel_region AS code_region, CAST(substr(date, 1, 4) AS INTEGER) AS annee, igrm FROM stg_prod_gaz_region WHERE code_officiel_region IS NOT NULL AND date IS NOT NULL)
SELECT code_region, annee, avg(igrm) AS avg_igrm, min(igrm) AS min_igrm, max(igrm) AS max_igrm FROM g GROUP BY code_region, annee
