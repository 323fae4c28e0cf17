-- Department-months of the gas indicator reported more than once.
WITH stg_prod_gaz_dept AS (
SELECT row_no AS row_no,
       CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS date,
       CASE WHEN code_officiel_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_officiel_departement END AS code_officiel_departement,
       CASE WHEN nom_officiel_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nom_officiel_departement END AS nom_officiel_departement,
       CASE WHEN code_officiel_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_officiel_region END AS code_officiel_region,
       CASE WHEN isnan(igrm) THEN NULL ELSE igrm END AS igrm,
       CASE WHEN isnan(production_biomethane_gwh) THEN NULL ELSE production_biomethane_gwh END AS production_biomethane_gwh,
       CASE WHEN isnan(consommation_gaz_gwh) THEN NULL ELSE consommation_gaz_gwh END AS consommation_gaz_gwh
FROM gas_month_dept
)
SELECT code_officiel_departement AS code_departement, CAST(substr(date, 1, 7) || '-01' AS DATE) AS month,
       count(*) AS n_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(DISTINCT igrm) AS n_igrm
FROM stg_prod_gaz_dept WHERE code_officiel_departement IS NOT NULL AND date IS NOT NULL
GROUP BY code_officiel_departement, CAST(substr(date, 1, 7) || '-01' AS DATE) HAVING count(*) >= 2
