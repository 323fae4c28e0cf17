-- Department production lines with the year's gas statistics of their department.
WITH p AS (
  SELECT row_no, annee, CASE WHEN code_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_departement END AS code_departement, CASE WHEN domaine_de_tension IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE domaine_de_tension END AS domaine_de_tension
  FROM prod_elec_dept
),
gy AS (
-- Yearly mean, minimum and maximum of the monthly gas indicator per department.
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
, g AS (SELECT code_officiel_departement AS code_departement, CAST(substr(date, 1, 4) AS INTEGER) AS annee, igrm FROM stg_prod_gaz_dept WHERE code_officiel_departement IS NOT NULL AND date IS NOT NULL)
SELECT code_departement, annee, avg(igrm) AS avg_igrm, min(igrm) AS min_igrm, max(igrm) AS max_igrm FROM g GROUP BY code_departement, annee
)
SELECT p.row_no, p.annee, p.code_departement, p.domaine_de_tension, gy.min_igrm, gy.avg_igrm, gy.max_igrm
FROM p LEFT JOIN gy ON p.annee = gy.annee AND p.code_departement = gy.code_departement
