-- The region dimension plus the member (-1, 'unknown').
SELECT * FROM (
-- Distinct region code and label pairs of department consumption.
WITH stg_conso_dept_full AS (
SELECT row_no AS row_no,
       annee AS annee,
       CASE WHEN operateur IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE operateur END AS operateur,
       id_filiere AS id_filiere,
       CASE WHEN filiere IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE filiere END AS filiere,
       CASE WHEN code_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_departement END AS code_departement,
       CASE WHEN libelle_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_departement END AS libelle_departement,
       code_region AS code_region,
       CASE WHEN libelle_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_region END AS libelle_region,
       CASE WHEN isnan(consoa) THEN NULL ELSE consoa END AS consoa,
       pdla AS pdla,
       CASE WHEN isnan(consona) THEN NULL ELSE consona END AS consona,
       pdlna AS pdlna,
       CASE WHEN isnan(consoi) THEN NULL ELSE consoi END AS consoi,
       pdli AS pdli,
       CASE WHEN isnan(consot) THEN NULL ELSE consot END AS consot,
       pdlt AS pdlt,
       CASE WHEN isnan(consor) THEN NULL ELSE consor END AS consor,
       pdlr AS pdlr,
       CASE WHEN isnan(consototale) THEN NULL ELSE consototale END AS consototale
FROM conso_dept
)
SELECT DISTINCT code_region, libelle_region FROM stg_conso_dept_full
)
UNION ALL SELECT CAST(-1 AS BIGINT), 'unknown'
