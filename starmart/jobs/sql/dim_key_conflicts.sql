-- Dimension join keys held by two or more members.
WITH stg_conso_region_full AS (
SELECT row_no AS row_no,
       annee AS annee,
       CASE WHEN operateur IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE operateur END AS operateur,
       CASE WHEN filiere IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE filiere END AS filiere,
       CASE WHEN code_region IS NULL OR code_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 0 WHEN regexp_full_match(code_region, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trunc(CAST(trim(code_region) AS DECIMAL(38, 10))) AS BIGINT) ELSE 0 END AS code_region,
       CASE WHEN libelle_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_region END AS libelle_region,
       CASE WHEN code_grand_secteur IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_grand_secteur END AS code_grand_secteur,
       CASE WHEN libelle_grand_secteur IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_grand_secteur END AS libelle_grand_secteur,
       CASE WHEN code_categorie_consommation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_categorie_consommation END AS code_categorie_consommation,
       CASE WHEN libelle_categorie_consommation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_categorie_consommation END AS libelle_categorie_consommation,
       code_naf AS code_naf,
       CASE WHEN libelle_secteur_naf2 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_secteur_naf2 END AS libelle_secteur_naf2,
       CASE WHEN isnan(conso) THEN NULL ELSE conso END AS conso,
       pdl AS pdl,
       CASE WHEN pdl = 0 THEN 0.0 WHEN isnan(conso) THEN NULL ELSE conso / pdl END AS conso_per_pdl
FROM conso_region
),
stg_conso_dept_full AS (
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
, dep AS (SELECT DISTINCT code_departement, libelle_departement, code_region FROM stg_conso_dept_full),
fil AS (SELECT * FROM (SELECT DISTINCT id_filiere, filiere FROM stg_conso_dept_full) UNION ALL SELECT CAST(-1 AS BIGINT), 'unknown'),
reg AS (SELECT DISTINCT code_region, libelle_region FROM stg_conso_dept_full),
cat AS (SELECT DISTINCT code_categorie_consommation, libelle_categorie_consommation FROM stg_conso_region_full),
naf AS (SELECT DISTINCT code_naf, libelle_secteur_naf2 FROM stg_conso_region_full),
gs AS (SELECT DISTINCT code_grand_secteur, libelle_grand_secteur FROM stg_conso_region_full)
SELECT 'dim_departement' AS dimension, 'code_departement' AS key_column, code_departement AS key_value, count(*) AS n_members FROM dep GROUP BY code_departement HAVING count(*) >= 2
UNION ALL SELECT 'dim_filiere_full', 'id_filiere', CAST(id_filiere AS VARCHAR), count(*) FROM fil GROUP BY id_filiere HAVING count(*) >= 2
UNION ALL SELECT 'dim_filiere_full', 'filiere', filiere, count(*) FROM fil GROUP BY filiere HAVING count(*) >= 2
UNION ALL SELECT 'dim_region', 'code_region', CAST(code_region AS VARCHAR), count(*) FROM reg GROUP BY code_region HAVING count(*) >= 2
UNION ALL SELECT 'dim_category_consommation', 'code_categorie_consommation', code_categorie_consommation, count(*) FROM cat GROUP BY code_categorie_consommation HAVING count(*) >= 2
UNION ALL SELECT 'dim_secteur_naf_full', 'code_naf', CAST(code_naf AS VARCHAR), count(*) FROM naf GROUP BY code_naf HAVING count(*) >= 2
UNION ALL SELECT 'dim_grand_secteur', 'code_grand_secteur', code_grand_secteur, count(*) FROM gs GROUP BY code_grand_secteur HAVING count(*) >= 2
