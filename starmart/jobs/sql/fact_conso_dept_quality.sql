-- Compact department consumption fact with quality indexes.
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
stg_conso_dept_compact AS (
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
       CASE WHEN isnan(indquala) THEN NULL ELSE indquala END AS indquala,
       CASE WHEN isnan(consona) THEN NULL ELSE consona END AS consona,
       pdlna AS pdlna,
       CASE WHEN isnan(indqualna) THEN NULL ELSE indqualna END AS indqualna,
       CASE WHEN isnan(consoi) THEN NULL ELSE consoi END AS consoi,
       pdli AS pdli,
       CASE WHEN isnan(indquali) THEN NULL ELSE indquali END AS indquali,
       CASE WHEN isnan(consot) THEN NULL ELSE consot END AS consot,
       pdlt AS pdlt,
       CASE WHEN isnan(indqualt) THEN NULL ELSE indqualt END AS indqualt,
       CASE WHEN isnan(consor) THEN NULL ELSE consor END AS consor,
       pdlr AS pdlr,
       CASE WHEN isnan(indqualr) THEN NULL ELSE indqualr END AS indqualr,
       CASE WHEN isnan(consototale) THEN NULL ELSE consototale END AS consototale
FROM conso_dept
)
, firsts AS (
  SELECT operateur, 0 AS r, min(row_no) AS f FROM stg_conso_region_full GROUP BY operateur
  UNION ALL
  SELECT operateur, 1 AS r, min(row_no) AS f FROM stg_conso_dept_compact GROUP BY operateur
),
member AS (SELECT operateur, arg_min(r, r * 1e18 + f) AS r, arg_min(f, r * 1e18 + f) AS f FROM firsts GROUP BY operateur),
ops AS (SELECT operateur, CAST(row_number() OVER (ORDER BY r, f, operateur NULLS LAST) - 1 AS BIGINT) AS operateur_id FROM member),
dep AS (SELECT code_departement FROM (SELECT DISTINCT code_departement, libelle_departement, code_region FROM stg_conso_dept_compact)),
fil AS (SELECT id_filiere FROM (SELECT DISTINCT id_filiere, filiere FROM stg_conso_dept_compact))
SELECT d.annee, o.operateur_id, d.id_filiere, d.consoa, d.pdla, d.indquala, d.code_departement, d.consona, d.pdlna, d.indqualna, d.consoi, d.pdli, d.indquali, d.consot, d.pdlt, d.indqualt, d.consor, d.pdlr, d.indqualr, d.consototale
FROM stg_conso_dept_compact d
LEFT JOIN ops o ON d.operateur IS NOT DISTINCT FROM o.operateur
LEFT JOIN dep ON d.code_departement IS NOT DISTINCT FROM dep.code_departement
LEFT JOIN fil ON d.id_filiere IS NOT DISTINCT FROM fil.id_filiere
