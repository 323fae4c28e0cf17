-- Distinct industry code and label pairs, label '0' recoded.
WITH stg_conso_region_compact AS (
SELECT row_no AS row_no,
       annee AS annee,
       CASE WHEN operateur IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE operateur END AS operateur,
       CASE WHEN filiere IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE filiere END AS filiere,
       CASE WHEN code_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL WHEN regexp_full_match(code_region, '\s*([+-]?[0-9]+)(\.0*)?\s*') THEN CAST(regexp_extract(code_region, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS code_region,
       CASE WHEN libelle_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_region END AS libelle_region,
       CASE WHEN code_grand_secteur IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_grand_secteur END AS code_grand_secteur,
       CASE WHEN libelle_grand_secteur IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_grand_secteur END AS libelle_grand_secteur,
       CASE WHEN code_categorie_consommation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_categorie_consommation END AS code_categorie_consommation,
       CASE WHEN libelle_categorie_consommation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_categorie_consommation END AS libelle_categorie_consommation,
       code_naf AS code_naf,
       CASE WHEN libelle_secteur_naf2 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL WHEN libelle_secteur_naf2 = '0' THEN 'UNKNOWN_SECTOR' ELSE libelle_secteur_naf2 END AS libelle_secteur_naf2,
       CASE WHEN isnan(conso) THEN NULL ELSE conso END AS conso,
       pdl AS pdl
FROM conso_region
)
SELECT DISTINCT code_naf, libelle_secteur_naf2 FROM stg_conso_region_compact
