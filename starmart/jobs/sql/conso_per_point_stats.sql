-- Consumption per delivery point by year, region and energy type.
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
)
SELECT annee, code_region, filiere, count(*) AS n_rows, avg(conso_per_pdl) AS avg_ratio,
       min(conso_per_pdl) AS min_ratio, max(conso_per_pdl) AS max_ratio
FROM stg_conso_region_full WHERE annee IS NOT NULL AND filiere IS NOT NULL GROUP BY annee, code_region, filiere
