-- Voltage classes of regional production with first-seen ids, id last.
WITH stg_prod_elec_region AS (
SELECT row_no AS row_no,
       annee AS annee,
       CASE WHEN code_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_region END AS code_region,
       CASE WHEN libelle_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_region END AS libelle_region,
       CASE WHEN domaine_de_tension IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE domaine_de_tension END AS domaine_de_tension,
       nb_sites AS nb_sites,
       CASE WHEN isnan(energie_produite_annuelle_mwh) THEN NULL ELSE energie_produite_annuelle_mwh END AS energie_produite_annuelle_mwh
FROM prod_elec_region
)
, firsts AS (SELECT domaine_de_tension, min(row_no) AS f FROM stg_prod_elec_region GROUP BY domaine_de_tension)
SELECT domaine_de_tension, CAST(row_number() OVER (ORDER BY f, domaine_de_tension NULLS LAST) - 1 AS BIGINT) AS domaine_tension_id FROM firsts
