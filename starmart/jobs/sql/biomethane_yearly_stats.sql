-- Yearly injected biomethane per department.
WITH stg_biomethane AS (
SELECT row_no AS row_no,
       CASE WHEN code_insee_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL WHEN length(code_insee_departement) < 2 THEN lpad(code_insee_departement, 2, '0') ELSE code_insee_departement END AS code_departement,
       annee AS annee,
       CASE WHEN isnan(quantite_annuelle_injectee_en_mwh) THEN NULL ELSE quantite_annuelle_injectee_en_mwh END AS quantite_annuelle_injectee_en_mwh
FROM biomethane_sites
)
SELECT code_departement, annee, count(*) AS n_rows, avg(quantite_annuelle_injectee_en_mwh) AS avg_mwh,
       min(quantite_annuelle_injectee_en_mwh) AS min_mwh, max(quantite_annuelle_injectee_en_mwh) AS max_mwh
FROM stg_biomethane WHERE code_departement IS NOT NULL AND annee IS NOT NULL GROUP BY code_departement, annee
