-- Electricity produced against electricity consumed, per region and year.
WITH dept AS (
  SELECT CASE WHEN code_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_departement END AS code_departement, CASE WHEN libelle_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_departement END AS libelle_departement, code_region,
         annee, id_filiere, CASE WHEN isnan(consototale) THEN NULL ELSE consototale END AS consototale
  FROM conso_dept
), regions AS (
  SELECT DISTINCT code_departement, code_region FROM dept
), prod AS (
  SELECT CASE WHEN code_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_departement END AS code_departement, annee, CASE WHEN CASE WHEN isnan(energie_produite_annuelle_photovoltaique_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_photovoltaique_enedis_mwh END IS NOT NULL OR CASE WHEN isnan(energie_produite_annuelle_eolien_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_eolien_enedis_mwh END IS NOT NULL OR CASE WHEN isnan(energie_produite_annuelle_hydraulique_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_hydraulique_enedis_mwh END IS NOT NULL OR CASE WHEN isnan(energie_produite_annuelle_bio_energie_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_bio_energie_enedis_mwh END IS NOT NULL OR CASE WHEN isnan(energie_produite_annuelle_cogeneration_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_cogeneration_enedis_mwh END IS NOT NULL OR CASE WHEN isnan(energie_produite_annuelle_autres_filieres_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_autres_filieres_enedis_mwh END IS NOT NULL THEN coalesce(CASE WHEN isnan(energie_produite_annuelle_photovoltaique_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_photovoltaique_enedis_mwh END, 0) + coalesce(CASE WHEN isnan(energie_produite_annuelle_eolien_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_eolien_enedis_mwh END, 0) + coalesce(CASE WHEN isnan(energie_produite_annuelle_hydraulique_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_hydraulique_enedis_mwh END, 0) + coalesce(CASE WHEN isnan(energie_produite_annuelle_bio_energie_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_bio_energie_enedis_mwh END, 0) + coalesce(CASE WHEN isnan(energie_produite_annuelle_cogeneration_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_cogeneration_enedis_mwh END, 0) + coalesce(CASE WHEN isnan(energie_produite_annuelle_autres_filieres_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_autres_filieres_enedis_mwh END, 0) END AS mwh
  FROM prod_elec_dept WHERE annee IS NOT NULL
), produced AS (
  SELECT r.code_region, p.annee, sum(p.mwh) AS production_mwh
  FROM prod p JOIN regions r ON p.code_departement = r.code_departement
  WHERE r.code_region IS NOT NULL GROUP BY r.code_region, p.annee
), consumed AS (
  SELECT code_region, annee, sum(consototale) AS consumption_mwh FROM dept
  WHERE id_filiere = 100 AND annee IS NOT NULL AND code_region IS NOT NULL GROUP BY code_region, annee
)
SELECT coalesce(p.code_region, c.code_region) AS code_region, coalesce(p.annee, c.annee) AS annee,
       p.production_mwh, c.consumption_mwh,
       CASE WHEN c.consumption_mwh <> 0 THEN p.production_mwh / c.consumption_mwh END AS self_sufficiency
FROM produced p FULL OUTER JOIN consumed c ON p.code_region = c.code_region AND p.annee = c.annee
