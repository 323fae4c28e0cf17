-- Department codes of production, gas and biomethane sources with where each occurs.
WITH stg_prod_elec_dept AS (
SELECT row_no AS row_no,
       annee AS annee,
       CASE WHEN code_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_departement END AS code_departement,
       CASE WHEN domaine_de_tension IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE domaine_de_tension END AS domaine_de_tension,
       nb_sites_photovoltaique_enedis AS nb_sites_photovoltaique_enedis,
       CASE WHEN isnan(energie_produite_annuelle_photovoltaique_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_photovoltaique_enedis_mwh END AS energie_produite_annuelle_photovoltaique_enedis_mwh,
       nb_sites_eolien_enedis AS nb_sites_eolien_enedis,
       CASE WHEN isnan(energie_produite_annuelle_eolien_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_eolien_enedis_mwh END AS energie_produite_annuelle_eolien_enedis_mwh,
       nb_sites_hydraulique_enedis AS nb_sites_hydraulique_enedis,
       CASE WHEN isnan(energie_produite_annuelle_hydraulique_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_hydraulique_enedis_mwh END AS energie_produite_annuelle_hydraulique_enedis_mwh,
       nb_sites_bio_energie_enedis AS nb_sites_bio_energie_enedis,
       CASE WHEN isnan(energie_produite_annuelle_bio_energie_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_bio_energie_enedis_mwh END AS energie_produite_annuelle_bio_energie_enedis_mwh,
       nb_sites_cogeneration_enedis AS nb_sites_cogeneration_enedis,
       CASE WHEN isnan(energie_produite_annuelle_cogeneration_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_cogeneration_enedis_mwh END AS energie_produite_annuelle_cogeneration_enedis_mwh,
       nb_sites_autres_filieres_enedis AS nb_sites_autres_filieres_enedis,
       CASE WHEN isnan(energie_produite_annuelle_autres_filieres_enedis_mwh) THEN NULL ELSE energie_produite_annuelle_autres_filieres_enedis_mwh END AS energie_produite_annuelle_autres_filieres_enedis_mwh
FROM prod_elec_dept
),
stg_prod_gaz_dept AS (
SELECT row_no AS row_no,
       CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS date,
       CASE WHEN code_officiel_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_officiel_departement END AS code_officiel_departement,
       CASE WHEN nom_officiel_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nom_officiel_departement END AS nom_officiel_departement,
       CASE WHEN code_officiel_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_officiel_region END AS code_officiel_region,
       CASE WHEN isnan(igrm) THEN NULL ELSE igrm END AS igrm,
       CASE WHEN isnan(production_biomethane_gwh) THEN NULL ELSE production_biomethane_gwh END AS production_biomethane_gwh,
       CASE WHEN isnan(consommation_gaz_gwh) THEN NULL ELSE consommation_gaz_gwh END AS consommation_gaz_gwh
FROM gas_month_dept
),
stg_biomethane AS (
SELECT row_no AS row_no,
       CASE WHEN code_insee_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL WHEN length(code_insee_departement) < 2 THEN lpad(code_insee_departement, 2, '0') ELSE code_insee_departement END AS code_departement,
       annee AS annee,
       CASE WHEN isnan(quantite_annuelle_injectee_en_mwh) THEN NULL ELSE quantite_annuelle_injectee_en_mwh END AS quantite_annuelle_injectee_en_mwh
FROM biomethane_sites
)
, tagged AS (SELECT code_departement, 0 AS src FROM stg_prod_elec_dept UNION ALL SELECT code_officiel_departement, 1 FROM stg_prod_gaz_dept UNION ALL SELECT code_departement, 2 FROM stg_biomethane)
SELECT code_departement, bool_or(src = 0) AS in_prod_elec, bool_or(src = 1) AS in_gas, bool_or(src = 2) AS in_biomethane FROM tagged GROUP BY code_departement
