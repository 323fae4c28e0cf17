-- Electricity production by department staged without geometry.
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
