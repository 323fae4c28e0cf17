-- Department electricity production with voltage-class ids.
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
stg_prod_elec_region AS (
SELECT row_no AS row_no,
       annee AS annee,
       CASE WHEN code_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_region END AS code_region,
       CASE WHEN libelle_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE libelle_region END AS libelle_region,
       CASE WHEN domaine_de_tension IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE domaine_de_tension END AS domaine_de_tension,
       nb_sites AS nb_sites,
       CASE WHEN isnan(energie_produite_annuelle_mwh) THEN NULL ELSE energie_produite_annuelle_mwh END AS energie_produite_annuelle_mwh
FROM prod_elec_region
)
, firsts AS (SELECT domaine_de_tension, min(row_no) AS f FROM stg_prod_elec_region GROUP BY domaine_de_tension),
tension AS (SELECT domaine_de_tension, CAST(row_number() OVER (ORDER BY f, domaine_de_tension NULLS LAST) - 1 AS BIGINT) AS id FROM firsts)
SELECT p.annee, p.code_departement, t.id AS id_domaine_tension, p.nb_sites_photovoltaique_enedis, p.energie_produite_annuelle_photovoltaique_enedis_mwh, p.nb_sites_eolien_enedis, p.energie_produite_annuelle_eolien_enedis_mwh, p.nb_sites_hydraulique_enedis, p.energie_produite_annuelle_hydraulique_enedis_mwh, p.nb_sites_bio_energie_enedis, p.energie_produite_annuelle_bio_energie_enedis_mwh, p.nb_sites_cogeneration_enedis, p.energie_produite_annuelle_cogeneration_enedis_mwh, p.nb_sites_autres_filieres_enedis, p.energie_produite_annuelle_autres_filieres_enedis_mwh
FROM stg_prod_elec_dept p LEFT JOIN tension t ON p.domaine_de_tension IS NOT DISTINCT FROM t.domaine_de_tension
