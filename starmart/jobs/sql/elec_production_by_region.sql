-- Department electricity production rolled up to regions per year and technology.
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
, dr AS (SELECT DISTINCT code_departement, code_region FROM (SELECT DISTINCT code_departement, libelle_departement, code_region FROM stg_conso_dept_full)),
fr AS (SELECT p.*, dr.code_region FROM stg_prod_elec_dept p LEFT JOIN dr ON p.code_departement = dr.code_departement WHERE p.annee IS NOT NULL)
  SELECT code_region, annee, 'photovoltaique' AS technology, CAST(sum(nb_sites_photovoltaique_enedis) AS BIGINT) AS n_sites, sum(energie_produite_annuelle_photovoltaique_enedis_mwh) AS mwh FROM fr GROUP BY code_region, annee
  UNION ALL SELECT code_region, annee, 'eolien' AS technology, CAST(sum(nb_sites_eolien_enedis) AS BIGINT) AS n_sites, sum(energie_produite_annuelle_eolien_enedis_mwh) AS mwh FROM fr GROUP BY code_region, annee
  UNION ALL SELECT code_region, annee, 'hydraulique' AS technology, CAST(sum(nb_sites_hydraulique_enedis) AS BIGINT) AS n_sites, sum(energie_produite_annuelle_hydraulique_enedis_mwh) AS mwh FROM fr GROUP BY code_region, annee
  UNION ALL SELECT code_region, annee, 'bio_energie' AS technology, CAST(sum(nb_sites_bio_energie_enedis) AS BIGINT) AS n_sites, sum(energie_produite_annuelle_bio_energie_enedis_mwh) AS mwh FROM fr GROUP BY code_region, annee
  UNION ALL SELECT code_region, annee, 'cogeneration' AS technology, CAST(sum(nb_sites_cogeneration_enedis) AS BIGINT) AS n_sites, sum(energie_produite_annuelle_cogeneration_enedis_mwh) AS mwh FROM fr GROUP BY code_region, annee
  UNION ALL SELECT code_region, annee, 'autres_filieres' AS technology, CAST(sum(nb_sites_autres_filieres_enedis) AS BIGINT) AS n_sites, sum(energie_produite_annuelle_autres_filieres_enedis_mwh) AS mwh FROM fr GROUP BY code_region, annee
