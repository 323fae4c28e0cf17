-- Consumption, production, biomethane and the gas indicator per department and year.
WITH missing(token) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('<NA>'), ('None'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
conso AS (
  SELECT DISTINCT row_no, code_departement, annee, id_filiere, CASE WHEN NOT isnan(consototale) THEN consototale END AS mwh FROM conso_dept
), prod AS (
  SELECT code_departement, annee, list_sum(list_filter([energie_produite_annuelle_photovoltaique_enedis_mwh, energie_produite_annuelle_eolien_enedis_mwh, energie_produite_annuelle_hydraulique_enedis_mwh, energie_produite_annuelle_bio_energie_enedis_mwh, energie_produite_annuelle_cogeneration_enedis_mwh, energie_produite_annuelle_autres_filieres_enedis_mwh], lambda x: x IS NOT NULL AND NOT isnan(x))) AS mwh FROM prod_elec_dept
), figures AS (
  SELECT code_departement, annee, 'elec' AS what, mwh FROM conso WHERE id_filiere = 100
  UNION ALL SELECT code_departement, annee, 'gas', mwh FROM conso WHERE id_filiere = 200
  UNION ALL SELECT code_departement, annee, 'other', NULL FROM conso
  UNION ALL SELECT code_departement, annee, 'prod', mwh FROM prod
  UNION ALL SELECT CASE WHEN length(code_insee_departement) = 1 THEN '0' || code_insee_departement ELSE code_insee_departement END, annee, 'bio',
                   CASE WHEN NOT isnan(quantite_annuelle_injectee_en_mwh) THEN quantite_annuelle_injectee_en_mwh END FROM biomethane_sites
  UNION ALL SELECT code_officiel_departement, CAST(substr(date, 1, 4) AS INTEGER), 'igrm', CASE WHEN NOT isnan(igrm) THEN igrm END
            FROM gas_month_dept WHERE date IS NOT NULL AND date NOT IN (SELECT token FROM missing)
)
SELECT code_departement, annee,
       sum(mwh) FILTER (what = 'elec') AS elec_conso_mwh, sum(mwh) FILTER (what = 'gas') AS gas_conso_mwh,
       sum(mwh) FILTER (what = 'prod') AS elec_prod_mwh, sum(mwh) FILTER (what = 'bio') AS biomethane_mwh, avg(mwh) FILTER (what = 'igrm') AS avg_igrm
FROM figures WHERE annee IS NOT NULL AND code_departement IS NOT NULL AND code_departement NOT IN (SELECT token FROM missing)
GROUP BY code_departement, annee
