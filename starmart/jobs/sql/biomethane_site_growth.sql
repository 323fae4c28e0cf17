-- Yearly injection per site with the previous reported year and the change since.
WITH r AS (
  SELECT row_no, id_unique_projet, annee,
         max(CASE WHEN isnan(quantite_annuelle_injectee_en_mwh) THEN NULL ELSE quantite_annuelle_injectee_en_mwh END) AS mwh
  FROM biomethane_sites WHERE id_unique_projet IS NOT NULL AND annee IS NOT NULL
  GROUP BY row_no, id_unique_projet, annee
),
y AS (SELECT id_unique_projet, annee, count(*) AS n_rows, sum(mwh) AS injected_mwh FROM r GROUP BY id_unique_projet, annee)
SELECT id_unique_projet, annee, n_rows, injected_mwh,
       lag(annee) OVER (PARTITION BY id_unique_projet ORDER BY annee) AS previous_annee,
       injected_mwh - lag(injected_mwh) OVER (PARTITION BY id_unique_projet ORDER BY annee) AS change_mwh
FROM y
