-- Least-squares line through yearly department consumption, and its value in the next year.
WITH missing(token) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('<NA>'), ('None'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
lines AS (
  SELECT DISTINCT row_no, code_departement, id_filiere, annee, consototale FROM conso_dept
  WHERE annee IS NOT NULL AND id_filiere IS NOT NULL AND consototale IS NOT NULL AND NOT isnan(consototale)
    AND code_departement IS NOT NULL AND code_departement NOT IN (SELECT token FROM missing)
), yearly AS (
  SELECT code_departement, id_filiere, annee, sum(consototale) AS total FROM lines GROUP BY ALL
)
SELECT code_departement, id_filiere, count(*) AS n_years, CASE WHEN count(*) > 1 THEN regr_slope(total, annee) END AS slope,
       (SELECT max(annee) + 1 FROM lines) AS projected_annee,
       CASE WHEN count(*) > 1 THEN avg(total) + regr_slope(total, annee) * ((SELECT max(annee) + 1 FROM lines) - avg(annee)) END AS projected_conso
FROM yearly GROUP BY code_departement, id_filiere
