-- Regional industry figures divided among departments by their consumption in the same sector.
WITH missing(token) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('<NA>'), ('None'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
regional AS (
  SELECT DISTINCT row_no, annee, CASE WHEN regexp_full_match(code_region, '\s*([+-]?[0-9]+)(\.0*)?\s*') THEN CAST(regexp_extract(code_region, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS code_region,
         CASE filiere WHEN 'Electricité' THEN 100 WHEN 'Gaz' THEN 200 ELSE -1 END AS id_filiere,
         CASE WHEN code_grand_secteur IN ('A', 'I', 'T', 'R') THEN lower(code_grand_secteur) ELSE 'na' END AS sector, code_naf, conso
  FROM conso_region WHERE annee IS NOT NULL
), figures AS (
  SELECT annee, code_region, id_filiere, sector, code_naf, sum(conso) AS figure FROM regional WHERE conso IS NOT NULL AND NOT isnan(conso) GROUP BY ALL
), lines AS (
  SELECT DISTINCT row_no, annee, code_region, code_departement, id_filiere, consoa, consona, consoi, consot, consor FROM conso_dept
  WHERE annee IS NOT NULL AND code_departement IS NOT NULL AND code_departement NOT IN (SELECT token FROM missing)
), cells AS (
  SELECT annee, code_region, code_departement, id_filiere, unnest(['a', 'na', 'i', 't', 'r']) AS sector, unnest([consoa, consona, consoi, consot, consor]) AS conso FROM lines
), weights AS (
  SELECT annee, code_region, code_departement, id_filiere, sector, sum(conso) AS weight FROM cells WHERE conso IS NOT NULL AND NOT isnan(conso) GROUP BY ALL HAVING sum(conso) > 0
), wholes AS (
  SELECT annee, code_region, id_filiere, sector, sum(weight) AS whole FROM weights GROUP BY ALL
)
SELECT f.annee, f.code_region, w.code_departement, f.id_filiere, f.sector, f.code_naf, coalesce(f.figure * w.weight / t.whole, f.figure) AS conso_estimate
FROM figures f LEFT JOIN weights w USING (annee, code_region, id_filiere, sector) LEFT JOIN wholes t USING (annee, code_region, id_filiere, sector)
