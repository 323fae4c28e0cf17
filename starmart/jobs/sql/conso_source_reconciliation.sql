-- Regional consumption against department consumption rolled up to regions.
WITH regional AS (
  SELECT DISTINCT row_no, annee,
         coalesce(CASE WHEN regexp_full_match(code_region, '\s*([+-]?[0-9]+)(\.0*)?\s*') THEN CAST(regexp_extract(code_region, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END, -1) AS code_region,
         CAST(CASE WHEN filiere = 'Electricité' THEN 100 WHEN filiere = 'Gaz' THEN 200 ELSE -1 END AS BIGINT) AS id_filiere,
         CASE WHEN NOT isnan(conso) THEN conso END AS conso
  FROM conso_region
), dept AS (
  SELECT DISTINCT row_no, annee, coalesce(code_region, -1) AS code_region, coalesce(id_filiere, -1) AS id_filiere,
         CASE WHEN NOT isnan(consototale) THEN consototale END AS conso
  FROM conso_dept
), r AS (
  SELECT annee, code_region, id_filiere, count(*) AS n, sum(conso) AS conso FROM regional WHERE annee IS NOT NULL GROUP BY ALL
), d AS (
  SELECT annee, code_region, id_filiere, count(*) AS n, sum(conso) AS conso FROM dept WHERE annee IS NOT NULL GROUP BY ALL
)
SELECT annee, code_region, id_filiere, coalesce(r.n, 0) AS region_lines, r.conso AS region_conso,
       coalesce(d.n, 0) AS dept_lines, d.conso AS dept_conso, r.conso - d.conso AS gap
FROM r FULL JOIN d USING (annee, code_region, id_filiere)
