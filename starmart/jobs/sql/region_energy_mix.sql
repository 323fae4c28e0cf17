-- Share of each energy type in region-year consumption, department lines counted once.
WITH l AS (
  SELECT row_no, code_region, annee, id_filiere, max(CASE WHEN isnan(consototale) THEN NULL ELSE consototale END) AS consototale
  FROM conso_dept WHERE code_region IS NOT NULL AND annee IS NOT NULL
  GROUP BY row_no, code_region, annee, id_filiere
),
t AS (SELECT code_region, annee, id_filiere, count(*) AS n_lines, sum(consototale) AS conso FROM l GROUP BY code_region, annee, id_filiere),
tot AS (SELECT code_region, annee, sum(conso) AS region_conso FROM t GROUP BY code_region, annee)
SELECT t.code_region, t.annee, t.id_filiere, t.n_lines, t.conso, tot.region_conso,
       CASE WHEN tot.region_conso <> 0 THEN t.conso / tot.region_conso END AS share
FROM t LEFT JOIN tot ON t.code_region = tot.code_region AND t.annee = tot.annee
