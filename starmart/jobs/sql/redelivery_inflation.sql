-- Delivered rows and consumption against distinct lines, per consumption source and year.
SELECT 'conso_region' AS source, annee, CAST(sum(copies) AS BIGINT) AS delivered_rows, count(*) AS distinct_lines,
       sum(value * copies) AS delivered_conso, sum(value) AS distinct_conso
FROM (
  SELECT row_no, count(*) AS copies, max(annee) AS annee, max(CASE WHEN isnan(conso) THEN NULL ELSE conso END) AS value
  FROM conso_region GROUP BY row_no
) GROUP BY annee
UNION ALL
SELECT 'conso_dept' AS source, annee, CAST(sum(copies) AS BIGINT) AS delivered_rows, count(*) AS distinct_lines,
       sum(value * copies) AS delivered_conso, sum(value) AS distinct_conso
FROM (
  SELECT row_no, count(*) AS copies, max(annee) AS annee, max(CASE WHEN isnan(consototale) THEN NULL ELSE consototale END) AS value
  FROM conso_dept GROUP BY row_no
) GROUP BY annee
