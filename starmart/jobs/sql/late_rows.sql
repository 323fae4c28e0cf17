-- Lines of the yearly extracts whose year is older than a year seen on an earlier line.
SELECT 'conso_region' AS source, row_no, annee, latest_before FROM (
  SELECT row_no, annee, CAST(max(annee) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS latest_before
  FROM (SELECT row_no, max(annee) AS annee FROM conso_region GROUP BY row_no)
) WHERE annee < latest_before
UNION ALL
SELECT 'conso_dept' AS source, row_no, annee, latest_before FROM (
  SELECT row_no, annee, CAST(max(annee) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS latest_before
  FROM (SELECT row_no, max(annee) AS annee FROM conso_dept GROUP BY row_no)
) WHERE annee < latest_before
UNION ALL
SELECT 'prod_elec_dept' AS source, row_no, annee, latest_before FROM (
  SELECT row_no, annee, CAST(max(annee) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS latest_before
  FROM (SELECT row_no, max(annee) AS annee FROM prod_elec_dept GROUP BY row_no)
) WHERE annee < latest_before
UNION ALL
SELECT 'prod_elec_region' AS source, row_no, annee, latest_before FROM (
  SELECT row_no, annee, CAST(max(annee) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS latest_before
  FROM (SELECT row_no, max(annee) AS annee FROM prod_elec_region GROUP BY row_no)
) WHERE annee < latest_before
UNION ALL
SELECT 'biomethane_sites' AS source, row_no, annee, latest_before FROM (
  SELECT row_no, annee, CAST(max(annee) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS latest_before
  FROM (SELECT row_no, max(annee) AS annee FROM biomethane_sites GROUP BY row_no)
) WHERE annee < latest_before
