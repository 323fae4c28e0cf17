-- Yearly consumption per country, region and department, by energy type and sector, with subtotals.
WITH missing(token) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('<NA>'), ('None'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
lines AS (
  SELECT DISTINCT row_no, annee, code_region::VARCHAR AS region, CASE WHEN code_departement NOT IN (SELECT token FROM missing) THEN code_departement END AS department,
         id_filiere::VARCHAR AS energy, consoa, pdla, consona, pdlna, consoi, pdli, consot, pdlt, consor, pdlr
  FROM conso_dept WHERE annee IS NOT NULL
), cells AS (
  SELECT annee, region, department, energy, 'a' AS sector, consoa AS conso, pdla AS pdl FROM lines
  UNION ALL SELECT annee, region, department, energy, 'na', consona, pdlna FROM lines
  UNION ALL SELECT annee, region, department, energy, 'i', consoi, pdli FROM lines
  UNION ALL SELECT annee, region, department, energy, 't', consot, pdlt FROM lines
  UNION ALL SELECT annee, region, department, energy, 'r', consor, pdlr FROM lines
), copies AS (
  SELECT annee, level, CASE level WHEN 'region' THEN region WHEN 'department' THEN department END AS code,
         CASE WHEN all_energy THEN 'all' ELSE energy END AS energy, CASE WHEN all_sectors THEN 'all' ELSE sector END AS sector,
         CASE WHEN NOT isnan(conso) THEN conso END AS conso, pdl
  FROM cells, (VALUES ('country'), ('region'), ('department')) l(level), (VALUES (true), (false)) e(all_energy), (VALUES (true), (false)) s(all_sectors)
), sums AS (
  SELECT annee, level, code, energy, sector, sum(conso) AS conso, sum(pdl)::BIGINT AS pdl FROM copies GROUP BY ALL
)
SELECT *, CASE WHEN pdl = 0 THEN 0 ELSE conso / pdl END AS conso_per_pdl FROM sums
