-- Gapless monthly gas series per department with the renewable share over twelve months.
WITH missing(token) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('<NA>'), ('None'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
rows AS (
  SELECT code_officiel_departement AS code_departement, CAST(substr(date, 1, 7) || '-01' AS DATE) AS month, row_no, production_biomethane_gwh AS bio, consommation_gaz_gwh AS gas
  FROM gas_month_dept WHERE date NOT IN (SELECT token FROM missing) AND code_officiel_departement NOT IN (SELECT token FROM missing)
), reports AS (
  SELECT code_departement, month, CASE WHEN NOT isnan(bio) THEN bio END AS bio, CASE WHEN NOT isnan(gas) THEN gas END AS gas
  FROM rows QUALIFY row_number() OVER (PARTITION BY code_departement, month ORDER BY row_no DESC) = 1
), months AS (
  SELECT code_departement, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM reports GROUP BY code_departement
), around AS (
  SELECT m.code_departement, m.month, count(*) AS n, sum(r.bio) AS bio, sum(r.gas) AS gas
  FROM months m JOIN reports r ON r.code_departement = m.code_departement AND r.month <= m.month AND r.month > m.month - INTERVAL 12 MONTH
  WHERE r.bio IS NOT NULL AND r.gas IS NOT NULL GROUP BY ALL
)
SELECT m.code_departement, m.month, r.month IS NOT NULL AS reported, r.bio AS biomethane_gwh, r.gas AS gas_gwh, coalesce(a.n, 0) AS months_12m,
       CASE WHEN a.gas <> 0 THEN 100 * a.bio / a.gas END AS share_12m
FROM months m LEFT JOIN reports r USING (code_departement, month) LEFT JOIN around a USING (code_departement, month)
